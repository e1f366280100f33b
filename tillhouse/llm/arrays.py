"""NumPy helpers for use inside Spark tasks. Ragged arrays are stored as flat ``values`` plus ``offsets``."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts[i]`` and have length ``counts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def reduce_lists(
    operation: np.ufunc, offsets: np.ndarray, values: np.ndarray, dtype: type
) -> np.ndarray:
    """Reduce each list with ``operation``, returning 0 for empty lists."""
    is_nonempty = np.diff(offsets) > 0
    reduced = np.zeros(len(is_nonempty), dtype)
    reduced[is_nonempty] = operation.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return reduced


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array. Unsigned hashes are reinterpreted as signed, since Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow column of numeric lists. The lists must not be null."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        counts_to_offsets(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def lists_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return from_lists(column)[1].reshape(len(column), -1)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, with every output bit depending on all input bits."""
    mixed = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    combined = left ^ (left >> np.uint64(29))
    combined *= _MULTIPLIERS[0]
    combined += right
    return combined


def permutation_multipliers(count: int, dtype: type) -> np.ndarray:
    """Return fixed pseudorandom odd multipliers, each of which permutes the unsigned integers of ``dtype``."""
    return (mix_hash64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)).astype(
        dtype
    )
