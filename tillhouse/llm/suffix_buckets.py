"""Partition suffixes so that those with the same prefix share a bucket.

A suffix is bucketed by its *anchor*, or minimizer: the substring with the smallest hash among those that start in its
first ``window`` bytes. The substring length is chosen so that the last one ends where the compared prefix ends, so
equal prefixes have equal anchors. Unlike with range partitioning, consecutive suffixes usually share a bucket, so a
run of them is shuffled as one short chunk of text and no task needs the rest of the corpus.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays, words

RUNS_SCHEMA = "array<struct<bucket:bigint,start:int,suffixes:int,anchors:int>>"

# Process this many suffixes at a time so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def compute_bucket_runs(texts: pa.Array, prefix_len: int, window: int) -> pa.ListArray:
    """Return the runs of consecutive suffixes that share a bucket, for each text.

    Texts must have at least ``prefix_len`` bytes, and shorter suffixes are skipped. ``anchors`` is the number of
    anchor positions in a run. A bucket with only one anchor position cannot contain a duplicate.
    """
    utf8 = words.Utf8Buffer.of(texts)
    text_starts = utf8.offsets[:-1]
    stops = utf8.offsets[1:] - prefix_len
    chunks = [
        _find_anchor_changes(utf8.data, offset, prefix_len, window)
        for offset in range(0, stops[-1], _CHUNK_SIZE)
    ]
    changes, anchor_positions, buckets = map(np.concatenate, zip(*chunks))

    starts = np.union1d(changes, text_starts)
    text_ids = np.searchsorted(text_starts, starts, "right") - 1
    starts, text_ids = (
        starts[starts < stops[text_ids]],
        text_ids[starts < stops[text_ids]],
    )
    anchor_indices = np.searchsorted(changes, starts, "right") - 1
    change_indices = arrays.run_offsets(text_ids, anchor_positions[anchor_indices])[:-1]
    starts, text_ids, buckets = (
        starts[change_indices],
        text_ids[change_indices],
        buckets[anchor_indices[change_indices]],
    )

    # In periodic text the anchor position keeps changing while its hash stays the same. Merge such runs per window.
    run_bounds = arrays.run_offsets(
        text_ids, buckets, (starts - text_starts[text_ids]) // window
    )
    starts, text_ids, buckets = (
        starts[run_bounds[:-1]],
        text_ids[run_bounds[:-1]],
        buckets[run_bounds[:-1]],
    )
    suffix_counts = (
        np.minimum(np.append(starts[1:], stops[-1]), stops[text_ids]) - starts
    )
    fields = (
        column.astype(np.int32)
        for column in (
            starts - text_starts[text_ids],
            suffix_counts,
            np.diff(run_bounds),
        )
    )
    runs = pa.StructArray.from_arrays(
        [buckets.view(np.int64), *fields], ["bucket", "start", "suffixes", "anchors"]
    )
    return arrays.to_lists(np.searchsorted(text_ids, np.arange(len(texts) + 1)), runs)


def _find_anchor_changes(
    data: bytes, offset: int, prefix_len: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix offsets in one chunk where the anchor changes, with each new anchor's position and hash."""
    hashes = _hash_substrings(
        data[offset : offset + _CHUNK_SIZE + prefix_len - 1], prefix_len - window + 1
    )
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    changes = arrays.run_offsets(minimizers)[:-1]
    anchor_positions = (minimizers[changes] & _POSITION_MASK).astype(np.int64)
    return offset + changes, offset + anchor_positions, hashes[anchor_positions]


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    width = min(length, 8)
    uint64_view = np.ndarray(
        len(data) - width + 1, "<u8", data + bytes(8), strides=(1,)
    )
    hashes = uint64_view & np.uint64(256**width - 1)
    while width < length:
        step = min(width, length - width)
        hashes = arrays.chain(hashes[:-step], hashes[step:])
        width = width + step
    return arrays.mix_hash64(hashes)
