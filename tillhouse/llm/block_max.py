"""Exact nearest neighbours of sparse unit vectors in a block-max inverted index (Ding and Suel, SIGIR 2011)."""

import itertools
from typing import NamedTuple

import numpy as np

from tillhouse.llm import arrays

# Each hit packs a fixed-point cosine (high bits) and its row (low bits) into one integer, so sorting also breaks ties.
_COSINE_BITS, _ROW_BITS = 36, 24
_CELLS_PER_BATCH = 1 << 20


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout. Each row has distinct ``terms`` with positive ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists split into blocks of ``block_rows`` consecutive rows, each storing its maximum weight.

    The maxima give an upper bound on the score of any row in a block. A search visits blocks by descending bound
    and stops at the first that cannot beat its k-th hit. Pruning works best when similar rows are adjacent.
    A cell holds one term's postings in one block. Only non-empty cells are stored, so the vocabulary can be any size.
    """

    def __init__(
        self, vectors: SparseVectors, vocabulary_size: int, block_rows: int = 32
    ):
        rows = arrays.parent_indices(vectors.offsets)
        self._block_rows = block_rows
        self._blocks = -(-(len(vectors.offsets) - 1) // block_rows)
        cells = vectors.terms * self._blocks + rows // block_rows
        order = np.argsort(cells, kind="stable")
        self._places = (rows % block_rows)[order]
        self._weights = vectors.weights[order]
        self._offsets = arrays.run_offsets(cells[order])
        self._cells = cells[order][self._offsets[:-1]]
        self._maxima = arrays.reduce_lists(
            np.maximum, self._offsets, self._weights, np.float64
        )
        self._term_offsets = np.searchsorted(
            self._cells, np.arange(vocabulary_size + 1) * self._blocks
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosines of each query's top ``k`` hits, breaking ties by lowest row index.

        Only rows that share a term with the query can match. Missing hits are padded with a cosine of 0.
        """
        num_queries = len(queries.offsets) - 1
        bounds = np.ceil(self._bounds(queries) * 2**_COSINE_BITS).astype(np.int64)
        hits = np.zeros((num_queries, k), np.int64)
        active = np.arange(num_queries)
        for blocks in np.argsort(-bounds, axis=1).T:
            active = active[
                bounds[active, blocks[active]]
                >= np.maximum(hits[active, 0] >> _ROW_BITS, 1)
            ]
            if not len(active):
                break
            hits[active] = np.sort(
                np.hstack([hits[active], self._score(queries, active, blocks[active])])
            )[:, -k:]
        cosines = (hits[:, ::-1] >> _ROW_BITS) / 2**_COSINE_BITS
        return np.where(cosines > 0, ~hits[:, ::-1] % 2**_ROW_BITS, 0), cosines

    def _bounds(self, queries: SparseVectors) -> np.ndarray:
        """Compute an upper bound on cosine similarity for each query and block."""
        num_queries = len(queries.offsets) - 1
        query_indices = arrays.parent_indices(queries.offsets)
        cell_starts = self._term_offsets[queries.terms]
        lengths = self._term_offsets[queries.terms + 1] - cell_starts
        bounds = np.zeros(num_queries * self._blocks)
        for start, stop in itertools.pairwise(
            arrays.run_offsets(
                arrays.counts_to_offsets(lengths)[:-1] // _CELLS_PER_BATCH
            )
        ):
            cells = arrays.concat_ranges(cell_starts[start:stop], lengths[start:stop])
            entries = np.repeat(np.arange(start, stop), lengths[start:stop])
            bound_indices = (
                query_indices[entries] * self._blocks
                + self._cells[cells] % self._blocks
            )
            bounds += np.bincount(
                bound_indices,
                queries.weights[entries] * self._maxima[cells],
                len(bounds),
            )
        return bounds.reshape(num_queries, self._blocks)

    def _score(
        self, queries: SparseVectors, query_indices: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score each selected query against every row of its block and return the packed hits."""
        term_counts = np.diff(queries.offsets)[query_indices]
        entries = arrays.concat_ranges(queries.offsets[query_indices], term_counts)
        query_positions = np.repeat(np.arange(len(query_indices)), term_counts)
        cells = queries.terms[entries] * self._blocks + blocks[query_positions]
        starts, stops = self._offsets[np.searchsorted(self._cells, [cells, cells + 1])]
        lengths = stops - starts
        postings = arrays.concat_ranges(starts, lengths)
        cosines = np.bincount(
            np.repeat(query_positions, lengths) * self._block_rows
            + self._places[postings],
            np.repeat(queries.weights[entries], lengths) * self._weights[postings],
            len(query_indices) * self._block_rows,
        )
        rows = blocks[:, None] * self._block_rows + np.arange(self._block_rows)
        quantized = (
            np.rint(cosines * 2**_COSINE_BITS).astype(np.int64).reshape(rows.shape)
        )
        return quantized << _ROW_BITS | ~rows % 2**_ROW_BITS
