"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

The indexed vectors are split into blocks, and each posting list stores its maximum weight per
block (Ding and Suel, 2011). This gives an upper bound on the score of any vector in a block. A
query scans blocks by descending bound and stops when no remaining block can improve its top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratelens.llm.batches import lengths_to_offsets, concat_ranges
from ratelens.llm.terms import SparseMatrix


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with postings sorted by term and block.

    Each posting holds a vector's offset within its block and its positive weight. The postings
    for a term in a block begin at `starts[term * n_blocks + block]`.
    """

    block_size: int
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseMatrix, n_terms: int, block_size: int = 64
    ) -> BlockMaxIndex:
        n_blocks = vectors.row.max(initial=0) // block_size + 1
        blocks, row_offsets = np.divmod(vectors.row, block_size)
        term_block_ids = vectors.term * n_blocks + blocks
        order = np.argsort(term_block_ids, kind="stable")
        maxima = np.zeros((n_blocks, n_terms))
        np.maximum.at(maxima, (blocks, vectors.term), vectors.value)
        starts = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=maxima.size)
        ).astype(np.int32)
        return cls(
            block_size,
            starts,
            row_offsets[order].astype(np.int32),
            vectors.value[order],
            maxima,
        )

    def nearest(
        self, queries: SparseMatrix, n_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and dot-product scores of the top `k` matches for each query.

        Ties are broken by lowest row index. If fewer than `k` vectors share a term with the query,
        the result is padded with row -1 and score 0.
        """
        rows = np.full((n_queries, k), -1)
        scores = np.zeros((n_queries, k))
        # Sum bounds in the same order as scores, so rounding cannot push a bound below a score.
        term_bounds = (queries.value * maxima[queries.term] for maxima in self.maxima)
        bounds = np.column_stack(
            [np.bincount(queries.row, weights, n_queries) for weights in term_bounds]
        )
        for blocks in np.argsort(-bounds, axis=1, kind="stable").T:
            bound = bounds[np.arange(n_queries), blocks]
            kth_score = scores[:, -1]
            is_active = (bound > kth_score) | (bound == kth_score) & (
                blocks * self.block_size < rows[:, -1]
            )
            if not is_active.any():
                break
            queries = queries.where(is_active[queries.row])
            new_scores = self._products(queries, blocks, is_active)
            new_rows = blocks[is_active, None] * self.block_size + np.arange(
                self.block_size
            )
            all_rows = np.hstack([rows[is_active], new_rows])
            all_scores = np.hstack([scores[is_active], new_scores])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[is_active] = np.take_along_axis(all_rows, top_k, axis=1)
            scores[is_active] = np.take_along_axis(all_scores, top_k, axis=1)
        return rows, scores

    def _products(
        self, queries: SparseMatrix, blocks: np.ndarray, is_active: np.ndarray
    ) -> np.ndarray:
        """Compute each active query's dot products with the vectors in its current block."""
        term_block_ids = queries.term * len(self.maxima) + blocks[queries.row]
        lengths = self.starts[term_block_ids + 1] - self.starts[term_block_ids]
        postings = concat_ranges(self.starts[term_block_ids], lengths)
        query_offsets = (np.cumsum(is_active) - 1)[queries.row] * self.block_size
        scores = np.bincount(
            np.repeat(query_offsets, lengths) + self.places[postings],
            np.repeat(queries.value, lengths) * self.weights[postings],
            is_active.sum() * self.block_size,
        )
        return scores.reshape(-1, self.block_size)
