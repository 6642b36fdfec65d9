"""Exact top-k inner product search over sparse, non-negative vectors using a block-max inverted index."""

import numpy as np

from hazecast.llm.arrays import offsets_to_row_indices, concat_ranges

BLOCK_ROWS = 128
# Round scores so that ties do not depend on floating-point summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index that splits postings into blocks of consecutive rows and stores each block's maximum weight."""

    def __init__(
        self,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_rows: int = BLOCK_ROWS,
    ):
        self._block_count = -(-(len(offsets) - 1) // block_rows)
        order = np.argsort(terms, kind="stable")
        self._rows = offsets_to_row_indices(offsets)[order]
        self._weights = weights[order]
        cells = (
            terms[order].astype(np.int64) * self._block_count + self._rows // block_rows
        )
        self._starts = np.searchsorted(
            cells, np.arange(term_count * self._block_count + 1)
        ).astype(np.int32)
        self._maxima = np.zeros((term_count, self._block_count))
        np.maximum.at(self._maxima.reshape(-1), cells, self._weights)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows sharing a term with the query, and their scores. Ties go to the lower row index.

        The block maxima give an upper bound on every score in a block. Blocks are scored in batches, in descending
        order of bound, and pruned once their bound falls below the current k-th score.
        """
        upper_bounds = weights @ self._maxima[terms] + 10.0**-_DECIMALS
        pending = np.argsort(-upper_bounds, kind="stable")
        batch_size = 4
        rows, scores = np.empty(0, np.int64), np.empty(0)
        while len(pending):
            batch_rows, batch_scores = self._score_blocks(
                terms, weights, pending[:batch_size]
            )
            rows = np.concatenate((rows, batch_rows))
            scores = np.concatenate((scores, batch_scores))
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * 2
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = terms[:, None] * self._block_count + blocks
        lengths = self._starts[cells + 1] - self._starts[cells]
        postings = concat_ranges(self._starts[cells].ravel(), lengths.ravel())
        scores = np.bincount(
            self._rows[postings],
            self._weights[postings] * np.repeat(weights, lengths.sum(axis=1)),
        )
        rows = np.flatnonzero(scores > 0)
        return rows, scores[rows].round(_DECIMALS)
