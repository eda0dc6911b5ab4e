"""Exact nearest-neighbour search over sparse vectors, using a block-max inverted index."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tailwatch.llm.tasks import lengths_to_offsets, owners, concat_ranges

BLOCK_ROWS = 64

# Upper bounds and scores are summed in different orders, so they may differ by rounding error.
_ROUNDING_TOLERANCE = 1e-9


class SparseVector(NamedTuple):
    """Ascending ``terms`` with positive ``weights``, plus ``rest``, a dense component present in every vector."""

    terms: np.ndarray
    weights: np.ndarray
    rest: float = 0.0


class BlockMaxIndex:
    """Inverted index with one row per vector that stores each term's maximum weight per block of rows.

    The maxima give an upper bound on each block's scores. Search visits the highest bounds first and stops when no
    remaining block can reach the k-th best score
    (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
    """

    def __init__(self, vectors: Sequence[SparseVector], vocabulary_size: int):
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        rows = owners(lengths_to_offsets([len(vector.terms) for vector in vectors]))
        n_blocks = -(-len(vectors) // BLOCK_ROWS)
        self._rests = np.zeros((n_blocks, BLOCK_ROWS))
        self._rests.flat[: len(vectors)] = [vector.rest for vector in vectors]
        self._greatest_rests = self._rests.max(axis=1)

        cells = terms * n_blocks + rows // BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        self._places = (rows[order] % BLOCK_ROWS).astype(np.uint8)
        self._weights = weights[order]
        lengths = np.bincount(cells, minlength=vocabulary_size * n_blocks)
        self._starts = (
            lengths_to_offsets(lengths)[:-1]
            .astype(np.int32)
            .reshape(vocabulary_size, n_blocks)
        )
        self._lengths = lengths.astype(np.uint8).reshape(vocabulary_size, n_blocks)
        self._maxima = np.zeros((vocabulary_size, n_blocks))
        np.maximum.at(self._maxima.reshape(-1), cells, weights)

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows that share a term with the query, and their inner products.

        Ties are broken by ascending row index.
        """
        upper_bounds = query.weights @ self._maxima[query.terms]
        upper_bounds += (upper_bounds > 0) * query.rest * self._greatest_rests
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        batch_size = 2
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            block_scores = self._products(query.terms, query.weights, blocks)
            block_scores += (block_scores > 0) * query.rest * self._rests[blocks]
            block_idx, row_offset = np.nonzero(
                (block_scores >= threshold) & (block_scores > 0)
            )
            rows = np.concatenate([rows, blocks[block_idx] * BLOCK_ROWS + row_offset])
            scores = np.concatenate([scores, block_scores[block_idx, row_offset]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                threshold = scores[-1]
                pending = pending[
                    upper_bounds[pending] + _ROUNDING_TOLERANCE >= threshold
                ]
            batch_size *= 4
        return rows, scores

    def _products(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        cells = terms[:, None], blocks
        lengths = self._lengths[cells].ravel()
        postings = concat_ranges(self._starts[cells].ravel(), lengths)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(lengths)), lengths), len(blocks)
        )
        bins = block_idx * BLOCK_ROWS + self._places[postings]
        products = weights[term_idx] * self._weights[postings]
        return np.bincount(bins, products, len(blocks) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
