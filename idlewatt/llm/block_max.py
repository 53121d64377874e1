"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import numpy as np

from idlewatt.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 64

# Upper bounds and cosines sum the same products in different orders, so they may round differently.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Inverted index that stores postings in blocks of consecutive ids, with per-block max weights.

    The input has one entry per non-zero weight, and weights must be positive. Upper bounds are
    tight when similar examples have nearby ids.
    """

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        self._block_size = block_size
        self._n_blocks = int(example_ids.max(initial=0)) // block_size + 1
        blocks, local_ids = np.divmod(example_ids, block_size)
        list_ids = terms.astype(np.int64) * self._n_blocks + blocks
        order = np.argsort(list_ids, kind="stable")
        self._places = local_ids[order].astype(np.uint16)
        self._weights = weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(list_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima, (terms, blocks), weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` examples with positive cosine similarity.

        Ties are broken by lowest id. Blocks are scored in descending order of upper bound, in
        batches that double in size, until no remaining block can reach the ``k``-th score.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending = np.flatnonzero(upper_bounds)
        pending = pending[np.argsort(-upper_bounds[pending])]
        example_ids = pending[:0]
        scores = upper_bounds[:0]
        batch_size = 4
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_ids, batch_scores = self._score(terms, weights, blocks)
            example_ids = np.append(example_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((example_ids, -scores))[:k]
            example_ids = example_ids[top_k]
            scores = scores[top_k]
            if len(top_k) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - _ROUNDING_TOLERANCE
                ]
        return example_ids, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine scores of examples in ``blocks`` that match a query term."""
        list_ids = (terms[:, None] * self._n_blocks + blocks).ravel()
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        postings = concat_ranges(self._offsets[list_ids], lengths)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(list_ids)), lengths), len(blocks)
        )
        slots = block_idx * self._block_size + self._places[postings]
        scores = np.bincount(slots, weights[term_idx] * self._weights[postings])
        hits = np.flatnonzero(scores)
        block_idx, local_ids = np.divmod(hits, self._block_size)
        return blocks[block_idx] * self._block_size + local_ids, scores[hits]
