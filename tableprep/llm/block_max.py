"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Vectors get sequential IDs and are grouped into blocks. The index stores each term's maximum weight
per block, which gives an upper bound on a query's score for any vector in that block (Ding and
Suel, 2011). Blocks are scored in descending order of upper bound until none can change the top k.
"""

from dataclasses import dataclass

import numpy as np

from tableprep.llm.batches import concat_ranges
from tableprep.llm.characters import offsets_to_row_indices

BLOCK_SIZE = 32

_INITIAL_BLOCKS = 8


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and vector ID. A segment holds one term's postings in one block."""

    vectors: np.ndarray
    weights: np.ndarray
    segment_bounds: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    term_bounds: np.ndarray

    @classmethod
    def build(
        cls, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_terms: int
    ) -> "BlockMaxIndex":
        """Index vectors with positive weights. Pruning works best with similar vectors adjacent."""
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        weights = weights[order]
        vector_ids = offsets_to_row_indices(offsets)[order]
        blocks = vector_ids // BLOCK_SIZE
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        return cls(
            vectors=vector_ids.astype(np.int32),
            weights=weights,
            segment_bounds=np.append(starts, len(terms)),
            segment_blocks=blocks[starts].astype(np.int32),
            segment_maxima=np.maximum.reduceat(weights, starts),
            term_bounds=terms[starts].searchsorted(np.arange(n_terms + 1)),
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the IDs and scores of up to k vectors with the largest positive dot products.

        Ties are broken by lowest vector ID.
        """
        n_segments = self.term_bounds[terms + 1] - self.term_bounds[terms]
        segments = concat_ranges(self.term_bounds[terms], n_segments)
        query_weights = weights.repeat(n_segments)
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                segments[in_batch[blocks]], query_weights[in_batch[blocks]]
            )
            top_ids = np.append(top_ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * BLOCK_SIZE < top_ids[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | can_win_tie]
        return top_ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.segment_bounds[segments]
        lengths = self.segment_bounds[segments + 1] - starts
        postings = concat_ranges(starts, lengths)
        vector_ids, inverse = np.unique(self.vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse, query_weights.repeat(lengths) * self.weights[postings]
        )
