"""Exact top-k nearest neighbour search over sparse unit vectors, using a block-max inverted index.

Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Vectors are grouped into
fixed-size blocks, and each posting list is split into per-block segments that store their maximum weight.
This gives an upper bound on the cosine similarity of every vector in a block, so blocks are scored
best-first until no remaining block can improve the top k.

Low-weight terms tend to have the longest posting lists, which are scanned only when that is cheaper than scoring.
Terms are bucketed into tiers by typical weight, and each block stores its maximum vector norm per tier.
Unscanned query terms contribute at most the sum over tiers of their norm times that maximum (Cauchy-Schwarz).
Candidate blocks are always scored against the full query.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np

from tillbook.llm.arrays import ranges, find_run_starts

VECTORS_PER_BLOCK = 4

# Term IDs in ascending order, and their positive weights.
Vector = tuple[np.ndarray, np.ndarray]

_INITIAL_BLOCKS = 16
_INITIAL_SEGMENTS = 8192
# Term weights roughly halve from one tier to the next.
_NUM_TIERS = 12
_VECTORS_PER_SORT_BATCH = 256 * VECTORS_PER_BLOCK


def _iter_posting_segments(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (distinct terms, segments per term, segment block IDs, segment max weights) for each batch of blocks."""
    for batch_start in range(0, len(offsets) - 1, _VECTORS_PER_SORT_BATCH):
        batch_offsets = offsets[batch_start : batch_start + _VECTORS_PER_SORT_BATCH + 1]
        sort_keys = np.sort(
            terms[batch_offsets[0] : batch_offsets[-1]].astype(np.int64) << 32
            | np.arange(batch_offsets[-1] - batch_offsets[0])
        )
        sorted_terms = sort_keys >> 32
        order = sort_keys & 0xFFFFFFFF
        block_ids = np.repeat(
            (batch_start + np.arange(len(batch_offsets) - 1)) // VECTORS_PER_BLOCK,
            np.diff(batch_offsets),
        )[order]
        segment_starts = find_run_starts(sorted_terms, block_ids)
        term_starts = find_run_starts(sorted_terms[segment_starts])
        max_weights = np.maximum.reduceat(
            weights[batch_offsets[0] + order], segment_starts
        )
        yield sorted_terms[segment_starts[term_starts]], np.diff(
            term_starts, append=len(segment_starts)
        ), block_ids[segment_starts], max_weights


def _compute_max_tier_norms(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, tiers: np.ndarray
) -> np.ndarray:
    """Return, for each tier and block, the maximum L2 norm of the block's vectors over that tier's terms."""
    max_squared_norms = [np.empty((0, _NUM_TIERS))]
    for batch_start in range(0, len(offsets) - 1, _VECTORS_PER_SORT_BATCH):
        batch_offsets = offsets[batch_start : batch_start + _VECTORS_PER_SORT_BATCH + 1]
        span = slice(batch_offsets[0], batch_offsets[-1])
        n_vectors = len(batch_offsets) - 1
        bins = np.repeat(
            np.arange(n_vectors) * _NUM_TIERS, np.diff(batch_offsets)
        ) + tiers.take(terms[span])
        squared_norms = np.bincount(
            bins, weights[span].astype(float) ** 2, n_vectors * _NUM_TIERS
        )
        max_squared_norms.append(
            squared_norms.reshape(-1, VECTORS_PER_BLOCK, _NUM_TIERS).max(axis=1)
        )
    return _sqrt_upper_bound(np.concatenate(max_squared_norms)).T.copy()


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """Return float32 square roots, padded so that their dot products remain upper bounds and do not underflow."""
    return (np.sqrt(squares) * (1 + 1e-5) + 1e-18 * (squares > 0)).astype(np.float32)


class BlockMaxIndex(NamedTuple):
    """Vectors in CSR layout and their posting segments sorted by term. Concurrent queries are not supported."""

    vector_bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    tiers: np.ndarray
    tier_lengths: np.ndarray
    term_bounds: np.ndarray
    piece_blocks: np.ndarray
    piece_maxima: np.ndarray
    dense_query: np.ndarray

    @classmethod
    def build(cls, vectors: Iterable[Vector], n_terms: int) -> Self:
        """Build an index that identifies vectors by input position and stores weights as float32."""
        term_bytes = bytearray()
        weight_bytes = bytearray()
        sizes = [0]
        for terms, weights in vectors:
            term_bytes += terms.astype(np.int32).tobytes()
            weight_bytes += weights.astype(np.float32).tobytes()
            sizes.append(len(terms))
        offsets = np.cumsum(sizes + [0] * ((1 - len(sizes)) % VECTORS_PER_BLOCK))
        csr = (
            offsets,
            np.frombuffer(term_bytes, np.int32),
            np.frombuffer(weight_bytes, np.float32),
        )

        term_offsets = np.zeros(n_terms + 1, np.int64)
        max_weight_sums = np.zeros(n_terms, np.float32)
        for terms, counts, _, max_weights in _iter_posting_segments(*csr):
            term_offsets[terms + 1] += counts
            max_weight_sums[terms] += np.add.reduceat(
                max_weights, counts.cumsum() - counts
            )
        tiers = np.clip(
            -np.frexp(max_weight_sums / np.maximum(term_offsets[1:], 1))[1],
            0,
            _NUM_TIERS - 1,
        ).astype(np.uint8)
        write_offsets = np.cumsum(term_offsets, out=term_offsets).copy()
        segment_blocks = np.empty(
            term_offsets[-1], np.min_scalar_type(len(offsets) // VECTORS_PER_BLOCK)
        )
        segment_maxima = np.empty(term_offsets[-1], np.float16)
        for terms, counts, block_ids, max_weights in _iter_posting_segments(*csr):
            indices = ranges(write_offsets[terms], counts)
            # Round the maxima up so that they remain upper bounds in float16.
            segment_blocks[indices] = block_ids
            segment_maxima[indices] = np.nextafter(
                max_weights.astype(np.float16), np.float16(np.inf)
            )
            write_offsets[terms] += counts
        return cls(
            *csr,
            tiers,
            _compute_max_tier_norms(*csr, tiers),
            term_offsets,
            segment_blocks,
            segment_maxima,
            np.zeros(n_terms)
        )

    def vector(self, position: int) -> Vector:
        """Return the indexed vector at ``position``."""
        start, end = self.vector_bounds[position : position + 2]
        return self.terms[start:end], self.weights[start:end]

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and cosine similarities of up to ``k`` nearest vectors that share a query term.

        Results are sorted by descending similarity, with ties broken by position.
        """
        terms, weights = query
        cost_order = np.argsort(
            (self.term_bounds[terms + 1] - self.term_bounds[terms]) / weights**2
        )
        self.dense_query[terms] = weights
        try:
            return self._search(terms[cost_order], weights[cost_order], k)
        finally:
            self.dense_query[terms] = 0

    def _search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.term_bounds[terms]
        n_blocks = self.tier_lengths.shape[1]
        counts = self.term_bounds[terms + 1] - starts
        tiers = self.tiers[terms]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        threshold = np.finfo(float).tiny
        partial_bounds = np.zeros(n_blocks)
        n_scanned = 0
        segment_budget = _INITIAL_SEGMENTS
        while True:
            term_slice = slice(
                n_scanned, counts.cumsum().searchsorted(segment_budget, "right")
            )
            partial_bounds += self._block_bounds(
                starts[term_slice], counts[term_slice], weights[term_slice]
            )
            n_scanned = term_slice.stop
            segment_budget = 3 * segment_budget
            batch_size = _INITIAL_BLOCKS
            residual_norms = _sqrt_upper_bound(
                np.bincount(tiers[n_scanned:], weights[n_scanned:] ** 2, _NUM_TIERS)
            )
            upper_bounds = partial_bounds + residual_norms @ self.tier_lengths
            # First score the blocks that further scanning cannot prune, then the other candidates if few remain.
            for bounds in (partial_bounds, upper_bounds):
                candidates = np.flatnonzero(bounds >= threshold)
                if (
                    bounds is upper_bounds
                    and n_scanned < len(terms)
                    and len(candidates) * len(self.terms) > segment_budget * n_blocks
                ):
                    break
                while len(candidates):
                    if len(candidates) > batch_size:
                        candidates = candidates[
                            np.argpartition(-bounds[candidates], batch_size)
                        ]
                    block_ids = candidates[:batch_size]
                    candidates = candidates[batch_size:]
                    batch_size = 2 * batch_size
                    partial_bounds[block_ids] = upper_bounds[block_ids] = -np.inf
                    vector_ids, scores = self._scores(block_ids)
                    top_ids = np.concatenate([top_ids, vector_ids])
                    top_scores = np.concatenate([top_scores, scores])
                    top_k = np.lexsort((top_ids, -top_scores))[
                        : min(k, np.count_nonzero(top_scores))
                    ]
                    top_ids = top_ids[top_k]
                    top_scores = top_scores[top_k]
                    threshold = top_scores[-1] if len(top_ids) == k else threshold
                    candidates = candidates[bounds[candidates] >= threshold]
            else:
                return top_ids, top_scores

    def _block_bounds(
        self, starts: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return a per-block upper bound on the score contribution of the terms with the given segment ranges."""
        segment_indices = ranges(starts, counts)
        products = np.repeat(weights, counts) * self.piece_maxima.take(segment_indices)
        return np.bincount(
            self.piece_blocks.take(segment_indices),
            products,
            self.tier_lengths.shape[1],
        )

    def _scores(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the blocks' non-empty vectors and their cosine similarities to the full query."""
        vector_ids = block_ids[:, None] * VECTORS_PER_BLOCK + np.arange(
            VECTORS_PER_BLOCK
        )
        starts = self.vector_bounds[vector_ids]
        ends = self.vector_bounds[vector_ids + 1]
        spans = list(map(slice, starts[:, 0].tolist(), ends[:, -1].tolist()))
        products = self.dense_query.take(
            np.concatenate([self.terms[span] for span in spans])
        )
        products *= np.concatenate([self.weights[span] for span in spans])
        non_empty = ends > starts
        sizes = (ends - starts)[non_empty]
        return vector_ids[non_empty], np.add.reduceat(products, sizes.cumsum() - sizes)
