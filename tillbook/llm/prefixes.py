"""Prefix filtering with token-combination signatures: any two similar sets share at least one signature.

See Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text" (2016).
Tokens follow a global order, rarest first. A rare token is a signature on its own. Frequent tokens would
generate too many candidates, so they are combined into pairs, and the most frequent into triples. Tokens
are combined only within small hash buckets, keeping the number of combinations linear in the prefix length.

Two sets can share k - 1 tokens in a bucket without sharing a k-token combination, so those tokens do not
count towards the prefix length and the prefix is extended to compensate.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

from tillbook.llm.arrays import mix64, ranges, find_run_starts

# Minimum document frequencies for combining tokens into pairs and triples, respectively.
COMBINED_FROM = (32, 2048)

_PREFIX_TOKENS_PER_GROUP = 4


def frequency_level(documents: np.ndarray) -> np.ndarray:
    """Quantize document frequencies to a one-byte log scale. Level 0 means the token occurs in only one document."""
    return np.floor(2 * np.log2(documents)).astype(np.uint8)


def _build_size_band_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    min_overlap: int,
    min_size: int,
    threshold: Fraction,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build signatures and overlap bounds for pairs whose smaller set has ``min_size`` to ``2 * min_size`` tokens."""
    num_buckets = max(int((1 - threshold) * min_size) // _PREFIX_TOKENS_PER_GROUP, 1)
    # The required overlap must exceed the number of tokens all buckets can hold without forming a combination.
    max_width = max(
        k for k in (1, 2, 3) if num_buckets * k * (k - 1) // 2 < threshold * min_size
    )
    width = np.minimum(
        1
        + np.searchsorted(
            frequency_level(np.array(COMBINED_FROM)), levels, side="right"
        ),
        max_width,
    )
    bucket = width * num_buckets + (tokens % np.uint64(num_buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket_sizes = np.diff(find_run_starts(bucket[order]), append=len(tokens))
    rank_in_bucket = ranges(np.zeros_like(bucket_sizes), bucket_sizes)
    is_counted = np.empty(len(tokens), bool)
    is_counted[order] = rank_in_bucket >= width[order] - 1
    max_overlap = len(tokens) - np.cumsum(is_counted) + is_counted
    in_prefix = (is_counted & (max_overlap >= min_overlap))[order]

    tokens = tokens[order]
    max_overlap = max_overlap[order]
    width = width[order]
    signatures = [
        (tokens[in_prefix & (width == 1)], max_overlap[in_prefix & (width == 1)])
    ]
    for k in range(2, max_width + 1):
        end_positions = np.flatnonzero(in_prefix & (width == k))
        if len(end_positions):
            offsets = np.array(
                list(
                    combinations(
                        range(1, rank_in_bucket[end_positions].max() + 1), k - 1
                    )
                )
            )
            end_idx, offset_idx = np.nonzero(
                rank_in_bucket[end_positions, None] >= offsets[:, -1]
            )
            preceding_sums = tokens[
                end_positions[end_idx, None] - offsets[offset_idx]
            ].sum(axis=1)
            signatures.append(
                (
                    mix64(tokens[end_positions[end_idx]] + preceding_sums),
                    max_overlap[end_positions[end_idx]],
                )
            )
    return signatures


def compute_signatures(
    tokens: np.ndarray, levels: np.ndarray, size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of a set of ``size`` tokens, and an overlap upper bound for each.

    ``tokens`` holds the tokens that may also occur in other sets, in ascending order. Each bound is the
    maximum overlap with another set when that signature is the first one they share.
    """
    order = np.argsort(levels, kind="stable")
    min_overlap = ceil(threshold * size)
    signatures = [
        part
        for exponent in range(min_overlap.bit_length() - 1, size.bit_length())
        for part in _build_size_band_signatures(
            tokens[order], levels[order], min_overlap, 1 << exponent, threshold
        )
    ]
    hashes, max_overlap = map(np.concatenate, zip(*signatures, strict=True))
    sorted_indices = np.lexsort((-max_overlap, hashes))
    unique_indices = sorted_indices[find_run_starts(hashes[sorted_indices])]
    return hashes[unique_indices], max_overlap[unique_indices]
