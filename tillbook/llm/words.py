"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import (
    flatten_to_bytes,
    hash_bytes,
    mix64,
    ranges,
    find_run_starts,
)

# Lookup tables that flag which UTF-8 byte values are part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


class FingerprintRuns(NamedTuple):
    """Runs of ``count`` consecutive windows that share a fingerprint, starting at word ``first`` of a text."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    fingerprint: np.ndarray


class TokenizedTexts:
    """Word tokens for a batch of texts, indexed across the whole batch. ``lower`` lowercases ASCII letters only."""

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = NOT_SPACE, lower: bool = False
    ):
        data, self.offsets = flatten_to_bytes(texts)
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.hashes = hash_bytes(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every sliding window of ``length`` words within a text."""
        window_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), ranges(
            self.bounds[:-1], window_counts
        )

    def gram_hashes(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Compute a polynomial rolling hash of each n-gram, in constant time per n-gram regardless of length."""
        powers = np.full(len(self.hashes), _BASE, np.uint64).cumprod()
        inverse_powers = np.full(len(self.hashes), _INVERSE_BASE, np.uint64).cumprod()
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[start_indices + lengths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def phrases(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield the source bytes of each n-gram, including the separators between its words."""
        for start, end in zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
            strict=True,
        ):
            yield self.data[start:end]

    def minimizers(
        self, start_indices: np.ndarray, window_words: int, gram_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum n-gram hash and the word index of its first occurrence in that window."""
        positions = np.arange(max(len(self.hashes) - gram_words + 1, 0))
        min_hashes = self.gram_hashes(positions, gram_words)
        span = 1
        grams_per_window = window_words - gram_words + 1
        while span < grams_per_window:
            step = min(span, grams_per_window - span)
            positions = np.where(
                min_hashes[step:] < min_hashes[:-step],
                positions[step:],
                positions[:-step],
            )
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes[start_indices], positions[start_indices]

    def winnow(self, window_words: int, gram_words: int) -> FingerprintRuns:
        """Fingerprint each window by its minimum n-gram hash, so identical windows get the same fingerprint."""
        text_indices, start_indices = self.windows(window_words)
        min_hashes, _ = self.minimizers(start_indices, window_words, gram_words)
        run_starts = find_run_starts(text_indices, min_hashes)
        word_offsets = start_indices[run_starts] - self.bounds[text_indices[run_starts]]
        run_lengths = np.diff(run_starts, append=len(min_hashes))
        return FingerprintRuns(
            text_indices[run_starts],
            word_offsets.astype(np.int32),
            run_lengths.astype(np.int32),
            min_hashes[run_starts].view(np.int64),
        )
