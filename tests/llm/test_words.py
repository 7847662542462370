"""Tests for the vectorized text and array helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.arrays import slice_by_size
from tillbook.llm.blocks import pack_numbers, unpack_numbers
from tillbook.llm.words import ALPHANUMERIC, TokenizedTexts

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "\x00",
    "_",
    "7",
    "x" * 7,
    "y" * 61,
    " ",
    "\n",
    "\x1c",
    "\x0b",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map(
        lambda parts: "".join(parts).encode()
    ),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_sliced_array_without_hash_collisions(texts):
    tokenized = TokenizedTexts(pa.array([b"skipped", *texts], pa.binary())[1:])
    expected = [word for text in texts for word in text.split()]
    assert list(tokenized.phrases(np.arange(len(expected)), 1)) == expected
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes.tolist())))
        == len(set(expected))
        == len(set(tokenized.hashes.tolist()))
    )


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_tokens_are_lowercased(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.binary()), ALPHANUMERIC, lower=True)
    expected = [
        word
        for text in texts
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())
    ]
    assert list(tokenized.phrases(np.arange(len(tokenized.hashes)), 1)) == expected


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=30), max_size=5),
    st.integers(1, 7),
    st.integers(1, 7),
)
def test_winnowing_fingerprints_every_window_consistently(
    texts, window_size, ngram_size
):
    runs = TokenizedTexts(
        pa.array([" ".join(text).encode() for text in texts], pa.binary())
    ).winnow(window_size, min(ngram_size, window_size))
    window_fingerprints = [
        (texts[text_index][start : start + window_size], fingerprint)
        for text_index, run_start, run_length, fingerprint in zip(*runs)
        for start in range(run_start, run_start + run_length)
    ]
    assert [phrase for phrase, _ in window_fingerprints] == [
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    ]
    assert len(set(window_fingerprints)) == len(dict(window_fingerprints))


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), max_size=4),
    st.integers(1, 4),
    st.integers(1, 13),
)
def test_minimizer_is_leftmost_ngram_with_smallest_hash_in_window(
    texts, ngram_size, ngrams_per_window
):
    tokenized = TokenizedTexts(
        pa.array([" ".join(text).encode() for text in texts], pa.binary())
    )
    window_size = ngram_size + ngrams_per_window - 1
    _, window_starts = tokenized.windows(window_size)
    ngram_starts = [
        np.arange(start, start + ngrams_per_window) for start in window_starts
    ]
    expected = [
        min(zip(tokenized.gram_hashes(positions, ngram_size), positions))
        for positions in ngram_starts
    ]
    assert (
        list(zip(*tokenized.minimizers(window_starts, window_size, ngram_size)))
        == expected
    )


def test_slice_by_size_covers_all_texts_without_splitting_any():
    assert slice_by_size(pa.array([b"aa", b"", b"b" * 30, b"c", b"d" * 9]), 10) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]
    assert slice_by_size(pa.array([], pa.binary())) == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_numbers_round_trip(numbers):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers
