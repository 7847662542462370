"""Tests for the document quality rules. Both the prose and the low-quality texts are synthetic."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    generate_text,
    split,
    table,
)
from tests.support.compare import assert_same_rows
from tillbook.llm.quality import (
    LanguageReference,
    QualityRules,
    fit_references,
    jensen_shannon_distance,
    with_quality,
)
from tillbook.llm.queries import document_quality, read_table

DOCUMENT_WITH_LANGUAGE_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
GERMAN_STOPWORDS = "der die und den von zu das mit sich des"


def counts(text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def distance(histogram, reference_probs):
    observed_probs = [count / sum(histogram) for count in histogram]
    return math.sqrt(
        sum(
            a * math.log2(2 * a / (p + q))
            for p, q in zip(observed_probs, reference_probs)
            for a in (p, q)
            if a
        )
        / 2
    )


def test_counts_match_python_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "\n", "\r\n", "<", "|", "\t", "é\U0001f600", "\x85"]
    half_repeated = " ".join(["a"] * 25 + [f"w{i}" for i in range(25)])
    rows = [
        *enumerate("".join(rng.choices(fragments, k=size)) for size in range(150)),
        *edge_case_documents(),
    ]
    rows += [
        (200, half_repeated),
        (201, f"a {half_repeated}"),
        (202, "a a a"),
        (203, "a a a a"),
    ]
    result = collect_without_conflicting_columns(
        with_quality(
            add_conflicting_columns(table(spark, rows), "kept", "N_WORDS", "reason")
        )
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_same_rows(
        ([row[column] for column in columns] for row in result),
        ((doc_id, *counts(text)) for doc_id, text in rows),
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert {
        (row.reason, row.char_distance, row.word_distance)
        for row in result
        if not row.text
    } == {("too_short", None, None)}


def test_distinguishes_trigrams_with_colliding_hashes(spark):
    word, colliding_word = "plumless", "buckeroo"
    assert zlib.crc32(word.encode()) == zlib.crc32(colliding_word.encode())
    texts = [
        f"a b {word} x a b {colliding_word}",
        f"a b {word} x a b {colliding_word} y a b {word}",
    ]
    quality_df = with_quality(table(spark, list(enumerate(texts))), []).orderBy(
        "doc_id"
    )
    assert [row.n_repeat_words for row in quality_df.collect()] == [0, 6]


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    cases = [([1, 3], [0.25, 0.75]), ([5, 0], [0.0, 1.0]), ([2, 1, 0], [0.2, 0.3, 0.5])]
    actual = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(F.lit(histogram), F.lit(reference_probs))
                for histogram, reference_probs in cases
            )
        )
        .first()
    )
    assert list(actual) == pytest.approx([0, 1, distance(*cases[2])])


def test_compares_histograms_to_supplied_reference(spark):
    reference = LanguageReference(
        "en", [0.7, 0.15, 0.05, 0.05, 0.05, 0.0], ["the", "of"], [0.2, 0.1, 0.7]
    )
    row = with_quality(
        table(spark, [(1, "the Éd, the 42 #", "en")], DOCUMENT_WITH_LANGUAGE_SCHEMA),
        [reference],
    ).first()
    assert row.char_distance == pytest.approx(
        distance([7, 4, 1, 2, 1, 1], reference.char_shares)
    )
    assert row.word_distance == pytest.approx(
        distance([2, 0, 3], reference.word_shares)
    )


def test_rejects_low_quality_and_keeps_prose_when_third_of_corpus_is_duplicate_spam(
    spark,
):
    corpus = [(seed, generate_text(seed, 300), "en") for seed in range(30)]
    corpus += [
        (seed, generate_text(seed, 300, GERMAN_STOPWORDS), "de") for seed in range(30)
    ] + [(0, "spam " * 900, "en")] * 30
    references = fit_references(table(spark, corpus, DOCUMENT_WITH_LANGUAGE_SCHEMA))
    keywords = [word for word in generate_text(50, 600).split() if len(word) > 4]
    cases = [
        (generate_text(51, 55), "en", None),
        (generate_text(52, 5_000), "en", None),
        (generate_text(53, 300, GERMAN_STOPWORDS), None, None),
        (generate_text(54, 300), "unknown", None),
        (generate_text(55, 300, GERMAN_STOPWORDS), "en", "unusual_words"),
        (" ".join(keywords), "en", "unusual_words"),
        (" ".join(keywords[:60]), "en", None),
        (generate_text(56, 300).upper(), "en", "unusual_characters"),
        (generate_text(57, 300).replace(" ", "$$$ "), "en", "unusual_characters"),
        (generate_text(58, 49), "en", "too_short"),
        (generate_text(59, 40) * 3, "en", "repetitive"),
    ]
    docs = table(
        spark,
        [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)],
        DOCUMENT_WITH_LANGUAGE_SCHEMA,
    )
    result = with_quality(docs, references).orderBy("doc_id").collect()
    assert [row.reason for row in result] == [reason for _, _, reason in cases]
    assert [row.reference_lang for row in result[2:4]] == ["de", "en"]


def test_each_long_tail_language_uses_its_own_reference(spark):
    def generate_stopwords(seed):
        return " ".join(
            "".join(random.Random(10 * seed + rank).choices("cfjkpqvwxyz", k=3))
            for rank in range(10)
        )

    docs = table(
        spark,
        [
            (seed, generate_text(seed, 400, generate_stopwords(seed)), f"l{seed}")
            for seed in range(230)
        ],
        DOCUMENT_WITH_LANGUAGE_SCHEMA,
    )
    result = with_quality(docs).select("lang", "reference_lang", "kept").collect()
    assert_same_rows(result, ((f"l{seed}", f"l{seed}", True) for seed in range(230)))


def test_applies_only_count_rules_without_references(spark):
    docs = table(spark, [(1, generate_text(1, 200).upper()), (2, "")])
    assert [
        row.kept for row in with_quality(docs, [], QualityRules(min_words=0)).collect()
    ] == [True, True]
    assert with_quality(table(spark, [])).collect() == []


def test_filter_agrees_with_unseen_quality_labels(spark, shop_data):
    quality_df = document_quality(spark, shop_data).join(
        read_table(spark, shop_data, "labels"), "doc_id"
    )
    pass_rates = dict(
        quality_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.15
