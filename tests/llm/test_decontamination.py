"""Tests that winnowing finds the same matches as a brute-force n-gram comparison. All texts are synthetic."""

import random
import re

import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillbook.llm.decontamination import drop_contaminated, with_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items):
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in range(len(tokens) - n + 1):
            if tuple(tokens[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        sorted(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("gram_words", "settings"), [(5, "spark"), (2, "as_if_large")])
def test_matches_brute_force(spark, request, gram_words, settings):
    request.getfixturevalue(settings)
    rng = random.Random(2)
    items = [
        (item_id, " ".join(words(item_id, size, 4)))
        for item_id, size in enumerate([4, 7, 9, 10, 11, 30] * 2)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (None, "日本語"),
        (3, "É"),
        (22, items[5][1]),
        items[5],
    ]
    items.append((23, "-".join(words(901, 40_000)[-12:]).upper()))
    rows = [
        (seed, rng.choice([" ", ", ", "_\n"]).join(words(seed, seed % 90, 4)))
        for seed in range(100, 220)
    ]
    rows += [
        (300 + size, " ".join(items[5][1].split()[3 : 3 + size]))
        for size in (9, 10, 11)
    ] + edge_case_documents()
    docs = add_conflicting_columns(table(spark, rows), "spans", "n_hit")
    result = collect_without_conflicting_columns(
        with_contamination(
            docs,
            add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA)),
            gram_words=gram_words,
        )
    )

    def summarize_row(row):
        matched_positions = [pos for span in row.spans for pos in range(*span)]
        return (
            row.doc_id,
            row.n_words,
            row.n_hit,
            matched_positions,
            row.item_ids,
            row.contaminated,
        )

    assert_same_rows(
        map(summarize_row, result),
        ((doc_id, *brute_force(text, items)) for doc_id, text in rows),
    )
    assert 10 < sum(row.contaminated for row in result) < len(rows) - 10


def test_merges_overlapping_matches_and_ignores_nine_word_overlap(spark):
    item_tokens = words(1, 25)
    docs = table(
        spark,
        [
            (1, " ".join(["x", *item_tokens[2:20], "y", *item_tokens[:9]])),
            (2, " ".join(item_tokens[:9])),
        ],
    )
    benchmark_df = table(spark, [(7, " ".join(item_tokens))], BENCHMARK_SCHEMA)
    assert collect_sorted_rows(
        with_contamination(docs, benchmark_df), "doc_id", "spans"
    ) == [(1, [(1, 19)]), (2, [])]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        with_contamination(
            table(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        drop_contaminated(table(spark, [(1, "a")]), table(spark, [], BENCHMARK_SCHEMA))
    ) == [(1, "a")]
