"""Tests that compacted-graph substring deduplication matches brute-force k-gram comparison. All texts are synthetic."""

import random

import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    split,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillbook.llm import substrings
from tillbook.llm.columns import select_keyed_texts
from tillbook.llm.substrings import remove_repeated_spans


def brute_force(rows, k):
    tokenized_docs = [(doc_id, split(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, tokens in tokenized_docs:
        for start in range(len(tokens) - k + 1 if doc_id is not None else 0):
            kgram = " ".join(tokens[start : start + k])
            min_doc_ids[kgram] = min(min_doc_ids.get(kgram, doc_id), doc_id)
    for doc_id, tokens in tokenized_docs:
        starts = range(len(tokens) - k + 1 if doc_id is not None else 0)
        removed_positions = {
            pos
            for start in starts
            if min_doc_ids[" ".join(tokens[start : start + k])] < doc_id
            for pos in range(start, start + k)
        }
        yield doc_id, len(tokens), len(removed_positions), [
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        ]


@pytest.mark.parametrize(
    ("k", "settings"), [(1, "spark"), (7, "as_if_large"), (50, "spark")]
)
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, request, k, settings
):
    request.getfixturevalue(settings)
    rng = random.Random(k)
    passages = [words(1, 150), words(2, 90, 2), ["a", "b", "c"] * 40, ["a"] * 80]

    def concat_random_fragments():
        fragments = [
            rng.choice(passages)[rng.randrange(30) :][: rng.randrange(120)]
            for _ in range(rng.randrange(4))
        ]
        return rng.choice([" ", "\n\t"]).join(
            word for fragment in fragments for word in fragment
        )

    rows = [
        (rng.randrange(500), concat_random_fragments()) for _ in range(120)
    ] + edge_case_documents()
    rows += [(seed, " ".join(words(seed, 25, 2))) for seed in range(600, 630)]
    result = collect_without_conflicting_columns(
        remove_repeated_spans(
            add_conflicting_columns(table(spark, rows), "n_removed"), k
        )
    )
    assert_same_rows(
        ((row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result),
        brute_force(rows, k),
    )


def test_passages_sharing_only_a_minimizer_are_deduplicated_independently(spark):
    shared_words, rows = words(0, 45), []
    for seed in range(1, 31):
        passage = words(seed, 40) + shared_words + words(seed + 100, 40)
        variants = (
            passage[seed:],
            passage[:-seed],
            passage[seed : seed + 49 + seed % 3],
        )
        rows += [
            (3 * seed + i, " ".join(variant)) for i, variant in enumerate(variants)
        ]
    result = remove_repeated_spans(table(spark, rows)).collect()
    assert_same_rows(
        ((row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result),
        brute_force(rows, 50),
    )


def test_near_duplicates_do_not_explode_into_one_row_per_junction(spark):
    passage = words(1, 200)
    rows = [
        (pos, " ".join([*passage[:pos], f"changed{pos}", *passage[pos + 1 :]]))
        for pos in range(200)
    ]
    docs = table(spark, rows)
    cut_positions_df = substrings._find_cut_positions(
        substrings._find_candidate_walks(select_keyed_texts(docs), 50), 50
    )
    assert (
        "Generate"
        not in cut_positions_df._jdf.queryExecution().executedPlan().toString()
    )
    result = remove_repeated_spans(docs).collect()
    assert_same_rows(
        ((row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in result),
        brute_force(rows, 50),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c\n a b c "),
        (2, "x\ny a b c z\tz a\nb c"),
        (3, None),
        (4, "A b c"),
    ]
    assert collect_sorted_rows(
        remove_repeated_spans(table(spark, rows), 3), "doc_id", "text", "removed_spans"
    ) == [
        (*rows[0], []),
        (2, "x\ny z\tz", [(2, 5), (7, 10)]),
        (*rows[2], []),
        (*rows[3], []),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(table(spark, [])).collect() == []
