"""Tests for source mixing targets and sampling probabilities. All texts are synthetic."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    split,
    table,
)
from tests.support.compare import assert_same_rows
from tillbook.errors import InvalidParameter
from tillbook.llm.mixing import cycled_weights, mix_sources, named_weights, with_copies
from tillbook.llm.queries import read_table, source_mix

DOCUMENT_WITH_SOURCE_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"


def compute_expected_targets(source_sizes):
    """Allocate the word budget by weight, repeatedly capping sources at their limit and redistributing the excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2.0 * source_sizes[source]
            for source in weights
            if allocations[source] > 2 * source_sizes[source]
        }
        if not capped:
            return targets | allocations
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_near_targets(rows):
    """Assert that each source's sampled word count deviates from its target by at most its longest document.

    Each row is (source, size, source size, target, sampled words).
    """
    source_sizes = Counter()
    sampled_totals = Counter()
    max_doc_sizes = Counter()
    for source, size, _, _, sampled_words in rows:
        source_sizes[source] += size
        sampled_totals[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_expected_targets(source_sizes)
    for source, size, source_size, target, sampled_words in rows:
        assert (source_size, target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            sampled_words in (0, size, 2 * size)
            and abs(sampled_totals[source] - target) <= max_doc_sizes[source]
        )


def test_meets_targets_with_skewed_source_and_edge_cases(spark, as_if_large):
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["B", "a", "￿", "\U0001f600", "", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), rng.choice(sources))
        for doc_id in range(1_500)
    ]
    rows += [(*row, "odd") for row in edge_case_documents()] + [(7, None, "wordless")]
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA), "size", "copies"
    )
    result = collect_without_conflicting_columns(
        with_copies(docs, cycled_weights(5, 2, 1))
    )
    assert_same_rows(
        ((row.doc_id, row.size) for row in result),
        ((doc_id, len(split(text))) for doc_id, text, _ in rows),
    )
    assert_near_targets(
        [
            (row.source, row.size, row.source_size, row.target, row.size * row.copies)
            for row in result
        ]
    )
    assert {row.copies for row in result if not row.size} == {0}


def test_sampling_is_proportional_to_size_and_independent_of_partitioning(spark):
    sizes = [16] * 3_000 + [21] * 3_000 + [40] * 1_000 + [500] * 10
    docs = table(
        spark,
        [(doc_id, "w " * size, "only") for doc_id, size in enumerate(sizes)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    settings = {
        "weights": named_weights({"only": 1}),
        "volume": 0.5,
        "length_bias": 1.0,
    }
    mixed_rows = mix_sources(docs, **settings).collect()
    sampled_counts = Counter(len(split(row.text)) for row in mixed_rows)
    probability_per_word = (sum(sizes) / 2 - 5_000) / sum(
        size**2 for size in sizes if size < 500
    )
    assert sampled_counts[500] == 10
    for size in (16, 21, 40):
        assert sampled_counts[size] / sizes.count(size) == pytest.approx(
            probability_per_word * size, abs=0.02
        )
    assert_same_rows(mix_sources(docs.repartition(7), **settings).collect(), mixed_rows)


def test_drops_unweighted_source_and_caps_upsampling(spark):
    rows = [(1, "a b", "named"), (2, "c", None), (3, "d e f g h i", "other")]
    mixed_df = mix_sources(
        table(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        named_weights({"named": 1, None: 3}),
    )
    assert_same_rows(mixed_df.collect(), rows[:2] * 2)
    with pytest.raises(InvalidParameter):
        cycled_weights(1, -1)


def test_handles_empty_input(spark):
    assert (
        with_copies(
            table(spark, [], DOCUMENT_WITH_SOURCE_SCHEMA), cycled_weights(1)
        ).collect()
        == []
    )


def test_query_meets_targets(spark, shop_data):
    mixed_df = source_mix(spark, shop_data).join(
        read_table(spark, shop_data, "documents"), "doc_id"
    )
    assert_near_targets(
        mixed_df.select("source", "size", "source_size", "target", "taken").collect()
    )
