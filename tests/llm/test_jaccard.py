"""Tests that the prefix-filter join finds every match an all-pairs comparison does. All texts are synthetic."""

import random
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pytest

from tests.llm.corpus import (
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillbook.llm import blocks, jaccard, prefixes
from tillbook.llm.jaccard import drop_near_duplicates, with_near_duplicates


def brute_force(rows, shingle_size, threshold):
    token_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        - {()}
        for tokens in token_lists
    ]
    components = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, components):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, components)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(4, 5), Fraction(3, 10), Fraction(1)]
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(8)
    for _ in range(600):
        union_size = int(rng.choice([rng.integers(1, 12), rng.integers(12, 400)]))
        overlap = ceil(threshold * union_size)
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        frequency_levels = rng.choice(
            np.array([2, 9, 10, 15, 22, 30], np.uint8),
            union_size,
            p=rng.dirichlet([0.3] * 6),
        )
        # The worst case is when the sets differ in their rarest tokens.
        order = (
            np.argsort(frequency_levels, kind="stable")
            if rng.random() < 0.7
            else rng.permutation(union_size)
        )
        membership = np.zeros(union_size, int)
        membership[order[: union_size - overlap]] = 1 + (
            rng.random(union_size - overlap) < rng.choice([0, 0.5])
        )
        left_bounds, right_bounds = (
            dict(
                zip(
                    *prefixes.compute_signatures(
                        tokens[mask], frequency_levels[mask], int(mask.sum()), threshold
                    )
                )
            )
            for mask in (membership != 1, membership != 2)
        )
        assert (
            max(
                min(left_bounds[signature], right_bounds[signature])
                for signature in left_bounds.keys() & right_bounds.keys()
            )
            >= overlap
        )


def test_frequent_tokens_are_indexed_only_in_bounded_number_of_combinations():
    tokens = np.sort(np.random.default_rng(9).integers(0, 2**64, 50_000, np.uint64))
    rare_signatures, _ = prefixes.compute_signatures(
        tokens, np.full(50_000, 2, np.uint8), 50_000, Fraction(4, 5)
    )
    frequent_signatures, _ = prefixes.compute_signatures(
        tokens, np.full(50_000, 30, np.uint8), 50_000, Fraction(4, 5)
    )
    assert rare_signatures.tolist() == tokens[:10_001].tolist()
    assert not np.isin(frequent_signatures, tokens).any() and len(
        frequent_signatures
    ) < 10 * len(tokens)


@pytest.mark.parametrize(
    ("size", "threshold", "settings"), [(4, "0.85", "spark"), (1, "0.6", "as_if_large")]
)
def test_matches_brute_force_on_clusters_near_threshold(
    spark, request, monkeypatch, size, threshold, settings
):
    request.getfixturevalue(settings)
    monkeypatch.setattr(prefixes, "COMBINED_FROM", (4, 16))
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 1_000)
    monkeypatch.setattr(blocks, "FAN_OUT", 3)
    rng, texts = random.Random(size), []
    for seed, length in enumerate([2, 6, 25, 60, 70, 130]):
        variants = [words(seed, length, 300)]
        for _ in range(35):
            edited = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3 if size > 1 else 1 + length // 3)):
                pos = rng.randrange(len(edited) + 1)
                edited[pos : pos + rng.randrange(3)] = words(
                    rng.randrange(999), rng.randrange(3), 300
                )
            variants.append(edited)
        texts += [
            rng.choice([str.upper, str.lower])(" ".join(variant))
            for variant in variants[3:]
        ]
    rows = [*zip(rng.sample(range(5_000), len(texts)), texts), *edge_case_documents()]
    result = collect_without_conflicting_columns(
        with_near_duplicates(
            add_conflicting_columns(table(spark, rows), "component_id"),
            size,
            float(threshold),
        )
    )
    actual = [(row.doc_id, row.n_shingles, row.component_id) for row in result]
    assert_same_rows(actual, brute_force(rows, size, Fraction(threshold)))


def test_variants_without_original_cluster_only_when_edit_positions_overlap(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(400):
        variant = words(1, 140)
        for pos in rng.sample(range(4, 136), 2):
            variant[pos] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(variant)))
    actual = collect_sorted_rows(
        with_near_duplicates(table(spark, rows), 4, 0.85),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert_same_rows(actual, brute_force(rows, 4, Fraction("0.85")))
    assert 1 < len({component for *_, component in actual}) < 400


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    base = words(1, 24)
    rows = [
        (5, " ".join(base)),
        (3, " ".join(base[:20])),
        (3, " ".join(base[:20])),
        (7, " ".join(base[5:])),
    ]
    rows += [(None, " ".join(base)), (8, None), (9, ""), (None, "alone")]
    deduplicated_rows = collect_without_conflicting_columns(
        drop_near_duplicates(add_conflicting_columns(table(spark, rows)))
    )
    assert_same_rows(
        (row[:2] for row in deduplicated_rows), [rows[1], rows[3], *rows[5:]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    clustered_df = with_near_duplicates(table(spark, rows))
    assert collect_sorted_rows(
        clustered_df, "doc_id", "n_shingles", "component_id"
    ) == [(doc_id, 0, doc_id) for doc_id, _ in rows]
