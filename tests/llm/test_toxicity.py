"""Tests for toxicity scoring. Synthetic nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    generate_text,
    table,
)
from tillbook.llm import block_max
from tillbook.llm.arrays import ranges
from tillbook.llm.block_max import BlockMaxIndex
from tillbook.llm.queries import read_table, toxicity_scores
from tillbook.llm.toxicity import fit_toxicity, with_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["zyx", "qwop", "vrykz", "éxpf", "jubx"]


@pytest.mark.parametrize("k", [1, 7, 3_000])
def test_index_top_k_matches_brute_force(k):
    rng = np.random.default_rng(4)
    # Small integer weights keep dot products exact and make ties common.
    dense = rng.integers(1, 4, (2_000, 40)) * (
        rng.random((2_000, 40)) < np.linspace(0.002, 0.3, 40)
    )
    vectors = [(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense]
    index = BlockMaxIndex.build(vectors, 40)
    for query_id in range(0, 2_000, 20):
        scores = dense @ dense[query_id]
        expected_ids = [
            vector_id
            for vector_id in np.argsort(-scores, kind="stable")[:k]
            if scores[vector_id]
        ]
        neighbor_ids, similarities = index.nearest(vectors[query_id], k)
        assert (neighbor_ids.tolist(), similarities.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_index_is_exact_when_weights_differ_by_orders_of_magnitude():
    rng = np.random.default_rng(5)
    dense = rng.random((1_501, 300)) * np.geomspace(1, 1e-6, 300)
    dense *= rng.random(dense.shape) < np.geomspace(0.0005, 0.5, 300)
    dense = (
        (dense / np.linalg.norm(dense, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex.build(vectors, 300)
    for vector, scores in zip(vectors, dense @ dense.T):
        neighbor_ids, similarities = index.nearest(vector, 15)
        assert neighbor_ids.tolist() == np.argsort(-scores, kind="stable")[:15].tolist()
        assert np.allclose(similarities, scores[neighbor_ids], rtol=1e-12, atol=0)


def test_index_skips_postings_of_common_low_weight_terms(monkeypatch):
    rng = np.random.default_rng(6)
    common_terms = np.arange(100)
    scanned_counts = []
    rare_terms = [
        100 + np.sort(rng.choice(4_000, 20, replace=False)) for _ in range(4_000)
    ]
    weights = np.hstack([np.full((4_000, 100), 0.01), rng.random((4_000, 20))])
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    vectors = [
        (np.append(common_terms, terms), row) for terms, row in zip(rare_terms, weights)
    ]
    index = BlockMaxIndex.build(vectors, 4_100)
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda starts, counts: scanned_counts.append(sum(counts))
        or ranges(starts, counts),
    )
    assert index.nearest(vectors[0], 15)[0][0] == 0
    assert sum(scanned_counts) < index.term_bounds[100] / 10


def generate_toxic_text(seed, size):
    return f"{generate_text(seed, size)} {' '.join(random.Random(seed).choices(TOXIC_WORDS, k=2 + size // 50))}"


def test_unseen_toxic_texts_score_high_with_evidence_and_edge_cases_score_low(spark):
    train_rows = [
        (seed, (generate_text if seed % 5 else generate_toxic_text)(seed, 20 + seed))
        for seed in range(150)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(150)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (-5, 0),
        (9007, 0),
        (777, 1),
    ]
    model = fit_toxicity(
        add_conflicting_columns(
            table(spark, train_rows + edge_case_documents()), "toxic"
        ),
        add_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text"),
    )
    unseen_toxic_rows = [
        (1_000, generate_toxic_text(1_000, 30)),
        (1_001, generate_toxic_text(1_001, 9_000)),
        (1_002, "you “ZYX”, you ÉXPF!"),
    ]
    docs = add_conflicting_columns(
        table(
            spark,
            [
                *unseen_toxic_rows,
                (1_003, generate_text(1_003, 200)),
                *edge_case_documents(),
            ],
        ),
        "score",
    )
    result = collect_without_conflicting_columns(with_toxicity(docs, model))
    assert len(result) == docs.count()
    for row in result:
        if row.doc_id in dict(unseen_toxic_rows):
            assert 0.7 < row.score <= 1 and all(
                neighbor.doc_id % 5 == 0 and neighbor.toxic_share == 1
                for neighbor in row.evidence
            )
        else:
            assert 0 <= row.score < 0.1 and row.evidence[0].toxic_share == 0


def test_toxic_term_in_only_two_examples_increases_score(spark):
    train_rows = [
        (seed, (generate_text if seed % 5 else generate_toxic_text)(seed, 40))
        for seed in range(100)
    ]
    rare_term_rows = [
        (200, f"{generate_text(200, 40)} wyfq"),
        (205, f"{generate_text(205, 40)} wyfq"),
    ]
    docs = table(spark, [*train_rows, *rare_term_rows, (301, "the wyfq"), (302, "")])
    labels_df = table(
        spark,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in train_rows + rare_term_rows],
        LABEL_SCHEMA,
    )
    scored_by_id = {
        row.doc_id: row
        for row in with_toxicity(docs, fit_toxicity(docs, labels_df)).collect()
    }
    assert scored_by_id[200].score > 0.7 and scored_by_id[200].evidence[0].doc_id == 200
    assert {neighbor.doc_id for neighbor in scored_by_id[301].evidence[:2]} == {
        200,
        205,
    }
    assert scored_by_id[301].score > scored_by_id[302].score


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 1), (2, 1)], 0.75)]
)
def test_empty_or_single_class_labels_yield_smoothed_prior(spark, labels, score):
    docs = table(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity(docs, table(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in with_toxicity(docs, model).collect()] == pytest.approx(
        [score] * 2, abs=0.02
    )


def test_handles_empty_input(spark):
    docs = table(spark, [])
    assert (
        with_toxicity(
            docs, fit_toxicity(docs, table(spark, [(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, labelled_dir):
    scored_df = (
        toxicity_scores(spark, labelled_dir)
        .filter("held_out")
        .join(read_table(spark, labelled_dir, "labels"), "doc_id")
    )
    true_positives = F.sum(F.col("predicted") * F.col("toxic"))
    error = F.col("score") - F.col("toxic")
    precision, recall, bias, brier_score = scored_df.agg(
        true_positives / F.sum("predicted"),
        true_positives / F.sum("toxic"),
        F.avg(error),
        F.avg(error**2),
    ).first()
    assert precision > 0.9 and recall > 0.85
    assert abs(bias) < 0.02 and brier_score < 0.02
