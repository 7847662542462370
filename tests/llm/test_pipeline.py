"""End-to-end and per-stage tests for the corpus pipeline. All texts are synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    add_conflicting_columns,
    collect_without_conflicting_columns,
    edge_case_documents,
    generate_text,
    table,
)

CORPUS_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string"
BENCHMARK_QUESTION = generate_text(500, 30)


def write_corpus(spark, output_dir, rows):
    table(spark, rows, CORPUS_SCHEMA).write.parquet(f"{output_dir}/documents.parquet")
    table(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_drops_bad_documents_then_mixes_and_shards_clean_ones(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(40)]
    bad_texts = [
        None,
        "short",
        generate_text(41, 200).upper(),
        clean_texts[0],
        f"{clean_texts[1]} and more",
        f"{generate_text(42, 200)} {BENCHMARK_QUESTION}",
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2])
        for doc_id, text in enumerate(clean_texts + bad_texts)
    ]
    result_df = run(spark, write_corpus(spark, tmp_path, rows))
    assert result_df.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    sharded_rows = result_df.collect()
    assert Counter(row[:4] for row in sharded_rows) == {
        row: 2 if row[3] == "a" else 1 for row in rows[:40]
    }
    assert sorted(row[4:] for row in sharded_rows) == sorted(
        (i % 8, i // 8) for i in range(60)
    )


@pytest.mark.parametrize(
    ("name", "surviving_ids"),
    [
        ("quality_rules", {9005, 9006, 9007, 9008, None}),
        ("near_duplicates", {-5, 9001, 9002, 9003, 9004, 9005, 9007, None}),
        ("decontamination", {-5, *range(9001, 9009), None}),
        ("mixing", {*range(9003, 9009), None}),
        ("sharding", {-5, *range(9001, 9009), None}),
    ],
)
def test_stage_handles_edge_cases_and_preserves_input_columns(
    spark, tmp_path, name, surviving_ids
):
    edge_case_df = table(
        spark, [(*row, None, None) for row in edge_case_documents()], CORPUS_SCHEMA
    )
    docs = add_conflicting_columns(
        edge_case_df, "kept", "component_id", "contaminated", "copies", "size"
    )
    result_df = dict(STAGES)[name](spark, docs, write_corpus(spark, tmp_path, []))
    assert result_df.drop("shard", "slot").dtypes == docs.dtypes
    output_rows = collect_without_conflicting_columns(
        result_df.select(*(f"`{column}`" for column in docs.columns))
    )
    assert {row.doc_id for row in output_rows} == surviving_ids and set(
        output_rows
    ) <= set(docs.collect())


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []
