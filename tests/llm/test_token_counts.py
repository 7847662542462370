"""Tests that token counts summed over text segments match tokenizing the full text. All texts are synthetic."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import add_conflicting_columns, edge_case_documents, table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillbook.errors import InvalidParameter
from tillbook.llm import blocks
from tillbook.llm import token_counts as module
from tillbook.llm.queries import read_table, token_counts
from tillbook.llm.token_counts import DEFAULT_MODEL, count_tokens


def expected(rows):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("fan_out", [3, 100])
def test_matches_tokenizer_on_edge_cases_across_many_blocks(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    monkeypatch.setattr(module, "BLOCK_BYTES", 3_000)
    rng = random.Random(7)
    fragments = [
        " ",
        " ",
        " " * 17,
        "\n",
        "\r",
        "\t",
        "▁",
        "the",
        "ing",
        "12",
        ";",
        "<s>",
        "</s>",
        "<0x0A>",
        "é",
        "\x00",
        "𓀀",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 25)))
        for doc_id in range(1_500)
    ] + edge_case_documents()
    assert_same_rows(
        count_tokens(
            add_conflicting_columns(table(spark, rows), "n_bytes", "n_tokens")
        ).collect(),
        expected(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    assert collect_sorted_rows(count_tokens(table(spark, rows))) == expected(rows)


def test_rejects_invalid_sentencepiece_model(spark):
    with pytest.raises(InvalidParameter, match="not a SentencePiece model"):
        count_tokens(table(spark, []), "absent.model")


def test_query_flags_texts_over_token_limit(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        token_counts(spark, corpus_dir).collect(),
        ((*row, row[2] > 4096) for row in expected(rows)),
    )
