"""Detect benchmark contamination in training documents using winnowing.

Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
Each word window is fingerprinted by its minimum n-gram hash. Adjacent windows usually share a
fingerprint, which keeps the fingerprint count low. Identical windows always do, so no overlap of at
least one window is missed. Each fingerprint that a document shares with the benchmark is expanded
to the windows that selected it, which are then verified word for word.

Neither side of the join has to be small: Spark broadcasts a materialized side only if it is below the
session's broadcast threshold, and otherwise splits partitions skewed by widely quoted passages.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.arrays import chunks, ranges, unnest
from tillbook.llm.columns import (
    KEY_TYPE,
    count_words,
    document_key,
    select_keyed_texts,
    evaluate_once,
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
    encode_utf8,
    with_document,
)
from tillbook.llm.words import ALPHANUMERIC, TokenizedTexts
from tillbook.runtime import materialize, materialize_steps

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS_TO_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else 0x20 for byte in range(256)
)
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int], gram_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute each document's winnowing fingerprints for every window length in the benchmark."""
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC, lower=True)
        for length in lengths:
            runs = words.winnow(length, min(gram_words, length))
            columns = [
                chunk["key"].take(runs.text),
                np.full_like(runs.first, length),
                *runs[1:],
            ]
            yield pa.record_batch(
                columns, ["key", "length", "first", "count", "fingerprint"]
            )


def _extract_window_texts(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.Array:
    phrases = words.phrases(starts, lengths)
    return pa.array(
        [
            b" ".join(phrase.translate(_SEPARATORS_TO_SPACES).split())
            for phrase in phrases
        ],
        pa.binary(),
    )


def _extract_benchmark_windows(
    batches: Iterator[pa.RecordBatch], window_words: int, gram_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        lengths = np.minimum(
            TokenizedTexts(chunk["text"], ALPHANUMERIC).counts, window_words
        )
        for length in np.unique(lengths[lengths > 0]).tolist():
            items = chunk.filter(lengths == length)
            words = TokenizedTexts(items["text"], ALPHANUMERIC, lower=True)
            runs = words.winnow(length, min(gram_words, length))
            text_indices, starts = words.windows(length)
            yield pa.record_batch(
                {
                    "item_id": items["item_id"].take(text_indices),
                    "length": np.full(len(text_indices), length, np.int32),
                    "fingerprint": np.repeat(runs.fingerprint, runs.count),
                    "window": _extract_window_texts(words, starts, length),
                }
            )


def _expand_hits_to_windows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"], ALPHANUMERIC, lower=True)
        text_indices, lengths, starts, counts = unnest(chunk["hits"])
        text_indices = np.repeat(text_indices, counts)
        lengths = np.repeat(lengths, counts)
        starts = ranges(starts, counts)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_indices),
                "first": starts.astype(np.int32),
                "window": _extract_window_texts(
                    words, words.bounds[text_indices] + starts, lengths
                ),
            }
        )


def _merge_spans(windows: Column) -> Column:
    """Merge overlapping or adjacent windows into contiguous word spans."""

    def positions_to_spans(positions: Column) -> Column:
        starts = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1),
        )
        inclusive_ends = F.filter(
            positions,
            lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1),
        )
        return F.zip_with(
            starts,
            inclusive_ends,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )

    window_positions = F.transform(
        windows,
        lambda window: F.sequence(
            window["first"], window["first"] + window["length"] - 1
        ),
    )
    return evaluate_once(
        F.sort_array(F.array_distinct(F.flatten(window_positions))), positions_to_spans
    )


def _find_overlaps(
    texts: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    benchmark_windows = materialize(
        benchmark.select(
            F.col("item_id").cast("string"), encode_utf8().alias("text")
        ).mapInArrow(
            partial(
                _extract_benchmark_windows,
                window_words=window_words,
                gram_words=gram_words,
            ),
            "item_id string, length int, fingerprint bigint, window binary",
        )
    )
    (lengths,) = benchmark_windows.agg(F.collect_set("length")).first()
    hits = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, lengths=lengths, gram_words=gram_words),
            f"key {KEY_TYPE}, length int, first int, count int, fingerprint bigint",
        )
        .join(
            materialize(benchmark_windows.select("fingerprint", "length").distinct()),
            ["fingerprint", "length"],
            "left_semi",
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("length", "first", "count")).alias("hits"))
    )
    return (
        texts.join(hits, "key")
        .mapInArrow(
            _expand_hits_to_windows, f"key {KEY_TYPE}, first int, window binary"
        )
        .join(benchmark_windows, "window")
        .groupBy("key")
        .agg(
            _merge_spans(F.collect_set(F.struct("first", "length"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Annotate each document with the spans that match ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and any
    non-ASCII characters; only A to Z are case-folded. An item shorter than a window must match in full.
    ``gram_words`` trades fingerprint count against false-positive candidates and never changes the result.

    Adds ``n_words``, ``spans`` (matched word ranges, zero-based and end-exclusive), ``n_hit`` (matched word
    count), ``item_ids`` (distinct matching IDs as sorted strings) and ``contaminated``.

    Null or empty text on either side has no words and never matches. An empty benchmark produces no matches.
    An item with a null ID still flags documents but is omitted from ``item_ids``. Each row is searched in full
    and independently, regardless of its ID. Other columns pass through unless an output column has the same name.
    """
    if min(window_words, gram_words) < 1:
        raise InvalidParameter("windows and grams need at least one word")
    overlaps = materialize_steps(
        docs.sparkSession,
        lambda: _find_overlaps(
            select_keyed_texts(docs), benchmark, window_words, gram_words
        ),
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    output_columns = {
        "n_hit": F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "spans": spans,
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
        "contaminated": F.col("spans").isNotNull(),
    }
    packed_docs = pack_input_columns(
        docs, key=document_key(), n_words=count_words(text_or_empty(), _WORD)
    )
    return restore_input_columns(
        packed_docs.join(overlaps, "key", "left").withColumns(output_columns),
        "n_words",
        *output_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: int
) -> DataFrame:
    """Drop the rows flagged by ``with_contamination`` and return the rest unchanged."""
    annotated_docs = with_contamination(with_document(docs), benchmark, **kwargs)
    return annotated_docs.filter(~F.col("contaminated")).select("document.*")
