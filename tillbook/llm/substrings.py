"""Exact substring deduplication across documents using a compacted De Bruijn graph.

Each k-mer of words is an edge from its first k - 1 words to its last k - 1, and each document is a walk.
An edge is at a junction if its occurrences differ in the preceding or following word; document boundaries
count as sentinel words. The graph does not branch between junctions, so a walk that contains one edge of
such a path contains the whole path (Minkin, Pham and Medvedev, "TwoPaCo", 2017). The steps are:

1. Keep the k-mers whose minimizer occurs in at least two documents. This never drops a repeated k-mer.
2. Group these edges to find the junctions, then join the junctions back to split the walks into paths.
3. Read each path's words from the source text. Only paths with the same SHA-256 count as duplicates.

Step 2 keys a junction by its minimizer and its offset from it, so the join has one row per segment of edges.
Another edge with the same key is also cut, but in all of its occurrences, so no duplicate is missed.

Every step is linear in the number of occurrences, however many documents share a passage: aggregations
combine map-side, and joins run against materialized tables, whose skewed partitions Spark splits.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.arrays import chunks, ranges, find_run_starts, slice_by_size, unnest
from tillbook.llm.columns import (
    KEY_TYPE,
    count_words,
    document_key,
    select_keyed_texts,
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
)
from tillbook.llm.words import TokenizedTexts
from tillbook.runtime import materialize, materialize_steps

_RUN_SCHEMA = f"key {KEY_TYPE}, first int, count int"
_END_OF_TEXT = 0


def _minimizer_length(k: int) -> int:
    return (k + 1) // 2


def _extract_minimizer_runs(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        runs = TokenizedTexts(chunk["text"]).winnow(k, _minimizer_length(k))
        yield pa.record_batch(
            [chunk["key"].take(runs.text), *runs[1:]],
            ["key", "first", "count", "minimizer"],
        )


def _find_candidate_walks(texts: DataFrame, k: int) -> DataFrame:
    """Return the texts that may contain duplicate spans, each with its ``runs`` of candidate k-mers."""
    runs = materialize(
        texts.mapInArrow(
            partial(_extract_minimizer_runs, k=k), f"{_RUN_SCHEMA}, minimizer bigint"
        )
    )
    is_shared = F.min("key.doc_id") < F.max("key.doc_id")
    shared_minimizers = materialize(
        runs.groupBy("minimizer").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    candidates = (
        runs.join(shared_minimizers, "minimizer", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("first", "count"))).alias("runs"))
    )
    return materialize(
        texts.join(materialize(candidates), "key").withColumn(
            "walk", F.monotonically_increasing_id()
        )
    )


def _get_kmer_positions(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word position of each k-mer in the runs of a chunk of walks, in order."""
    rows, starts, counts = unnest(chunk["runs"])
    return np.repeat(rows, counts), ranges(starts, counts)


def _extract_edges(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words, (rows, positions) = TokenizedTexts(chunk["text"]), _get_kmer_positions(
            chunk
        )
        starts = words.bounds[rows] + positions
        hashes = words.hashes.view(np.int64)
        minimizers, anchors = words.minimizers(starts, k, _minimizer_length(k))
        yield pa.record_batch(
            {
                "minimizer": minimizers.view(np.int64),
                "offset": (anchors - starts).astype(np.int32),
                "edge": words.gram_hashes(starts, k).view(np.int64),
                "before": np.where(positions > 0, hashes[starts - 1], _END_OF_TEXT),
                "after": np.where(
                    positions + k < words.counts[rows],
                    hashes.take(starts + k, mode="clip"),
                    _END_OF_TEXT,
                ),
            }
        )


def _find_junctions(walks: DataFrame, k: int) -> DataFrame:
    """Collect the ``junctions`` around each minimizer: at most three per offset, however often it occurs."""
    return (
        walks.mapInArrow(
            partial(_extract_edges, k=k),
            "minimizer bigint, offset int, edge bigint, before bigint, after bigint",
        )
        .groupBy("minimizer", "offset", "edge")
        .agg(
            (F.min("before") != F.max("before")).alias("merges"),
            (F.min("after") != F.max("after")).alias("forks"),
        )
        .filter(F.col("merges") | F.col("forks"))
        .groupBy("minimizer")
        .agg(F.collect_set(F.struct("offset", "merges", "forks")).alias("junctions"))
    )


def _extract_anchor_segments(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each walk's segments: edges ``first`` to ``last`` that share one minimizer position, the ``anchor``."""
    for chunk in chunks(batches):
        words, (rows, positions) = TokenizedTexts(chunk["text"]), _get_kmer_positions(
            chunk
        )
        minimizers, anchors = words.minimizers(
            words.bounds[rows] + positions, k, _minimizer_length(k)
        )
        run_starts = find_run_starts(anchors)
        yield pa.record_batch(
            {
                "walk": chunk["walk"].take(rows[run_starts]),
                "minimizer": minimizers[run_starts].view(np.int64),
                "anchor": (anchors[run_starts] - words.bounds[rows[run_starts]]).astype(
                    np.int32
                ),
                "first": positions[run_starts].astype(np.int32),
                "last": (
                    positions[run_starts] + np.diff(run_starts, append=len(anchors)) - 1
                ).astype(np.int32),
            }
        )


def _find_cut_positions(walks: DataFrame, k: int) -> DataFrame:
    """Find the positions where each walk crosses a junction. A segment stays one row, however many it crosses."""

    def get_junction_positions(kind: str) -> Column:
        offsets = F.filter("junctions", lambda junction: junction[kind])["offset"]
        positions = F.transform(offsets, lambda offset: F.col("anchor") - offset)
        return F.filter(
            positions, lambda pos: pos.between(F.col("first"), F.col("last"))
        )

    cuts = F.array_union(
        get_junction_positions("merges"),
        F.transform(get_junction_positions("forks"), lambda pos: pos + 1),
    )
    return (
        walks.mapInArrow(
            partial(_extract_anchor_segments, k=k),
            "walk bigint, minimizer bigint, anchor int, first int, last int",
        )
        .join(materialize(_find_junctions(walks, k)), "minimizer")
        .select("walk", cuts.alias("cuts"))
        .groupBy("walk")
        .agg(F.array_distinct(F.flatten(F.collect_list("cuts"))).alias("cuts"))
    )


def _extract_paths(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words, (rows, positions) = TokenizedTexts(chunk["text"]), _get_kmer_positions(
            chunk
        )
        cut_rows, cuts = unnest(chunk["cuts"])
        starts = words.bounds[rows] + positions
        cuts_passed = np.searchsorted(
            np.sort(words.bounds[cut_rows] + cuts), starts, side="right"
        )
        run_starts = find_run_starts(rows, cuts_passed, starts - np.arange(len(starts)))
        counts = np.diff(run_starts, append=len(starts))
        phrases = words.phrases(starts[run_starts], counts + k - 1)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows[run_starts]),
                "first": positions[run_starts].astype(np.int32),
                "count": counts.astype(np.int32),
                "path": pa.array(
                    [
                        hashlib.sha256(b" ".join(phrase.split())).digest()
                        for phrase in phrases
                    ],
                    pa.binary(),
                ),
            }
        )


def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    """Find the word spans that each document shares with earlier documents. Spans may overlap."""
    doc_id = F.col("key.doc_id")
    walks = _find_candidate_walks(texts.filter(doc_id.isNotNull()), k)
    walks_with_cuts = walks.join(_find_cut_positions(walks, k), "walk", "left")
    paths = materialize(
        walks_with_cuts.mapInArrow(
            partial(_extract_paths, k=k), f"{_RUN_SCHEMA}, path binary"
        )
    )
    owners = paths.groupBy("path").agg(
        F.min(doc_id).alias("owner"), F.max(doc_id).alias("last")
    )
    span = F.struct(
        F.col("first").alias("start"),
        (F.col("first") + F.col("count") + k - 1).alias("end"),
    )
    return (
        paths.join(materialize(owners.filter(F.col("owner") < F.col("last"))), "path")
        .filter(doc_id > F.col("owner"))
        .groupBy("key")
        .agg(F.collect_set(span).alias("spans"))
    )


def _remove_chunk_spans(
    texts: pa.Array, spans: pa.Array
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    words = TokenizedTexts(texts)
    for row, text in enumerate(texts.to_pylist()):
        merged: list[tuple[int, int]] = []
        for start, end in sorted(
            (span["start"], span["end"]) for span in spans[row].as_py() or ()
        ):
            if merged and start <= merged[-1][1]:
                start, end = merged[-1][0], max(end, merged.pop()[1])
            merged.append((start, end))
        # Kept and removed spans alternate; each kept span includes its trailing whitespace.
        boundaries = [
            0,
            *(boundary for span in merged for boundary in span),
            words.counts[row],
        ]
        offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]]
            - words.offsets[row],
            len(text),
        )
        yield b"".join(
            text[offsets[start] : offsets[end]]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ).rstrip(), merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = (
        result
        for rows in slice_by_size(texts)
        for result in _remove_chunk_spans(texts[rows], spans[rows])
    )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.binary(), "spans": pa.list_(span_type)})
    )


def remove_repeated_spans(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input,
    so the first document with a passage keeps it, including its own repeats. Replaces ``text`` and adds
    ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word positions, end-exclusive).

    Texts with nothing to remove are returned unchanged, including null, empty and long ones. Rows with the same
    id are not deduplicated against each other, and rows with a null id are excluded from matching. Empty input
    produces empty output. Other columns pass through unless an output column has the same name.
    """
    if window_words < 1:
        raise InvalidParameter("a window needs at least one word")
    repeats = materialize_steps(
        docs.sparkSession,
        lambda: _find_repeated_spans(select_keyed_texts(docs), window_words),
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<text: binary, spans: array<struct<start: int, end: int>>>",
    )
    has_repeats = F.col("spans").isNotNull()
    deduplicated = F.col("left")
    output_columns = {
        "text": F.when(has_repeats, deduplicated["text"].cast("string")).otherwise(
            F.col("text")
        ),
        "n_removed": F.aggregate(
            deduplicated["spans"],
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed_spans": deduplicated["spans"],
    }
    rows = (
        pack_input_columns(
            docs,
            key=document_key(),
            text=F.col("text").cast("string"),
            n_words=count_words(text_or_empty()),
        )
        .join(repeats, "key", "left")
        .withColumn(
            "left",
            remove_spans_udf(
                F.when(has_repeats, F.col("text")).otherwise("").cast("binary"), "spans"
            ),
        )
        .withColumns(output_columns)
    )
    return restore_input_columns(rows, "text", "n_words", "n_removed", "removed_spans")
