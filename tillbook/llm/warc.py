"""Read and write web archives as indexed, seekable Zstandard bundles of WARC 1.1 records.

    <archive>/bundles/<name>.warc.zst    records, grouped into independent frames, and a seek table
    <archive>/index/                     Parquet: each record's id, bundle, frame, and offset in that frame

Reading a record decompresses a single frame. Tasks read and write bundles directly, so the archive must be
on a filesystem that PyArrow can access from every executor. Each task attempt writes to unique file names,
and only bundles listed in the index, which Spark commits, belong to the archive. A lost executor can
therefore leave an orphan file, but never an incorrect record.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.columns import text_or_empty, encode_utf8
from tillbook.llm.seekable import SeekableReader, SeekableWriter
from tillbook.operators.sizing import get_shuffle_partitions
from tillbook.runtime import materialize, scratch_scope
from tillbook.sources.filesystem import FileSystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URI = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = "record_id string, page_id bigint, url string, record_type string, original_id string, payload binary"
_ROWS_PER_BATCH = 256


def _format_header_block(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _format_record(page: dict, date: str) -> bytes:
    original_id = page["original_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_id else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=punctuation) or _PLACEHOLDER_URI,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header_block("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    is_response = fields["WARC-Type"] == "response"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URI
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "original_id": None if is_response else fields["WARC-Refers-To"].strip("<>"),
        "payload": (
            body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
            if is_response
            else None
        ),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield each frame's content and the index entries for its records. No record spans two frames."""
    content, entries = bytearray(), []
    for page in pages:
        record = _format_record(page, date)
        entries.append(
            {
                "record_id": page["record_id"],
                "page_id": page["page_id"],
                "offset": len(content),
                "length": len(record),
            }
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    location: str,
    date: str,
    frame_bytes: int,
    frames_per_bundle: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(location)
    filesystem.create_dir(folder)
    string, int64 = pa.string(), pa.int64()
    schema = pa.schema(
        {
            "record_id": string,
            "page_id": int64,
            "bundle": string,
            "frame": pa.int32(),
            "offset": int64,
            "length": int64,
        }
    )
    frames = _build_frames(_rows(batches), date, frame_bytes)
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with filesystem.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream)
            for content, entries in chain(
                [first_frame], islice(frames, frames_per_bundle - 1)
            ):
                frame_location = {"bundle": bundle, "frame": writer.add_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | frame_location for entry in entries], schema
                )
            writer.finish()


def _read_bundles(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(location)
    string = pa.string()
    schema = pa.schema(
        {
            "record_id": string,
            "page_id": pa.int64(),
            "url": string,
            "record_type": string,
            "original_id": string,
            "payload": pa.binary(),
        }
    )
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with filesystem.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame, entries in groupby(bundle_entries, itemgetter("frame")):
                content = reader.frame(frame)
                records = [
                    _parse_record(
                        content[entry["offset"] : entry["offset"] + entry["length"]]
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _record_id() -> Column:
    """Build a deterministic, name-based UUID, so any task can derive the id of a record it references."""
    name_hash = F.sha2(
        F.concat_ws(" ", F.col("digest"), text_or_empty("page_id"), F.hex("url")), 256
    )
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _bundle_folder(spark: SparkSession, archive_path: str) -> str:
    return FileSystem(spark, archive_path).qualified(f"{archive_path}/bundles")


def write_archive(
    pages: DataFrame,
    archive_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 20,
    frames_per_bundle: int = 1024,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisits that reference it. ``captured_at`` defaults to now.

    A null ``html`` becomes an empty payload, and an oversized one gets a larger frame. A null or empty URL is
    written as ``about:blank``; spaces, control and non-ASCII characters in URLs are percent-encoded. Rows that
    tie for the smallest id are all responses, and duplicate rows produce duplicate records with the same id. A
    page with a null id is never referenced. Other columns are ignored; empty input gives an empty index.
    """
    if min(frame_bytes, frames_per_bundle) < 1:
        raise InvalidParameter("frame_bytes and frames_per_bundle must be at least 1")
    spark = pages.sparkSession
    page_id = F.col("page_id")
    records = pages.select(
        page_id.cast("bigint"),
        encode_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
        F.length(encode_utf8("html")).alias("payload_bytes"),
        F.sha2(encode_utf8("html"), 256).alias("digest"),
    ).withColumn("record_id", _record_id())
    write_partition = partial(
        _write_bundles,
        location=_bundle_folder(spark, archive_path),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        frames_per_bundle=frames_per_bundle,
    )
    with scratch_scope(spark):
        originals = materialize(
            records.filter(F.col("payload_bytes") >= min_revisit_bytes)
            .select(
                "digest",
                F.when(page_id.isNotNull(), F.struct("page_id", "record_id")).alias(
                    "page"
                ),
            )
            .groupBy("digest")
            .agg(F.min("page").alias("original"), F.count("*").alias("pages"))
            .filter(F.col("pages") > 1)
        )
        original_id = F.when(
            ~page_id.eqNullSafe(F.col("original.page_id")), F.col("original.record_id")
        )
        output_df = records.join(originals, "digest", "left").select(
            *records.columns, original_id.alias("original_id")
        )
        output_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{archive_path}/index"
        )


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_path}/index")


def read_records(index_df: DataFrame, archive_path: str) -> DataFrame:
    """Read the records for the given index rows. Only their frames are read, each by a single task.

    A revisit has a null ``payload``; its ``original_id`` identifies the record that holds the payload.
    """
    spark = index_df.sparkSession
    partitioned_df = index_df.repartition(
        get_shuffle_partitions(spark), "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    return partitioned_df.mapInArrow(
        partial(_read_bundles, location=_bundle_folder(spark, archive_path)),
        _RECORD_SCHEMA,
    )


def read_pages(spark: SparkSession, archive_path: str, **exprs: Column) -> DataFrame:
    """Read all pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page id) and ``exprs``.

    ``exprs`` are expressions over ``payload``; a revisit uses the payload of the response it references. The
    default is the full ``html``. Selecting less data reduces the shuffle size.
    """
    exprs = exprs or {"html": F.col("payload").cast("string")}
    content = F.struct(*(expr.alias(name) for name, expr in exprs.items())).alias(
        "content"
    )
    records = materialize(
        read_records(read_index(spark, archive_path), archive_path)
        .select("*", content)
        .drop("payload")
    )
    responses = records.filter(F.col("original_id").isNull())
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        "content",
    )
    referenced_df = originals.join(
        records.select("original_id").distinct(), "original_id", "left_semi"
    )
    revisits = records.drop("content").join(
        materialize(referenced_df.dropDuplicates(["original_id"])), "original_id"
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select("page_id", "url", "record_type", "refers_to", "content.*")
