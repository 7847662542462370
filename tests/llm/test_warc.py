"""Tests for WARC archive round trips and format compatibility. All pages are synthetic."""

import io
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.corpus import add_conflicting_columns, table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillbook.llm.seekable import SeekableReader, SeekableWriter
from tillbook.llm.warc import read_index, read_pages, read_records, write_archive

PAGE_SCHEMA = "page_id bigint, url string, html string"
URL = "https://site.example/a?b=%20"


def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large):
    small_html = "x" * 99
    large_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\U0001f600"
    pages = [
        (1, URL, small_html),
        (2, URL, small_html),
        (4, URL, large_html),
        (4, URL, large_html),
        (4, "other", large_html),
        (5, None, None),
    ]
    pages += [
        (6, URL, ""),
        (7, URL, warc_like_html),
        (8, URL, "long " * 600_000),
        (None, URL, "y" * 200),
        (None, URL, "y" * 200),
    ]
    duplicates = [(page_id, URL, large_html) for page_id in (None, *range(10, 40))]
    pages_df = add_conflicting_columns(
        table(spark, [*duplicates, *pages, (9, "a\r\nb: é", "")], PAGE_SCHEMA),
        "digest",
        "payload",
    )
    archive_path = str(tmp_path / "an archive")
    write_archive(pages_df, archive_path, frame_bytes=2_000, frames_per_bundle=2)
    expected = [
        (page_id, url, "response", None, html or "")
        for page_id, url, html in [*pages, (9, "a%0D%0Ab:%20%C3%A9", "")]
    ]
    expected += [
        (page_id, url, "revisit", 4, html) for page_id, url, html in duplicates
    ]
    assert_same_rows(read_pages(spark, archive_path).collect(), expected)


def test_bundle_is_standard_zstd_warc_and_supports_random_access(spark, tmp_path):
    pages_df = table(
        spark,
        [(page_id, URL, f"page {page_id % 20:03} " * 30) for page_id in range(21)],
        PAGE_SCHEMA,
    ).coalesce(1)
    write_archive(
        pages_df, str(tmp_path), datetime(2024, 5, 1, tzinfo=UTC), frame_bytes=2_000
    )
    (bundle_path,) = (tmp_path / "bundles").iterdir()
    remaining = (
        zstandard.ZstdDecompressor()
        .stream_reader(bundle_path.read_bytes(), read_across_frames=True)
        .read()
    )
    record_types = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-05-01T00:00:00Z" in header
        )
        assert (
            remaining.startswith(b"HTTP/1.1 200 OK")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
        remaining = remaining[length + 4 :]
    assert record_types == [b"response"] * 20 + [b"revisit"]

    # Corrupt the first frame to verify that a record in a later frame can be read without it.
    bundle_path.write_bytes(bytes(40) + bundle_path.read_bytes()[40:])
    index_entry_df = read_index(spark, str(tmp_path)).filter("page_id = 13")
    assert index_entry_df.first().frame > 0 and index_entry_df.first().offset > 0
    assert collect_sorted_rows(
        read_records(index_entry_df, str(tmp_path)), "payload"
    ) == [(b"page 013 " * 30,)]


def test_seek_table_matches_zstd_seekable_format():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer)
    writer.add_frame(b"hello")
    frame_size = buffer.tell()
    writer.finish()
    assert buffer.getvalue()[frame_size:] == struct.pack(
        "<IIIIIBI", 0x184D2A5E, 17, frame_size, 5, 1, 0, 0x8F92EAB1
    )
    assert SeekableReader(buffer).frame(0) == b"hello"
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()[:-1]))


def test_empty_table_round_trips(spark, tmp_path):
    write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert read_pages(spark, str(tmp_path)).collect() == []
