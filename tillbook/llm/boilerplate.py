"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Line frequency is computed per host, so a sentence that many sites each quote once is kept. Pages are
never grouped by host: only line hash counts are, after partial aggregation within each task.
"""

import html

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import InvalidParameter
from tillbook.llm.columns import (
    restore_input_columns,
    pack_input_columns,
    text_or_empty,
    encode_utf8,
)
from tillbook.runtime import materialize, materialize_steps

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_INVISIBLE_HTML = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
# HTML tags that are treated as line breaks.
_BLOCK_TAG = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|head"
    r"|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)
_OTHER_TAG = r"<[A-Za-z/!?][^>]*>"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(url, _HOST, 1)
    return F.nullif(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        F.lit(""),
    )


def _extract_visible_lines(pages: pa.Array) -> pa.Array:
    for pattern, replacement in (
        (_INVISIBLE_HTML, ""),
        (_BLOCK_TAG, "\n"),
        (_OTHER_TAG, ""),
    ):
        pages = pc.replace_substring_regex(pages, pattern, replacement)
    lines_per_page = (
        map(str.strip, html.unescape(page.as_py()).split("\n")) for page in pages
    )
    return pa.array(
        ("\n".join(filter(None, lines)) for lines in lines_per_page), pa.string()
    )


def extract_visible_text(column: str = "html") -> Column:
    """Extract text from HTML, with one line per block element and no scripts, styles or comments."""
    return F.arrow_udf(_extract_visible_lines, "string")(
        F.make_valid_utf8(text_or_empty(column))
    )


def _hash_line(line: bytes) -> int | None:
    content = line.strip()
    return xxhash.xxh3_64_intdigest(content) - 2**63 if content else None


def _hash_distinct_lines(texts: pa.Array) -> pa.Array:
    hashes = (
        list(set(map(_hash_line, text.as_py().split(b"\n"))) - {None}) for text in texts
    )
    return pa.array(hashes, pa.list_(pa.int64()))


def _remove_boilerplate_lines(texts: pa.Array, boilerplates: pa.Array) -> pa.Array:
    def clean_page(text: bytes, boilerplate_hashes: set[int]) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        hashes = list(map(_hash_line, lines))
        content_lines = [
            line
            for line, line_hash in zip(lines, hashes, strict=True)
            if line_hash not in boilerplate_hashes
        ]
        return (
            b"\n".join(content_lines),
            len(lines) - hashes.count(None),
            len(lines) - len(content_lines),
        )

    hash_sets = (
        set(hashes.values.to_numpy().tolist() if hashes.is_valid else ())
        for hashes in boilerplates
    )
    pages = (
        clean_page(text.as_py(), hashes)
        for text, hashes in zip(texts, hash_sets, strict=True)
    )
    return pa.array(
        pages,
        pa.struct(
            {"text": pa.binary(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
        ),
    )


def _find_boilerplate(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Return each host's boilerplate line hashes. A host has at most (mean lines per page) / ``max_share`` of them."""
    pages_with_host = pages.dropna(subset="host")
    host_page_counts = materialize(
        pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    return (
        pages_with_host.select(
            "host",
            F.explode(F.arrow_udf(_hash_distinct_lines, "array<bigint>")("text")).alias(
                "line"
            ),
        )
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
        .join(host_page_counts, "host")
        .filter(F.col("pages") / F.col("host_pages") > max_share)
        # Materialize before grouping so that Spark can split a very large host's skewed partition in the join above.
        .transform(materialize)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    pages: DataFrame, max_share: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of the pages with the same ``url`` host.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all their content.
    Lines are compared after trimming whitespace and are counted once per page. Replaces ``text`` and adds
    ``host``, ``n_lines`` (non-blank lines before removal) and ``n_dropped``. The default ``max_share`` suits
    sites with one or two templates; for a site that rotates n templates, it must be well below 1 / n.

    Blank lines and lines at exactly ``max_share`` are kept. Null text becomes an empty string and still counts
    as a page. No lines are removed from pages whose URL is null or has no host. Duplicate rows count as separate
    pages, long texts are not truncated, and empty input produces empty output. Other columns pass through
    unless an output column has the same name.
    """
    if not 0 < max_share <= 1:
        raise InvalidParameter("max_share must be above 0 and at most 1")
    packed_pages = pack_input_columns(
        pages, host=extract_host(F.col("url")), text=encode_utf8()
    )
    host_boilerplate = materialize_steps(
        pages.sparkSession,
        lambda: _find_boilerplate(packed_pages, max_share, min_pages),
    )
    remove_lines_udf = F.arrow_udf(
        _remove_boilerplate_lines,
        "struct<text: binary, n_lines: bigint, n_dropped: bigint>",
    )
    cleaned = packed_pages.join(host_boilerplate, "host", "left").select(
        "row", "host", remove_lines_udf("text", "boilerplate").alias("page")
    )
    results = cleaned.select("row", "host", "page.*").withColumn(
        "text", F.col("text").cast("string")
    )
    return restore_input_columns(results, "host", "text", "n_lines", "n_dropped")
