"""Tests for per-host boilerplate line removal. All pages are synthetic."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    add_conflicting_columns,
    collect_without_conflicting_columns,
    table,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tillbook.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from tillbook.llm.queries import pages_without_boilerplate, read_table

PAGE_SCHEMA = "page_id bigint, url string, text string"
WHITESPACE = " \t\r\x0b\x0c"


def brute_force(pages, max_page_ratio=Fraction(3, 10)):
    """Reference implementation: map (id, host, text) to (id, host, n_lines, n_dropped, cleaned text)."""
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in pages
        for line in {raw.strip(WHITESPACE) for raw in (text or "").split("\n")}
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if all(key) and count >= 3 and count > max_page_ratio * pages_per_host[key[0]]
    }
    for page_id, host, text in pages:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, line.strip(WHITESPACE)) not in boilerplate
        ]
        yield page_id, host, sum(bool(line.strip(WHITESPACE)) for line in lines), len(
            lines
        ) - len(content_lines), "\n".join(content_lines)


def test_matches_brute_force_with_skewed_host_and_edge_cases(spark, as_if_large):
    rng = random.Random(9)
    lines = ["menu", " menu\r", "", " ", "Menu", "é", *map(str, range(9))]
    hosts = ["hot.example"] * 6 + [None, *(f"site{i}.example" for i in range(12))]
    pages = [
        (page_id, rng.choice(hosts), "\n".join(rng.choices(lines, k=5)))
        for page_id in range(200)
    ]
    pages += [
        (None, "hot.example", None),
        (1, "hot.example", ""),
        (2, "hot.example", "menu\nown\n" * 50_000),
    ]
    pages += [(3, "copies.example", "same")] * 3 + [(4, "small.example", "same")] * 2
    pages_df = table(
        spark,
        [(page_id, host and f"https://{host}/", text) for page_id, host, text in pages],
        PAGE_SCHEMA,
    )
    result = collect_without_conflicting_columns(
        drop_boilerplate(add_conflicting_columns(pages_df, "host", "n_lines"))
    )
    assert_same_rows(
        (
            (row.page_id, row.host, row.n_lines, row.n_dropped, row.text)
            for row in result
        ),
        brute_force(pages),
    )


def test_keeps_line_exactly_at_ratio_threshold(spark):
    texts = ["three\nfour"] * 3 + ["four"] + [None] * 6
    cleaned_df = drop_boilerplate(
        table(spark, [(1, "//site.example", text) for text in texts], PAGE_SCHEMA)
    )
    assert collect_sorted_rows(cleaned_df, "text") == [("",)] * 7 + [("three",)] * 3


def test_extracts_host_from_url(spark):
    cases = {
        "HTTPS://me:x@Site.Example:80/a@b": "site.example",
        "http://[::1]:80": "[::1]",
        "no address": None,
        None: None,
    }
    result_df = table(spark, [(url,) for url in cases], "url string").select(
        "url", extract_host(F.col("url"))
    )
    assert dict(result_df.collect()) == cases


def test_visible_text_has_one_line_per_html_block(spark):
    html = '<title>T</title><script>t="</p>"</script><!-- <p>no --><P class="x">a <b>b</b> &lt;c&gt;<br/>1 < 2<li> é '
    result_df = table(spark, [(html,), (None,)], "html string").select(
        extract_visible_text()
    )
    assert collect_sorted_rows(result_df) == [("",), ("T\na b <c>\n1 < 2\né",)]


def test_handles_empty_input(spark):
    assert drop_boilerplate(table(spark, [], PAGE_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, shop_data):
    pages_df = read_table(spark, shop_data, "pages").select(
        "page_id", F.parse_url("url", F.lit("HOST")), extract_visible_text()
    )
    result = pages_without_boilerplate(spark, shop_data).collect()
    assert_same_rows(result, brute_force(pages_df.collect(), Fraction(1, 200)))
    assert any(row.n_dropped for row in result)


@pytest.mark.parametrize("size", [600, 6_000])
def test_removes_many_template_variants_and_keeps_articles(spark, tmp_path, size):
    rng = random.Random(3)

    def generate_html(page_id):
        menu, advert, footer = (rng.randrange(60) for _ in range(3))
        article = f"<article><p>article {page_id}</p><p>article quote {page_id // 2}</p></article>"
        return f'<nav>menu {menu}</nav><div class="ad">advert {advert}</div>{article}<footer>footer {footer}</footer>'

    pages = [
        (page_id, f"https://site.example/{page_id}", generate_html(page_id))
        for page_id in range(size)
    ]
    table(spark, pages, "page_id bigint, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    cleaned_rows = pages_without_boilerplate(spark, str(tmp_path)).collect()
    line_counts = Counter(
        line.split()[0] for row in cleaned_rows for line in row.text.splitlines()
    )
    assert line_counts["article"] == 2 * size
    assert (
        max(line_counts["menu"], line_counts["advert"], line_counts["footer"])
        < 0.01 * size
    )
