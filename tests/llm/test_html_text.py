"""Tests for HTML text extraction. All pages are synthetic, and many are intentionally malformed."""

import re
import time
from html import unescape
from itertools import zip_longest

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.corpus import SCHEMAS
from callsift.llm.html_text import extract_text, render

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  <b>two</b>, <i> three </i> <p>Four<br>five<div>six</div>": (
        "Title\n\nOne two, three\n\nFour\nfive\n\nsix"
    ),
    "a<br><br>b</p>c</br>d": "a\n\nb\n\nc\nd",
    "<ul><li>a<li>b<ol start=9><li><p>c<br>d<li>e<li value=3>f</ol><li></ul>g": (
        "- a\n- b\n  9. c\n     d\n  10. e\n  3. f\n\ng"
    ),
    "<ul><li><ul><li>a</ul>b</ul>": "- - a\n  b",
    "<dl><dt>Term<dd>Meaning<dt>Next</dl><blockquote>Said</blockquote>": "Term\n  Meaning\nNext\n\n  Said",
    "<pre>\n if a:\n\n   b</pre>c": " if a:\n\n   b\n\nc",
    "<table><caption>Sizes<tr><th>Name<th>N<tr><td>字<td>10<tr><td><td>7</table>": "Sizes\nName  N\n字    10\n      7",
    "<table><td rowspan=2>a<td>b<br>c<td>d<tr><td colspan=2>wide</table>": "a  b  d\n   c\n   wide",
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": "stray\na  b   c\n   dd  e",
    "<head><title>T</title><style>p{}</style><script>'</p>'</script>Body<!-- <p>no --></html> more": "Body more",
    "<p hidden>no<p>a<span style='DISPLAY: none !important'>no<b>no</b></span><template><p>no</template>": "a",
    "<div style='visibility:hidden'>no<b style='visibility: visible'>a</b></div><noscript>no</noscript>": "a",
    "<details><summary>a</summary>no<p>no</details><details open>b</details><dialog>no</dialog>": "a\nb",
    "<ul><li hidden>no<li>a</ul><svg><title/><desc>no</desc><text>b</text></svg>": "- a\n\nb",
    "<a title='>' href=x>1 < 2 &amp;&nbsp;&#x41;&#00000000066;&copy</a><img alt=no><p class=\"cut": "1 < 2 & AB©",
    f"&#{'9' * 5000};<textarea><b>&lt;</textarea>": "\N{REPLACEMENT CHARACTER}<b><",
    "<span style='display:block'>a</span><span style='display:block'>b</span><p style='display:inline'>c": "a\nb\nc",
    "<button>Yes</button><button>No</button>": "Yes No",
    "<ol reversed><li>a<li>b<li>c</ol><ol reversed start=9><li>d<li>e</ol>": "3. a\n2. b\n1. c\n\n9. d\n8. e",
    "<table><td rowspan=0>a<td>b<tr><td>c<tr><td>d<tbody><td>e<td rowspan=5>f<tfoot><td>g<td>h": (
        "a  b\n   c\n   d\ne  f\ng  h"
    ),
    f"<table><td>{'w' * 500}<td>a<tr><td>b<td>c</table>": f"{'w' * 500}  a\n{'b':500}  c",
    f"<table><td colspan=99>a<td>b<tr>{'<td>' * 98}<td>wide<td>c</table>": "a     b\nwide  c",
    "<p class='h x'>no<p class=y>a<i id=n>no</i><b>no</b><style>.h, #n {display:none} /*}*/ B{opacity:0}</style>": "a",
    "<style>p.s{display:block} .h{display:none} u{display:none!important}</style><p class='h s'>a</p>"
    "<div class=h style='display:block'>b</div><u style='display:inline'>no</u><div class='s h'>no</div>": "a\n\nb",
    "<style>@import 'x'; @media print{p{display:none}} div p, p:hover{display:none} s{display:none}</style>"
    "<style media=print>p{display:none}</style><!-- <style>p{display:none}</style> --><p>a<s>no</s>": "a",
    "": "",
}
TAGS = "p div li ul ol table tr td th tbody caption b a pre h1 h2 dl dd dt br select option blockquote body".split()


@pytest.mark.parametrize("depth", [0, 3000])
@pytest.mark.parametrize("html", LAYOUT_CASES, ids=range(len(LAYOUT_CASES)))
def test_layout(html, depth):
    assert render("<font>" * depth + html)[1] == LAYOUT_CASES[html]


def plain_list(items):
    html, lines = "<ol start=8>", []
    for number, (item_html, item_lines) in enumerate(items, 8):
        html += f"<li>{item_html}</li>"
        marker = f"{number}. "
        lines += [
            (" " * len(marker) if index else marker) + line
            for index, line in enumerate(item_lines)
        ]
    return f"{html}</ol>", lines


def plain_table(rows):
    columns = zip_longest(*rows, fillvalue=("", []))
    widths = [
        max(len(line) for _, cell_lines in column for line in cell_lines)
        for column in columns
    ]
    lines = [
        "  ".join(
            "".join(cell[1][index : index + 1]).ljust(width)
            for cell, width in zip(row, widths)
        ).rstrip()
        for row in rows
        for index in range(max(len(cell[1]) for cell in row))
    ]
    return (
        f"<table>{''.join('<tr>' + ''.join(f'<td>{cell[0]}' for cell in row) for row in rows)}</table>",
        lines,
    )


def nested(blocks):
    children = st.lists(blocks, min_size=1, max_size=3)
    concatenated = children.map(
        lambda parts: (
            "".join(html for html, _ in parts),
            [line for _, lines in parts for line in lines],
        )
    )
    return (
        concatenated
        | children.map(plain_list)
        | st.lists(children, min_size=1, max_size=3).map(plain_table)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.recursive(
        st.integers(1, 90).map(
            lambda length: (f"<div>{'w' * length}</div>", ["w" * length])
        ),
        nested,
    )
)
def test_nested_lists_and_tables_match_reference_renderer(page):
    html, lines = page
    assert [line for line in render(html)[1].split("\n") if line] == lines


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS)), max_size=40
    ),
    st.sampled_from([0, 124]),
)
def test_malformed_html_does_not_drop_or_duplicate_text(tags, depth):
    html = "<span>" * depth + "".join(
        f"<{slash}{tag}> w{number} " for number, (slash, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)[1]))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece",
    ["<div>w ", "<b>w </i>", "<ul><li>w ", "<table><td>w ", "w <a href='", "w <<!>"],
)
def test_deeply_nested_and_malformed_pages_render_in_linear_time(piece):
    def time_render(count):
        start_time = time.process_time()
        assert "w" in render(piece * count)[1]
        return time.process_time() - start_time

    assert time_render(20_000) < 30 * time_render(2_000) + 0.5


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None, None),
        (None, "u", "<title> A  &amp; B </title>x"),
        (2, "u", "y"),
        (2, "u", "y"),
    ]
    pages = spark.createDataFrame(rows, SCHEMAS["pages"]).withColumn("text", F.lit(0))
    assert extract_text(pages).collect() == [
        (1, None, None, ""),
        (None, "u", "A & B", "x"),
        *[(2, "u", None, "y")] * 2,
    ]
    assert extract_text(pages.limit(0)).collect() == []


def test_query_extracts_all_body_words_in_order(spark, sample_dir):
    html_by_id = {
        row.page_id: row.html
        for row in spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    }
    for row in queries.page_texts(spark, sample_dir).collect():
        body = html_by_id.pop(row.page_id).partition("<body>")[2].replace("<li>", " - ")
        assert row.text.split() == unescape(re.sub("<[^>]*>", " ", body)).split()
    assert not html_by_id
