import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callsift.functions.nodes import Selector
from callsift.operators import tokenizer
from callsift.operators.parse import parse_pages
from tests.brute.dom import parse

MATCH_ALL_SELECTORS = frozenset({(None, None)})
HTML_FRAGMENTS = (
    "<p>|</p>|<P CLASS='a  b'>|<div class=a>|</div>|</DIV >|<b>|</b>|<br>|<br/>|</br>|<div/>|<pre>|</pre>|"
    "<a href=/x/>|</a>|"
    '<a href="1" href=\'2\' hidden>|<img alt="a > b">|<i title="<p>">|<a href = "?a=1&amp;b">|<!-- <p> -->|<!---->|'
    "<!DOCTYPE html>|<?pi?>|<script>'</p><b>'</script>|<STYLE>p>b{}</STYLE>|<script/>|<scripted>|"
    "text|é𝛼| |\n| \n\t|\xa0|&nbsp;|&lt;b&gt;|&#32;|a < b|>|\"|'|="
).split("|")
documents = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join)


def tokenize_pages(pages, wanted=MATCH_ALL_SELECTORS, all_text=True):
    batch = pa.record_batch(
        {"number": list(range(len(pages))), "html": pa.array(pages, pa.string())}
    )
    rows = [
        row
        for chunk in tokenizer.tokenize([batch], wanted, all_text)
        for row in chunk.to_pylist()
    ]
    assert [row["number"] for row in rows] == list(range(len(pages)))
    return rows


def get_element_pieces(page, element):
    return page["pieces"][element["first_piece"] - 1 :][: element["n_pieces"]]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | documents, min_size=1, max_size=4))
def test_trees_match_standard_parser(pages):
    for html, page in zip(pages, tokenize_pages(pages)):
        dom = parse(html)
        nodes = [dom, *dom.descendants]
        assert page["pieces"] == dom.pieces
        assert [
            (
                el["pos"],
                el["parent_pos"],
                el["tag"],
                dict(el["attrs"]),
                el["n_descendants"],
                get_element_pieces(page, el),
            )
            for el in page["elements"]
        ] == [
            (
                pos,
                nodes.index(node.parent),
                node.tag,
                node.attrs,
                len(node.descendants),
                node.pieces,
            )
            for pos, node in enumerate(dom.descendants, 1)
        ]


@settings(max_examples=200, deadline=None)
@given(documents)
def test_pruning_preserves_selected_elements(html):
    def filter_nodes(nodes):
        return [node for node in nodes if node.matches("b") or node.matches(".a")]

    [page] = tokenize_pages(
        [html], frozenset({("b", None), (None, "a")}), all_text=False
    )
    assert [
        (el["tag"], el["n_descendants"], get_element_pieces(page, el))
        for el in page["elements"]
    ] == [
        (node.tag, len(filter_nodes(node.descendants)), node.pieces)
        for node in filter_nodes(parse(html).descendants)
    ]


def test_attribute_selector_prunes_other_elements_with_same_tag(spark):
    html = "<div id=a>one<div>two</div></div><div id=b>three</div><a>four</a><a HREF>five</a>"
    selectors = [Selector("div", attr="id", attr_value="a"), Selector(attr="href")]
    page = parse_pages(
        spark.createDataFrame([(html,)], "html STRING"), selectors, all_text=False
    ).first()
    assert ([el.attrs for el in page.elements], page.pieces) == (
        [{"id": "a"}, {"href": ""}],
        ["one", "two", "five"],
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text("<>/!-=\"' ap&;é", max_size=25), min_size=2, max_size=4))
def test_malformed_html_does_not_leak_into_next_page(pages):
    batched_results = [
        (page["elements"], page["pieces"]) for page in tokenize_pages(pages)
    ]
    assert batched_results == [
        (page["elements"], page["pieces"])
        for html in pages
        for page in tokenize_pages([html])
    ]


# These pages are intentionally truncated.
@pytest.mark.parametrize(
    ("html", "tags", "pieces"),
    [
        ('<p>one <a href="/x', ["p"], ['one <a href="/x']),
        ('<p>one <a title="a > b', ["p"], ['one <a title="a > b']),
        ("<p>one</p", ["p"], ["one</p"]),
        ("<p>one<", ["p"], ["one<"]),
        ("<p>one<!-- <b>two", ["p"], ["one"]),
        ("<p>one<script><b>two", ["p", "script"], ["one"]),
    ],
)
def test_end_of_input_closes_unterminated_markup(html, tags, pieces):
    page, _ = tokenize_pages([html, 'a">b'])
    assert ([el["tag"] for el in page["elements"]], page["pieces"]) == (tags, pieces)


def test_chunking_large_batches_preserves_rows_and_order(monkeypatch):
    pages = [f"<p>{'x' * (i % 90)}</p>" for i in range(300)]
    expected = tokenize_pages(pages)
    monkeypatch.setattr(tokenizer, "PORTION_BYTES", 64)
    assert tokenize_pages(pages) == expected


def test_handles_deep_nesting_and_many_unmatched_end_tags():
    [page] = tokenize_pages(["<li>x</font>" * 50_000])
    assert (page["elements"][0]["n_descendants"], page["elements"][-1]["depth"]) == (
        49_999,
        50_000,
    )
