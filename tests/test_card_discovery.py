import re
from collections import Counter

from callsift.plans.discovery import card_discovery, card_selectors
from callsift.plans.elements import selector_records
from tests.brute.archive import load
from tests.brute.dom import parse
from tests.support import TableBuilder, assert_same_rows, write_rows

KNOWN_CARD_SELECTORS = (
    "li.app-card-open",
    "article.app-card-highlight",
    "li.publication",
    "div.callForPaperPostContainer",
    "li.search__item",
)

# Synthetic pages, one site per scenario. The 'card' attribute only marks the expected matches for the test.
ITEM = "<li card><h3><a href=/1>Title</a></h3><p>Deadline</p></li>"
POST = "<div card><div><a href=/2>Title</a></div><div><p>Summary</p></div><span>Deadline</span></div>"
MENU_ITEM = "<li><a href=/m>Menu</a> <small>new</small></li>"
SITES = {
    "plain": [
        f"<nav><ul>{MENU_ITEM * 4}</ul></nav><main><ul>{ITEM * 3}</ul></main>",
        f"<ul>{ITEM}</ul>",
    ],
    "unclosed": [
        f"<ol>{ITEM.removesuffix('</li>') * 4}</ol>",
        f"<div>{POST}{POST.removesuffix('</div>')}{POST * 2}",
    ],
    "broken cards": [
        f"<ul>{ITEM * 3}<li card><h3>No link</h3></li><li card><h2><a href=/3>Only</a></h2></li></ul>"
    ],
    "sections": [f"<section><h2>Month</h2><ul>{ITEM * 2}</ul></section>" * 3],
    "grid": [f"<div>{f'<div>{POST * 2}</div>' * 3}</div>"],
    "rows": [
        f"<table>{'<tr card><td>June</td><td><a href=/4>Title</a></td></tr>' * 3}</table>"
    ],
    "whole links": ["<a card href=/5><h3>Title</h3><p>Deadline</p></a>" * 3],
    "paragraphs": [
        f"<div><p>Pick one.</p>{'<p card><a href=/6>Title</a> <em>Deadline</em></p>' * 3}</div>"
    ],
    "prose": [
        "<p>See <a href=/7>this</a> and <b>that</b>.</p><p><b>Contact:</b> <a href=/8>us</a></p>"
        * 3
    ],
    "link list": [f"<ul>{'<li><a href=/9>Journal</a></li>' * 5}</ul>", "", "no markup"],
}


def expected_card_rows(url, root, is_card):
    return [
        (url, pos, node.tag, node.text, node.one("a[href]").href)
        for pos, node in enumerate(root.descendants, 1)
        if is_card(node)
    ]


def test_distinguishes_cards_from_children_wrappers_menus_and_prose(spark, tmp_path):
    tables, expected = TableBuilder(), []
    for site_id, (name, pages) in enumerate(SITES.items()):
        for page_no, html in enumerate(pages):
            tables.capture(
                f"{name}/{page_no}", html.replace(" card", ""), site_id=site_id
            )
            expected += expected_card_rows(
                f"{name}/{page_no}", parse(html), lambda node: "card" in node.attrs
            )
    tables.capture("failed", SITES["plain"][0], status=503, site_id=0)
    assert_same_rows(card_discovery(spark, tables.write(tmp_path)), expected)


def test_finds_known_cards_without_class_id_or_data_attributes(
    spark, sample_dir, tmp_path
):
    archive = load(sample_dir)
    attr_pattern = r"""(?i)\s(?:class|id|data-[\w-]+)(?=\s*=)"""
    masked_captures = [
        vars(row) | {"html": row.html and re.sub(attr_pattern, " x", row.html)}
        for row in archive.table("captures")
    ]
    write_rows(tmp_path / "captures.parquet", "captures", masked_captures)

    expected, labelled_urls = set(), set()
    for url in archive.pages:
        root = archive.dom(url, must_be_ok=True)
        cards = expected_card_rows(
            url, root, lambda node: any(map(node.matches, KNOWN_CARD_SELECTORS))
        )
        if cards or root.all("div.app-page-content") or root.all("div.cfp-item"):
            labelled_urls.add(url)
            expected.update(cards)
    actual = {
        row
        for row in card_discovery(spark, str(tmp_path)).collect()
        if row.url in labelled_urls
    }
    assert len(expected) > 200 and len(actual & expected) >= 0.95 * max(
        len(expected), len(actual)
    )


def test_proposed_selectors_extract_cards(spark, tmp_path):
    tables = TableBuilder()
    classes = ["2xl:call box", "2xl:call", "2xl:call", "box"]
    items = "".join(
        ITEM.replace("card", f"class='{class_names}'") for class_names in classes
    )
    tables.capture(
        "named", f"<ul>{items}</ul><ol><li class=box>Other</li><li></li><li></li></ol>"
    )
    tables.capture("nameless", SITES["rows"][0], site_id=2)
    proposals = card_selectors(spark, tables.write(tmp_path)).collect()
    assert_same_rows(
        proposals,
        [(1, r"li.\32 xl\:call", 1.0, 3), (1, "li.box", 2 / 3, 1), (2, "tr", 1.0, 3)],
    )
    records_df = selector_records(
        spark,
        str(tmp_path),
        ", ".join(row.selector for row in proposals),
        ["link=a @href"],
    )
    assert Counter(row.link for row in records_df.collect()) == {
        "/1": 4,
        None: 1,
        "/4": 3,
    }
