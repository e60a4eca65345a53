import random
import sys
from datetime import date
from itertools import product

from pyspark.sql import functions as F

from callsift.functions import deadlines, links, text, times
from callsift.functions.arrays import make_struct
from callsift.functions.nodes import HYPERLINK, Selector
from callsift.layouts import catalog, generic, portal
from callsift.operators.parse import extract, extractor
from tests.awkward import CONTAINER_CLASSES, box, paragraphs
from tests.brute import dom, pages
from tests.support import make_timestamp


def evaluate_column_function(spark, function, inputs, schema="value STRING"):
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_cases(spark, function, cases, schema="value STRING"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, schema)))
        == cases
    )


def test_strip_matches_python_strip(spark):
    assert set(text.STRIP_CHARS) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }
    padded = f"{text.STRIP_CHARS}a \n b{text.STRIP_CHARS}"
    assert_cases(
        spark,
        text.strip,
        {padded: "a \n b", "\N{BOM}a": "\N{BOM}a", " ": "", None: None},
    )


def test_substring_and_truncation_helpers(spark):
    assert_cases(
        spark,
        lambda value: text.substring_after_last(value, ":"),
        {"a: b: c": " c", "none": "none"},
    )
    assert_cases(
        spark,
        lambda value: text.substring_from_first(value, "b"),
        {"𝛼 b c b": "b c b", "none": None},
    )
    assert_cases(
        spark,
        lambda value: text.ellipsize(value, 3),
        {"𝛼bc": "𝛼bc", "𝛼bcd": "𝛼bc...", None: None},
    )


def test_words_returns_lowercase_tokens(spark):
    assert_cases(
        spark,
        text.words,
        {"R&D_5G, ΛΟΡΜΕΣ": ["r", "d", "5g", "λορμες"], "--": [], None: []},
    )


def test_is_call_matches_keywords(spark):
    assert_cases(
        spark,
        portal.is_call,
        {"SPECIAL ISSUE: x": True, "Specials": False, "xcfpx": True, None: False},
    )


def test_card_deadline_extracts_text_after_first_label(spark):
    cases = {
        "İİ. Submissions due: 1 May 2025 Guest Editors: A. Submission deadline: 2 Jun": "1 May 2025",
        "Guest Editors: A. SUBMISSION DEADLINE: 30 June: firm guest editors: B": "30 June: firm guest editors: B",
        "Submission deadline:": "",
        "Submission deadline 1 May": None,
    }
    assert_cases(spark, portal.card_deadline, cases)


def test_listed_deadline_requires_case_sensitive_label_match(spark):
    cases = {
        "SUBMISSION DEADLINE: 1 Jan": None,
        "SUBMISSION DEADLINE: 1 Jan. Submission deadline: 2 Feb": "1 Jan. Submission deadline: 2 Feb",
    }
    assert_cases(spark, portal.listed_deadline, cases)


def test_due_date_parses_first_date_unless_invalid_or_ambiguous(spark):
    cases = {
        "by 3rd Jul. 2025 or 2026-01-01": date(2025, 7, 3),
        "FEBRUARY\xa029, 2024": date(2024, 2, 29),
        "31 June 2025 or 1 July 2025": None,
        "07/03/2025": None,
        "103 July 2025": None,
        None: None,
    }
    assert_cases(spark, deadlines.due_date, cases)


def test_due_date_matches_reference_on_random_inputs(spark):
    parts = "1 |31 |09th |May |feb. |June, |sept |2025|2024-02-|29|30, | |,|x|0".split(
        "|"
    )
    rng = random.Random(1)
    inputs = ["".join(rng.choices(parts, k=7)) for _ in range(5000)]
    assert evaluate_column_function(spark, deadlines.due_date, inputs) == list(
        map(dom.due, inputs)
    )


def test_url_resolution_follows_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g/.": "http://a/b/c/g/",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    assert_cases(
        spark, lambda href: links.resolved(F.lit("http://a/b/c/d;p?q"), href), examples
    )


def test_url_resolution_matches_reference_on_short_hrefs(spark):
    hrefs = [
        "".join(parts)
        for parts in product(["", "/", ".", "..", "a", "?", "#", "x:", " "], repeat=4)
    ]
    cases = list(
        product(
            [
                "https://h",
                "https://h?q=/a",
                "http://h/a//b/?q#f",
                "https://h/./a/b",
                "ftp://h/a",
            ],
            set(hrefs),
        )
    )
    assert evaluate_column_function(
        spark, links.resolved, cases, "url STRING, href STRING"
    ) == [dom.resolve_url(*case) for case in cases]


def test_hour_of_ignores_session_timezone_dst_gap(spark):
    assert_cases(
        spark,
        times.hour_of,
        {make_timestamp("03-09 02:59"): make_timestamp("03-09 02:00")},
        "value TIMESTAMP_NTZ",
    )


def test_selector_queries_on_parsed_page(spark):
    @extractor()
    def found(page):
        return make_struct(
            forms=page.first(Selector("h1")).read(
                lambda h: F.array(h.raw_text, h.text, h.glued_text)
            ),
            outside=page.text_outside(
                [Selector("i"), Selector("a"), Selector(class_exact="b a")]
            ),
            by_token=page.count(Selector("div", "a")),
            by_exact_classes=page.each(
                Selector(class_exact="b a"), lambda div: div.attr("id")
            ),
            second_link=page.nth(HYPERLINK, 2).text,
            scoped=page.first(Selector(attr="id", attr_value="inner"))
            .first(Selector("a"))
            .text,
            absent=page.first(Selector("table")).first(Selector("a")).glued_text,
        )

    html = "<h1> Topic <i>Eta</i></h1>"
    html += "<div class='a b'><a href>1</a><div id=inner class=' b\ta'><a>2</a><a href=x>3</div>4"
    [row] = extract(spark.createDataFrame([(html,)], "html STRING"), found).collect()
    assert tuple(row.found) == (
        [" Topic Eta", "Topic Eta", "TopicEta"],
        " Topic  4",
        2,
        ["inner"],
        "3",
        "2",
        None,
    )


def test_parser_tolerates_invalid_utf8_and_character_references(spark):
    # Synthetic pages, deliberately corrupted.
    corrupt_rows = [(b"<p title='\xff'>a\xff&amp;",), (b"<p>&#" + b"9" * 5000 + b";",)]
    html_df = spark.createDataFrame(corrupt_rows, "html BINARY").select(
        F.col("html").cast("string")
    )
    replacement = "\N{REPLACEMENT CHARACTER}"
    assert [row.content for row in extract(html_df, generic.content).collect()] == [
        f"a{replacement}&",
        replacement,
    ]


def test_summaries_match_reference_on_random_paragraphs(spark):
    texts = [
        "",
        " ",
        "Guest Editors: A",
        "section EDITOR",
        "See Contact",
        "a <b>b</b>",
        *("x" * n for n in (20, 250, 480, 501)),
    ]
    rng = random.Random(2)

    def sample_paragraphs():
        return paragraphs(*rng.choices(texts, k=rng.randrange(6)))

    htmls = [
        sample_paragraphs()
        + box("div", CONTAINER_CLASSES, sample_paragraphs())
        + box("div", "cfp-item", sample_paragraphs())
        for _ in range(2000)
    ]
    html_df = spark.createDataFrame([(html,) for html in htmls], "html STRING")
    expected = [
        (pages.extract_portal_summary(page), pages.extract_catalog_summary(page))
        for page in map(dom.parse, htmls)
    ]
    summary_col = catalog.format_summary(
        F.col("catalog_summary.summary"), F.col("catalog_summary.origin")
    )
    summaries_df = extract(html_df, portal.portal_summary, catalog.catalog_summary)
    assert (
        summaries_df.select(
            "portal_summary", F.struct(summary_col, "catalog_summary.origin")
        ).collect()
        == expected
    )
