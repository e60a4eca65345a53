"""Tests for CSS and XPath selectors. All pages are synthetic."""

import random
import re

import pytest

from callsift.operators.parse import parse_pages
from callsift.plans.elements import DEFAULT_SELECTORS, page_sql
from callsift.selectors.matching import select_elements, select_records
from callsift.selectors.sql import register_functions
from callsift.selectors.steps import OPERATIONS, StepPlan
from callsift.selectors.syntax import SelectorError, add_selector
from callsift.sources.tables import read_table
from tests.brute import selection
from tests.brute.dom import parse
from tests.support import assert_same_rows

PAGES_SCHEMA = "url STRING, html STRING"


@pytest.fixture(scope="module")
def sql(spark):
    register_functions(spark)
    return spark.sql


def test_random_selectors_match_reference_tree_traversal(spark):
    rng = random.Random(5)
    pages = [(str(i), selection.random_page(rng)) for i in range(40)]
    css_cases = [selection.random_css(rng, rng.randint(1, 3)) for _ in range(200)]
    xpath_cases = [selection.random_path(rng, 2, "//") for _ in range(400)]
    selectors = [selector for selector, _ in css_cases + xpath_cases]
    expected = []
    for url, html in pages:
        root = parse(html)
        predicates = [predicate for _, predicate in css_cases] + [
            walk(root).__contains__ for _, walk in xpath_cases
        ]
        for selector, predicate in zip(selectors, predicates):
            expected += [
                (url, selector, *match) for match in selection.matches(root, predicate)
            ]
    actual = (
        select_elements(
            spark.createDataFrame([*pages, ("none", None)], PAGES_SCHEMA), selectors
        )
        .drop("attrs")
        .collect()
    )
    assert_same_rows(
        [(row.url, selectors[row.selector_no - 1], *row[2:]) for row in actual],
        expected,
    )

    steps = StepPlan()
    for selector in {row[1] for row in expected}:
        add_selector(steps, selector)
    assert {step["op"] for step in steps.records()} == OPERATIONS.keys()


@pytest.mark.parametrize(
    "selector",
    [
        "",
        "a,",
        "a >",
        "a..b",
        "[href",
        "[a=1]",
        "#1",
        "a:hover",
        "p::before",
        ":not(a b)",
        ":nth-child(x)",
        "a|b",
        "a)",
    ]
    + [
        "/",
        "//",
        "//a[",
        "//a[]",
        "//a/@href",
        "//a/text()",
        "//a[count(b)]",
        "//a/sideways::b",
        "//a//..",
        "//a | b",
    ]
    + ["//a/ancestor::b[last()]", "//a[contains(b, 'c')]", "//a[@b=c]", "//a[1 and b]"],
)
def test_invalid_selector_raises_with_selector_in_message(selector):
    with pytest.raises(SelectorError, match=re.escape(repr(selector))):
        add_selector(StepPlan(), selector)


def test_selectors_share_common_steps():
    steps = StepPlan()
    assert (
        add_selector(steps, "ul > li")
        == add_selector(steps, "//ul/li")
        == len(steps.records())
    )


def test_deeply_nested_page_is_matched_without_backtracking(spark):
    html = "<div>word " * 20_000 + "<p><b>Sub</b>mission</p><a></a>"
    selectors = [
        "i div div div div div div p",
        "div div div p + a",
        "//div[contains(., 'Submission')]//div/p | //b/..",
    ]
    matches_df = select_elements(
        parse_pages(spark.createDataFrame([("u", html)], PAGES_SCHEMA)), selectors
    )
    assert sorted(
        matches_df.select("selector_no", "pos", "element_text").collect()
    ) == [
        (2, 20_003, ""),
        (3, 20_001, "Submission"),
    ]


def test_field_selectors_are_scoped_to_each_card(spark):
    html = "<li kind=a><h3>One</h3><li><h3> Two <a href=/2 title=' @x'>more</a></h3></li></li><li></li><a href=/4>"
    fields = {
        "kind": "@KIND",
        "title": "li > h3",
        "link": "//h3/a/@href",
        "odd": "[title=' @x']",
        "whole": "",
    }
    pages_df = spark.createDataFrame(
        [("u", html), ("none", None), ("other", "<h3>")], PAGES_SCHEMA
    )
    assert select_records(pages_df, "li", fields).collect() == [
        ("u", 1, "a", "One", "/2", "more", "One Two more"),
        ("u", 2, None, "Two more", "/2", "more", "Two more"),
        ("u", 3, None, None, None, None, ""),
    ]
    with pytest.raises(SelectorError, match="plain names"):
        select_records(pages_df, "li", {"it's": "a"})


def test_sql_matches_dataframe_api_without_shuffle(spark, sql, small_dir):
    pages_df = read_table(spark, small_dir, "captures").select("url", "html")
    pages_df.createOrReplaceTempView("some_pages")
    expected = select_elements(pages_df, DEFAULT_SELECTORS).drop("attrs").collect()
    lateral_df = sql(
        """
        WITH asked AS (SELECT * FROM some_pages, LATERAL posexplode(:selectors) AS s(place, text))
        SELECT url, place + 1, m.* EXCEPT (attrs)
        FROM (SELECT url, place, html_matches(html, text) AS found FROM asked), LATERAL inline_outer(found) AS m
        WHERE m.pos IS NOT NULL""",
        {"selectors": list(DEFAULT_SELECTORS)},
    )
    assert_same_rows(lateral_df, expected)
    assert {row.selector_no for row in expected} == set(range(1, 9))
    plan = lateral_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("parse_html(") == 1
    preparsed_query = """
        FROM parse_pages(TABLE(some_pages))
        |> EXTEND parsed_matches(elements, pieces, 'h3 + div, h3 ~ p') AS found
        |> SELECT url, 5, inline(found)
        |> DROP attrs"""
    assert_same_rows(
        sql(preparsed_query), [row for row in expected if row.selector_no == 5]
    )


def test_sql_functions_handle_edge_cases(sql):
    query = """
        SELECT html_text('<p> a <p>b', 'p p'), html_text('<p>a', 'b'), html_text(NULL, 'p'), html_text('<p>a', NULL),
               html_matches('<a rel=x>', '//a')[0].attrs['rel']"""
    assert tuple(sql(query).first()) == ("b", None, None, None, "x")
    with pytest.raises(Exception, match="unsupported selector 'p:hover'"):
        sql("SELECT html_matches('<p>', 'p:hover')").collect()


def test_page_sql_can_reference_any_input_table(spark, small_dir):
    statement = "SELECT count(html_text('<b>' || base_url, 'b')) FROM {sites}"
    assert (
        page_sql(spark, small_dir, statement).first()[0]
        == read_table(spark, small_dir, "sites").count()
    )
