"""Site-agnostic extraction of elements, paragraphs, links and article fields from pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import resolved
from callsift.functions.text import strip
from callsift.layouts import generic
from callsift.operators.pages import get_current_html, get_current_pages
from callsift.operators.parse import extract, parse_pages, unnest
from callsift.operators.skew import ensure_min_parallelism, skew_join
from callsift.selectors.matching import select_elements, select_records
from callsift.selectors.sql import register_functions
from callsift.sources.sinks import write_table
from callsift.sources.tables import SCHEMAS, read_table
from callsift.workspace import materialize, resolve_output_folder

DEFAULT_SELECTORS = (
    "li.publication",
    ".app-journal-masthead__title",
    "//a[@data-test='view-all-updates-button']",
    "main > div p:first-child",
    "h3 + div, h3 ~ p",
    "#main a[href^='https']:not(.is-external)",
    "//li[.//strong]/div[2]",
    "//div[contains(.,'Submission')]/preceding-sibling::h3/a",
)
CATALOG_CARD = "li.publication"
CATALOG_FIELDS = (
    "title=span.anchor-text",
    "href=a.anchor @href",
    "deadline=//div[contains(., 'Submission deadline:')]/strong",
)
MENU_LINKS_SQL = """
SELECT page_id, title, link.match_no AS link_no, link.element_text AS link_text, link.href
FROM (SELECT page_id, html_text(html, '//title') AS title, html_matches(html, 'nav a[href]') AS links FROM {pages}),
     LATERAL inline_outer(links) AS link
WHERE link.pos IS NOT NULL
"""


def page_elements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse every page, store the result with all attributes and text, and return one row per element.

    `apply_extractors` runs new extractors on the stored table without reparsing.
    """
    parsed = parse_pages(get_current_html(read_table(spark, data_dir, "captures")))
    stored = write_table(parsed, resolve_output_folder(spark, output, "parsed-pages"))
    return stored.select("url", F.inline("elements")).select(
        "url",
        "pos",
        F.nullifzero("parent_pos").alias("parent_pos"),
        "depth",
        "tag",
        F.array_join("classes", " ").alias("classes"),
        F.col("attrs")["id"].alias("element_id"),
        "n_descendants",
    )


def selector_matches(
    spark: SparkSession, data_dir: str, selectors: Sequence[str] = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract matching elements from every page. Selectors starting with '/' are XPath; the rest are CSS.

    Matches are deduplicated per selector. An invalid selector raises an error that names it.
    """
    pages = get_current_html(read_table(spark, data_dir, "captures")).select(
        "url", "html"
    )
    matches = select_elements(pages, selectors)
    return matches.select(
        "selector_no", "url", "pos", "match_no", "tag", "element_text", "href"
    )


def selector_records(
    spark: SparkSession,
    data_dir: str,
    card: str = CATALOG_CARD,
    fields: Sequence[str] = CATALOG_FIELDS,
) -> DataFrame:
    """Extract records from any listing, given a `card` selector and `fields` as name=selector, in CSS or XPath.

    Returns one row per page and card. A selector ending in @name extracts that attribute instead of the text.
    """
    pages = get_current_html(read_table(spark, data_dir, "captures")).select(
        "url", "html"
    )
    return select_records(
        pages, card, dict(field.partition("=")[::2] for field in fields)
    )


def paragraph_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every paragraph of every page in the three text formats that the harvest jobs use."""
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), generic.paragraphs
    )
    return unnest(pages, "paragraphs", "pos").select(
        "url", "pos", "raw_text", strip("raw_text").alias("plain_text"), "glued_text"
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and resolve the links on every page, and flag those that point to a captured page."""
    pages = get_current_pages(read_table(spark, data_dir, "captures"), generic.anchors)
    pages = materialize(pages.select("url", "has_page", "anchors"))
    anchors = unnest(pages.drop("has_page"), "anchors", "pos").withColumn(
        "link", resolved(F.col("url"), F.col("href"))
    )
    links = skew_join(
        anchors, pages.select(F.col("url").alias("link"), "has_page"), "link"
    )
    return links.select(
        "url",
        "pos",
        "href",
        "anchor_text",
        "link",
        F.isnotnull("has_page").alias("has_page"),
    )


def web_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, heading, article, advertisement, footer and links from pages of sites with no profile yet."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    return extract(ensure_min_parallelism(pages), generic.article_fields).select(
        "page_id", "article_fields.*"
    )


def page_sql(
    spark: SparkSession, data_dir: str, statement: str = MENU_LINKS_SQL
) -> DataFrame:
    """Run a Spark SQL statement that queries HTML with selectors. The default extracts page titles and menu links.

    The statement references input tables in braces, e.g. {captures}, and may call the functions in `selectors.sql`.
    """
    register_functions(spark)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in SCHEMAS
        if f"{{{name}}}" in statement
    }
    return spark.sql(statement, **tables)
