"""Page-level extraction, independent of crawl targets: update cards, deadlines, summaries and malformed cards."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.links import prepend_base_url, resolved
from callsift.functions.nodes import Node, Page, Selector
from callsift.functions.text import is_blank
from callsift.layouts import board, catalog, library, portal
from callsift.operators.pages import get_current_pages, with_base_url
from callsift.operators.parse import extractor, unnest, unnest_non_null
from callsift.operators.skew import skew_join
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

# Maps each card type to its selector and the selector path from the card to the anchor that a harvest requires.
CARD_TYPES = {
    "journal": (portal.JOURNAL_CARD, [portal.JOURNAL_HEADING, Selector("a")]),
    "update": (portal.UPDATE_CARD, [portal.UPDATE_LINK]),
    "catalog": (catalog.CARD, [catalog.LINK]),
    "board": (board.POST, [board.TITLE, Selector("a")]),
    "library": (library.ITEM, [library.HEADING, Selector("a")]),
}


def build_update_feed(pages: DataFrame) -> DataFrame:
    """Explode `update_cards` into one row per card and add `is_call`, `deadline` and `deadline_status`."""
    cards = unnest(pages, "update_cards", "card_pos").withColumns(
        {
            "is_call": portal.is_call(F.col("title")),
            "deadline": portal.card_deadline(F.col("teaser")),
        }
    )
    return cards.withColumn(
        "deadline_status", portal.deadline_status(F.col("teaser"), F.col("deadline"))
    )


def update_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feed of cards from all journal update pages, flagging calls and extracting their deadlines."""
    cards = build_update_feed(
        get_current_pages(read_table(spark, data_dir, "captures"), portal.update_cards)
    )
    return cards.select(
        "url", "card_pos", "title", "href", "is_call", "deadline", "deadline_status"
    )


def detail_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the submission deadline out of the running text of every journal detail page."""
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), portal.detail_deadline
    )
    return unnest_non_null(pages.select("url", "detail_deadline"), "detail_deadline")


def portal_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize journal detail pages in 500 characters, skipping labels and falling back to any paragraphs."""
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), portal.portal_summary
    )
    return unnest_non_null(pages.select("url", "portal_summary"), "portal_summary")


def catalog_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pages of catalog sites in 500 characters, dropping paragraphs about editors and contacts."""
    catalog_sites = read_table(spark, data_dir, "sites").where(
        F.col("layout") == "catalog"
    )
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), catalog.catalog_summary
    )
    summaries = pages.join(catalog_sites, "site_id", "left_semi").select(
        "url", "catalog_summary.*"
    )
    return summaries.withColumn(
        "summary", catalog.format_summary(F.col("summary"), F.col("origin"))
    )


@extractor(*(card for card, _ in CARD_TYPES.values()))
def faulty_cards(page: Page) -> Column:
    """Extract malformed cards of all types, each with its position among the page's cards of the same type."""

    def validate_cards(
        card_type: str, selector: Selector, anchor_path: Sequence[Selector]
    ) -> Column:
        def detect_fault(card: Node) -> Column:
            return reduce(Node.first, anchor_path, card).read(
                lambda anchor: F.when(~anchor.exists, "no_anchor")
                .when(anchor.attr("href").isNull(), "no_href")
                .when(is_blank(anchor.attr("href")), "blank_href")
                .when(card.has(selector), "swallows_card")
            )

        def build_fault_record(element: Column, index: Column) -> Column:
            card = page.node(element)
            location = {"card_type": F.lit(card_type), "card_pos": index + 1}
            return let(
                detect_fault(card),
                lambda fault: F.when(
                    fault.isNotNull(),
                    make_struct(**location, fault=fault, card_text=card.text),
                ),
            )

        return F.transform(page.all(selector), build_fault_record)

    return F.filter(
        F.concat(
            *(
                validate_cards(name, *selectors)
                for name, selectors in CARD_TYPES.items()
            )
        ),
        F.isnotnull,
    )


def card_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed cards that would fail or corrupt a harvest, recording the first fault of each."""
    pages = get_current_pages(read_table(spark, data_dir, "captures"), faulty_cards)
    faults = pages.select("url", F.inline_outer("faulty_cards")).where(
        F.isnotnull("fault")
    )
    return write_table(faults, resolve_output_folder(spark, output, "card-quarantine"))


@extractor(portal.UPDATE_LINK, catalog.LINK, library.HEADING)
def prefixed_hrefs(page: Page) -> Column:
    """Extract the distinct hrefs that at least one report prefixes with the site's base URL."""

    def get_href(anchor: Node) -> Column:
        return anchor.attr("href")

    heading_hrefs = F.flatten(
        page.each(
            library.HEADING, lambda heading: heading.each(Selector("a"), get_href)
        )
    )
    return F.array_distinct(
        F.concat(
            page.each(portal.UPDATE_LINK, get_href),
            page.each(catalog.LINK, get_href),
            heading_hrefs,
        )
    )


def link_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report links broken by naive base URL prefixing, resolve them, and flag the fixes that recover a page."""
    pages = get_current_pages(read_table(spark, data_dir, "captures"), prefixed_hrefs)
    pages = materialize(pages.select("url", "site_id", "prefixed_hrefs"))
    hrefs = pages.select("url", "site_id", F.explode("prefixed_hrefs").alias("href"))
    links = with_base_url(
        hrefs.where(~is_blank("href")), read_table(spark, data_dir, "sites")
    ).withColumns(
        {
            "report_link": prepend_base_url("base", "href"),
            "proper_link": resolved(F.col("url"), F.col("href")),
        }
    )
    broken_links = links.where(F.col("report_link") != F.col("proper_link"))
    for link_col in ("report_link", "proper_link"):
        broken_links = skew_join(
            broken_links,
            pages.select(
                F.col("url").alias(link_col), F.lit(True).alias(f"at_{link_col}")
            ),
            link_col,
        )
    recovers_page = F.isnotnull("at_proper_link") & F.isnull("at_report_link")
    return broken_links.select(
        "url",
        "href",
        "report_link",
        "proper_link",
        recovers_page.alias("recovers_page"),
    )
