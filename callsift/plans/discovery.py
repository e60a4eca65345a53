"""Card and CSS selector discovery for sites that have no profile yet."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import HYPERLINK, Node, Page
from callsift.operators.card_mining import blocks, find_cards
from callsift.operators.membership import apply_bloom_prefilter
from callsift.operators.ordering import keep_last
from callsift.operators.pages import CAPTURE_ORDER, is_ok
from callsift.operators.parse import apply_extractors, extractor, parse_pages, unnest
from callsift.operators.skew import skew_join
from callsift.sources.tables import read_table
from callsift.workspace import materialize, materialize_with_count


@extractor()
def card_contents(page: Page) -> Column:
    """Extract the position, tag, text and first href of each element listed in the row's `positions`."""

    def extract_card(card: Node) -> Column:
        href = card.first(HYPERLINK).attr("href")
        return make_struct(
            pos=card.element["pos"],
            tag=card.element["tag"],
            card_text=card.text,
            href=href,
        )

    return F.transform(_get_card_elements(), lambda card: extract_card(page.node(card)))


def card_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated cards on every successfully fetched page without relying on class names, ids or a profile.

    Returns each card's text and first href. Menus, body text, parts of a card and list wrappers are excluded. Duplicate
    cards and cards nested in an unclosed card are included. A site's pages are mined together, but each is parsed only
    once.
    """
    _, listings = _discover_cards(spark, data_dir)
    cards = unnest(
        apply_extractors(listings, card_contents).select("url", "card_contents"),
        "card_contents",
        "place",
    )
    return cards.drop("place")


def card_selectors(
    spark: SparkSession, data_dir: str, min_precision: float = 0.9
) -> DataFrame:
    """Suggest CSS selectors for each site's initial profile, based on its discovered cards.

    A selector is a tag with at most one class. Its `precision` is the fraction of its matches on the site's
    successfully fetched pages that are cards. Each card is assigned the matching selector that covers the most cards
    while meeting `min_precision`, falling back to the most precise one. `n_cards` counts the cards assigned to a selector.
    """

    def count_elements(pages: DataFrame, elements: Column) -> DataFrame:
        counts = (
            pages.select("site_id", F.inline(elements))
            .groupBy("site_id", "tag", "classes")
            .count()
        )
        return counts.withColumn(
            "token",
            F.explode(F.array_union(F.coalesce("classes", F.array()), F.lit([""]))),
        )

    parsed, listings = _discover_cards(spark, data_dir)
    card_counts = materialize(count_elements(listings, _get_card_elements()))
    selector_key = ["site_id", "tag", "token"]
    match_counts = (
        count_elements(parsed, F.col("elements"))
        .groupBy(selector_key)
        .agg(F.sum("count").alias("n_selected"))
    )
    candidates = (
        card_counts.groupBy(selector_key)
        .agg(F.sum("count").alias("n_hits"))
        .join(match_counts, selector_key)
    )
    precision = F.col("n_hits") / F.col("n_selected")
    candidates = candidates.withColumns(
        {"precision": precision, "merit": F.least(precision, F.lit(min_precision))}
    )
    best_selectors = keep_last(
        skew_join(card_counts, candidates, selector_key),
        ["site_id", "tag", "classes"],
        ["merit", "n_hits", "token"],
    )
    selector = F.concat_ws(
        ".",
        _escape_css_identifier("tag"),
        F.nullif(_escape_css_identifier("token"), F.lit("")),
    ).alias("selector")
    return best_selectors.groupBy("site_id", selector, "precision").agg(
        F.sum("count").alias("n_cards")
    )


def _discover_cards(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse and return all successfully fetched pages, and the subset that has cards, with their `positions`.

    Only the pages with cards are shuffled again.
    """
    captures = read_table(spark, data_dir, "captures").select(
        "url", "site_id", *CAPTURE_ORDER, "status", "html"
    )
    pages = (
        keep_last(captures, ["url"], CAPTURE_ORDER)
        .where(is_ok())
        .select("url", "site_id", "html")
    )
    parsed = materialize(parse_pages(pages))
    cards = find_cards(
        unnest(apply_extractors(parsed, blocks), "blocks", "place").drop("place")
    )
    card_positions, n_pages = materialize_with_count(
        cards.groupBy("url").agg(F.collect_list("pos").alias("positions"))
    )
    return parsed, apply_bloom_prefilter(parsed, card_positions, "url", n_pages).join(
        card_positions, "url"
    )


def _get_card_elements() -> Column:
    return F.transform("positions", lambda pos: F.get("elements", pos - 1))


def _escape_css_identifier(name: str) -> Column:
    """Escape column `name` as a CSS identifier: backslash-escape punctuation and hex-escape a leading digit."""
    return F.regexp_replace(
        F.regexp_replace(name, r"[\p{Punct}&&[^_-]]|^-", r"\\$0"), "^[0-9]", r"\\3$0 "
    )
