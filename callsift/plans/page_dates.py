"""Extract the dates mentioned in a page's own text as calendar dates with their surrounding context."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift.functions.arrays import let
from callsift.functions.blocks import extract_labelled_blocks, insert_layout_markers
from callsift.functions.free_dates import (
    DATE_MATCHER,
    extract_date_mentions,
    parse_date_parts,
    may_contain_numeric_date,
    extract_context_terms,
    format_context,
)
from callsift.functions.nodes import Page, Selector
from callsift.layouts import homepage, portal
from callsift.operators.membership import add_bloom_match_flag
from callsift.operators.ordering import keep_last
from callsift.operators.pages import CAPTURE_ORDER
from callsift.operators.parse import extract, extractor, unnest
from callsift.operators.skew import skew_join
from callsift.plans.cards import CARD_TYPES
from callsift.workspace import materialize, materialize_with_count

# A date without a year is assumed to fall at most this many months before its page's fetch date.
MAX_LOOKBACK_MONTHS = 3
# The only term that is not derived from the text around a date.
NEXT_DATE = "the page's next date"

# Text in these elements belongs to other calls or is struck through.
_EXCLUDED_SELECTORS = (
    *(card for card, _ in CARD_TYPES.values()),
    portal.UPDATES_LIST,
    homepage.SECTION,
    *(Selector(tag) for tag in ("del", "s", "strike")),
    Selector("span", attr="data-struck"),
)
_STRIKETHROUGH_PATTERN = r"(?i)<span(?=\s[^<>]*line-through)"


@extractor()
def mentioned_dates(page: Page) -> Column:
    """Extract all dates from a page's own text, or null if it has no digits. Requires layout markers in the HTML."""
    page_text = page.text_outside(_EXCLUDED_SELECTORS)
    return let(
        page_text,
        lambda text: F.when(
            text.rlike("[0-9]"),
            extract_date_mentions(extract_labelled_blocks(text, DATE_MATCHER)),
        ),
    )


def extract_page_dates(
    captures: DataFrame, with_wording: bool = False, wanted: DataFrame | None = None
) -> DataFrame:
    """Return one row per date mention on each current page, with context `terms` for classification.

    Cards of other calls are skipped. A missing year is inferred from the fetch date, and a missing day defaults to the
    end of the month. The day/month order of dates like 05/06/2025 is inferred per site. Invalid dates are dropped.
    `with_wording` adds the readable `wording` that the terms come from. `wanted` filters the result to the URLs in its
    `url` column; the day/month order is still inferred from all pages.
    """
    if wanted is not None:
        wanted, n_wanted = materialize_with_count(wanted.select("url").distinct())
        captures = _prune_unneeded_html(captures, wanted, n_wanted)
    context_cols = {"terms": extract_context_terms()} | (
        {"wording": format_context()} if with_wording else {}
    )
    marked_html = F.regexp_replace(
        insert_layout_markers(F.col("html")), _STRIKETHROUGH_PATTERN, "$0 data-struck"
    )
    latest = keep_last(
        captures.select("url", "site_id", *CAPTURE_ORDER, "html"),
        ["url"],
        CAPTURE_ORDER,
    )
    mentions = materialize(
        unnest(
            extract(latest.withColumn("html", marked_html), mentioned_dates),
            "mentioned_dates",
            "place",
        )
        .withColumns(context_cols | {"numbers": parse_date_parts(F.col("written"))})
        .select(
            "url",
            "site_id",
            F.to_date("fetched_at").alias("fetch_day"),
            "place",
            "written",
            *context_cols,
            "numbers.*",
        )
    )
    site_formats = (
        mentions.where("may_swap")
        .groupBy("site_id", "may_swap")
        .agg(
            (F.count_if(F.col("month") > 12) > F.count_if(F.col("day") > 12)).alias(
                "month_first"
            )
        )
    )
    if wanted is not None:
        mentions = mentions.join(wanted, "url", "left_semi")
    dates = skew_join(mentions, site_formats, ["site_id", "may_swap"]).withColumn(
        "due_date", _impute_date()
    )
    next_date = F.min(
        F.when(F.col("due_date") >= F.col("fetch_day"), F.col("due_date"))
    ).over(Window.partitionBy("url"))
    next_date_terms = F.when(
        F.col("due_date") == next_date, F.lit([NEXT_DATE])
    ).otherwise(F.array())
    return (
        dates.where(F.isnotnull("due_date"))
        .withColumn("terms", F.concat("terms", next_date_terms))
        .select(
            "url",
            "place",
            "written",
            "due_date",
            F.when(F.isnull("day"), "month").otherwise("day").alias("precision"),
            F.isnull("year").alias("year_completed"),
            *context_cols,
        )
    )


def _prune_unneeded_html(
    captures: DataFrame, wanted: DataFrame, n_wanted: int
) -> DataFrame:
    """Null out `html` unless the URL may be in `wanted` or the page may help infer its site's day/month order."""
    is_needed = F.col("may_be_wanted") | may_contain_numeric_date(F.col("html"))
    captures = add_bloom_match_flag(captures, wanted, "url", n_wanted, "may_be_wanted")
    return captures.withColumn("html", F.when(is_needed, F.col("html")))


def _impute_date() -> Column:
    month, day = F.col("month"), F.col("day")
    should_swap = F.col("may_swap") & (
        (month > 12) | (F.col("month_first") & (day <= 12))
    )
    month, day = F.when(should_swap, day).otherwise(month), F.when(
        should_swap, month
    ).otherwise(day)
    earliest = F.add_months("fetch_day", -MAX_LOOKBACK_MONTHS)
    is_next_year = month * 100 + day < F.month(earliest) * 100 + F.day(earliest)
    year = F.coalesce("year", F.year(earliest) + is_next_year.cast("int"))
    date = F.concat_ws("-", year, month, F.coalesce(day, F.lit(1))).try_cast("date")
    return F.when(
        year.between(1900, 2999), F.when(day.isNull(), F.last_day(date)).otherwise(date)
    )
