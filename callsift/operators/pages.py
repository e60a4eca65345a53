"""Derive pages from the capture archive.

Captures are ordered by `fetched_at`, then `capture_id`. A URL's current page is its latest capture, provided that
capture has HTML; there is no fallback to older captures. A capture is OK if it has status 200 and HTML. Rows with the
same `capture_id` are duplicates.

Captures are always selected by aggregation, never by a window. With map-side partial aggregation, even a URL that
accounts for a third of the archive shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.ordering import keep_last
from callsift.operators.parse import Extractor, extract, build_html_prefilter
from callsift.operators.skew import ensure_min_parallelism

CAPTURE_ORDER = ("fetched_at", "capture_id")


def is_ok() -> Column:
    return F.col("status").eqNullSafe(200) & F.isnotnull("html")


def outcome_columns() -> list[Column | str]:
    flags = [F.isnotnull("html").alias("has_page"), is_ok().alias("is_ok")]
    return ["url", "site_id", *CAPTURE_ORDER, "status", "redirect_to", *flags]


def get_latest_captures(
    captures: DataFrame, *extractors: Extractor, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest capture's outcome for each URL (and `within` columns), plus one column per extractor.

    HTML is shuffled only if it passes the extractors' prefilter, and parsed only for the latest captures.
    """
    keys = [*within, "url"]
    if not extractors:
        return keep_last(
            captures.select(*within, *outcome_columns()), keys, CAPTURE_ORDER
        )
    html = F.when(build_html_prefilter(extractors), F.col("html")).alias("html")
    return extract(
        keep_last(
            captures.select(*within, *outcome_columns(), html), keys, CAPTURE_ORDER
        ),
        *extractors
    )


def get_current_pages(captures: DataFrame, *extractors: Extractor) -> DataFrame:
    """Return the result of `get_latest_captures` for URLs whose latest capture has HTML."""
    return get_latest_captures(captures, *extractors).where("has_page")


def get_current_html(captures: DataFrame) -> DataFrame:
    """Return the `url`, `site_id`, `capture_id` and `html` of every current page."""
    latest = keep_last(
        captures.select("url", "site_id", *CAPTURE_ORDER, "html"),
        ["url"],
        CAPTURE_ORDER,
    )
    return latest.where(F.isnotnull("html")).drop("fetched_at")


def extract_from_captures(
    captures: DataFrame, extractor: Extractor, *columns: str
) -> DataFrame:
    """Return `columns` and the extractor's column for every capture that passes the prefilter, including duplicates.

    The HTML is parsed in the scan stage to avoid shuffling it; deduplicating the much smaller result is cheaper.
    """
    return extract(
        ensure_min_parallelism(
            captures.where(build_html_prefilter([extractor])).select(*columns, "html")
        ),
        extractor,
    )


def with_base_url(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `base`, the base URL of the row's site, or an empty string if the site is unknown."""
    base_urls = sites.select("site_id", F.col("base_url").alias("base"))
    return df.join(base_urls, "site_id", "left").withColumn(
        "base", F.coalesce("base", F.lit(""))
    )
