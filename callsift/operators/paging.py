"""Paginated listings: page n's URL is a prefix followed by n, and pagination stops at the first page without cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cap for page numbers that would overflow a 64-bit integer; pagination stops long before reaching it.
_MAX_PAGE_NO = 2**62


def parse_page_numbers(pages: DataFrame) -> DataFrame:
    """Return one row for each way to split a page's `url` into `start_url` + `page_no`.

    A prefix may itself end in digits, so '...=120' is page 120 of '...=' and page 20 of '...=1'. Enumerating these few
    splits turns a prefix match into an equi-join.
    """
    n_digits = F.length(F.regexp_extract(F.reverse("url"), "^[0-9]*", 0))
    candidates = pages.where(n_digits > 0).withColumn(
        "_width", F.explode_outer(F.sequence(F.lit(1), n_digits))
    )
    suffix = F.right("url", "_width")
    split_cols = {
        "start_url": F.left("url", F.length("url") - F.col("_width")),
        "page_no": F.least(suffix.try_cast("long"), F.lit(_MAX_PAGE_NO)),
    }
    return (
        candidates.where(~suffix.startswith("0")).withColumns(split_cols).drop("_width")
    )


def find_last_consecutive_page(
    numbered_pages: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `pages_read` for each listing that has a page 1: the largest n such that pages 1 to n are all present.

    Each page emits its own number and its successor's. The lowest number emitted only as a successor is the first gap,
    which two aggregations find without sorting a listing's pages in a single task.
    """
    exploded = numbered_pages.select(
        *keys,
        F.posexplode(F.array("page_no", F.col("page_no") + 1)).alias("step", "number")
    )
    gap_flags = exploded.groupBy(*keys, "number").agg(
        (F.min("step") == 1).alias("is_gap")
    )
    listings = gap_flags.groupBy(*keys).agg(
        F.min("number").alias("first_page"),
        (F.min(F.when(F.col("is_gap"), F.col("number"))) - 1).alias("pages_read"),
    )
    return listings.where(F.col("first_page") == 1).drop("first_page")
