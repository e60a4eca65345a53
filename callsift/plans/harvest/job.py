"""Base classes and shared helpers for the six harvest jobs.

A job joins its targets to pages whose fields have already been extracted, so no job processes HTML. It produces typed
calls, with nulls for missing values, and issues, which record what was skipped and why. The user-facing report is a
final projection of the calls that replaces nulls with placeholders.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.parse import Extractor, unnest
from callsift.operators.skew import fan_out_join, skew_join
from callsift.plans.harvest.call_tests import KeywordMatcher, KeywordSetMatcher

CALL_KEY = ("target_id", "pos")
CALL_FIELDS = (
    "journal",
    "journal_link",
    "kind",
    "title",
    "link",
    "deadline",
    "summary",
    "details",
)


@dataclass(frozen=True)
class HarvestInputs:
    """Job inputs: `targets` include their site's `base` URL; `pages` are the latest captures with extracted columns.

    `editions` lists the columns that identify an archive snapshot. Search and catalog jobs process all snapshots at
    once. Catalog targets must also have these columns, with one row per requested snapshot.
    """

    targets: DataFrame
    pages: DataFrame
    watchlists: DataFrame | None = None
    call_test: KeywordMatcher | KeywordSetMatcher = KeywordMatcher()
    editions: Sequence[str] = ()


class HarvestJob:
    name: ClassVar[str]
    tables: ClassVar[Sequence[str]] = ("captures", "crawl_targets", "sites")
    extractors: ClassVar[Sequence[Extractor]]
    # Maps each report column to its output header, in column order.
    headers: ClassVar[dict[str, str]]
    tests_titles: ClassVar[bool] = False

    def __init__(self, inputs: HarvestInputs) -> None:
        self.inputs = inputs
        self.editions = list(inputs.editions)
        self.key = (
            *self.editions,
            *(inputs.call_test.keys if self.tests_titles else ()),
            *CALL_KEY,
        )
        self.pages = inputs.pages
        self.targets = inputs.targets.where(F.col("job") == self.name)

    @property
    def calls(self) -> DataFrame:
        """Calls with `target_id`, `site_id`, `pos`, the report columns and any columns the placeholders need."""
        raise NotImplementedError

    def placeholders(self) -> dict[str, Column | str]:
        """Return the values that replace nulls in the report, keyed by column name."""
        raise NotImplementedError

    def issues(self) -> DataFrame:
        raise NotImplementedError

    def store_shared_steps(self) -> None:
        """Materialize any expensive intermediate results shared by the calls and the issues."""

    def side_tables(self) -> dict[str, DataFrame]:
        """Return the auxiliary tables written alongside the report."""
        return {"issues": self.issues()}

    @classmethod
    def printed_record(cls) -> Column | None:
        """Return an expression that formats a report row as text, or None if the job has no text output."""
        return None

    def report(self) -> DataFrame:
        filled_cols = {
            name: F.coalesce(name, F.lit(placeholder))
            for name, placeholder in self.placeholders().items()
        }
        return self.calls.withColumns(filled_cols).select(*self.key, *self.headers)

    def _issues_of(
        self,
        df: DataFrame,
        scope: str,
        reason: Column | str,
        url: Column,
        card_pos: Column | None = None,
    ) -> DataFrame:
        return df.select(
            "target_id",
            F.lit(self.name).alias("job"),
            F.lit(scope).alias("scope"),
            F.lit(reason).alias("reason"),
            url.cast("string").alias("url"),
            F.lit(card_pos).cast("int").alias("card_pos"),
        )


class ListingJob(HarvestJob):
    """Base class for jobs whose targets start at a single listing page of cards."""

    listing: ClassVar[Extractor]
    href_field: ClassVar[str] = "href"
    needs_ok_page: ClassVar[bool] = False

    @classmethod
    def card_marks(cls) -> Extractor:
        """Return a lightweight extractor that emits True per card, to count cards without extracting their fields."""
        [card_selector] = cls.listing.only_with
        return cls.listing.read_by(
            lambda page: page.each(card_selector, lambda _: F.lit(True))
        )

    @cached_property
    def _entries(self) -> DataFrame:
        return self.targets.withColumn("url", entry_url())

    @cached_property
    def _listings(self) -> DataFrame:
        valid_pages = self.pages.where("is_ok" if self.needs_ok_page else "has_page")
        return valid_pages.where(F.array_size(self.listing.name) > 0).select(
            *self.editions, "url", self.listing.name
        )

    @cached_property
    def entry_cards(self) -> DataFrame:
        """One row per target and card on its entry page, with the card's position in `pos`."""
        target_listings = fan_out_join(
            self._entries, self._listings, [*self.editions, "url"], "target_id"
        )
        return unnest(target_listings, self.listing.name, "pos")

    def issues(self) -> DataFrame:
        cards_without_href = unnest(self._listings, self.listing.name, "pos").where(
            F.isnull(self.href_field)
        )
        target_cards = skew_join(
            self._entries, cards_without_href.select("url", "pos"), "url", "inner"
        )
        card_issues = self._issues_of(
            target_cards, "card", "no_href", F.col("url"), F.col("pos")
        )
        return self._failed_targets().unionByName(card_issues)

    def _failed_targets(self) -> DataFrame:
        failed = get_entry_outcomes(self.targets, self.pages, [type(self)]).where(
            F.col("outcome") != "ok"
        )
        return self._issues_of(failed, "target", F.col("outcome"), F.col("url"))


def get_entry_outcomes(
    targets: DataFrame, pages: DataFrame, jobs: Sequence[type[ListingJob]]
) -> DataFrame:
    """Return one row per target of `jobs` with the first check its entry page fails, or 'ok' and its card count."""
    job_names = [job.name for job in jobs]
    card_counts = F.map_from_arrays(
        F.lit(job_names), F.array(*(F.array_size(job.listing.name) for job in jobs))
    )
    latest = pages.select(
        "url",
        "status",
        "fetched_at",
        "has_page",
        "is_ok",
        card_counts.alias("cards_by_job"),
    )
    n_cards = F.col("cards_by_job")[F.col("job")]
    outcome = (
        F.when(F.isnull("url"), "no_url")
        .when(F.isnull("fetched_at"), "not_captured")
        .when(~F.col("has_page"), "no_response")
        .when(
            ~F.col("is_ok")
            & F.col("job").isin([job.name for job in jobs if job.needs_ok_page]),
            "bad_status",
        )
        .when(n_cards.isNull(), "no_section")
        .when(n_cards == 0, "no_cards")
        .otherwise("ok")
    )
    entries = (
        targets.where(F.col("job").isin(job_names))
        .withColumn("url", entry_url())
        .join(latest, "url", "left")
    )
    n_valid_cards = F.when(outcome == "ok", n_cards).otherwise(0).cast("long")
    return entries.select(
        "target_id",
        "job",
        outcome.alias("outcome"),
        n_valid_cards.alias("n_cards"),
        "status",
        "fetched_at",
        "url",
    )


def entry_url() -> Column:
    """Return the first URL that a target requests. For searches, page number 1 is appended to `start_url`."""
    return F.when(
        F.col("job") == "search", F.concat("start_url", F.lit("1"))
    ).otherwise(F.col("start_url"))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
