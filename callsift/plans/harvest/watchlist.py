"""Harvest the journal pages in manually maintained watchlists. Repeated entries are not deduplicated."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.layouts import portal
from callsift.operators.ordering import WindowScan, apply_window_scans
from callsift.operators.parse import unnest
from callsift.operators.skew import skew_join
from callsift.plans.harvest.job import HarvestJob, union_all
from callsift.sources.watchlists import extract_watchlist_urls


class WatchlistJob(HarvestJob):
    name = "watchlist"
    tables = ("captures", "crawl_targets", "sites", "watchlists")
    extractors = (portal.journal_name, portal.listed_updates)
    headers = {
        "journal": "Journal",
        "title": "Special Issue Title",
        "link": "Link",
        "deadline": "Submission Deadline",
    }
    tests_titles = True

    @cached_property
    def _lines(self) -> DataFrame:
        return extract_watchlist_urls(self.inputs.watchlists).join(
            self.targets, "target_id"
        )

    @cached_property
    def _visits(self) -> DataFrame:
        """One row per watchlist entry whose page lists calls, with the calls in an array column."""
        journals = self.pages.where("is_ok").select(
            "url", F.col("journal_name").alias("journal"), "listed_updates"
        )
        return skew_join(
            self._lines,
            self.inputs.call_test.calls_on(journals, "listed_updates"),
            "url",
            "inner",
        )

    @cached_property
    def calls(self) -> DataFrame:
        n_calls = F.array_size("calls")
        visits = apply_window_scans(
            self._visits,
            self.key[:-1],
            ["line_no"],
            WindowScan(running_sums={"upto": n_calls}),
        )
        calls = unnest(
            visits.withColumn("earlier", F.col("upto") - n_calls), "calls", "place"
        )
        return calls.withColumns(
            {
                "pos": (F.col("earlier") + F.col("place")).cast("int"),
                "link": prepend_base_url("base", "href"),
                "deadline": portal.listed_deadline(F.col("teaser")),
                "has_teaser": F.isnotnull("teaser"),
            }
        )

    def placeholders(self) -> dict[str, Column | str]:
        return {
            "journal": "Nome do journal não encontrado",
            "deadline": F.when(
                F.col("has_teaser"), "Não há prazo de submissão claramente definido"
            ).otherwise("Não há prazo de submissão"),
        }

    @cached_property
    def list_sizes(self) -> DataFrame:
        """URL count per target. A missing file is treated as an empty watchlist."""
        sizes = (
            extract_watchlist_urls(self.inputs.watchlists)
            .groupBy("target_id")
            .agg(F.count("*").alias("n_urls"))
        )
        sizes = (
            self.targets.select("target_id").join(sizes, "target_id", "left").fillna(0)
        )
        return sizes.withColumn("is_empty", F.col("n_urls") == 0)

    def issues(self) -> DataFrame:
        invalid_cards = unnest(self._visits, "calls", "place").where(F.isnull("href"))
        unmatched_lists = self.inputs.watchlists.join(
            self.targets, "target_id", "left_anti"
        )
        lines = skew_join(
            self._lines, self.pages.select("url", "has_page", "is_ok"), "url"
        )
        has_page = F.col("has_page")
        reason = (
            F.when(has_page, "bad_status")
            .when(~has_page, "no_response")
            .otherwise("not_captured")
        )
        return union_all(
            [
                self._issues_of(
                    self.list_sizes.where("is_empty"),
                    "target",
                    "empty_list",
                    F.lit(None),
                ),
                self._issues_of(
                    unmatched_lists, "list", "no_target", F.col("file_name")
                ),
                self._issues_of(
                    lines.where("is_ok IS NOT TRUE"),
                    "journal",
                    reason,
                    F.col("url"),
                    F.col("line_no"),
                ),
                self._issues_of(
                    invalid_cards, "card", "no_href", F.col("url"), F.col("update_pos")
                ),
            ]
        )

    def side_tables(self) -> dict[str, DataFrame]:
        return super().side_tables() | {"lists": self.list_sizes}
