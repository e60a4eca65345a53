"""Harvest paginated journal searches, following links from result pages to journals, updates and call detail pages."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.links import (
    prepend_base_url,
    prepend_base_url_unless_https,
    resolved,
)
from callsift.layouts import portal
from callsift.operators.ordering import keep_first, add_row_numbers
from callsift.operators.paging import parse_page_numbers, find_last_consecutive_page
from callsift.operators.parse import unnest
from callsift.operators.skew import fan_out_join, skew_join, repartition_across_cores
from callsift.plans.harvest.job import ListingJob, union_all
from callsift.workspace import materialize

VISIT_ORDER = ("page_no", "card_pos", "update_pos")


class SearchJob(ListingJob):
    name = "search"
    listing = portal.journal_cards
    extractors = (
        listing,
        portal.updates_button,
        portal.update_cards,
        portal.detail_deadline,
        portal.portal_summary,
    )
    headers = {
        "journal": "Nome do Jornal",
        "journal_link": "Link do Jornal",
        "title": "Título do Update",
        "link": "Link do Update",
        "deadline": "Prazo de Submissão",
        "summary": "Resumo",
    }
    tests_titles = True

    @cached_property
    def result_pages(self) -> DataFrame:
        """Pages with journal cards, keyed by `start_url` and `page_no`, including those pagination does not reach."""
        listings = self.pages.where(F.array_size("journal_cards") > 0)
        return parse_page_numbers(
            listings.select(*self.editions, "url", "journal_cards")
        )

    @cached_property
    def paging_stops(self) -> DataFrame:
        return find_last_consecutive_page(
            self.result_pages, [*self.editions, "start_url"]
        )

    @cached_property
    def journals(self) -> DataFrame:
        """One row per target and reachable journal card, with the URL of the journal's updates page."""
        pages = skew_join(
            self.result_pages, self.paging_stops, [*self.editions, "start_url"], "inner"
        )
        reachable = pages.where(F.col("page_no") <= F.col("pages_read"))
        visits = repartition_across_cores(
            fan_out_join(self.targets, reachable, ["start_url"], "target_id"),
            "target_id",
            "page_no",
        )
        cards = unnest(visits, "journal_cards", "card_pos")
        cards = cards.withColumn(
            "journal_link", prepend_base_url_unless_https("base", F.col("href"))
        ).drop("href")
        return self._follow(
            cards,
            "journal_link",
            self.pages.where(F.isnotnull("updates_button")),
            resolved(F.col("url"), F.col("updates_button.href")).alias("updates_url"),
            F.lit(True).alias("has_button"),
        )

    def store_shared_steps(self) -> None:
        self.journals = materialize(self.journals)

    @cached_property
    def call_cards(self) -> DataFrame:
        """One row per target, journal card and call on that journal's updates page."""
        matcher = self.inputs.call_test
        updates = matcher.calls_on(
            self.pages.select(*self.editions, "url", "update_cards"), "update_cards"
        )
        journal_calls = self._follow(
            self.journals, "updates_url", updates, *matcher.keys, "calls", how="inner"
        )
        return unnest(journal_calls, "calls", "place")

    @cached_property
    def calls(self) -> DataFrame:
        *target_keys, _ = self.key
        cards = self.call_cards.where(F.isnotnull("href")).select(
            *target_keys,
            *VISIT_ORDER,
            "site_id",
            "journal",
            "journal_link",
            "title",
            prepend_base_url("base", "href").alias("link"),
            portal.card_deadline(F.col("teaser")).alias("on_card"),
            F.isnotnull("teaser").alias("has_teaser"),
        )
        # Deduplicate before joining the detail pages; the optimizer would not push this below the join.
        deduplicated = keep_first(cards, [*target_keys, "link"], VISIT_ORDER)
        calls = self._follow(
            add_row_numbers(deduplicated, target_keys, VISIT_ORDER, "pos"),
            "link",
            self.pages.where("has_page"),
            F.col("has_page"),
            F.col("detail_deadline.deadline").alias("on_detail_page"),
            F.col("portal_summary.summary"),
        )
        return calls.withColumns(
            {
                "pos": F.col("pos").cast("int"),
                # A card's teaser takes precedence over the detail page, even if the teaser contains no deadline.
                "deadline": F.when(F.col("has_teaser"), F.col("on_card")).otherwise(
                    F.col("on_detail_page")
                ),
                "lacks_detail_page": F.isnull("has_page"),
            }
        )

    def placeholders(self) -> dict[str, Column | str]:
        return {
            "deadline": F.when(
                F.col("has_teaser"), "Prazo não encontrado na descrição inicial"
            ).otherwise("Prazo não claramente definido"),
            "summary": "Resumo não disponível",
        }

    def issues(self) -> DataFrame:
        pages = self.pages.where("has_page")
        journals = self._follow(
            self.journals,
            "journal_link",
            pages,
            F.col("has_page").alias("has_journal_page"),
        )
        skipped = self._follow(journals, "updates_url", pages, how="left_anti")
        reason = (
            F.when(F.isnull("journal_link"), "no_journal_link")
            .when(F.isnull("has_journal_page"), "no_journal_page")
            .when(F.isnull("has_button"), "no_updates_button")
            .when(F.isnull("updates_url"), "no_updates_href")
            .otherwise("no_updates_page")
        )
        invalid_cards = self.call_cards.where(F.isnull("href"))
        return union_all(
            [
                self._failed_targets(),
                self._issues_of(
                    skipped, "journal", reason, F.col("url"), F.col("card_pos")
                ),
                self._issues_of(
                    invalid_cards,
                    "card",
                    "no_href",
                    F.col("updates_url"),
                    F.col("update_pos"),
                ),
            ]
        )

    def _follow(
        self,
        df: DataFrame,
        link_col: str,
        pages: DataFrame,
        *columns: Column | str,
        how: str = "left"
    ) -> DataFrame:
        """Join `columns` from the page whose URL matches `link_col`."""
        linked_pages = pages.select(
            *self.editions, F.col("url").alias(link_col), *columns
        )
        return skew_join(df, linked_pages, [*self.editions, link_col], how)
