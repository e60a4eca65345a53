"""Keyword matchers that identify which journal updates are calls."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.layouts import portal
from callsift.operators.keywords import match_titles
from callsift.operators.parse import unnest


@dataclass(frozen=True)
class KeywordMatcher:
    """Classify an update as a call if its title contains any of the keywords (case-insensitive)."""

    keywords: Sequence[str] = portal.CALL_KEYWORDS
    keys: ClassVar[tuple[str, ...]] = ()

    def calls_on(self, pages: DataFrame, updates_col: str) -> DataFrame:
        """Return pages with calls, replacing `updates_col` with an array of `calls`, each with its `update_pos`."""
        calls = portal.filter_calls(F.col(updates_col), self.keywords)
        return (
            pages.withColumn("calls", calls)
            .where(F.array_size("calls") > 0)
            .drop(updates_col)
        )


@dataclass(frozen=True)
class KeywordSetMatcher:
    """Match updates against a table of saved title filters, producing separate results for each `set_id`."""

    sets: DataFrame
    keys: ClassVar[tuple[str, ...]] = ("set_id",)

    def calls_on(self, pages: DataFrame, updates_col: str) -> DataFrame:
        """Return one row per page and keyword set with calls. Titles are matched once, not once per target."""
        matched = match_titles(unnest(pages, updates_col, "update_pos"), self.sets)
        # Each group comes from a single page, which bounds the size of the collected list.
        calls = F.sort_array(
            F.collect_list(F.struct("update_pos", "title", "href", "teaser"))
        )
        return matched.groupBy(*pages.drop(updates_col).columns, "set_id").agg(
            calls.alias("calls")
        )
