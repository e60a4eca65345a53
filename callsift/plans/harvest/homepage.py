"""Harvest of the open special issues on journals' own home pages."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.layouts import homepage
from callsift.operators.parse import Extractor
from callsift.plans.harvest.job import ListingJob


class HomepageJob(ListingJob):
    name = "homepage"
    tables = ("captures", "crawl_targets")
    listing = homepage.special_issues
    extractors = (listing,)
    href_field = "link"
    needs_ok_page = True
    headers = {"title": "Title", "link": "Link", "deadline": "Deadline"}

    @classmethod
    def card_marks(cls) -> Extractor:
        """Return the full listing extractor, since a paragraph's content determines whether it is a card."""
        return cls.listing

    @cached_property
    def calls(self) -> DataFrame:
        return self.entry_cards

    def placeholders(self) -> dict[str, Column | str]:
        return {"deadline": "No deadline"}

    @classmethod
    def printed_record(cls) -> Column:
        return F.concat_ws(
            "",
            F.lit("Title: "),
            "title",
            F.lit("\nLink: "),
            "link",
            F.lit("\n"),
            "deadline",
        )
