"""Harvest every post from society boards, without a keyword filter."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.layouts import board
from callsift.plans.harvest.job import ListingJob


class BoardJob(ListingJob):
    name = "board"
    tables = ("captures", "crawl_targets")
    listing = board.board_posts
    extractors = (listing,)
    href_field = "link"
    needs_ok_page = True
    headers = {
        "kind": "Tipo",
        "title": "Título",
        "link": "Link",
        "summary": "Resumo",
        "deadline": "Deadline",
    }

    @cached_property
    def calls(self) -> DataFrame:
        return self.entry_cards

    def placeholders(self) -> dict[str, Column | str]:
        return {
            "kind": "No type",
            "title": "No title",
            "link": F.when(~F.col("has_anchor"), "No link"),
            "summary": "No summary",
            "deadline": "No deadline",
        }

    @classmethod
    def printed_record(cls) -> Column:
        return F.concat_ws(
            "\n",
            *(
                F.concat_ws("", F.lit(f"{header}: "), name)
                for name, header in cls.headers.items()
            ),
        )
