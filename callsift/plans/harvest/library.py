"""Harvest every collection from an online library's single, unpaginated result page."""

from functools import cached_property

from pyspark.sql import Column, DataFrame

from callsift.functions.links import prepend_base_url
from callsift.layouts import library
from callsift.plans.harvest.job import ListingJob


class LibraryJob(ListingJob):
    name = "library"
    listing = library.library_items
    extractors = (listing,)
    headers = {
        "journal": "Revista",
        "title": "Titulo",
        "link": "Link",
        "details": "detalhes",
    }

    @cached_property
    def calls(self) -> DataFrame:
        return self.entry_cards.withColumn("link", prepend_base_url("base", "href"))

    def placeholders(self) -> dict[str, Column | str]:
        return {
            "journal": "Revista não encontrada",
            "title": "Título não encontrado",
            "link": "Link não encontrado",
            "details": "Data não encontrada",
        }
