"""Harvest every call listed in publisher catalogs, with a summary from its detail page."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.layouts import catalog
from callsift.operators.skew import skew_join
from callsift.plans.harvest.job import ListingJob


class CatalogJob(ListingJob):
    name = "catalog"
    listing = catalog.catalog_cards
    extractors = (listing, catalog.catalog_summary)
    headers = {
        "title": "Título",
        "journal": "Revista",
        "deadline": "Submission Deadline",
        "link": "Link",
        "summary": "Resumo",
    }

    @cached_property
    def calls(self) -> DataFrame:
        details = self.pages.where("has_page").select(
            *self.editions, F.col("url").alias("link"), "catalog_summary.*"
        )
        cards = self.entry_cards.withColumn("link", prepend_base_url("base", "href"))
        calls = skew_join(cards, details, [*self.editions, "link"])
        return calls.withColumn(
            "lacks_detail_page", F.isnotnull("link") & F.isnull("origin")
        )

    def placeholders(self) -> dict[str, Column | str]:
        return {
            "title": "Título não encontrado",
            "journal": "Revista não encontrada",
            "deadline": "Data não encontrada",
            "link": "Link não encontrado",
            "summary": F.when(
                F.col("lacks_detail_page"), "Erro ao acessar o link"
            ).otherwise(catalog.format_summary(F.col("summary"), F.col("origin"))),
        }
