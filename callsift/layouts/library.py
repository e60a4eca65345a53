"""Extractors for online libraries: a single, very long search results page listing special-issue collections."""

from pyspark.sql import Column

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import HYPERLINK, Page, Selector
from callsift.operators.parse import extractor

ITEM = Selector("li", "search__item")
HEADING = Selector("h3", "meta__title")
VOLUME = Selector("p", "volume-issue")


@extractor(ITEM)
def library_items(page: Page) -> Column:
    """Extract the collections from a listing page. The journal name comes from each item's second link."""
    return page.each(
        ITEM,
        lambda item: make_struct(
            journal=item.nth(HYPERLINK, 2).text,
            title=item.first(HEADING).text,
            href=item.first(HEADING).first(HYPERLINK).attr("href"),
            details=item.first(VOLUME).text,
        ),
    )
