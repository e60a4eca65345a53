"""Site-independent page extractors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.links import resolved
from callsift.functions.nodes import HYPERLINK, Page, Selector
from callsift.operators.parse import extractor


@extractor()
def content(page: Page) -> Column:
    """Extract the full text of the page."""
    return page.text


@extractor()
def paragraphs(page: Page) -> Column:
    return page.each(
        Selector("p"),
        lambda p: make_struct(raw_text=p.raw_text, glued_text=p.glued_text),
    )


@extractor()
def anchors(page: Page) -> Column:
    return page.each(
        HYPERLINK,
        lambda anchor: make_struct(href=anchor.attr("href"), anchor_text=anchor.text),
    )


@extractor()
def hrefs(page: Page) -> Column:
    return page.each(HYPERLINK, lambda anchor: anchor.attr("href"))


@extractor()
def outlinks(page: Page) -> Column:
    """Extract the page's distinct link URLs, resolved against the row's `url`."""
    return F.array_distinct(
        page.each(HYPERLINK, lambda anchor: resolved(F.col("url"), anchor.attr("href")))
    )


@extractor()
def article_fields(page: Page) -> Column:
    """Extract common article fields, using the first matching element for each text field."""
    article = page.first(Selector("article"))
    return make_struct(
        title=page.first(Selector("title")).text,
        heading=article.first(Selector("h1")).text,
        article_text=article.text,
        ad_text=page.first(Selector("div", "ad")).glued_text,
        footer_text=page.first(Selector("footer")).text,
        n_links=page.count(HYPERLINK),
        second_link=page.nth(HYPERLINK, 2).attr("href"),
    )
