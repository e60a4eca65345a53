"""Publisher catalogs: one listing of calls, each with a detail page."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import Node, Page, Selector
from callsift.functions.paragraphs import (
    SUMMARY_LENGTH,
    summarize_within_budget,
    coalesce_summaries,
)
from callsift.functions.text import (
    substring_after_last,
    substring_before_first,
    contains_any,
    substring_from_first,
    strip,
)
from callsift.operators.parse import extractor

CARD = Selector("li", "publication")
TITLE = Selector("span", "anchor-text")
JOURNAL_LINE = Selector("p", "publication-text")
NOTE = Selector("div", "text-s")
LINK = Selector("a", "anchor")
SUMMARY_CONTAINER = Selector("div", "cfp-item")

# Exact wording of detail paragraphs that are about editors and contacts rather than the call's subject.
SUMMARY_LABELS = (
    "Guest editors:",
    "Guest Editors:",
    "Guest Editor:",
    "GUEST EDITOR",
    "Contact",
    "Manuscript submission information",
)
# What reports show for a detail page without a summary container, and for one without any paragraph.
SUMMARY_NOT_FOUND = "Resumo não encontrado"
SUMMARY_UNAVAILABLE = "Resumo não disponível"


def _highlighted_date(note: Node) -> Column:
    return F.when(
        note.raw_text.contains("Submission deadline:"),
        note.scan_for(Selector("strong")).text,
    )


def _mentioned_date(note: Node) -> Column:
    return strip(
        substring_after_last(substring_from_first(note.raw_text, "Submission"), ":")
    )


def _extract_deadline(card: Node) -> Column:
    """The highlighted date of a deadline note, else the tail of the first note that mentions submission.

    Each note is judged once for the page, not once for every card around it.
    """

    def first_date(date_of: Callable[[Node], Column]) -> Column:
        def dated_notes() -> Column:
            notes = card.page.each(
                NOTE,
                lambda note: make_struct(pos=note.element["pos"], date=date_of(note)),
            )
            return F.filter(notes, lambda note: F.isnotnull(note["date"]))

        return card.pick(card.page.share(date_of.__name__, dated_notes))["date"]

    return F.coalesce(first_date(_highlighted_date), first_date(_mentioned_date))


@extractor(CARD)
def catalog_cards(page: Page) -> Column:
    """The calls of a listing."""
    return page.each(
        CARD,
        lambda card: make_struct(
            title=card.first(TITLE).text,
            journal=strip(
                substring_before_first(card.first(JOURNAL_LINE).raw_text, "•")
            ),
            deadline=_extract_deadline(card),
            href=card.first(LINK).attr("href"),
        ),
    )


@extractor(CARD)
def catalog_hrefs(page: Page) -> Column:
    """The href of each call of a listing, null for a card without one."""
    return page.each(CARD, lambda card: card.first(LINK).attr("href"))


@extractor(SUMMARY_CONTAINER)
def catalog_summary(page: Page, budget: int = SUMMARY_LENGTH) -> Column:
    """A detail page's summary and its origin. A page without the container gets no fallback."""
    from_container = summarize_within_budget(
        page.first(SUMMARY_CONTAINER).all(Selector("p")),
        lambda paragraph: page.node(paragraph).glued_text,
        budget,
        drop=lambda text: contains_any(text, SUMMARY_LABELS),
    )
    opening = F.substring(page.first(Selector("p")).glued_text, 1, budget)
    return F.when(
        page.has(SUMMARY_CONTAINER),
        coalesce_summaries(container=from_container, first_paragraph=opening),
    ).otherwise(
        make_struct(summary=F.lit(None).cast("string"), origin=F.lit("no_container"))
    )


def format_summary(summary: Column, origin: Column) -> Column:
    """The summary as reports show it, with a placeholder where there is none."""
    return F.coalesce(
        summary,
        F.when(origin == "none", SUMMARY_UNAVAILABLE).otherwise(SUMMARY_NOT_FOUND),
    )
