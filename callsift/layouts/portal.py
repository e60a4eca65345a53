"""Extractors for journal portals: paginated search results, journal pages, updates pages and update detail pages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct, size_or_zero
from callsift.functions.deadlines import extract_after_earliest_term, find_earliest_term
from callsift.functions.nodes import Node, Page, Selector
from callsift.functions.paragraphs import (
    SUMMARY_LENGTH,
    summarize_within_budget,
    coalesce_summaries,
    join_first_paragraphs,
)
from callsift.functions.text import contains_any, ellipsize, starts_with_any
from callsift.layouts import generic
from callsift.operators.parse import extractor

JOURNAL_CARD = Selector("li", "app-card-open")
JOURNAL_HEADING = Selector("h3", "app-card-open__heading")
MASTHEAD_HEADING = Selector("h1", "app-journal-masthead__title")
MASTHEAD = Selector(class_token="app-journal-masthead__title")
UPDATES_BUTTON = Selector("a", attr="data-test", attr_value="view-all-updates-button")
UPDATES_LIST = Selector("ul", attr="data-test", attr_value="updates")
LISTED_UPDATE = Selector("li", "c-list-bullets")
UPDATE_CARD = Selector("article", "app-card-highlight")
UPDATE_LINK = Selector("a", "app-card-highlight__heading-link")
UPDATE_TEXT = Selector("div", "app-card-highlight__text")
DETAIL_CONTENT = Selector("div", "app-page-content")
DETAIL_MARKER = Selector(class_token="c-list-bullets")
SUMMARY_CONTAINER = Selector(
    "div", class_exact="c-list-bullets app-content-page app-coremedia-content-page"
)

# Case-insensitive title keywords that identify an update as a call for papers.
CALL_KEYWORDS = ("call for papers", "special issue", "cfp")
# Case-insensitive terms that precede a deadline, and the case-sensitive marker that ends it.
CARD_DEADLINE_TERMS = ("submission deadline:", "submissions due:")
DETAIL_DEADLINE_TERMS = (
    "submission deadline:",
    "submissions due:",
    "submission system closes:",
)
DEADLINE_END_MARKER = "Guest Editors:"
# The only spellings accepted in the short list of updates on a journal page.
LISTED_DEADLINE_TERMS = ("Submission Deadline:", "Submission deadline:")
# Case-insensitive labels that mark paragraphs about administrative details rather than the call's subject.
SUMMARY_LABELS = ("guest editor", "section editor", "submission deadline")


def is_call(title: Column, keywords: Sequence[str] = CALL_KEYWORDS) -> Column:
    """Check whether an update's title contains any keyword, ignoring case. Return false for a null title."""
    return F.coalesce(
        contains_any(title, filter(None, keywords), ignore_case=True), F.lit(False)
    )


def filter_calls(updates: Column, keywords: Sequence[str] = CALL_KEYWORDS) -> Column:
    """Filter an array of updates to calls, adding each one's original 1-based position as `update_pos`."""
    indexed_updates = F.transform(
        updates, lambda update, index: update.withField("update_pos", index + 1)
    )
    return F.filter(indexed_updates, lambda update: is_call(update["title"], keywords))


def card_deadline(teaser: Column) -> Column:
    """Extract the deadline from the teaser of a card on an updates page."""
    return extract_after_earliest_term(teaser, CARD_DEADLINE_TERMS, DEADLINE_END_MARKER)


def listed_deadline(teaser: Column) -> Column:
    """Extract the deadline from the teaser of an update on a journal page.

    The teaser must contain an accepted spelling, but extraction starts after the first case-insensitive match.
    """
    return F.when(
        contains_any(teaser, LISTED_DEADLINE_TERMS),
        extract_after_earliest_term(teaser, LISTED_DEADLINE_TERMS, DEADLINE_END_MARKER),
    )


def deadline_status(teaser: Column, deadline: Column) -> Column:
    return (
        F.when(deadline.isNotNull(), "found")
        .when(teaser.isNotNull(), "not_in_card")
        .otherwise("missing")
    )


def _parse_update_card(card: Node) -> Column:
    teaser = card.first(UPDATE_TEXT).raw_text
    return card.first(UPDATE_LINK).read(
        lambda link: make_struct(title=link.text, href=link.attr("href"), teaser=teaser)
    )


@extractor(JOURNAL_CARD)
def journal_cards(page: Page) -> Column:
    """Extract the journals from a search results page."""

    def parse_heading(heading: Node) -> Column:
        return make_struct(
            journal=heading.text, href=heading.first(Selector("a")).attr("href")
        )

    return page.each(
        JOURNAL_CARD, lambda card: card.first(JOURNAL_HEADING).read(parse_heading)
    )


@extractor(MASTHEAD)
def journal_name(page: Page) -> Column:
    """Extract the journal name, preferring an `h1` over other elements with the masthead class."""
    return F.coalesce(page.first(MASTHEAD_HEADING).text, page.first(MASTHEAD).text)


@extractor(UPDATES_BUTTON)
def updates_button(page: Page) -> Column:
    """Extract the button linking a journal page to its updates page, or null if it is missing."""
    return page.first(UPDATES_BUTTON).read(
        lambda button: F.when(button.exists, make_struct(href=button.attr("href")))
    )


@extractor(UPDATES_LIST)
def listed_updates(page: Page) -> Column:
    """Extract the updates listed on a journal page, or null if the list is missing."""
    return page.first(UPDATES_LIST).each(LISTED_UPDATE, _parse_update_card)


@extractor(MASTHEAD, UPDATES_LIST)
def journal_profile(page: Page) -> Column:
    """Extract a journal's name and update activity, or null for non-journal pages."""
    titles = page.first(UPDATES_LIST).each(
        LISTED_UPDATE, lambda update: update.first(UPDATE_LINK).text
    )
    profile = make_struct(
        journal=journal_name.read(page),
        has_button=page.has(UPDATES_BUTTON),
        n_updates=page.first(UPDATES_LIST).count(LISTED_UPDATE),
        n_calls=size_or_zero(F.filter(titles, lambda title: is_call(title))),
    )
    return F.when(page.has(MASTHEAD) | page.has(UPDATES_LIST), profile)


@extractor(MASTHEAD)
def journal_outlinks(page: Page) -> Column:
    """Extract the URLs a journal page links to, or null for non-journal pages."""
    return F.when(page.has(MASTHEAD), make_struct(links=generic.outlinks.read(page)))


@extractor(UPDATE_CARD)
def update_cards(page: Page) -> Column:
    """Extract the cards from an updates page."""
    return page.each(UPDATE_CARD, _parse_update_card)


@extractor(DETAIL_CONTENT)
def detail_deadline(page: Page) -> Column:
    """Extract the deadline and its preceding term from a detail page's body text, or null for other pages."""

    def extract_deadline(text: Column) -> Column:
        deadline = extract_after_earliest_term(
            text, DETAIL_DEADLINE_TERMS, DEADLINE_END_MARKER
        )
        return F.when(
            text.isNotNull(),
            make_struct(
                term=find_earliest_term(text, DETAIL_DEADLINE_TERMS), deadline=deadline
            ),
        )

    return let(page.first(DETAIL_CONTENT).raw_text, extract_deadline)


@extractor(DETAIL_MARKER)
def portal_summary(page: Page, budget: int = SUMMARY_LENGTH) -> Column:
    """Extract a detail page's summary and its origin, or null for other pages."""

    def get_text(paragraph: Column) -> Column:
        return page.node(paragraph).text

    container_summary = summarize_within_budget(
        page.first(SUMMARY_CONTAINER).all(Selector("p")),
        get_text,
        budget,
        is_label=lambda text: starts_with_any(text, SUMMARY_LABELS, ignore_case=True),
    )
    fallback_summary = join_first_paragraphs(
        page.all(Selector("p")),
        get_text,
        3,
        drop=lambda text: contains_any(text, SUMMARY_LABELS, ignore_case=True),
    )
    summary = coalesce_summaries(
        container=container_summary, generic=ellipsize(fallback_summary, budget)
    )
    return F.when(page.has(DETAIL_MARKER), summary)
