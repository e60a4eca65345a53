"""Extractors for society boards: a single page of posts, each with a type, summary and deadline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import Node, Page, Selector
from callsift.operators.parse import extractor

POST = Selector("div", "callForPaperPostContainer")
TITLE = Selector("div", "callForPaperPostTitle")
SUMMARY = Selector("div", "callForPaperPostSummary")
DEADLINE = Selector("span", "callForPaperPostNominationDeadline")
KIND_ATTRIBUTE = "data-callforpaper-type"


@extractor(POST)
def board_posts(page: Page) -> Column:
    """Extract board posts for reports, concatenating text nodes without separators."""

    def extract_fields(post: Node, anchor: Node) -> Column:
        return make_struct(
            kind=post.attr(KIND_ATTRIBUTE),
            title=post.first(TITLE).glued_text,
            link=anchor.attr("href"),
            has_anchor=anchor.exists,
            summary=post.first(SUMMARY).glued_text,
            deadline=post.first(DEADLINE).glued_text,
        )

    return page.each(
        POST,
        lambda post: _find_title_link(post).read(
            lambda anchor: extract_fields(post, anchor)
        ),
    )


@extractor(POST)
def post_deadlines(page: Page) -> Column:
    """Extract only the link and deadline of each post."""
    return page.each(
        POST,
        lambda post: make_struct(
            link=_find_title_link(post).attr("href"),
            deadline=post.first(DEADLINE).glued_text,
        ),
    )


@extractor(POST)
def post_wordings(page: Page) -> Column:
    """Extract board posts for model training, preserving whitespace between words in the title and summary."""
    return page.each(
        POST,
        lambda post: make_struct(
            kind=post.attr(KIND_ATTRIBUTE),
            link=_find_title_link(post).attr("href"),
            wording=F.concat_ws(
                " ", post.first(TITLE).raw_text, post.first(SUMMARY).raw_text
            ),
            deadline=post.first(DEADLINE).glued_text,
        ),
    )


def _find_title_link(post: Node) -> Node:
    return post.first(TITLE).first(Selector("a"))
