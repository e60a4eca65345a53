"""Journals' own home pages, with a section of open special issues."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import Node, Page, Selector
from callsift.operators.parse import extractor

SECTION = Selector("div", attr="id", attr_value="open+special+issues")
ISSUE_LINK = Selector("a", "is-external")


@extractor(SECTION)
def special_issues(page: Page) -> Column:
    """Extract an issue from each section paragraph that links to one. Return null if the section is missing."""

    def parse_issue(paragraph: Node) -> Column:
        deadline = paragraph.first(Selector("em")).text
        return paragraph.first(ISSUE_LINK).read(
            lambda link: F.when(
                link.exists,
                make_struct(title=link.text, link=link.attr("href"), deadline=deadline),
            )
        )

    return F.filter(page.first(SECTION).each(Selector("p"), parse_issue), F.isnotnull)
