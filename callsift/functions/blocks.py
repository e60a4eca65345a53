"""Split page text into blocks and infer labels for standalone values from the page layout.

Markers are inserted into the HTML before parsing, so the text retains its blocks, headings and tables without a DOM
tree. A standalone value is then labelled with its column header or with the preceding or following block. All
operations are column expressions evaluated on the page's own row.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.text import is_blank, strip

# All markers are treated as whitespace.
LAYOUT_MARKERS = _BLOCK, _TABLE, _ROW, _CELL, _HEADING = (
    "\N{PARAGRAPH SEPARATOR}\x1c\x1d\x1e\x1f"
)

# Maps each marker to the tags it is inserted before. A row's cells stay in one block, as do a term and its definition.
_MARKER_TAG_PATTERNS = {
    _BLOCK: "dt|/dd|/?(?:p|br|hr|div|li|ul|ol|dl|tr|table|h[1-6]|title|main|aside|nav|header|footer|section|article"
    "|blockquote)",
    _HEADING: "h[1-6]",
}
_DEFINITION_MARKER_TAG_PATTERNS = {" ": "dd"}
_TABLE_MARKER_TAG_PATTERNS = {
    _TABLE: "/?table",
    _ROW: "tr",
    _CELL: "td",
    _CELL + _HEADING: "th",
}
# Longer cells are treated as free text rather than row or column headers.
_MAX_HEADING_CHARS = 300
# Default distance, in tags, between a value and a missing label candidate.
_FAR_DISTANCE = 100


class ValueMatcher(NamedTuple):
    """Predicates that check whether a text contains a target value (`occur_in`) or contains nothing else (`fill`)."""

    occur_in: Callable[[Column], Column]
    fill: Callable[[Column], Column]


def insert_layout_markers(html: Column) -> Column:
    """Insert layout markers into the HTML that are preserved in the parsed text."""

    def add_markers(page: Column, tags_by_marker: dict[str, str]) -> Column:
        for marker, tags in tags_by_marker.items():
            page = F.regexp_replace(page, rf"(?i)<(?:{tags})(?=[\s/>])", f"{marker}$0")
        return page

    # Each replacement copies the page, so only add cell and definition markers to pages that have such tags.
    with_table_markers = F.when(
        html.rlike("(?i)<t[dh]"), add_markers(html, _TABLE_MARKER_TAG_PATTERNS)
    ).otherwise(html)
    with_all_markers = add_markers(
        with_table_markers, _MARKER_TAG_PATTERNS | _DEFINITION_MARKER_TAG_PATTERNS
    )
    return F.when(html.rlike("(?i)<(?:t[dh]|dd)"), with_all_markers).otherwise(
        add_markers(html, _MARKER_TAG_PATTERNS)
    )


def extract_labelled_blocks(text: Column, matcher: ValueMatcher) -> Column:
    """Split text on layout markers into non-blank blocks, formatting value-only blocks as '<label>: <value>'.

    Outside tables, the label is the preceding block, unless the markup associates the value with the following one:
    fewer tags separate them, or the value is a heading. A weak association only applies in a timeline, where the next
    or previous value does not favour the opposite direction. A block that contains a value is never used as a label.
    """
    parts = F.split(_label_table_cells(text, matcher), _BLOCK)
    indexed_parts = F.transform(
        parts, lambda part, index: make_struct(text=part, place=index)
    )

    def add_flags(block: Column) -> Column:
        content = block["text"]
        return block.withField("is_value", matcher.fill(content)).withField(
            "is_heading", content.contains(_HEADING)
        )

    def label_blocks(blocks: Column) -> Column:
        def get_label_candidate(index: Column) -> Column:
            return let(
                F.get(blocks, index),
                lambda block: F.when(~matcher.occur_in(block["text"]), block),
            )

        def score_neighbours(block: Column, index: Column) -> Column:
            candidates = F.transform(F.array(index - 1, index + 1), get_label_candidate)
            return F.when(
                block["is_value"],
                let(
                    candidates,
                    lambda pair: _score_label_candidates(pair[0], block, pair[1]),
                ),
            )

        def prepend_label(block: Column, index: Column, scores: Column) -> Column:
            current = F.get(scores, index)
            support = F.greatest(
                *(F.get(scores, index + offset)["pull"] for offset in (-2, 2))
            )
            use_next = (current["pull"] >= 0) & (
                current["pull"] + F.coalesce(support, F.lit(-1)) > 0
            )
            return F.concat_ws(
                ": ",
                F.when(use_next, current["after"]).otherwise(current["before"]),
                block["text"],
            )

        labelled_blocks = let(
            F.transform(blocks, score_neighbours),
            lambda scores: F.transform(
                blocks, lambda block, index: prepend_label(block, index, scores)
            ),
        )
        return F.when(
            F.array_contains(blocks["is_value"], True), labelled_blocks
        ).otherwise(blocks["text"])

    return let(
        F.transform(
            F.filter(indexed_parts, lambda block: ~is_blank(block["text"])), add_flags
        ),
        label_blocks,
    )


def _score_label_candidates(before: Column, value: Column, after: Column) -> Column:
    """Return a value's two label candidates and a score, `pull`, where higher values favour the following block."""
    distance_before = F.coalesce(value["place"] - before["place"], F.lit(_FAR_DISTANCE))
    distance_after = F.coalesce(after["place"] - value["place"], F.lit(_FAR_DISTANCE))
    has_leading_label = F.coalesce(
        before["is_heading"] | strip(before["text"]).endswith(":"), F.lit(False)
    )
    score = (
        distance_before
        - distance_after
        + value["is_heading"].cast("int")
        - has_leading_label.cast("int")
    )
    return make_struct(
        before=strip(before["text"]), after=strip(after["text"]), pull=score
    )


def _label_table_cells(text: Column, matcher: ValueMatcher) -> Column:
    """Rewrite each table value that has a column header as its own block, prefixed with the row label and header.

    A table's first row is the header for rows with the same cell count. Unless it uses `th` cells, it only applies to
    rows with multiple values. The row label is the first cell that contains no value.
    """

    def header_or_null(cell: Column) -> Column:
        return F.when(
            (F.length(cell) <= _MAX_HEADING_CHARS)
            & ~is_blank(cell)
            & ~matcher.occur_in(cell),
            cell,
        )

    def label_row(cells: Column, headers: Column) -> Column:
        def label_cell(cell: Column, index: Column, row: Column) -> Column:
            header = F.get(headers, index)
            has_header = (
                row["is_value"][index]
                & header.isNotNull()
                & (header.contains(_HEADING) | row["has_several"])
            )
            labelled_cell = F.translate(
                F.concat_ws(" ", row["name"], header, F.lit(":"), cell), _BLOCK, " "
            )
            return F.when(
                has_header, F.concat(F.lit(_BLOCK), labelled_cell, F.lit(_BLOCK))
            ).otherwise(cell)

        def build_row_metadata(is_value: Column) -> Column:
            has_multiple_values = F.size(F.array_remove(is_value, False)) > 1
            row_label = F.get(F.array_compact(F.transform(cells, header_or_null)), 0)
            return make_struct(
                is_value=is_value, has_several=has_multiple_values, name=row_label
            )

        labelled_cells = let(
            let(
                F.transform(cells, lambda cell: matcher.fill(cell)), build_row_metadata
            ),
            lambda row: F.transform(
                cells, lambda cell, index: label_cell(cell, index, row)
            ),
        )
        return F.array_join(
            F.when(F.size(cells) == F.size(headers), labelled_cells).otherwise(cells),
            " ",
        )

    def label_table(rows: Column) -> Column:
        return let(
            F.transform(F.get(rows, 1), header_or_null),
            lambda headers: F.array_join(
                F.transform(rows, lambda cells: label_row(cells, headers)), ""
            ),
        )

    def label_section(section: Column) -> Column:
        rows = F.transform(F.split(section, _ROW), lambda row: F.split(row, _CELL))
        return F.when(section.contains(_ROW), let(rows, label_table)).otherwise(section)

    def label_text(full_text: Column) -> Column:
        labelled_text = F.array_join(
            F.transform(F.split(full_text, _TABLE), label_section), ""
        )
        return F.when(full_text.contains(_ROW), labelled_text).otherwise(
            F.replace(full_text, F.lit(_TABLE))
        )

    return let(text, label_text)
