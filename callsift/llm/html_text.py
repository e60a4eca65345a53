"""Extract the visible text of web pages, with block spacing, lists and aligned tables as in a text browser."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from callsift.llm.batches import to_valid_utf8, map_texts
from callsift.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)

BULLET, INDENT, COLUMN_GAP = "- ", "  ", 2
# Cap the indentation of nested lists and blockquotes; otherwise unclosed lists would produce quadratic output.
MAX_MARGIN = 256
# The maximum colspan and rowspan allowed by the HTML standard.
MAX_COLUMN_SPAN, MAX_ROW_SPAN = 1000, 65534

# Values of the CSS `display` property, and the default value per tag.
BLOCK_DISPLAYS = {
    "block",
    "flex",
    "flow-root",
    "grid",
    "list-item",
    "table",
    "table-caption",
    "table-row",
}
BOX_DISPLAYS = {
    "inline-block",
    "inline-flex",
    "inline-grid",
    "inline-table",
    "table-cell",
}
DEFAULT_DISPLAY = dict.fromkeys(
    BLOCK_TAGS | {"caption", "option"}, "block"
) | dict.fromkeys(("button", "input", "select"), "inline-block")

_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

_RenderStep = Iterator[Iterator]


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with the page's `title` (nullable) and visible `text`, without a shuffle.

    Paragraphs are separated by a blank line and other blocks by a line break. List items get markers and indentation,
    table cells are aligned at any width, and preformatted text keeps its whitespace. Nesting depth is unlimited, but
    the left margin is capped at `MAX_MARGIN` columns. Scripts, comments, closed dialogs and details are excluded, as is
    content hidden by the `hidden` or `style` attributes or by simple rules in the page's embedded style sheets.

    Null or blank HTML yields empty text, and malformed markup is repaired as in a browser. Rows are processed
    independently. Existing `title` and `text` columns are overwritten; all other columns are preserved.
    """
    rendered_col = map_texts(
        to_valid_utf8("html"), _render_all, "title STRING, text STRING"
    )
    rendered_df = pages.drop("title", "text").withColumn("html", rendered_col)
    return rendered_df.select("*", "html.title", "html.text").drop("html")


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    root, title = build_tree(
        html.removeprefix("\N{BOM}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    flow = _TextFlow()
    # Each step yields child steps that must finish before it resumes. An explicit stack avoids recursion on deep pages.
    stack = [flow.add_children(root)]
    while stack:
        if child_step := next(stack[-1], None):
            stack.append(child_step)
        else:
            stack.pop()
    return title, "\n".join(flow.finished_lines())


def _render_all(pages: pa.Array) -> list[tuple[str | None, str]]:
    return [render(html) for html in pages.to_pylist()]


class _Box(NamedTuple):
    """Layout box for a table or cell. `parts` holds text lines and nested boxes with their top and left offsets."""

    width: int
    height: int
    parts: list[tuple[int, int, "str | _Box"]]


class _Cell(NamedTuple):
    column: int
    next_column: int
    box: _Box


class _TextFlow:
    """Line buffer that defers breaks, spaces and list markers until text follows, to avoid extra or dangling ones."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = []
        # Maps a line index to the table that starts at the end of that line.
        self.tables: dict[int, _Box] = {}
        self.n_breaks, self.needs_space = 0, False
        self.indent, self.marker = "", ""
        # (next number, step) for each open list, or None for an unordered list.
        self.numbers: list[tuple[int, int] | None] = []

    def add_children(self, element: Element) -> _RenderStep:
        for index, child in enumerate(element.children):
            if not isinstance(child, str):
                yield self._add_element(child)
            elif element.keeps_spaces:
                self._add_preformatted(child if index else child.removeprefix("\n"))
            else:
                self._add_words(_SPACES.sub(" ", child))

    def finished_lines(self) -> Iterator[str]:
        for index, line in enumerate(map("".join, self.lines)):
            yield from (
                _render_table_lines(line, self.tables[index])
                if index in self.tables
                else [line.rstrip(" ")]
            )

    def as_cell(self) -> _Box:
        """Return the buffered lines as a layout box, skipping blank lines."""
        parts, width, height = [], 0, 0
        for index, line in enumerate(map("".join, self.lines)):
            if text := line.rstrip():
                parts.append((height, 0, text))
            if table := self.tables.get(index):
                parts.append((height, len(line), table))
            width = max(
                width, len(line) + table.width if table else _display_width(text)
            )
            height += table.height if table else bool(text)
        return _Box(width, height, parts)

    def _write(self, text: str) -> None:
        if self.n_breaks or not self.lines:
            self.lines += [[]] * (self.n_breaks - 1 if self.lines else 0)
            self.lines.append([self.marker.ljust(len(self.indent))])
        elif self.needs_space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self.n_breaks, self.needs_space, self.marker = 0, False, ""

    def _break(self, n_breaks: int) -> None:
        self.n_breaks = max(self.n_breaks, n_breaks)

    def _add_words(self, text: str) -> None:
        self.needs_space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words.replace("\xa0", " "))
            self.needs_space = text.endswith(" ")

    def _add_preformatted(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self.n_breaks += index > 0
            if line:
                self._write(line)

    def _add_element(self, element: Element) -> _RenderStep:
        is_styled = (
            element.display in BLOCK_DISPLAYS
            or element.display in BOX_DISPLAYS
            or element.display == "inline"
        )
        display = (
            element.display
            if is_styled and element.tag != "table"
            else DEFAULT_DISPLAY.get(element.tag)
        )
        if element.tag == "br":
            self.n_breaks += 1
        elif display in BLOCK_DISPLAYS:
            n_breaks = 2 if element.tag in PARAGRAPH_TAGS and not self.numbers else 1
            self._break(n_breaks)
            yield from self._add_block(element)
            self._break(n_breaks)
        else:
            self.needs_space |= display in BOX_DISPLAYS
            yield from self.add_children(element)
            self.needs_space |= display in BOX_DISPLAYS

    def _add_block(self, block: Element) -> _RenderStep:
        indent = self.indent
        margin = self.indent[:MAX_MARGIN]
        if block.tag == "li":
            marker = self._next_marker(block)
            self.marker, self.indent = self.marker[:MAX_MARGIN].ljust(
                len(margin)
            ) + marker, margin + " " * len(marker)
        elif block.tag in ("blockquote", "dd"):
            self.indent = margin + INDENT
        elif block.tag in LIST_TAGS:
            self.numbers.append(
                _get_list_numbering(block) if block.tag == "ol" else None
            )
        yield from (
            self._add_table(block) if block.tag == "table" else self.add_children(block)
        )
        if block.tag in LIST_TAGS:
            self.numbers.pop()
        self.indent, self.marker = indent, self.marker[: len(indent)]

    def _next_marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return BULLET
        default_number, step = self.numbers[-1]
        number = _get_int_attribute(item, "value", default_number)
        self.numbers[-1] = number + step, step
        return f"{number}. "

    def _add_table(self, table: Element) -> _RenderStep:
        """Render a table, placing the caption and any other content outside the cells before the rows."""
        non_cell_content, grid = Element("div"), []
        row_groups = _collect_row_groups(table, non_cell_content.children)
        yield from self.add_children(non_cell_content)
        for row in (row for rows in row_groups for row in _assign_cell_columns(rows)):
            grid.append([])
            for column, next_column, cell in row:
                cell_flow = _TextFlow()
                yield cell_flow.add_children(cell)
                grid[-1].append(_Cell(column, next_column, cell_flow.as_cell()))
        if (box := _layout_table(grid)).height:
            self._break(1)
            self._write("")
            self.tables[len(self.lines) - 1] = box


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_list_numbering(ordered_list: Element) -> tuple[int, int]:
    if "reversed" not in ordered_list.attributes:
        return _get_int_attribute(ordered_list, "start", 1), 1
    return (
        _get_int_attribute(
            ordered_list,
            "start",
            sum(_get_tag(child) == "li" for child in ordered_list.children),
        ),
        -1,
    )


def _get_tag(child: Element | str) -> str | None:
    return getattr(child, "tag", None)


def _collect_row_groups(
    table: Element, non_cell_nodes: list
) -> list[list[list[Element]]]:
    """Return the table's cells nested by row group and row. Append all other content to `non_cell_nodes`."""
    row_groups = [[]]
    for node in table.children:
        is_group = _get_tag(node) in ROW_GROUP_TAGS
        rows = [] if is_group else row_groups[-1]
        for row in node.children if is_group else [node]:
            if _get_tag(row) == "tr":
                rows.append(
                    [child for child in row.children if _get_tag(child) in CELL_TAGS]
                )
                non_cell_nodes += [
                    child for child in row.children if _get_tag(child) not in CELL_TAGS
                ]
            else:
                non_cell_nodes.append(row)
        if is_group:
            row_groups += rows, []
    return row_groups


def _assign_cell_columns(
    rows: list[list[Element]],
) -> Iterator[list[tuple[int, int, Element]]]:
    """Assign each cell a column range, skipping columns occupied by a rowspan. Rowspan 0 covers all remaining rows."""
    next_free_row = {}
    for row_index, row in enumerate(rows):
        cells, next_column = [], 0
        for cell in row:
            column = next(
                candidate
                for candidate in count(next_column)
                if next_free_row.get(candidate, 0) <= row_index
            )
            next_column = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
            )
            if (
                row_span := min(_get_int_attribute(cell, "rowspan", 1), MAX_ROW_SPAN)
                or len(rows)
            ) > 1:
                next_free_row |= dict.fromkeys(
                    range(column, next_column), row_index + row_span
                )
            cells.append((column, next_column, cell))
        yield cells


def _layout_table(grid: list[list[_Cell]]) -> _Box:
    cells = [cell for row in grid for cell in row if cell.box.height]
    cells_by_end = defaultdict(list)
    for cell in cells:
        cells_by_end[cell.next_column].append(cell)
    column_offsets, left = {}, 0
    for boundary in sorted({cell.column for cell in cells} | cells_by_end.keys()):
        min_offsets = (
            column_offsets[cell.column] + cell.box.width + COLUMN_GAP
            for cell in cells_by_end[boundary]
        )
        column_offsets[boundary] = left = max([left, *min_offsets])
    parts, top = [], 0
    for row in grid:
        parts += [
            (top, column_offsets[cell.column], cell.box)
            for cell in row
            if cell.box.height
        ]
        top += max((cell.box.height for cell in row), default=0)
    return _Box(left - COLUMN_GAP, top, parts)


def _render_table_lines(margin: str, table: _Box) -> Iterator[str]:
    """Render a table as lines of text. Cell text is copied only here, regardless of how deeply tables are nested."""
    lines = [[] for _ in range(table.height)]
    widths = [0] * table.height
    stack = [(0, len(margin), table), (0, 0, margin)]
    while stack:
        top, left, part = stack.pop()
        if isinstance(part, str):
            lines[top].append(" " * (left - widths[top]) + part)
            widths[top] = left + _display_width(part)
        else:
            stack += [
                (top + dy, left + dx, child) for dy, dx, child in reversed(part.parts)
            ]
    return map("".join, lines)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        2 if unicodedata.east_asian_width(character) in "WF" else 1
        for character in base_characters
    )
