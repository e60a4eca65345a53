"""Streaming reader and writer for text-only Office Open XML (ECMA-376) workbooks, used on executors."""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import batched, chain, count, islice
from posixpath import join, normpath
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile

# XLSX format limits.
MAX_SHEET_ROWS, MAX_CELL_CHARS = 1_048_576, 32_767
# Exceptions raised when reading a file that is truncated, corrupt or not a workbook.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)

# OOXML namespaces and content types.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
# Built-in date format IDs, and the epochs of the 1900 and 1904 date systems.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}
_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Control characters are invalid in XML and are escaped as _xHHHH_, as is any underscore that resembles such an escape.
_NEEDS_ESCAPE_PATTERN = re.compile(
    "[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)
_ESCAPED_CHAR_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_ROWS_PER_BATCH = 256
_BYTES_AHEAD = 32 << 20

Row = Sequence[str | None]


class _WorkbookLookups(NamedTuple):
    """Workbook-level lookup data needed to decode cell values."""

    shared_texts: list[str]
    date_styles: set[str]
    epoch: datetime


def write_workbook(
    stream: BinaryIO, header: Row, rows: Iterable[Row], sheet_rows: int = MAX_SHEET_ROWS
) -> None:
    """Write values as text, truncated to the cell limit. Each sheet has up to `sheet_rows` rows, header first."""
    rows = iter(rows)
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        lookahead = []
        for sheet_no in count(1):
            _write_sheet(
                archive, sheet_no, islice(chain([header], lookahead, rows), sheet_rows)
            )
            if not (lookahead := list(islice(rows, 1))):
                break
        for name, content in _build_package_parts(range(1, sheet_no + 1)).items():
            archive.writestr(name, _XML_DECLARATION + content)


def read_workbook(file: BinaryIO) -> Iterator[tuple[str, int, list[str]]]:
    """Yield the sheet name, row number and cells of each row. Supports files saved by spreadsheet applications.

    Those applications store dates as serial day numbers, which are returned as YYYY-MM-DD plus the time, if any.
    """
    with ZipFile(file) as archive:
        relationships = ElementTree.parse(
            archive.open("xl/_rels/workbook.xml.rels")
        ).getroot()
        workbook = ElementTree.parse(archive.open("xl/workbook.xml"))
        paths = {
            rel.get("Id"): normpath(join("/xl", rel.attrib["Target"])).lstrip("/")
            for rel in relationships
        }

        def find_part_paths(rel_type: str) -> Iterator[str]:
            return (
                paths[rel.get("Id")]
                for rel in relationships
                if rel.get("Type") == f"{_RELATIONSHIPS_NS}/{rel_type}"
            )

        uses_1904_epoch = any(
            settings.get("date1904") in ("1", "true")
            for settings in workbook.findall("{*}workbookPr")
        )
        lookups = _WorkbookLookups(
            [
                _text(item)
                for path in find_part_paths("sharedStrings")
                for item in _iter_xml_items(archive, path, "sst", "si")
            ],
            {
                style
                for path in find_part_paths("styles")
                for style in _find_date_styles(ElementTree.parse(archive.open(path)))
            },
            _EPOCH_1904 if uses_1904_epoch else _EPOCH,
        )
        for sheet in workbook.iter(f"{{{_MAIN_NS}}}sheet"):
            row_no = 0
            for row in _iter_xml_items(
                archive,
                paths[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")],
                "sheetData",
                "row",
            ):
                row_no = int(row.get("r", row_no + 1))
                yield sheet.get("name"), row_no, _parse_row_cells(row, lookups)


def _write_sheet(archive: ZipFile, number: int, rows: Iterable[Row]) -> None:
    chunks = (
        "".join(batch).encode()
        for batch in batched(map(_row_xml, count(1), rows), _ROWS_PER_BATCH)
    )
    # Entries over 2 GB must declare ZIP64 up front. Older applications reject it, so enable it only for large sheets.
    buffer = bytearray()
    while len(buffer) < _BYTES_AHEAD and (chunk := next(chunks, None)):
        buffer += chunk
    with archive.open(
        f"xl/worksheets/sheet{number}.xml", "w", force_zip64=len(buffer) >= _BYTES_AHEAD
    ) as sheet:
        sheet.write(
            f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
        )
        sheet.writelines(chain([buffer], chunks))
        sheet.write(b"</sheetData></worksheet>")


def _row_xml(number: int, row: Row) -> str:
    escaped_values = (
        _NEEDS_ESCAPE_PATTERN.sub(_escape_match, (value or "")[:MAX_CELL_CHARS])
        for value in row
    )
    cells = (
        f'<c r="{_column_name(index)}{number}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        for index, text in enumerate(escaped_values)
    )
    return f'<row r="{number}">{"".join(cells)}</row>'


def _escape_match(found: re.Match) -> str:
    return _XML_ENTITIES.get(found[0]) or f"_x{ord(found[0]):04X}_"


def _column_name(place: int) -> str:
    return (_column_name(place // 26 - 1) if place >= 26 else "") + chr(
        ord("A") + place % 26
    )


def _build_package_parts(sheets: range) -> dict[str, str]:
    """Build the workbook, relationship and content type XML parts for the given sheets, keyed by archive path."""

    def build_relationships(rel_type: str, targets: Iterable[str]) -> str:
        template = f'<Relationship Id="rId{{}}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{{}}"/>'
        entries = map(template.format, count(1), targets)
        return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{"".join(entries)}</Relationships>'

    def build_override(path: str, part_type: str) -> str:
        return f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'

    paths = [f"worksheets/sheet{n}.xml" for n in sheets]
    sheets_xml = "".join(
        f'<sheet name="Sheet{n}" sheetId="{n}" r:id="rId{n}"/>' for n in sheets
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f"{build_override('workbook.xml', 'sheet.main')}{''.join(build_override(path, 'worksheet') for path in paths)}</Types>",
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", paths),
    }


def _iter_xml_items(
    archive: ZipFile, path: str, list_tag: str, item_tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the `item_tag` elements under `list_tag`, releasing each after it is yielded to bound memory use."""
    for event, element in ElementTree.iterparse(archive.open(path), ("start", "end")):
        if element.tag == f"{{{_MAIN_NS}}}{list_tag}":
            parent = element
        elif event == "end" and element.tag == f"{{{_MAIN_NS}}}{item_tag}":
            yield element
            parent.clear()


def _find_date_styles(styles: ElementTree.ElementTree) -> Iterator[str]:
    """Return the indices of cell styles whose number format includes a day or year."""
    format_codes = {
        num_fmt.get("numFmtId"): num_fmt.get("formatCode", "")
        for num_fmt in styles.findall("{*}numFmts/*")
    }
    date_format_ids = _DATE_FORMAT_IDS | {
        key
        for key, code in format_codes.items()
        if re.search("[dyDY]", _FORMAT_LITERAL_PATTERN.sub("", code))
    }
    return (
        str(index)
        for index, style in enumerate(styles.findall("{*}cellXfs/*"))
        if style.get("numFmtId") in date_format_ids
    )


def _parse_row_cells(row: ElementTree.Element, lookups: _WorkbookLookups) -> list[str]:
    values = []
    for cell in row:
        column = cell.get("r", "").rstrip("0123456789")
        while (len(next_column := _column_name(len(values))), next_column) < (
            len(column),
            column,
        ):
            values.append("")
        values.append(_value(cell, lookups))
    return values


def _value(cell: ElementTree.Element, lookups: _WorkbookLookups) -> str:
    raw_value = cell.findtext(f"{{{_MAIN_NS}}}v")
    cell_type = cell.get("t", "n")
    if not raw_value:
        return _text(cell)
    if cell_type == "s":
        return lookups.shared_texts[int(raw_value)]
    if cell_type == "b":
        return "FALSE" if raw_value == "0" else "TRUE"
    if (
        cell_type == "n"
        and cell.get("s") in lookups.date_styles
        and 0 <= float(raw_value) < (datetime.max - lookups.epoch).days
    ):
        return str(
            lookups.epoch + timedelta(seconds=round(float(raw_value) * 86_400))
        ).removesuffix(" 00:00:00")
    return raw_value


def _text(element: ElementTree.Element) -> str:
    escaped_text = "".join(run.text or "" for run in element.iter(f"{{{_MAIN_NS}}}t"))
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), escaped_text)
