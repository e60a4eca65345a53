import io
import re
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.plans.harvest.target_files import report_workbooks
from callsift.sources import xlsx
from callsift.sources.workbooks import Workbooks, read_workbooks, write_workbooks
from tests import awkward
from tests.support import TableBuilder

RECORDS_SCHEMA = "workbook STRING, record_no INT, cells ARRAY<STRING>"
TEXT_FRAGMENT_STRATEGY = st.sampled_from(
    [
        *"<>&\"' \t\r\n\0\x01\x1f\x85\ufffe_=é😀",
        "_x0041",
        "_x005F_",
        "]]>",
        "&amp;",
        "007",
    ]
)


def write_test_workbook(header, rows, **options):
    buffer = io.BytesIO()
    xlsx.write_workbook(buffer, header, rows, **options)
    return buffer


def collect_workbook_rows(spark, folder):
    return sorted(map(tuple, read_workbooks(spark, str(folder)).collect()))


@given(
    st.lists(
        st.lists(
            st.none() | st.lists(TEXT_FRAGMENT_STRATEGY).map("".join), max_size=30
        ),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_round_trips(rows):
    expected = [
        ("Sheet1", row_no, [cell or "" for cell in row])
        for row_no, row in enumerate(rows, 1)
    ]
    assert list(xlsx.read_workbook(write_test_workbook(rows[0], rows[1:]))) == expected


def test_workbook_declares_and_links_all_parts_and_uses_only_inline_strings():
    with ZipFile(
        write_test_workbook(
            ["a"] * 28, [["=1+1"], ["12"], ["2025-01-01"]], sheet_rows=3
        )
    ) as archive:
        assert archive.testzip() is None
        parts = {
            name: ElementTree.parse(archive.open(name)).getroot()
            for name in archive.namelist()
        }
    sheet_paths = [
        f"xl/{rel.get('Target')}" for rel in parts["xl/_rels/workbook.xml.rels"]
    ]
    assert [rel.get("Target") for rel in parts["_rels/.rels"]] == ["xl/workbook.xml"]
    assert [
        sheet.get("name") for sheet in parts["xl/workbook.xml"].findall(".//{*}sheet")
    ] == ["Sheet1", "Sheet2"]
    declared_parts = {
        entry.get("PartName")
        for entry in parts["[Content_Types].xml"].findall("{*}Override")
    }
    assert declared_parts == {f"/{name}" for name in ("xl/workbook.xml", *sheet_paths)}
    cells = [cell for name in sheet_paths for cell in parts[name].findall(".//{*}c")]
    assert {cell.get("t") for cell in cells} == {"inlineStr"}
    assert [cell.get("r") for cell in cells[:1] + cells[25:30]] == [
        "A1",
        "Z1",
        "AA1",
        "AB1",
        "A2",
        "A3",
    ]


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(0, [1]), (299, [300]), (300, [300, 2]), (598, [300, 300])]
)
def test_full_sheet_rolls_over_to_new_sheet_with_header(n_rows, sizes):
    rows = list(
        xlsx.read_workbook(
            write_test_workbook(
                ["head"], ([str(n)] for n in range(n_rows)), sheet_rows=300
            )
        )
    )
    positions = [
        (f"Sheet{sheet}", row_no)
        for sheet, size in enumerate(sizes, 1)
        for row_no in range(1, size + 1)
    ]
    assert [row[:2] for row in rows] == positions
    assert {cells[0] for _, row_no, cells in rows if row_no == 1} == {"head"}
    assert [cells for _, row_no, cells in rows if row_no > 1] == [
        [str(n)] for n in range(n_rows)
    ]


def test_streams_sheet_larger_than_lookahead_buffer(monkeypatch):
    monkeypatch.setattr(xlsx, "_BYTES_AHEAD", 1000)
    rows = [[str(n)] for n in range(2000)]
    assert [
        cells
        for *_, cells in xlsx.read_workbook(write_test_workbook(rows[0], rows[1:]))
    ] == rows


def test_truncates_long_value_before_escaping():
    [(_, _, [cell])] = xlsx.read_workbook(write_test_workbook(["<" * 40_000], []))
    assert cell == "<" * 32_767


def test_reads_workbook_saved_by_spreadsheet_application():
    # Simulate a spreadsheet application's output: shared strings, numeric cells, and no entries for empty cells or rows.
    with ZipFile(write_test_workbook(["x"], [])) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    [rel] = re.findall("<Relationship .*?>", parts["xl/_rels/workbook.xml.rels"])
    sst_rel = (
        rel.replace("rId1", "rId2")
        .replace("worksheets/sheet1", "/xl/words")
        .replace("worksheet", "sharedStrings")
    )
    [namespace] = re.findall('xmlns=".*?"', parts["xl/worksheets/sheet1.xml"])
    row_xml = '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="D3"><v>2.5</v></c></row>'
    parts["xl/_rels/workbook.xml.rels"] = parts["xl/_rels/workbook.xml.rels"].replace(
        rel, rel + sst_rel
    )
    parts["xl/words.xml"] = (
        f"<sst {namespace}><si><t>no</t></si><si><r><t>a</t></r><r><t>b</t></r></si></sst>"
    )
    parts["xl/worksheets/sheet1.xml"] = re.sub(
        "<row.*</row>", row_xml, parts["xl/worksheets/sheet1.xml"]
    )
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    assert list(xlsx.read_workbook(buffer)) == [("Sheet1", 3, ["", "ab", "", "2.5"])]


def test_write_overwrites_only_matching_workbooks_and_commits_nothing_on_failure(
    spark, tmp_path
):
    folder = tmp_path / "my books"
    initial_rows = [
        ("a", 2, ["2", None]),
        ("a", 0, ["head"]),
        ("a", 1, ["1"]),
        ("b", 0, ["old"]),
        ("b", 1, ["old"]),
    ]
    write_workbooks(
        spark.createDataFrame(initial_rows, RECORDS_SCHEMA), str(folder), sheet_rows=2
    )
    write_workbooks(
        spark.createDataFrame([("b", 0, ["new"])], RECORDS_SCHEMA), str(folder)
    )

    # One task finishes rewriting workbook 'b'; the other fails partway through rewriting 'a'.
    cell_col = F.when(F.col("id") == 59_999, F.raise_error("lost")).otherwise("new")
    workbook_col = F.when(F.col("id") < 30_000, "b").otherwise("a")
    failing_df = spark.range(0, 60_000, 1, 2).select(
        workbook_col.alias("workbook"), F.array(cell_col).alias("cells")
    )
    with pytest.raises(Exception, match="lost"):
        failing_df.write.format("workbooks").save(str(folder), mode="append")

    assert sorted(path.name for path in folder.rglob("*.xlsx")) == ["a.xlsx", "b.xlsx"]
    assert collect_workbook_rows(spark, folder) == [
        ("a", "Sheet1", 1, ["head"]),
        ("a", "Sheet1", 2, ["1"]),
        ("a", "Sheet2", 1, ["head"]),
        ("a", "Sheet2", 2, ["2", ""]),
        ("b", "Sheet1", 1, ["new"]),
    ]


def test_publishes_only_committed_task_attempt(spark, tmp_path):
    schema = StructType.fromDDL("workbook STRING, cells ARRAY<STRING>")
    writer = Workbooks({"path": str(tmp_path)}).writer(schema, overwrite=False)
    batches = (
        pa.record_batch({"workbook": ["a"], "cells": [[text]]})
        for text in ("accepted", "from a lost executor")
    )
    commit_message, _ = (writer.write(iter([batch])) for batch in batches)
    assert not list(tmp_path.rglob("*.xlsx"))
    writer.commit([commit_message])
    [path] = tmp_path.iterdir()
    assert list(xlsx.read_workbook(io.BytesIO(path.read_bytes()))) == [
        ("Sheet1", 1, ["accepted"])
    ]


def test_target_without_report_keeps_existing_workbook_but_returns_no_rows(
    spark, tmp_path
):
    tables = TableBuilder()
    for url, status in (("up", 200), ("down", 503)):
        tables.target("board", url)
        tables.capture(url, awkward.post("/1", deadline="soon"), status=status)
    (tmp_path / "workbooks").mkdir()
    for target_id in (1, 2):
        (tmp_path / "workbooks" / f"target-{target_id}.xlsx").write_bytes(
            write_test_workbook(["earlier"], []).getvalue()
        )
    rows = report_workbooks(
        spark, tables.write(tmp_path / "tables"), str(tmp_path)
    ).collect()
    assert sorted((row.target_id, row.row_no, row.cell_5) for row in rows) == [
        (1, 1, "Deadline"),
        (1, 2, "soon"),
    ]
    assert sorted(path.name for path in (tmp_path / "workbooks").iterdir()) == [
        "target-1.xlsx",
        "target-2.xlsx",
    ]
