import io
import os
import re
from datetime import UTC, datetime
from zipfile import ZipFile

import pytest

from callsift.plans.harvest.target_files import FILE_EXPORT_JOBS
from callsift.plans.sheets import sheet_changes
from callsift.plans.workbook_import import FIELDS, import_workbooks
from callsift.sources import xlsx
from callsift.sources.tables import check_table
from tests.support import read_parquet_rows
from tests.test_workbooks import write_test_workbook


def patch_workbook(workbook, patches):
    """Return a copy of the workbook with parts replaced or added; each patch maps a part's old content to its new."""
    with ZipFile(workbook) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name in parts | patches:
            archive.writestr(name, patches.get(name, str)(parts.get(name)))
    return buffer


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    """Import synthetic workbooks and return the output table directory and the rows grouped by file."""
    root = tmp_path_factory.mktemp("import")
    numbered_rows = [[f"t{n}", f"l{n}"] for n in range(5)]
    workbooks = {
        job.name: write_test_workbook([*job.headers.values()], [list(job.headers)])
        for job in FILE_EXPORT_JOBS
    }
    edited_rows = [
        [],
        ["Seen", " LINK", "Título", "Link"],
        ["yes", "/1", " One ", "/old", "!"],
        ["", " "],
        ["", "/2"],
    ]
    multi_sheet = write_test_workbook(["title", "link"], numbered_rows, sheet_rows=3)
    sheet2_path = "xl/worksheets/sheet2.xml"
    workbooks |= {
        "edited": write_test_workbook(["My calls"], edited_rows),
        "long": multi_sheet,
        "bare": write_test_workbook(["title", "link"], []),
        "budget": write_test_workbook(["item", "cost"], [["travel", "5"]]),
        "mixed": patch_workbook(
            multi_sheet, {sheet2_path: lambda xml: xml.replace("link", "")}
        ),
        "torn": patch_workbook(multi_sheet, {sheet2_path: lambda xml: xml[:-30]}),
        "cut off": io.BytesIO(multi_sheet.getvalue()[:-100]),
        "junk": io.BytesIO(b"no archive"),
        "~$edited": io.BytesIO(b"the lock of an open file"),
        "target-7 june": write_test_workbook(["title", "link"], [["new", "/1"]]),
        "target-7 may": write_test_workbook(["title", "link"], [["old", "/1"]]),
    }
    (root / "workbooks").mkdir()
    for name, workbook in workbooks.items():
        (root / "workbooks" / f"{name}.xlsx").write_bytes(workbook.getvalue())
    os.utime(
        root / "workbooks" / "target-7 may.xlsx",
        (0, datetime(2024, 5, 1, 12, tzinfo=UTC).timestamp()),
    )
    rows = (
        import_workbooks(spark, f"{root}/workbooks", output=str(root))
        .orderBy("row_no")
        .collect()
    )
    rows_by_file = {
        name: [row for row in rows if row.file_name == f"{name}.xlsx"]
        for name in workbooks
    }
    return root / "imported-workbooks", rows_by_file


@pytest.mark.parametrize("job", FILE_EXPORT_JOBS)
def test_report_type_is_detected_from_header(imported, job):
    [row] = imported[1][job.name]
    assert row.job == job.name
    assert [row[field] for field in FIELDS] == [
        field if field in job.headers else None for field in FIELDS
    ]


def test_preserves_all_cells_of_user_edited_workbook(imported):
    notes = [("Seen", "yes"), ("Link", "/old"), (None, "!")]
    actual = [
        (row.row_no, row.job, row.title, row.link, row.notes)
        for row in imported[1]["edited"]
    ]
    assert actual == [(1, None, " One ", "/1", notes), (3, None, None, "/2", [])]


def test_rows_are_numbered_across_report_sheets(imported):
    assert [(row.row_no, row.title) for row in imported[1]["long"]] == [
        (n + 1, f"t{n}") for n in range(5)
    ]
    assert [(row.row_no, row.title) for row in imported[1]["mixed"]] == [
        (1, "t0"),
        (2, "t1"),
        (3, "t4"),
    ]


def test_unrecognized_sheets_and_corrupt_files_are_rejected_entirely(imported):
    output_dir, rows_by_file = imported
    rejected = read_parquet_rows(output_dir / "rejected.parquet")
    assert sorted(
        (row["file_name"], row["sheet_name"], row["reason"].partition(":")[0])
        for row in rejected
    ) == [
        ("budget.xlsx", "Sheet1", "no header"),
        ("cut off.xlsx", None, "damaged"),
        ("junk.xlsx", None, "damaged"),
        ("mixed.xlsx", "Sheet2", "no header"),
        ("torn.xlsx", None, "damaged"),
    ]
    assert rows_by_file["torn"] == rows_by_file["bare"] == []
    sheets = {
        row["file_name"]: row
        for row in read_parquet_rows(output_dir / "sheets.parquet")
    }
    assert "bare.xlsx" in sheets and "torn.xlsx" not in sheets
    assert sheets["target-7 may.xlsx"]["saved_at"] == datetime(2024, 5, 1, 12)


def test_imported_tables_are_valid_input_for_sheet_jobs(spark, imported):
    for name in ("sheets", "sheet_rows"):
        check_table(spark, str(imported[0]), name)
    [change] = sheet_changes(spark, str(imported[0])).collect()
    assert (change.link, change.old_title, change.new_title) == ("/1", "old", "new")


def test_empty_input_directory_produces_empty_tables(spark, tmp_path):
    assert import_workbooks(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("settings", "serial"), [("", 45930), ('<workbookPr date1904="1"/>', 44468)]
)
def test_date_formatted_cells_are_read_as_dates(settings, serial):
    # Synthetic XML modeled on spreadsheet program output: a date is a serial day number in a cell with a date format.
    styles = (
        '<styleSheet><numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
        f'{"".join(f"<xf numFmtId='{format_id}'/>" for format_id in (0, 14, 164, 165, 22))}</cellXfs></styleSheet>'
    )
    cells = "".join(f'<c s="{style}"><v>{serial}</v></c>' for style in range(4))
    cells += f'<c s="4"><v>{serial}.75</v></c><c s="1"><v>1e300</v></c><c s="1"/><c s="1" t="b"><v>1</v></c>'

    def add_styles_relationship(rels_xml):
        [rel] = re.findall("<Relationship .*?>", rels_xml)
        styles_rel = (
            rel.replace("rId1", "rId2")
            .replace("worksheets/sheet1", "styles")
            .replace("worksheet", "styles")
        )
        return rels_xml.replace(rel, rel + styles_rel)

    patches = {
        "xl/styles.xml": lambda _: styles,
        "xl/_rels/workbook.xml.rels": add_styles_relationship,
        "xl/workbook.xml": lambda xml: xml.replace("<sheets>", f"{settings}<sheets>"),
        "xl/worksheets/sheet1.xml": lambda xml: re.sub("<c .*</c>", cells, xml),
    }
    [(_, _, actual)] = xlsx.read_workbook(
        patch_workbook(write_test_workbook(["x"], []), patches)
    )
    assert actual == [
        str(serial),
        "2025-09-30",
        "2025-09-30",
        str(serial),
        "2025-09-30 18:00:00",
        "1e300",
        "",
        "TRUE",
    ]
