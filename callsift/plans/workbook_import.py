"""Import saved, often user-edited workbooks into the `sheets` and `sheet_rows` tables.

Each file is decompressed once, on an executor. Tab-level and file-level metadata comes from pre-aggregated rows, so
the cell data takes part in only one join.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.text import is_blank, strip
from callsift.operators.skew import skew_join
from callsift.plans.harvest.target_files import FILE_EXPORT_JOBS
from callsift.sources.sinks import write_table
from callsift.sources.tables import table_path
from callsift.sources.workbooks import DETAILED_SCHEMA, read_workbooks
from callsift.workspace import materialize, resolve_output_folder

FIELDS = (
    "journal",
    "journal_link",
    "kind",
    "title",
    "link",
    "deadline",
    "summary",
    "details",
)
# A column is identified by its header in any report, or by the field name itself.
HEADER_TO_FIELD = {field: field for field in FIELDS} | {
    header.lower(): field
    for job in FILE_EXPORT_JOBS
    for field, header in job.headers.items()
}

_SHEET_KEY = ["workbook", "sheet_no"]


class ImportResult(NamedTuple):
    sheets: DataFrame
    sheet_rows: DataFrame
    rejected: DataFrame


def import_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the .xlsx reports in `data_dir` and return their rows.

    Writes the `sheets`, `sheet_rows` and `rejected` tables (see `parse_reports`) to `<output>/imported-workbooks`, which
    can be the input folder of `sheet_import`, `sheet_changes` and `call_registry`. Each run overwrites all three.
    """
    parsed = parse_reports(read_workbooks(spark, data_dir, DETAILED_SCHEMA))
    folder = resolve_output_folder(spark, output, "imported-workbooks")
    stored = ImportResult(
        *(
            write_table(df, table_path(folder, name))
            for name, df in parsed._asdict().items()
        )
    )
    joined_df = skew_join(stored.sheet_rows, stored.sheets, "sheet_id", "inner")
    return joined_df.select("file_name", "row_no", "target_id", "job", *FIELDS, "notes")


def parse_reports(cells_df: DataFrame) -> ImportResult:
    """Parse raw workbook rows into reports.

    A tab's header is its first row with both a title and a link column, in any order and case; rows above it are
    ignored. A workbook's tabs are combined into one sheet, whose `row_no` continues across tabs with gaps for blank
    rows. Empty cells become null, and cells in user-added columns become `notes`. The `job` is the one whose headers
    are all present, and `sheet_id` is a hash of the file's name and timestamp. The `target_id` is parsed from a name
    like 'target-17'; any other name is hashed to a negative ID, so that unrelated files are never compared.

    `rejected` gives the reason for each tab without a header and each corrupt file. A corrupt file's rows are all dropped.
    """
    rows_df = materialize(
        cells_df.where(
            F.isnotnull("fault") | F.exists("cells", lambda cell: ~is_blank(cell))
        )
    )
    tabs_df = materialize(_summarize_sheets(rows_df))
    reason = F.coalesce("fault", F.when(F.isnull("header"), "no header"))
    rejected_df = tabs_df.select(
        "file_name",
        F.when(F.isnull("fault"), F.col("sheet_name")).alias("sheet_name"),
        reason,
    )
    valid_tabs_df = tabs_df.where(reason.isNull())

    parsed_target_id = F.regexp_extract("file_name", "target-(-?[0-9]+)", 1).try_cast(
        "long"
    )
    target_id = F.coalesce(
        parsed_target_id, -1 - F.shiftrightunsigned(F.xxhash64("file_name"), 1)
    ).alias("target_id")
    sheets_df = valid_tabs_df.groupBy(
        "sheet_id", target_id, "saved_at", "file_name"
    ).agg(F.min_by(_infer_job(F.col("header.cells")), "sheet_no").alias("job"))

    layouts_df = valid_tabs_df.select(
        *_SHEET_KEY,
        "sheet_id",
        "header",
        "rows_before",
        _fields(F.col("header.cells")).alias("fields"),
    )
    records_df = skew_join(
        rows_df.select(*_SHEET_KEY, "row_no", "cells"), layouts_df, _SHEET_KEY, "inner"
    ).where("row_no > header.row_no")
    sheet_rows_df = records_df.select(
        "sheet_id",
        F.expr("int(rows_before + row_no - header.row_no) AS row_no"),
        *(
            F.nullif(F.get("cells", _field_index(F.lit(field))), F.lit("")).alias(field)
            for field in FIELDS
        ),
        _collect_notes().alias("notes"),
    )
    rejected_df = (
        rejected_df.toDF("file_name", "sheet_name", "reason")
        .dropna(subset="reason")
        .distinct()
    )
    return ImportResult(sheets_df, sheet_rows_df, rejected_df)


def _summarize_sheets(rows_df: DataFrame) -> DataFrame:
    """Return one row per tab with its `header`, its file's `fault` and its row offset from the preceding tabs."""
    is_header = (
        F.size(F.array_intersect(_fields(F.col("cells")), F.lit(["title", "link"])))
        == 2
    )
    tabs_df = rows_df.groupBy(*_SHEET_KEY, "sheet_name", "saved_at").agg(
        F.min(F.when(is_header, F.struct("row_no", "cells"))).alias("header"),
        F.max("row_no").alias("last_row"),
        F.max("fault").alias("fault"),
    )
    workbook_window = Window.partitionBy("workbook")
    preceding_window = workbook_window.orderBy("sheet_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return tabs_df.withColumns(
        {
            "sheet_id": F.xxhash64("workbook", "saved_at"),
            "file_name": F.concat("workbook", F.lit(".xlsx")),
            "fault": F.max("fault").over(workbook_window),
            "rows_before": F.zeroifnull(
                F.sum(F.col("last_row") - F.col("header.row_no")).over(preceding_window)
            ),
        }
    )


def _normalize_header(header: Column) -> Column:
    return F.transform(header, lambda cell: F.lower(strip(cell)))


def _fields(header: Column) -> Column:
    """Map each header cell to its field name, or null if unrecognized."""
    field_by_header = F.map_from_arrays(
        F.lit(list(HEADER_TO_FIELD)), F.lit(list(HEADER_TO_FIELD.values()))
    )
    return F.transform(_normalize_header(header), lambda name: field_by_header[name])


def _infer_job(header: Column) -> Column:
    missing_headers = {
        job.name: F.array_except(
            _normalize_header(F.lit([*job.headers.values()])), _normalize_header(header)
        )
        for job in FILE_EXPORT_JOBS
    }
    return F.coalesce(
        *(F.when(F.size(names) == 0, job) for job, names in missing_headers.items())
    )


def _field_index(field: Column) -> Column:
    """Return the zero-based index of the first column mapped to `field`, or -1 if there is none."""
    return (F.array_position("fields", field) - 1).cast("int")


def _collect_notes() -> Column:
    def build_note(text: Column, index: Column) -> Column:
        is_field = _field_index(F.get("fields", index)).eqNullSafe(index)
        return F.when(
            ~is_blank(text) & ~is_field,
            make_struct(header=F.get("header.cells", index), text=text),
        )

    return F.array_compact(F.transform("cells", build_note))
