"""Helpers for building small input datasets and comparing rows."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsift.sources.tables import SCHEMAS, table_path


def make_timestamp(value):
    """Parse 'MM-DD' or 'MM-DD hh:mm' as a timestamp in 2025."""
    return datetime.fromisoformat(f"2025-{value}")


class TableBuilder:
    """Accumulates synthetic rows for all input tables."""

    def __init__(self):
        self.rows = defaultdict(list)

    def add(self, table, **row):
        self.rows[table].append(row)
        return row

    def capture(self, url, html, fetched="06-10", stored=None, **overrides):
        timestamps = {
            "fetched_at": make_timestamp(fetched),
            "stored_at": make_timestamp(stored or fetched),
        }
        capture_id = len(self.rows["captures"]) + 1
        defaults = {
            "capture_id": capture_id,
            "site_id": 1,
            "status": None if html is None else 200,
            "elapsed_ms": capture_id * 7,
        }
        return self.add(
            "captures", url=url, html=html, **(timestamps | defaults | overrides)
        )

    def target(self, job, start_url, site_id=1, subject=None):
        target_id = len(self.rows["crawl_targets"]) + 1
        settings = {
            "job": job,
            "start_url": start_url,
            "site_id": site_id,
            "subject": subject,
        }
        self.add(
            "crawl_targets",
            target_id=target_id,
            added_at=make_timestamp("01-01"),
            **settings,
        )
        return target_id

    def sheet(self, sheet_id, target_id, saved, *rows):
        if target_id is not None:
            self.add(
                "sheets",
                sheet_id=sheet_id,
                target_id=target_id,
                saved_at=make_timestamp(saved).replace(year=2024),
            )
        for row_no, row in enumerate(rows, 1):
            self.add("sheet_rows", sheet_id=sheet_id, row_no=row_no, **row)

    def write(self, folder):
        for table in SCHEMAS:
            write_rows(Path(folder) / f"{table}.parquet", table, self.rows[table])
        return str(folder)


def write_rows(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))),
        path,
    )


def run_sql(data_dir, query):
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{table_path(data_dir, table)}'"
            )
        rows = conn.execute(query).fetchall()
        return [column[0] for column in conn.description], rows


def collect_rows(data):
    return [
        tuple(row) for row in (data.collect() if isinstance(data, DataFrame) else data)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(collect_rows(rows), key=lambda row: repr(_mask_floats(row)))
        for rows in (actual, expected)
    )
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"
    assert _extract_floats(actual) == pytest.approx(_extract_floats(expected), rel=1e-8)


def _mask_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)


def _extract_floats(rows):
    return [value for row in rows for value in row if isinstance(value, float)]


def read_parquet_rows(folder):
    """Return the rows of a directory's Parquet files in storage order."""
    return [
        row
        for path in sorted(Path(folder).glob("*.parquet"))
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def read_text_output(folder):
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))
    )
