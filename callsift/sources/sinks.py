"""Output writers. Each overwrites the output of earlier runs; table writers also return the data as read back.

Sorted output is range-partitioned, never coalesced into one task: reading a folder's files by name preserves the order.
"""

import uuid
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.operators.skew import repartition_across_cores
from callsift.sources.csv_files import read_records, write_lines
from callsift.sources.files import SUCCESS_MARKER_OPTIONS, qualify_path

# RFC 4180 quoting for spreadsheet compatibility. Null is written as an empty field and the empty string as "".
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table partitioned by `split_by`."""
    writer = rows.write.options(
        **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    ).partitionBy(*split_by)
    writer.parquet(path, mode="overwrite")
    return _read_back(rows, path)


def overwrite_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable
) -> DataFrame:
    """Overwrite the partitions for the given values of `column`, including those now empty, and keep all others."""
    observation = Observation()
    observed_df = rows.observe(observation, F.collect_set(column).alias("values"))
    observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=column
    )
    for value in set(values) - set(observation.get["values"]):
        rows.drop(column).limit(0).write.parquet(
            f"{path}/{column}={value}", mode="overwrite"
        )
    return _read_back(rows, path)


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_csv(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV files with a header row, partitioned by `split_by`."""
    writer = rows.write.options(
        **CSV_DIALECT, partitionOverwriteMode="static"
    ).partitionBy(*split_by)
    writer.csv(path, mode="overwrite")
    return read_csv(rows.sparkSession, path, rows.schema)


def write_csv_per_key(
    records: DataFrame, path: str, key: str, max_columns: int
) -> DataFrame:
    """Write one CSV file per integer `key` value, from arrays of up to `max_columns` `cells` ordered by `record_no`.

    Files can have different columns or contain only a header, which Spark's CSV writer does not support, so the header
    is record 0. Returns `key`, `record_no` and `cell_1` onwards as read back. Null cells are read as empty strings.

    Tasks write the files directly, because Spark would rename and list each one on the driver. Spark commits only a
    text manifest of the file names at the root of `path`. The filesystem must be supported by pyarrow.
    """
    io_kwargs = {"folder": qualify_path(records.sparkSession, path), "key": key}
    escaped_cells = F.transform(
        "cells", lambda cell: F.concat_ws("", F.replace(cell, F.lit('"'), F.lit('""')))
    )
    line = (
        F.concat(F.lit('"'), F.array_join(escaped_cells, '","'), F.lit('"\n'))
        .cast("binary")
        .alias("line")
    )
    lines_df = (
        repartition_across_cores(records.select(key, "record_no", line), key)
        .sortWithinPartitions(key, "record_no")
        .drop("record_no")
    )
    lines_df.mapInArrow(partial(write_lines, **io_kwargs), "name STRING").write.mode(
        "overwrite"
    ).text(path)

    keys_df = repartition_across_cores(records.select(key).distinct(), key)
    stored_df = keys_df.mapInArrow(
        partial(read_records, **io_kwargs),
        "key BIGINT, record_no INT, cells ARRAY<STRING>",
    )
    cell_columns = (
        F.get("cells", index).alias(f"cell_{index + 1}") for index in range(max_columns)
    )
    return stored_df.select(F.col("key").alias(key), "record_no", *cell_columns)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, preserving every value exactly."""
    # Spark reads any field equal to `nullValue` as null, even if quoted, so use a sentinel that cannot occur.
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(path, multiLine=True).select(schema.names)


def write_records(
    rows: DataFrame,
    path: str,
    record: Column,
    order_by: Sequence[str],
    split_by: Sequence[str] = (),
) -> None:
    """Write one text record per row, sorted by `order_by`."""
    lines_df = rows.orderBy(*split_by, *order_by).select(
        *split_by, record.alias("record")
    )
    lines_df.write.option("partitionOverwriteMode", "static").partitionBy(
        *split_by
    ).mode("overwrite").text(path)
