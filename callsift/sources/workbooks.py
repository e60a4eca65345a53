"""The `workbooks` Spark data source, which reads and writes a folder of .xlsx files on the executors.

Each task attempt writes to its own hidden staging folder. Once all tasks have succeeded, each file from the committed
attempts is atomically renamed into place. Failed or retried tasks therefore never expose a partial workbook, and a
failed job leaves existing workbooks unchanged.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, groupby
from math import ceil
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsift.sources import files, xlsx
from callsift.sources.task_files import resolve_filesystem

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

WRITE_SCHEMA = "struct<workbook:string,cells:array<string>>"
READ_SCHEMA = "workbook STRING, sheet_name STRING, row_no INT, cells ARRAY<STRING>"
DETAILED_SCHEMA = f"{READ_SCHEMA}, sheet_no INT, saved_at TIMESTAMP_NTZ, fault STRING"

_SUFFIX = ".xlsx"
_ROWS_PER_BATCH = 1024
_BYTES_PER_TASK = 16 << 20
_BYTES_TO_OPEN = 16 << 10


class Workbooks(DataSource):
    """Writes rows of `workbook` (the file name) and `cells`; reads them with their `sheet_name` and `row_no`.

    A workbook's rows must be contiguous and sorted within one partition, header first; `write_workbooks` ensures this.
    Both save modes overwrite only the workbooks being written. The options are `sheet_rows` for writing and
    `min_tasks` for reading.

    Readers may request any columns of `DETAILED_SCHEMA`; `saved_at` is the file's modification time in UTC. A corrupt
    file fails the job unless `fault` is requested, in which case a final row for that file reports the error.
    """

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookReader(
            self.options["path"],
            to_arrow_schema(schema),
            int(self.options.get("min_tasks", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        sheet_rows = int(self.options.get("sheet_rows", xlsx.MAX_SHEET_ROWS))
        if schema.simpleString() != WRITE_SCHEMA:
            raise ValueError(
                f"Workbooks are written from {WRITE_SCHEMA}, not from {schema.simpleString()}"
            )
        if not 2 <= sheet_rows <= xlsx.MAX_SHEET_ROWS:
            raise ValueError(
                f"A sheet holds from 2 to {xlsx.MAX_SHEET_ROWS} rows, not {sheet_rows}"
            )
        return _WorkbookWriter(
            self.options["path"], sheet_rows, f"_unfinished-{uuid.uuid4().hex}"
        )


def write_workbooks(
    records: DataFrame, folder: str, sheet_rows: int = xlsx.MAX_SHEET_ROWS
) -> None:
    """Write one file per `workbook` from `cells` arrays ordered by `record_no`. The first record is the header."""
    spark = records.sparkSession
    spark.dataSource.register(Workbooks)
    sorted_df = records.repartition("workbook").sortWithinPartitions(
        "workbook", "record_no"
    )
    writer = sorted_df.select(F.col("workbook").cast("string"), "cells").write.format(
        Workbooks.name()
    )
    writer.option("sheet_rows", sheet_rows).save(
        files.qualify_path(spark, folder), mode="append"
    )


def read_workbooks(
    spark: SparkSession, folder: str, schema: str = READ_SCHEMA
) -> DataFrame:
    """Read all workbooks in a folder, returning one row per worksheet row."""
    spark.dataSource.register(Workbooks)
    reader = spark.read.format(Workbooks.name()).option(
        "min_tasks", spark.sparkContext.defaultParallelism
    )
    return reader.schema(schema).load(files.qualify_path(spark, folder))


@dataclass
class _TaskCommitMessage(WriterCommitMessage):
    folder: str


@dataclass
class _WorkbookWriter(DataSourceArrowWriter):
    path: str
    sheet_rows: int
    staging: str

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        file_system, folder = resolve_filesystem(self.path)
        message = _TaskCommitMessage(f"{folder}/{self.staging}/{uuid.uuid4().hex}")
        file_system.create_dir(message.folder)
        for name, records in groupby(_iter_records(iterator), itemgetter(0)):
            if not name or "/" in name:
                raise ValueError(f"{name!r} cannot be the name of a workbook")
            rows = (cells or [] for _, cells in records)
            with file_system.open_output_stream(
                f"{message.folder}/{name}.part", buffer_size=1 << 20
            ) as stream:
                xlsx.write_workbook(stream, next(rows), rows, self.sheet_rows)
        return message

    def commit(self, messages: list[_TaskCommitMessage]) -> None:
        file_system, folder = resolve_filesystem(self.path)
        for message in messages:
            for staged_file in file_system.get_file_info(FileSelector(message.folder)):
                file_system.move(
                    staged_file.path,
                    f"{folder}/{staged_file.base_name.removesuffix('.part')}{_SUFFIX}",
                )
        self._remove_staging()

    def abort(self, messages: list[_TaskCommitMessage | None]) -> None:
        self._remove_staging()

    def _remove_staging(self) -> None:
        file_system, folder = resolve_filesystem(self.path)
        # Ensure the staging folder exists before deleting it, in case no task got far enough to create it.
        file_system.create_dir(f"{folder}/{self.staging}")
        file_system.delete_dir(f"{folder}/{self.staging}")


@dataclass
class _WorkbookReader(DataSourceReader):
    path: str
    schema: pa.Schema
    min_tasks: int

    def partitions(self) -> list[InputPartition]:
        """Assign files to partitions round-robin by descending size, to spread large files across tasks."""
        file_system, folder = resolve_filesystem(self.path)
        workbook_files = filter(
            _is_workbook, file_system.get_file_info(FileSelector(folder))
        )
        sorted_files = sorted(
            (-file.size - _BYTES_TO_OPEN, (file.path, file.mtime))
            for file in workbook_files
        )
        n_tasks = max(
            ceil(
                -sum(negated_cost for negated_cost, _ in sorted_files) / _BYTES_PER_TASK
            ),
            self.min_tasks,
        )
        file_groups = (
            [file for _, file in sorted_files[task::n_tasks]]
            for task in range(min(n_tasks, len(sorted_files)) or 1)
        )
        return list(map(InputPartition, file_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for rows in batched(self._rows(partition.value), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, partition_files: list[tuple[str, datetime]]) -> Iterator[dict]:
        file_system, _ = resolve_filesystem(self.path)
        for path, saved_at in partition_files:
            name = path.rpartition("/")[2].removesuffix(_SUFFIX)
            file_metadata = {
                "workbook": name,
                "saved_at": saved_at.astimezone(UTC).replace(tzinfo=None),
            }
            try:
                with file_system.open_input_file(path) as file:
                    for sheet_no, (sheet_name, rows) in enumerate(
                        groupby(xlsx.read_workbook(file), itemgetter(0)), 1
                    ):
                        sheet_metadata = file_metadata | {
                            "sheet_no": sheet_no,
                            "sheet_name": sheet_name,
                        }
                        yield from (
                            sheet_metadata | {"row_no": row_no, "cells": cells}
                            for _, row_no, cells in rows
                        )
            except xlsx.CORRUPT_FILE_ERRORS as error:
                if "fault" not in self.schema.names:
                    raise ValueError(f"{path} is not a readable workbook") from error
                yield file_metadata | {"fault": f"damaged: {error!r}"}


def _is_workbook(file: FileInfo) -> bool:
    """Return whether this is an .xlsx file, excluding hidden files and spreadsheet applications' lock files."""
    return (
        file.is_file
        and file.base_name.endswith(_SUFFIX)
        and not file.base_name.startswith((".", "~$"))
    )


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        for chunk in (
            batch.slice(offset, _ROWS_PER_BATCH)
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            yield from zip(chunk["workbook"].to_pylist(), chunk["cells"].to_pylist())
