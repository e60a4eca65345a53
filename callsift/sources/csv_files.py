"""Read and write one CSV file per key directly from executor tasks. Each file path is derived from its key."""

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

from callsift.sources.task_files import resolve_filesystem, whole_file_in

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 1024
_FILE_NAME_SCHEMA = pa.schema({"name": pa.string()})
_RECORD_SCHEMA = pa.schema(
    {"key": pa.int64(), "record_no": pa.int32(), "cells": pa.list_(pa.string())}
)


def write_lines(
    batches: Iterable[pa.RecordBatch], folder: str, key: str
) -> Iterator[pa.RecordBatch]:
    """Write each binary `line` to its key's file and yield the file names. Rows of a key must be contiguous."""
    file_system, base_path = resolve_filesystem(folder)

    def write_file(value: int | None, lines: Iterable[tuple]) -> tuple[str]:
        name = _partition_file_path(key, value)
        with whole_file_in(file_system, f"{base_path}/{name}") as stream:
            stream.writelines(
                map(b"".join, batched(map(itemgetter(1), lines), _ROWS_PER_BATCH))
            )
        return (name,)

    return _to_record_batches(
        (write_file(*group) for group in groupby(_rows(batches), itemgetter(0))),
        _FILE_NAME_SCHEMA,
    )


def read_records(
    batches: Iterable[pa.RecordBatch], folder: str, key: str
) -> Iterator[pa.RecordBatch]:
    """Read the files for the given keys, yielding each record's `cells` and zero-based `record_no`."""
    file_system, base_path = resolve_filesystem(folder)
    csv.field_size_limit(sys.maxsize)

    def read_file(value: int | None) -> Iterator[tuple]:
        stream = file_system.open_input_stream(
            f"{base_path}/{_partition_file_path(key, value)}"
        )
        with io.TextIOWrapper(
            stream, "utf-8", errors="replace", newline=""
        ) as text_stream:
            yield from (
                (value, record_no, cells)
                for record_no, cells in enumerate(csv.reader(text_stream))
            )

    return _to_record_batches(
        (record for (value,) in _rows(batches) for record in read_file(value)),
        _RECORD_SCHEMA,
    )


def _partition_file_path(key: str, value: int | None) -> str:
    """Return the relative file path for a key value, using Spark's Hive-style partition layout."""
    return f"{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}/part-00000.csv"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
