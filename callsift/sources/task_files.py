"""Executor-side file I/O on the cluster's shared storage, for formats that Spark does not support."""

import sys
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from posixpath import dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark-style path to a pyarrow filesystem and the path within it."""
    scheme, _, rest = (
        ("file", "", path) if path.startswith("/") else path.partition(":")
    )
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, file_path = resolve_filesystem(path)
    return file_system.open_input_file(file_path)


def open_atomic_writer(path: str) -> AbstractContextManager[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts cannot corrupt it."""
    return whole_file_in(*resolve_filesystem(path))


@contextmanager
def whole_file_in(store: FileSystem, inside: str) -> Iterator[pa.NativeFile]:
    """Like `open_atomic_writer`, but take a resolved filesystem so that it can be reused across files."""
    temp_path = f"{dirname(inside)}/.unfinished-{uuid.uuid4().hex}"
    store.create_dir(dirname(inside))
    stream = store.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except BaseException:
        store.delete_file(temp_path)
        raise
    store.move(temp_path, inside)
