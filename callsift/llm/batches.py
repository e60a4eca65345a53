"""Process Arrow batches in slices so that task memory scales with the longest text rather than the batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 18


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each with about `target_bytes` of text and at least one row."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
        if stop > start
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], Iterable],
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF. `func` must return one value per input text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in slice_by_bytes(texts, target_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so that Spark does not inline it into downstream filters and evaluate it twice.
    return F.arrow_udf(apply_in_slices, spark_type).asNondeterministic()(text)


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty. `bytes.split` splits on exactly the whitespace that delimits words."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_valid_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group crosses a batch boundary. Input must be sorted by the integer column `key`."""
    pending_batches = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last_group_start:
            yield pa.concat_batches([*pending_batches, batch[:last_group_start]])
            pending_batches = []
        pending_batches.append(batch[last_group_start:])
    if any(map(len, pending_batches)):
        yield pa.concat_batches(pending_batches)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0, 1, ..., count - 1 for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
