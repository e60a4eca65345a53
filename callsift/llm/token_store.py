"""Storage for a corpus as bit-packed token ids, sorted by document id and written and read on the executors.

A store is a folder of token files (see `token_file`) plus a `manifest` table that records each file's offset in the
global token stream. Task retries are idempotent and the manifest is written last, so its presence marks the store as
complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm.batches import slice_by_bytes
from callsift.llm.corpus import releasing_shuffles
from callsift.llm.encoding import (
    SLICE_BYTES,
    TextEncoder,
    Vocabulary,
    pack_token_ids,
    prepare_texts,
)
from callsift.llm.token_file import (
    CorruptTokenFileError,
    TokenFile,
    TokenFileWriter,
    get_bit_width,
)
from callsift.operators.ordering import WindowScan, apply_window_scans
from callsift.operators.skew import skew_join
from callsift.sources import files
from callsift.sources.task_files import open_file, open_atomic_writer
from callsift.workspace import materialize

IDS_PER_FILE = 1 << 26
MANIFEST_SCHEMA = "file STRING, first_doc_id BIGINT, last_doc_id BIGINT, n_docs BIGINT, n_ids BIGINT, start BIGINT"

_PART_SCHEMA = "start BIGINT, length BIGINT, file STRING, ids BINARY"
_IDS_PER_BATCH = 1 << 20
# Bin size in tokens. Binning turns the range join between spans and files into an equi-join.
_IDS_PER_RANGE = 1 << 24


class TokenStore:
    """A persisted token store. All returned `ids` are little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = files.qualify_path(spark, folder)
        self.manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        file_ids: int = IDS_PER_FILE,
    ) -> "TokenStore":
        """Tokenize each full `text`, append `end_id`, and write the ids in `doc_id` order to a new or empty folder.

        Null text is treated as empty and yields only `end_id`. Duplicate and null document ids are handled as in
        `deduplicate_by_doc_id`, other columns are ignored, and empty input produces no token files. Files roll over
        soon after `file_ids` tokens, but never mid-document. `tokenizer_file` is resolved as in `Vocabulary.read`.
        """
        spark = docs.sparkSession
        vocabulary = Vocabulary.read(tokenizer_file)
        if not 0 <= end_id < vocabulary.size:
            raise ValueError(
                f"The closing id {end_id} is not among the tokenizer's {vocabulary.size} ids"
            )
        if files.glob_paths(spark, f"{folder}/*"):
            raise FileExistsError(f"{folder} is not empty")
        write_partition = partial(
            _write_files,
            folder=files.qualify_path(spark, folder),
            vocabulary=vocabulary,
            end_id=end_id,
            file_ids=file_ids,
        )
        with releasing_shuffles(spark):
            entries = materialize(
                prepare_texts(docs)
                .orderBy("doc_id")
                .mapInArrow(write_partition, MANIFEST_SCHEMA)
            )
        offsets = apply_window_scans(
            entries,
            [],
            ["first_doc_id"],
            WindowScan({"end": F.col("n_ids")}),
            few_groups=True,
        )
        offsets.withColumn("start", F.col("end") - F.col("n_ids")).drop(
            "end"
        ).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    def documents(self) -> DataFrame:
        """Read every stored document as `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
        by_file = self.manifest.repartition(max(self.manifest.count(), 1))
        return by_file.mapInArrow(
            partial(_read_documents, folder=self._folder),
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def spans(self, wanted: DataFrame) -> DataFrame:
        """Return the `ids` of each distinct (`start`, `length`) span, reading only the blocks it overlaps.

        Spans may cross document and file boundaries. They are clipped to the token stream and dropped if empty.
        """

        def explode_bins(range_start: Column, range_end: Column) -> Column:
            bins = F.sequence(
                *(
                    F.floor(offset / _IDS_PER_RANGE)
                    for offset in (range_start, range_end - 1)
                )
            )
            return F.explode(F.when(range_start < range_end, bins)).alias("stretch")

        start = F.col("start")
        file_start = F.col("file_start")
        end = start + F.col("length")
        file_end = file_start + F.col("n_ids")
        distinct_spans = wanted.select(
            start.cast("long"), F.col("length").cast("long")
        ).distinct()
        file_ranges = self.manifest.select("file", "n_ids", start.alias("file_start"))
        file_ranges = file_ranges.select("*", explode_bins(file_start, file_end))
        low = F.greatest(start, file_start)
        high = F.least(end, file_end)
        parts = (
            skew_join(
                distinct_spans.select("*", explode_bins(start, end)),
                file_ranges,
                "stretch",
                "inner",
            )
            .where((low < high) & (F.floor(low / _IDS_PER_RANGE) == F.col("stretch")))
            .select(
                "file",
                (low - file_start).alias("low"),
                (high - file_start).alias("high"),
                "start",
                "length",
            )
            .orderBy("file", "low")
            .mapInArrow(partial(_read_parts, folder=self._folder), _PART_SCHEMA)
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("file", "ids")))["ids"]
        span_ids = F.aggregate(
            sorted_parts, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        )
        return parts.groupBy("start", "length").agg(span_ids.alias("ids"))


def _write_files(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_ids: int,
) -> Iterator[pa.RecordBatch]:
    def encode_slices() -> Iterator[tuple]:
        encoder, token_offset = TextEncoder(vocabulary), 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], min(SLICE_BYTES, file_ids)):
                ids, token_counts = encoder.encode(batch["text"][row_slice], end_id)
                yield token_offset // file_ids, batch["doc_id"][
                    row_slice
                ].to_numpy(), token_counts, ids
                token_offset += len(ids)

    for file_idx, slices in groupby(encode_slices(), itemgetter(0)):
        entry = {
            "file": f"ids-{TaskContext.get().partitionId():07d}-{file_idx:07d}.bin"
        }
        with open_atomic_writer(f"{folder}/{entry['file']}") as stream:
            writer, n_docs, n_ids = (
                TokenFileWriter(stream, get_bit_width(vocabulary.size)),
                0,
                0,
            )
            for _, doc_ids, token_counts, ids in slices:
                writer.add(doc_ids, token_counts, ids)
                entry.setdefault("first_doc_id", int(doc_ids[0]))
                n_docs, n_ids = n_docs + len(doc_ids), n_ids + len(ids)
            writer.finish()
        entry |= {
            "last_doc_id": int(doc_ids[-1]),
            "n_docs": n_docs,
            "n_ids": n_ids,
            "start": 0,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_documents(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = TokenFile(file)
            if (len(reader), reader.doc_ids[:1].tolist()) != (
                entry["n_ids"],
                [entry["first_doc_id"]],
            ):
                raise CorruptTokenFileError(
                    f"{entry['file']} is not the file that the manifest describes"
                )
            batch_starts = np.flatnonzero(
                np.diff(reader.starts[:-1] // _IDS_PER_BATCH, prepend=-1)
            ).tolist()
            for start, end in pairwise([*batch_starts, len(reader.doc_ids)]):
                offsets = reader.starts[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pack_token_ids(
                            reader.ids(int(offsets[0]), int(offsets[-1])),
                            np.diff(offsets),
                        ),
                    }
                )


def _read_parts(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_indices = batch["file"].dictionary_encode().indices.to_numpy()
        lengths = batch["high"].to_numpy() - batch["low"].to_numpy()
        split_points = (
            np.flatnonzero(
                np.diff(file_indices) | np.diff(lengths.cumsum() // _IDS_PER_BATCH)
            )
            + 1
        )
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            parts = batch[start:end]
            with open_file(f"{folder}/{parts['file'][0]}") as file:
                ids_by_part = list(
                    map(
                        TokenFile(file).ids,
                        parts["low"].to_pylist(),
                        parts["high"].to_pylist(),
                    )
                )
            ids = pack_token_ids(np.concatenate(ids_by_part), lengths[start:end])
            yield parts.select(["start", "length", "file"]).append_column("ids", ids)
