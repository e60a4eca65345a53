"""Find candidate duplicate spans in a corpus by winnowing (Schleimer et al. 2003) and assign them to shards.

The anchor of a window of words is its n-gram with the minimum hash. Identical windows have identical anchors, and
adjacent windows usually share one, so only about one anchor per seven words is shuffled. A window whose anchor
occurs only once in the corpus cannot be a duplicate. Hash collisions only add false-positive candidates.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import concat_ranges, slice_by_bytes
from callsift.llm.hashing import hash_exact_words, mix_bits, hash_ngrams
from callsift.workspace import materialize

SECTION_WORDS = 1024

_POSITION_MASK = np.uint64(2**32 - 1)


def find_candidate_spans(documents: DataFrame, window: int) -> DataFrame:
    """Return the sorted candidate spans (`stretches`) of each `doc_id` whose binary `text` may contain a duplicate window.

    A span covers `n_windows` consecutive windows that share an anchor, beginning at word `start`. It includes the
    anchor's occurrence count (`copies`), whether this is the first document containing it (`is_first`), and a `shard`.
    All occurrences of an anchor get the same shard key, derived from one section of a document that contains it, so
    that the spans of a duplicated passage stay together.
    """
    raw_occurrences = documents.mapInArrow(
        partial(_compute_anchors, window=window),
        "anchor BIGINT, doc_id BIGINT, start INT, n_windows INT",
    )
    occurrences = materialize(raw_occurrences)
    section_hash = F.xxhash64("doc_id", F.floor(F.col("start") / SECTION_WORDS))
    anchor_stats = occurrences.groupBy("anchor").agg(
        F.count("*").alias("copies"),
        F.min(section_hash).alias("shard"),
        F.min("doc_id").alias("first_doc"),
    )
    candidates = occurrences.join(
        materialize(anchor_stats.where(F.col("copies") > 1)), "anchor"
    )
    is_first = (F.col("doc_id") == F.col("first_doc")).alias("is_first")
    spans = F.sort_array(
        F.collect_list(F.struct("start", "n_windows", "shard", "copies", is_first))
    )
    # Repartition first, since `collect_list` does not benefit from map-side partial aggregation.
    return materialize(
        candidates.repartition("doc_id").groupBy("doc_id").agg(spans.alias("stretches"))
    )


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(2 * window // 5, 1)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            words = hash_exact_words(batch["text"][row_slice].to_pylist())
            hashes = mix_bits(hash_ngrams(words.hashes, ngram_size))
            windows_per_doc = np.maximum(np.diff(words.bounds) - window + 1, 0)
            doc_indices = np.repeat(np.arange(len(windows_per_doc)), windows_per_doc)
            window_starts = concat_ranges(windows_per_doc)
            anchor_indices = _sliding_window_argmin(hashes, window - ngram_size + 1)[
                words.bounds[doc_indices] + window_starts
            ]
            run_starts = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
            yield pa.record_batch(
                {
                    "anchor": hashes[anchor_indices[run_starts]].view(np.int64),
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices[run_starts]),
                    "start": window_starts[run_starts].astype(np.int32),
                    "n_windows": np.diff(run_starts, append=len(anchor_indices)).astype(
                        np.int32
                    ),
                }
            )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, comparing their upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & _POSITION_MASK).astype(np.int64)
