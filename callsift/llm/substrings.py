"""Exact substring deduplication (Lee et al. 2022) using suffix automata over a sharded reference set.

The reference set is the part of the corpus that may contain duplicates, partitioned so that all occurrences of a window
land in the same shard (see `anchors`). Documents are streamed through their shards' automata, which compare actual words
rather than hashes, so the result is exact.

Automata for the most frequent passages are broadcast, up to a size limit, to resolve boilerplate and large duplicate
groups map-side. The full reference set grows with the corpus and cannot be broadcast, so unmatched passages are shuffled
to their shard, where its automaton is built. To limit skew, each shard holds a bounded number of copies of a section:
windows of more frequent anchors are partitioned individually, and identical passages are merged before the shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from callsift.llm.anchors import find_candidate_spans
from callsift.llm.batches import to_utf8_bytes, slice_by_bytes
from callsift.llm.corpus import deduplicate_by_doc_id, releasing_shuffles
from callsift.llm.hashing import word_byte_mask
from callsift.llm.suffix_automaton import SuffixAutomaton
from callsift.workspace import materialize_with_cleanup

WINDOW_WORDS = 20
MAX_BROADCAST_WORDS = 1 << 18
MAX_SHARD_COPIES = 64

_BROADCAST_BYTES_PER_WORD = 64
_OUTPUT_BATCH_SIZE = 2048
_PASSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "words": pa.binary(),
    }
)
_RANGE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "n_windows": pa.int32()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "length": pa.int32()}))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_TYPE,
    }
)


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    max_shard_copies: int = MAX_SHARD_COPIES,
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same one. Duplicates are detected on
    the original input. Words are split on ASCII whitespace and compared exactly. The remaining text keeps its spacing.

    Adds or replaces `n_words` (before removal), `n_removed` and the maximal `removed_spans` (zero-based `start` and
    `length`, in words); other columns are preserved. Null text stays null and has no words. Duplicate and null ids are
    handled as in `deduplicate_by_doc_id`. The last two parameters limit memory use and do not affect the result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")
    added_cols = _RESULT_TYPE.names[1:]
    docs = deduplicate_by_doc_id(docs.drop(*added_cols))
    with releasing_shuffles(docs.sparkSession):
        texts = docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        build_marks = partial(
            _mark_repeated_windows, texts, window, broadcast_words, max_shard_copies
        )
        marks = materialize_with_cleanup(docs.sparkSession, build_marks)

    def remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
        chunks = (
            zip(texts[rows].to_pylist(), _struct_lists_to_matrices(marks[rows]))
            for rows in slice_by_bytes(texts)
        )
        results = [
            pa.array(
                [
                    _remove_repeated_spans(text, doc_marks, window)
                    for text, doc_marks in chunk
                ],
                _RESULT_TYPE,
            )
            for chunk in chunks
        ]
        return pa.chunked_array(results, _RESULT_TYPE).combine_chunks()

    # Reuse an output column name for intermediate values to avoid colliding with the caller's columns.
    temp_col = F.col("removed_spans")
    result = F.arrow_udf(
        remove_spans, from_arrow_type(_RESULT_TYPE)
    ).asNondeterministic()(F.col("text").cast("binary"), temp_col)
    with_results = docs.join(
        marks.toDF("doc_id", "removed_spans"), "doc_id", "left"
    ).withColumn("removed_spans", result)
    return with_results.withColumns(
        {"text": temp_col["text"].cast("string")}
        | {name: temp_col[name] for name in added_cols}
    )


def _mark_repeated_windows(
    texts: DataFrame, window: int, broadcast_words: int, max_shard_copies: int
) -> DataFrame:
    """Return weighted window ranges per `doc_id`, whose weights sum to 1 for repeated windows and 0 elsewhere.

    Every candidate gets weight 1, and first occurrences also get -1. Shards only need to return first occurrences, so
    duplicates can be dropped before the shuffle and a frequent passage is never used as a join key.
    """
    candidates = find_candidate_spans(texts, window)
    automata = texts.sparkSession.sparkContext.broadcast(
        _build_hot_passage_automata(texts, candidates, window, broadcast_words)
    )
    filter_unmatched = partial(
        _filter_unmatched_passages,
        window=window,
        automata=automata,
        max_copies=max_shard_copies,
    )
    passages = _map_batches_to_rows(
        texts.join(candidates, "doc_id"), filter_unmatched, _PASSAGE_SCHEMA
    )
    earliest = passages.groupBy("shard", "words").agg(
        F.min(F.struct("doc_id", "start")).alias("first")
    )
    sorted_passages = (
        earliest.select("shard", "first.*", "words")
        .repartition("shard")
        .sortWithinPartitions(*_PASSAGE_SCHEMA.names)
    )
    first_occurrences = _map_batches_to_rows(
        sorted_passages, partial(_find_first_occurrences, window=window), _RANGE_SCHEMA
    )
    candidate_marks = F.transform(
        "stretches", lambda span: F.struct(span["start"], span["n_windows"], F.lit(1))
    )
    mark_type = "ARRAY<STRUCT<start: INT, n_windows: INT, weight: INT>>"
    marks = candidates.select(
        "doc_id", candidate_marks.cast(mark_type).alias("marks")
    ).union(
        first_occurrences.select(
            "doc_id", F.array(F.struct("start", "n_windows", F.lit(-1))).cast(mark_type)
        )
    )
    return marks.groupBy("doc_id").agg(
        F.flatten(F.collect_list("marks")).alias("marks")
    )


def _build_hot_passage_automata(
    texts: DataFrame, candidates: DataFrame, window: int, max_words: int
) -> dict[int, tuple]:
    """Build per-shard automata from the first occurrences of the most frequent spans, up to `max_words` words in total."""
    spans = candidates.select("doc_id", F.inline("stretches")).where("is_first")
    # Each span is shorter than two windows.
    hot_spans = spans.orderBy(F.desc("copies"), "doc_id", "start").limit(
        max_words // (2 * window)
    )
    spans_by_doc = hot_spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*hot_spans.columns[1:]))).alias(
            "stretches"
        )
    )
    reference = _map_batches_to_rows(
        texts.join(F.broadcast(spans_by_doc), "doc_id"),
        partial(_filter_short_passages, window=window),
        _PASSAGE_SCHEMA,
    )
    passages_by_shard = defaultdict(list)
    for shard, doc_id, start, words in sorted(reference.collect()):
        passages_by_shard[shard].append(
            (_position(doc_id, start), bytes(words).split())
        )
    return {
        shard: tuple(SuffixAutomaton.of(passages))
        for shard, passages in passages_by_shard.items()
    }


def _map_batches_to_rows(df: DataFrame, generate_rows, schema: pa.Schema) -> DataFrame:
    """Apply `generate_rows` to each partition's Arrow batches and return the yielded tuples as a DataFrame."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_rows(batches), _OUTPUT_BATCH_SIZE):
            yield pa.record_batch(list(zip(*rows)), schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def _position(doc_id: int, word_index: int) -> int:
    """Pack a document id and word index into a single corpus-wide sort key."""
    return (doc_id << 32) + word_index


def _struct_lists_to_matrices(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list of numeric structs to a matrix with one row per field."""
    fields = np.array(
        [field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()],
        np.int64,
    )
    return np.split(
        fields, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())[:-1], axis=1
    )


def _find_runs(flags: Iterable[bool], value: bool) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each maximal run of `value`."""
    start = 0
    for flag, run in groupby(flags):
        length = len(list(run))
        if flag == value:
            yield start, length
        start += length


def _merge_passages(
    batches: Iterable[pa.RecordBatch], window: int, max_copies: float
) -> Iterator[tuple]:
    """Merge adjacent spans in the same shard. Yields shard, doc_id, start, words and whether `max_copies` is exceeded."""
    for batch in batches:
        for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
            rows = zip(
                chunk["doc_id"].to_pylist(),
                chunk["text"].to_pylist(),
                _struct_lists_to_matrices(chunk["stretches"]),
            )
            for doc_id, text, (starts, n_windows, shards, copies, _) in rows:
                words = text.split()
                ends = starts + n_windows
                is_hot = copies > max_copies
                is_boundary = (
                    (starts[1:] != ends[:-1])
                    | (shards[1:] != shards[:-1])
                    | (is_hot[1:] != is_hot[:-1])
                )
                for lo, hi in pairwise(
                    [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(starts)]
                ):
                    start = int(starts[lo])
                    end = ends[hi - 1] + window - 1
                    yield int(shards[lo]), doc_id, start, words[start:end], is_hot[lo]


def _filter_short_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple]:
    """Yield passages within the bytes-per-word broadcast limit. The rest are handled in their shards."""
    for shard, doc_id, start, words, _ in _merge_passages(batches, window, np.inf):
        if len(joined := b" ".join(words)) <= _BROADCAST_BYTES_PER_WORD * len(words):
            yield shard, doc_id, start, joined


def _filter_unmatched_passages(
    batches: Iterable[pa.RecordBatch], window: int, automata: Broadcast, max_copies: int
) -> Iterator[tuple]:
    """Stream candidates through the broadcast automata and yield the windows with no earlier match."""
    for shard, doc_id, start, words, is_hot in _merge_passages(
        batches, window, max_copies
    ):
        unmatched = [(0, len(words) - window + 1)]
        if tables := automata.value.get(shard):
            unmatched = _find_runs(
                SuffixAutomaton(*tables).seen_before(
                    _position(doc_id, start), words, window
                ),
                False,
            )
        for offset, n_windows in unmatched:
            if not is_hot:
                yield shard, doc_id, start + offset, b" ".join(
                    words[offset : offset + n_windows + window - 1]
                )
                continue
            for i in range(offset, offset + n_windows):
                joined = b" ".join(words[i : i + window])
                yield xxhash.xxh64_intdigest(joined) >> 1, doc_id, start + i, joined


def _find_first_occurrences(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[tuple]:
    """Build each shard's automaton, stream its passages through it, and yield the ranges of first-occurrence windows."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for _, shard_rows in groupby(rows, itemgetter(0)):
        passages = [
            (doc_id, start, words.split()) for _, doc_id, start, words in shard_rows
        ]
        if len(passages) == 1 and len(passages[0][2]) == window:
            yield *passages[0][:2], 1
            continue
        automaton = SuffixAutomaton.of(
            (_position(doc_id, start), words) for doc_id, start, words in passages
        )
        for doc_id, start, words in passages:
            for offset, n_windows in _find_runs(
                automaton.seen_before(_position(doc_id, start), words, window), False
            ):
                yield doc_id, start + offset, n_windows


def _remove_repeated_spans(text: bytes | None, marks: np.ndarray, window: int) -> tuple:
    """Remove words in repeated windows. Returns the cleaned text, original word count, removed count and removed spans."""
    is_word_byte = word_byte_mask(np.frombuffer((text or b"") + b" ", np.uint8))
    word_ends = np.flatnonzero(is_word_byte[:-1] & ~is_word_byte[1:]) + 1
    n_words, (starts, n_windows, weights) = len(word_ends), marks
    if not len(starts):
        return text, n_words, 0, []
    deltas = np.bincount(starts, weights, n_words + 1) - np.bincount(
        starts + n_windows, weights, n_words + 1
    )
    repeat_starts = np.flatnonzero(deltas.cumsum())
    if not len(repeat_starts):
        return text, n_words, 0, []
    gaps = np.flatnonzero(np.diff(repeat_starts) > window)
    span_starts = repeat_starts[[0, *gaps + 1]].tolist()
    span_ends = (repeat_starts[[*gaps, -1]] + window).tolist()
    # Each kept segment includes its leading whitespace, except after a span removed from the start of the text.
    kept_segments = [
        text[
            word_ends[start - 1] if start else 0 : (
                word_ends[end - 1] if end < n_words else None
            )
        ]
        for start, end in zip([0, *span_ends], [*span_starts, n_words])
        if end > start
    ]
    spans = [(start, end - start) for start, end in zip(span_starts, span_ends)]
    cleaned = b"".join(kept_segments)
    return (
        cleaned if span_starts[0] else cleaned.lstrip(),
        n_words,
        sum(length for _, length in spans),
        spans,
    )
