"""Pack document chunks into few training sequences using best-two-fit bin packing (Friesen and Langston 1991).

Chunks of equal length are interchangeable, so packing is planned on a length histogram whose size is bounded by the
sequence capacity regardless of corpus size. The result is equivalent to packing all chunks sequentially on one node.
Executors then rank the chunks within each length and look up their assigned sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.tokens import SEQUENCE_TOKENS
from callsift.operators.ordering import add_row_numbers
from callsift.workspace import materialize

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add a zero-based `sequence_id` and a contiguous zero-based `offset` to the output of `tokenize_and_chunk`.

    Requires a unique (`doc_id`, `piece`) key. Raises ValueError unless every `length` is between 1 and `capacity`.
    Existing `sequence_id` and `offset` columns are overwritten; all others are preserved. Chunks of equal length are
    assigned in (`doc_id`, `piece`) order, so the result is deterministic. Empty input yields an empty DataFrame.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, slots.T)))
    )

    join_keys = ["doc_id", "piece"]
    ranked_df = add_row_numbers(
        chunks.select(*join_keys, "length"),
        ["length"],
        join_keys,
        "rank",
        few_groups=True,
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    matched_df = ranked_df.join(F.broadcast(slots), "length").where(
        (index_in_slot >= 0) & (index_in_slot < F.col("n_pieces"))
    )
    assignments_df = matched_df.select(
        *join_keys,
        (
            F.col("first_sequence") + F.floor(index_in_slot / F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + index_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )
    return chunks.join(assignments_df, join_keys)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into one row per `sequence_id`, with concatenated `ids` and ordered `pieces`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
            ).alias("ids"),
            F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Bin-pack a length histogram, yielding each bin pattern (chunk counts by length) and the number of bins using it.

    Each bin is filled greedily with the longest chunks that fit. If it has multiple chunks and spare capacity, its
    shortest chunk is replaced with the best-fitting pair of unpacked chunks, provided the pair uses more of the space.
    Each pattern nearly exhausts at least one length, so the number of patterns is O(`capacity`).
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining = counts.copy()
        free_space = capacity
        n_chunks = 0
        while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
            shortest = candidate_lengths[-1]
            n_added = min(remaining[shortest], free_space // shortest)
            remaining[shortest] -= n_added
            free_space = free_space - n_added * shortest
            n_chunks = n_chunks + n_added
        pair = (
            _find_best_pair(remaining, free_space + shortest)
            if free_space and n_chunks > 1
            else []
        )
        pattern = counts - remaining
        if sum(pair) > shortest:
            np.subtract.at(remaining, pair, 1)
            np.add.at(pattern, [*pair, shortest], [1, 1, -1])
        lengths = np.flatnonzero(pattern)[::-1]
        n_bins = 1 + int((remaining[lengths] // pattern[lengths]).min())
        counts -= n_bins * pattern
        yield Counter(dict(zip(lengths.tolist(), pattern[lengths].tolist()))), n_bins


def _find_best_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the two available lengths with the largest sum within `free_space`, or an empty list if no pair fits.

    Ties are broken in favour of the most balanced pair.
    """
    lengths = np.flatnonzero(counts[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    sums = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    return [longer[sums.argmax()], shorter[sums.argmax()]] if sums.any() else []


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_COLUMNS` rows, each mapping a rank range of equal-length chunks to the bins of one pattern."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, n_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            yield length, assigned_counts[
                length
            ] + 1, count * n_bins, count, first_sequence, offset
            assigned_counts[length] += count * n_bins
            offset += count * length
        first_sequence += n_bins
