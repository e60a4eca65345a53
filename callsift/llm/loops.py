"""Detect and collapse repetition loops: consecutively repeated passages from degenerate generation or broken scrapers.

Documents are processed in batches within their partitions, without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import map_texts
from callsift.llm.hashing import word_byte_mask, mix_bits, hash_ngrams
from callsift.llm.runs import find_runs

MIN_RUN_WORDS = 12

_RESULT_SCHEMA = """
    text BINARY, n_words BIGINT, n_dropped BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>"""


def collapse_loops(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Find the runs in each row's full `text` and remove every word that follows a run's first period within that run.

    A run is a maximal repetition spanning at least `min_words` words and twice its smallest period. Runs may overlap
    and nest. Words are split on ASCII whitespace and compared exactly; retained words keep their spacing.

    Adds or overwrites `n_words` (before removal), `n_dropped` and `runs` (zero-based `start`, `length` and `period`,
    in words, sorted by start and then period). Rows are processed independently; all rows, including duplicates, and
    all other columns are preserved. Null text stays null and, like blank text, has no words and no runs.
    """
    if min_words < 2:
        raise ValueError(f"A run has at least two words, not {min_words}")
    # Reuse an output column name for the intermediate struct to avoid colliding with the caller's columns.
    result_col = F.col("runs")
    result_df = docs.withColumn(
        "runs",
        map_texts(
            F.col("text").cast("binary"),
            partial(_collapse_batch, min_words),
            _RESULT_SCHEMA,
        ),
    )
    new_columns = {name: result_col[name] for name in ("n_words", "n_dropped", "runs")}
    return result_df.withColumns(
        {"text": F.coalesce(result_col["text"].cast("string"), "text")} | new_columns
    )


def _collapse_batch(min_words: int, texts: pa.Array) -> list[tuple]:
    """Return (collapsed text or None if unchanged, word count, dropped word count, runs) for each text."""
    words = pc.ascii_split_whitespace(
        texts.cast(pa.binary()).fill_null(b"").view(pa.string())
    )
    is_word = pc.not_equal(words.flatten(), "")
    row_indices = words.value_parent_indices().filter(is_word).to_numpy()
    # Include the row index in each word's symbol so that repeats never match across texts.
    symbols = (
        row_indices << 32
        | words.flatten().filter(is_word).dictionary_encode().indices.to_numpy()
    )
    row_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()

    positions, may_repeat = _find_candidate_positions(symbols, -(-min_words // 2))
    runs = [[] for _ in range(len(texts))]
    for start, length, period in find_runs(
        np.where(may_repeat, symbols[positions], -1 - positions), min_words
    ):
        row = row_indices[positions[start]]
        runs[row].append((int(positions[start]) - row_offsets[row], length, period))

    results = []
    for row, row_runs in enumerate(runs):
        collapsed_text, n_dropped = (
            _collapse_runs(texts[row].as_py(), row_runs) if row_runs else (None, 0)
        )
        results.append(
            (
                collapsed_text,
                row_offsets[row + 1] - row_offsets[row],
                n_dropped,
                row_runs,
            )
        )
    return results


def _find_candidate_positions(
    symbols: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to search for runs, and a mask of those covered by a window with a duplicate hash.

    Every word in a run is covered by such a window. Most words in typical text are not and can be pruned, except for
    the first after each repeating span, which acts as a terminator. Hash collisions only add extra candidates.
    """
    hashes = hash_ngrams(mix_bits(symbols.astype(np.uint64)), window)
    _, hash_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[hash_ids] > 1)
    n_positions = len(symbols) + 1
    coverage_deltas = np.bincount(starts, minlength=n_positions) - np.bincount(
        starts + window, minlength=n_positions
    )
    is_covered = coverage_deltas.cumsum()[:-1] > 0
    positions = np.flatnonzero(is_covered | np.roll(is_covered, 1))
    return positions, is_covered[positions]


def _collapse_runs(text: bytes, runs: list[tuple[int, int, int]]) -> tuple[bytes, int]:
    """Truncate each run to its first period and return the resulting text and the number of dropped words.

    Each dropped word is removed together with its preceding whitespace.
    """
    word_mask = word_byte_mask(np.frombuffer(text + b" ", np.uint8))
    word_ends = np.append(0, np.flatnonzero(word_mask[:-1] & ~word_mask[1:]) + 1)
    segments, cursor, n_dropped = [], 0, 0
    for drop_start, drop_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        if drop_end > cursor:
            segments.append(text[word_ends[cursor] : word_ends[drop_start]])
            n_dropped = n_dropped + drop_end - max(drop_start, cursor)
            cursor = drop_end
    return b"".join([*segments, text[word_ends[cursor] :]]), n_dropped
