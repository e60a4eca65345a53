"""Find benchmark items in documents, allowing for word substitutions, insertions and deletions.

A match may differ from its item by up to k word edits. If the item is split into k + 1 pieces, any match contains at
least one piece exactly (Wu and Manber 1992). Only the windows around exact piece matches are therefore verified, using
the bit-parallel edit distance of Myers (1999). Documents are scanned within their partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.llm.batches import to_valid_utf8, concat_ranges, map_texts
from callsift.llm.hashing import HashedWords, hash_normalized_words, hash_ngrams
from callsift.workspace import materialize

ERROR_RATE = 0.2
BLOCK_WORDS = 4_000_000

_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, distance: INT, end_word: INT>>"
# Pieces are keyed by up to _KEY_WORDS leading words. A bitmap over the top _FLAG_BITS hash bits prefilters lookups.
_KEY_WORDS, _FLAG_BITS = 4, 22
_FLAG_SHIFT = np.uint64(64 - _FLAG_BITS)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a `matches` column listing the items of `benchmark` (`item_id`, `text`) found in each row's `text`.

    An item of m words matches if some passage is within `error_rate` * m word edits, ignoring case and punctuation.
    Each match holds the `item_id`, the minimum `distance` and the first `end_word` (1-based) at that distance, and
    matches are sorted by those fields. Items too short to allow an edit must match exactly, and items with no words
    never match. Null texts have no matches, duplicate items count once, rows are evaluated independently, and an
    existing `matches` column is replaced.

    Each task holds about `block_words` words of the benchmark. A larger benchmark takes one scan per block.
    """
    docs = docs.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for block_index, matches in enumerate(
        _build_match_columns(benchmark, error_rate, block_words)
    ):
        docs = (materialize(docs) if block_index else docs).withColumn(
            "matches", F.concat("matches", matches)
        )
    return docs.withColumn("matches", F.sort_array(F.array_distinct("matches")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the rows for which `find_contamination` finds no matches, with their columns unchanged."""
    for block_index, matches in enumerate(
        _build_match_columns(benchmark, error_rate, block_words)
    ):
        docs = (materialize(docs) if block_index else docs).where(
            F.array_size(matches) == 0
        )
    return docs


def find_nearest_passage(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any passage of `text`, and the end of the first such passage.

    One column of the distance matrix is stored as two bit vectors of vertical deltas, each as long as the pattern.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


@dataclass(frozen=True)
class _PieceIndex:
    """A lookup index for a block of benchmark items. Pieces are (item, start, end) rows sorted by their `keys`."""

    item_ids: list[int | None]
    words: HashedWords
    budgets: list[int]
    key_lengths: set[int]
    keys: np.ndarray
    pieces: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(
        cls, items: list[tuple[int | None, np.ndarray]], error_rate: float
    ) -> "_PieceIndex":
        item_ids, texts = zip(*items)
        budgets = [int(round(error_rate * len(words), 9)) for words in texts]
        keys, pieces, key_lengths = [], [], set()
        for item_index, (words, max_edits) in enumerate(zip(texts, budgets)):
            offsets = np.arange(max_edits + 2) * len(words) // (max_edits + 1)
            key_lengths.add(key_length := min(int(offsets[1]), _KEY_WORDS))
            keys.append(hash_ngrams(words, key_length)[offsets[:-1]])
            pieces.append(
                np.array(
                    [(item_index, start, end) for start, end in pairwise(offsets)],
                    np.int32,
                )
            )
        keys = np.concatenate(keys)
        flags = np.zeros(1 << _FLAG_BITS, bool)
        flags[keys >> _FLAG_SHIFT] = True
        words, order = HashedWords(
            np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        ), np.argsort(keys)
        return cls(
            list(item_ids),
            words,
            budgets,
            key_lengths,
            keys[order],
            np.concatenate(pieces)[order],
            flags,
        )

    def item(self, item_index: int) -> np.ndarray:
        return self.words.hashes[
            self.words.bounds[item_index] : self.words.bounds[item_index + 1]
        ]

    def piece_hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (position, item index, item start assuming no edits) for each exact match of a piece."""
        for length in self.key_lengths:
            keys = hash_ngrams(hashes, length)
            positions = np.flatnonzero(
                self.flags.take((keys >> _FLAG_SHIFT).view(np.int64))
            )
            low, high = (
                np.searchsorted(self.keys, keys[positions], side)
                for side in ("left", "right")
            )
            pieces = self.pieces[np.repeat(low, high - low) + concat_ranges(high - low)]
            for position, (item_index, start, end) in zip(
                np.repeat(positions, high - low).tolist(), pieces.tolist()
            ):
                if np.array_equal(
                    hashes[position : position + end - start],
                    self.item(item_index)[start:end],
                ):
                    yield position, item_index, position - start


def _build_match_columns(
    benchmark: DataFrame, error_rate: float, block_words: int
) -> Iterator[Column]:
    """Yield one column per benchmark block, holding that block's matches in `text`."""
    if not 0 <= error_rate < 1:
        raise ValueError(f"error_rate must be at least 0 and below 1, not {error_rate}")
    for block in _iter_benchmark_blocks(benchmark, block_words):
        yield map_texts(
            to_valid_utf8("text"),
            partial(_find_matches, _PieceIndex.of(block, error_rate)),
            _MATCHES_SCHEMA,
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_words: int
) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    hashed_items = benchmark.select(
        "item_id", map_texts(to_valid_utf8("text"), _pack_word_hashes, "BINARY")
    )
    block, n_words = [], 0
    for item_id, packed_hashes in hashed_items.toLocalIterator():
        if len(words := np.frombuffer(packed_hashes, np.uint64)):
            block.append((item_id, words))
            n_words += len(words)
        if n_words >= block_words:
            yield block
            block, n_words = [], 0
    if block:
        yield block


def _pack_word_hashes(texts: pa.Array) -> list[bytes]:
    return [
        words.tobytes() for words in hash_normalized_words(texts.to_pylist()).by_text()
    ]


def _find_matches(index: _PieceIndex, texts: pa.Array) -> list[list[tuple]]:
    hashes, bounds = hash_normalized_words(texts.to_pylist())
    alignments = defaultdict(set)
    for position, item_index, item_start in index.piece_hits(hashes):
        alignments[int(bounds.searchsorted(position, "right")) - 1, item_index].add(
            item_start
        )
    matches = [[] for _ in range(len(texts))]
    for (row, item_index), item_starts in alignments.items():
        pattern = index.item(item_index).tolist()
        max_edits = index.budgets[item_index]
        words = hashes[bounds[row] : bounds[row + 1]]
        candidates = []
        for low, high in _merged(
            sorted(item_starts) - bounds[row] - max_edits, len(pattern) + 2 * max_edits
        ):
            distance, end = find_nearest_passage(pattern, words[low:high].tolist())
            candidates.append((distance, low + end))
        if min(candidates)[0] <= max_edits:
            matches[row].append((index.item_ids[item_index], *min(candidates)))
    return matches


def _merged(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Merge overlapping fixed-length ranges so that no word is verified twice per item. `starts` must be ascending."""
    gaps = np.flatnonzero(np.diff(starts) > length)
    return zip(
        np.maximum(starts[[0, *gaps + 1]], 0).tolist(),
        (starts[[*gaps, -1]] + length).tolist(),
    )
