"""Vectorized 64-bit hashing of the words and n-grams in a batch of texts."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from callsift.llm.batches import concat_ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR, _IN_WORD, _WORD_ALONE = 0, 1, 2


class HashedWords(NamedTuple):
    """The concatenated word hashes of several texts. Those of text `i` are `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes, self.bounds[1:])[:-1]


class _Words(NamedTuple):
    """The concatenated characters of all words, each word's length, and the `bounds` of the texts."""

    characters: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: list
    ) -> "_Words":
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        return cls(characters, ends - starts, np.searchsorted(starts, text_starts))

    def weighted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each character times a pseudorandom weight for its position in the word, and the word offsets."""
        weights = mix_bits(
            np.arange(1, self.lengths.max(initial=0) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        return (
            weights.take(concat_ranges(self.lengths)) * self.characters,
            np.cumsum(self.lengths) - self.lengths,
        )

    def hashed(self) -> HashedWords:
        return HashedWords(mix_bits(np.add.reduceat(*self.weighted())), self.bounds)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values. The mapping is bijective."""
    values = (values ^ (values >> np.uint64(31))) * _GOLDEN_RATIO
    values = (values ^ (values >> np.uint64(29))) * _GOLDEN_RATIO
    return values ^ (values >> np.uint64(32))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash for each sliding window of `length` consecutive hashes."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= _GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return combined


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_exact_words(texts: list[bytes]) -> HashedWords:
    """Split on ASCII whitespace and hash each word's bytes, without normalization."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    in_word = word_byte_mask(data)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return _Words.of(data[in_word], edges[0::2], edges[1::2], texts).hashed()


def hash_normalized_words(texts: list[str]) -> HashedWords:
    """Hash the runs of letters, marks and digits after NFKC normalization and case folding.

    East Asian scripts do not separate words with spaces, so each of their characters counts as a word.
    """
    return _find_word_spans(texts).hashed()


def hash_words_with_stems(texts: list[str], stem_lengths: Sequence[int]) -> HashedWords:
    """Return one row per word: its hash from `hash_normalized_words`, then one prefix hash per stem length.

    A word no longer than the stem length is its own stem. Each column is salted differently.
    """
    words = _find_word_spans(texts)
    weighted_chars, starts = words.weighted()
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), weighted_chars.cumsum()))
    start_sums = prefix_sums[starts]
    prefix_lengths = [
        words.lengths,
        *(np.minimum(words.lengths, length) for length in stem_lengths),
    ]
    columns = [
        mix_bits(prefix_sums[starts + lengths] - start_sums + np.uint64(salt))
        for salt, lengths in enumerate(prefix_lengths)
    ]
    return HashedWords(np.column_stack(columns), words.bounds)


def normalize_and_casefold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(code_points: np.ndarray, classify) -> np.ndarray:
    """Map each code point to its uint8 class, calling `classify` once per distinct character."""
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(distinct_points[-1] + 1, np.uint8)
    lookup_table[distinct_points] = [
        classify(chr(code_point)) for code_point in distinct_points.tolist()
    ]
    return lookup_table.take(code_points)


def _classify_word_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return _SEPARATOR
    return _WORD_ALONE if unicodedata.east_asian_width(character) == "W" else _IN_WORD


def _find_word_spans(texts: list[str]) -> _Words:
    texts = [normalize_and_casefold(text) for text in texts]
    code_points = to_code_points(" ".join(["", *texts, ""]))
    char_classes = classify_code_points(code_points, _classify_word_char)
    in_word = char_classes != _SEPARATOR
    continues_word = (char_classes[1:] & char_classes[:-1]) == _IN_WORD
    starts, ends = (
        np.flatnonzero(mask & ~continues_word) + 1
        for mask in (in_word[1:], in_word[:-1])
    )
    return _Words.of(code_points[in_word], starts, ends, texts)
