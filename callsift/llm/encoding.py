"""Batch-encode texts with the `tokenizers` library, encoding each distinct word only once.

Texts are split into words only if the tokenizer's definition guarantees that no token spans a word boundary. Any other
tokenizer receives whole texts. In both cases the token ids match the library's.
"""

import json
import os
import re
from collections.abc import Iterable
from itertools import batched
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callsift.llm.batches import to_valid_utf8
from callsift.llm.corpus import deduplicate_by_doc_id

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 2 << 20
MAX_CACHE_BYTES = 24 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_BATCH = 512
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_SPACES, _STOPS = " \n", ".,"

# Tokenizer steps under which a space after a word, or a period or comma after a letter, is always a token boundary.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)


class Vocabulary(NamedTuple):
    """A tokenizer's definition, its size (maximum token id + 1), and whether it can encode word by word."""

    definition: str
    size: int
    is_wordwise: bool

    @classmethod
    def read(cls, tokenizer_file: str) -> "Vocabulary":
        """Read a tokenizer file on the driver. A bare file name is resolved against the TOKENIZER_DIR directory."""
        is_bare_name = not os.path.dirname(tokenizer_file)
        path = (
            Path(os.environ["TOKENIZER_DIR"], tokenizer_file)
            if is_bare_name
            else Path(tokenizer_file)
        )
        definition = path.read_text(encoding="utf-8")
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, _is_wordwise(json.loads(definition)))


class TextEncoder:
    """A per-task encoder that caches the token ids of words, up to about `max_cache_bytes`."""

    def __init__(
        self, vocabulary: Vocabulary, max_cache_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's word cache: it outlives the tokenizer, so a reused worker would leak memory on every task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        pa.default_memory_pool().release_unused()
        self._is_wordwise = vocabulary.is_wordwise
        self._room = max_cache_bytes
        self._spellings = [
            self._spelled(char) if char in f" {_LETTERS}" else char
            for char in map(chr, range(0x100))
        ]
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the number of ids per text.

        Texts must not be null.
        """
        if self._is_wordwise:
            words, text_offsets = _split_into_words(texts)
            encoded = words.dictionary_encode()
            id_lists = self._of_distinct_words(encoded.dictionary).take(encoded.indices)
            bounds = id_lists.offsets.to_numpy()[text_offsets]
        else:
            id_lists = self._of_texts(texts)
            bounds = id_lists.offsets.to_numpy()
        return (
            np.insert(id_lists.flatten().to_numpy(), bounds[1:], end_id),
            np.diff(bounds).astype(np.int64) + 1,
        )

    def _of_distinct_words(self, words: pa.Array) -> pa.ListArray:
        # Arrow rebuilds its hash table on every call, so build it from the slice's words rather than the larger cache.
        matches = pc.index_in(self._known_words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), f"^ ?[{_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._known_ids
        ) + np.arange(len(misses))
        all_ids = pa.concat_arrays(
            [
                self._known_ids,
                self._of_plain_words(plain_words),
                self._of_texts(other_words),
            ]
        )
        if self._known_words.nbytes + all_ids.nbytes <= self._room:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, plain_words, other_words]),
                all_ids,
            )
        return all_ids.take(indices)

    def _of_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode letter-only words directly with the model, which is 3x faster. Pre-tokenization never splits them."""
        model_inputs = (
            "\n".join([*_to_python_strings(words), ""])
            .translate(self._spellings)
            .split("\n")[:-1]
        )
        get_id = attrgetter("id")
        return _to_list_array(
            map(get_id, tokens)
            for tokens in map(self._tokenizer.model.tokenize, model_inputs)
        )

    def _of_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        batches = batched(_to_python_strings(texts), _WORDS_PER_BATCH)
        return _to_list_array(
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        )

    def _spelled(self, character: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        character = (
            character if normalizer is None else normalizer.normalize_str(character)
        )
        return (
            character
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(character)
            )
        )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and convert `text` to valid, non-null UTF-8."""
    texts = deduplicate_by_doc_id(docs.select("doc_id", "text"))
    return texts.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `ids` into sequences of the given `lengths` and pack each as a binary value of little-endian uint32."""
    offsets = (np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings via numpy, which avoids creating an Arrow scalar per text."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _to_list_array(id_sequences: Iterable[Iterable[int]]) -> pa.ListArray:
    """Build an Arrow list array via one flat list, avoiding the garbage collection overhead of a list per word."""
    ids, offsets = [], [0]
    for sequence in id_sequences:
        ids += sequence
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.uint32)
    )


def _is_wordwise(definition: dict) -> bool:
    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        steps = component.get(steps_key, [component]) if component else []
        return [
            {name: value for name, value in step.items() if name != "trim_offsets"}
            for step in steps
        ]

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not (
            is_context_sensitive
            or token["content"].isalpha()
            or re.search(rf"[\s{_STOPS}]", token["content"])
        )

    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps(definition["normalizer"], "normalizers")
        )
        and get_steps(definition["pre_tokenizer"], "pretokenizers")
        in _WORDWISE_PRE_TOKENIZERS
        and all(map(is_split_safe, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, each with its leading whitespace, and the offsets of the texts into that array."""
    text_offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    buffer = pa.concat_arrays([texts.cast(pa.string())]).buffers()[2]
    data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
    positions = np.flatnonzero(
        np.isin(np.arange(256), list((_SPACES + _STOPS).encode()))[data]
    )
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    follows_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        positions[np.where(data[positions] <= 0x20, ~may_follow_space, follows_letter)]
    ] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), buffer
    ), np.searchsorted(word_offsets, text_offsets)
