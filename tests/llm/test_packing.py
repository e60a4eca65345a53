import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callsift.llm import queries
from callsift.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from callsift.llm.tokens import tokenize_and_chunk
from tests.llm import brute
from tests.llm.support import documents, generate_text


def encode_texts(name, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def pack_bins(lengths, capacity):
    return [
        sorted(pattern.elements())
        for pattern, n_bins in best_two_fit(Counter(lengths), capacity)
        for _ in range(n_bins)
    ]


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 20) | st.integers(3, 9), max_size=60))
def test_histogram_packing_matches_reference(lengths):
    assert pack_bins(lengths, 20) == brute.best_two_fit(lengths, 20)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert pack_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_token_ids_match_full_text_encoding(spark, name):
    rng = random.Random(5)
    parts = [
        *" \t\n\x0b\x1c\x85\xa0\u2028\0'.,Σςİ1é字😀\u0301",
        "'s",
        "'RE",
        "word",
        "<|endoftext|>",
        "<|",
        "e",
    ]
    texts = [None, "", " ", "a " * 63, "a " * 64, generate_text(1, 30_000), "x" * 5000]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    pieces = sorted(
        tokenize_and_chunk(
            documents(spark, enumerate(texts)),
            f"{os.environ['TOKENIZER_DIR']}/{name}",
            64,
        ).collect()
    )
    expected = [
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            ids[start : start + 64],
        )
        for doc_id, ids in enumerate(encode_texts(name, texts))
        for start in range(0, len(ids), 64)
    ]
    assert [(*row[:4], unpack_ids(row.ids)) for row in pieces] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [generate_text(seed, seed % 40) for seed in range(200)]
    docs = documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, "nameless")]
    ).withColumn("length", F.lit("mine"))
    packed_df = pack_pieces(
        tokenize_and_chunk(docs, max_tokens=50).withColumns(
            {"offset": F.lit(-1), "rank": F.lit(0)}
        ),
        50,
    )
    assert_gapless(packed_df.collect(), 50)
    pieces = sorted(
        (
            piece.doc_id,
            piece.piece,
            unpack_ids(sequence.ids)[piece.offset : piece.offset + piece.length],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for piece in sequence.pieces
    )
    assert [token_id for *_, ids in pieces for token_id in ids] == [
        token_id for ids in encode_texts("word_bpe_49k.json", texts) for token_id in ids
    ]


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(tokenize_and_chunk(documents(spark, []))).collect() == []
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 11), (2, 0, None)], "doc_id LONG, piece INT, length LONG"
            ),
            10,
        )


def test_query_produces_near_optimal_sequence_count(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    ids = dict(
        zip(
            (row.doc_id for row in docs),
            encode_texts("word_bpe_49k.json", (row.text for row in docs)),
        )
    )
    rows = queries.packed_pieces(spark, small_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, ids.values()))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start :][:2048], "<u4").tobytes()
        )
    assert assert_gapless(rows, 2048) <= sum(map(len, ids.values())) / 2048 + 2
