import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.llm import queries, runs
from callsift.llm.loops import collapse_loops
from tests.llm import brute
from tests.llm.support import collect_by_id, documents, generate_text


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def looping_text(seed):
    rng, words = random.Random(seed), []
    for _ in range(rng.randrange(6)):
        pattern = rng.choices(["a", "A", "é", "b\xa0b", "c."], k=rng.randrange(1, 9))
        words += (pattern * 14)[: rng.randrange(40)] + generate_text(
            seed, rng.randrange(9)
        ).split()
    return "".join(
        word + rng.choice([" ", "\n", " \t"]) for word in words * rng.choice([1, 1, 2])
    )


@settings(deadline=None, max_examples=600)
@given(
    st.lists(st.integers(0, 2), max_size=60) | st.lists(st.integers(0, 1), min_size=30),
    st.integers(2, 13),
)
def test_find_runs_matches_reference(sequence, min_length):
    assert runs.find_runs(np.array(sequence, np.int64), min_length) == brute.runs(
        sequence, min_length
    )


def test_finds_nested_runs_when_classes_span_multiple_chunks(monkeypatch):
    monkeypatch.setattr(runs, "_CHUNK_POSITIONS", 2)
    for sequence in (
        fibonacci_word(700),
        [bin(pos).count("1") % 2 for pos in range(600)],
        ([0] * 13 + [1]) * 40,
    ):
        assert runs.find_runs(np.array(sequence), 4) == brute.runs(sequence, 4)


@pytest.mark.parametrize("min_words", [2, 7, 12])
def test_removes_only_repeats_after_first_period(spark, min_words):
    texts = [looping_text(seed) for seed in range(150)]
    actual = collect_by_id(
        collapse_loops(documents(spark, enumerate(texts)), min_words)
    )
    for doc_id, words in enumerate(map(brute.words, texts)):
        row = actual[doc_id]
        expected_runs = brute.runs(words, min_words)
        expected_words = brute.remove_repetition_loops(words, expected_runs)
        assert (list(map(tuple, row.runs)), brute.words(row.text)) == (
            expected_runs,
            expected_words,
        )
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(expected_words),
        )


def test_handles_edge_case_rows(spark):
    loop = " Start\n" + "go on " * 7 + "\tend "
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, loop),
        (4, loop),
        (None, "x " * 11),
        (5, "x " * 11),
        (6, "x " * 12),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("runs", "n_words", "period")}
    )
    actual = collapse_loops(docs).collect()
    collapsed = " Start\ngo on \tend "
    assert [row.text for row in actual] == [
        None,
        "",
        " \n",
        collapsed,
        collapsed,
        "x " * 11,
        "x " * 11,
        "x ",
    ]
    assert [len(row.runs) for row in actual] == [0, 0, 0, 1, 1, 0, 0, 1] and {
        row.period for row in actual
    } == {"mine"}
    assert collapse_loops(documents(spark, [])).collect() == []
    assert collapse_loops(documents(spark, [(1, None)])).first().n_words == 0


def test_fully_collapses_very_long_loops(spark):
    pattern = " ".join(f"w{number}" for number in range(1000))
    actual = collect_by_id(
        collapse_loops(
            documents(
                spark, [(1, "ha " * 200_000), (2, f"{pattern} " * 150 + "w0 end")]
            )
        )
    )
    assert (actual[1].text, actual[1].runs) == ("ha ", [(0, 200_000, 1)])
    assert (actual[2].text, actual[2].runs) == (f"{pattern} end", [(0, 150_001, 1000)])


def test_digests_of_runs_and_collapsed_text_match_reference(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [None, "a " * 12 + "b " * 12, *map(looping_text, range(40))]
    actual = collect_by_id(
        queries.compute_loop_digests(documents(spark, enumerate(texts)))
    )
    for doc_id, words in enumerate(map(brute.words, texts)):
        expected_runs = brute.runs(words, 12)
        start, length, period = min(
            expected_runs, key=lambda run: (-run[1], run[0], run[2]), default=[None] * 3
        )
        runs_csv = "".join("%d,%d,%d\n" % run for run in expected_runs)
        collapsed = " ".join(brute.remove_repetition_loops(words, expected_runs))
        exponent = length and 1000 * length // period
        assert actual[doc_id] == (
            doc_id,
            len(expected_runs),
            start,
            length,
            period,
            exponent,
            sha256_hex(runs_csv),
            sha256_hex(collapsed),
        )


@pytest.mark.parametrize("period", [1, 7, 25_000])
def test_peak_memory_per_word_is_bounded_for_long_runs(period):
    symbols = np.arange(50_000) % period
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = (
            runs.find_runs(symbols, 12),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert actual == [(0, len(symbols), period)] and peak_bytes < 160 * len(symbols)
