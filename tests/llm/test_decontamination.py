import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.corpus import SCHEMAS
from callsift.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_nearest_passage,
)
from tests.llm import brute
from tests.llm.support import collect_by_id, documents, generate_text


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["benchmark"]).coalesce(2)


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_nearest_passage(pattern, text) == brute.find_closest_passage(
        pattern, text
    )


@pytest.mark.parametrize("block_words", [10**6, 120])
def test_matches_exactly_the_items_within_edit_distance_threshold(spark, block_words):
    rng = random.Random(4)
    lengths = (4, 5, 9, 10, 14, 15, 30, 70, 100)
    items = {
        item_id: generate_text(item_id, length).split()
        for item_id, length in enumerate(lengths)
    }
    texts = {}
    for doc_id in range(150):
        edited = list(rng.choice(list(items.values())))
        for _ in range(rng.randrange(len(edited) // 5 + 4)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        texts[doc_id] = [
            *generate_text(doc_id + 99, doc_id % 7).split(),
            *edited,
            *generate_text(doc_id + 999, doc_id % 5).split(),
        ]
    docs = documents(
        spark, ((doc_id, " ".join(words)) for doc_id, words in texts.items())
    )
    benchmark_df = make_benchmark_df(
        spark, ((item_id, " ".join(words)) for item_id, words in items.items())
    )
    actual = collect_by_id(
        find_contamination(docs, benchmark_df, block_words=block_words)
    )
    for doc_id, words in texts.items():
        candidates = (
            (item_id, *brute.find_closest_passage(item, words))
            for item_id, item in items.items()
        )
        assert actual[doc_id].matches == [
            match for match in candidates if match[1] <= len(items[match[0]]) // 5
        ]
    assert 50 < sum(bool(row.matches) for row in actual.values()) < 150


def test_handles_edge_case_rows_casing_punctuation_and_unspaced_scripts(spark):
    # Synthetic benchmark questions.
    question = "Wie groß ist der dritte Mond?"
    unspaced = "第三个月亮有多大"
    benchmark_df = make_benchmark_df(
        spark,
        [(1, question), (1, question), (2, unspaced), (3, None), (4, "?!"), (None, "")],
    )
    rows = [
        (1, "WIE GROSS  ist „der“\ndritte Mond!!"),
        (None, f"问{unspaced}。"),
        (3, None),
        (4, ""),
        (5, "der"),
        (5, "der"),
    ]
    rows += [
        (6, f"{generate_text(1, 200_000)} {question}"),
        (7, "Wie groß ist"),
        (8, "der dritte Mond?"),
    ]
    docs = documents(spark, rows).withColumn("matches", F.lit("mine"))
    actual = [
        (row.doc_id, row.matches)
        for row in find_contamination(docs, benchmark_df).collect()
        if row.matches
    ]
    assert actual == [(1, [(1, 0, 6)]), (None, [(2, 0, 9)]), (6, [(1, 0, 200_006)])]
    clean_df = drop_contaminated(docs, benchmark_df).select("doc_id", "matches")
    assert sorted(clean_df.collect()) == [
        (doc_id, "mine") for doc_id in (3, 4, 5, 5, 7, 8)
    ]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(docs.limit(0), benchmark_df).collect() == []


def test_short_items_require_exact_word_match(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "one two three four"), (2, "lone")])
    docs = documents(
        spark,
        enumerate(
            ["One two three four.", "one two other four", "a lone word", "alone"]
        ),
    )
    assert [
        row.matches for row in find_contamination(docs, benchmark_df).collect()
    ] == [[(1, 0, 4)], [], [(2, 0, 2)], []]


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text.casefold()
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    texts = {
        row.doc_id: row.text.casefold()
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    actual = {
        row.doc_id: row.contaminated
        for row in queries.contaminated_documents(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())
