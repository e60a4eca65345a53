import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from callsift.llm import queries
from callsift.llm.count_trees import CountTrees
from callsift.llm.divergence import audit_sources, compute_smoothed_shares
from tests.llm import brute
from tests.llm.support import generate_text
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "lang STRING, source STRING, text STRING"


def build_count_trees(matrix):
    groups, terms = np.nonzero(matrix)
    return CountTrees(groups, terms, matrix[groups, terms], *matrix.shape)


def price(ours, theirs, kinds):
    return np.column_stack([(ours + 1) * (theirs + 2) + kinds])


@settings(deadline=None, max_examples=200)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(2, 5), st.integers(0, 40)),
        elements=st.integers(0, 3),
    )
)
def test_pair_sums_match_direct_sum_over_terms(matrix):
    other_groups = np.arange(1, len(matrix))
    expected = [
        price(matrix[0], matrix[group], group % 2).sum() for group in other_groups
    ]
    assert (
        build_count_trees(matrix)
        .pair_sums(0, other_groups, other_groups % 2, price)
        .ravel()
        .tolist()
        == expected
    )


def test_deduplicates_subtrees_and_evaluates_identical_pairs_once():
    batch_sizes = []

    def price_spy(ours, theirs, kinds):
        batch_sizes.append(len(ours))
        return price(ours, theirs, kinds)

    trees = build_count_trees(np.tile([[1, 2], [1, 2], [3, 0]], 2048))
    assert trees.roots[0] == trees.roots[1] and max(map(len, trees.levels)) == 4
    assert (
        trees.pair_sums(2, np.array([0, 1]), np.array([0, 0]), price_spy)
        .ravel()
        .tolist()
        == [16 * 2048] * 2
    )
    assert batch_sizes[0] == 2


def test_smoothed_shares_avoid_int64_overflow():
    assert compute_smoothed_shares(
        np.array([10**13 - 1]), np.array([3 * 10**13])
    ).tolist() == [333_333_334]


@pytest.mark.parametrize("block_counts", [40, 10**6])
def test_audit_matches_reference_on_edge_case_rows(spark, block_counts):
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["a", "b", "é", "😀", "￮", "", None]
    rows = [
        (lang, rng.choice(sources), generate_text(seed, 40, lang))
        for lang in ("en", "ru")
        for seed in range(60)
    ]
    rows += [
        ("en", "silent", None),
        ("en", "blank", ""),
        ("en", "long", generate_text(1, 30_000).title()),
    ]
    rows += [(None, None, "Tie tie_TIE 4x4 É é ü ￮ 😀")] * 3 + [
        ("", "b", "other x tie")
    ] * 3
    rows += [
        ("few", "a", "only once"),
        ("few", "b", "123"),
        ("alone", "a", "x"),
        ("alone", "a", "x"),
    ] * 2
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("term", "n", "rank", "size")}
    )
    assert_same_rows(
        audit_sources(docs, 3, 20, block_counts), brute.source_audit(rows, 3, 20)
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


def test_query_matches_reference(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("lang", "source", "text")
        .collect()
    )
    assert_same_rows(
        queries.source_divergences(spark, small_dir), brute.source_audit(rows)
    )
