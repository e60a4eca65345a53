import math
import random

import pytest
from pyspark.sql import functions as F

from callsift.llm import quality, queries
from callsift.llm.corpus import read_corpus
from tests.llm import brute
from tests.llm.support import collect_by_id, documents, generate_text

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judged(docs_df):
    return quality.evaluate_quality(docs_df, quality.learn_references(docs_df))


def test_counts_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a b ", "b\n", "\n", "\r\n", " ", "#|", "😀\xa0", "É\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        generate_text(1, 30_000) * 2,
    ]
    actual = collect_by_id(judged(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        n_words, *_, n_repeat_words = counts = brute.quality_counts(text)
        assert tuple(actual[doc_id][name] for name in COUNT_COLUMNS) == counts
        assert actual[doc_id].base_failed == (
            n_words < 10 or 100 * n_repeat_words > 20 * n_words
        )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([5, 0], [0, 1]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        ([1, 1], None),
    ]
    distances_df = spark.createDataFrame(pairs, "p ARRAY<LONG>, q ARRAY<LONG>").select(
        quality.js_distance("p", "q")
    )
    overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [distance for (distance,) in distances_df.collect()] == [
        0,
        1,
        pytest.approx(overlap_distance),
        None,
        None,
    ]


def test_rejects_language_outliers_unless_too_short_to_score(spark):
    expected_kept = {
        generate_text(100, 200).upper(): False,
        generate_text(101, 200).replace(" ", " | "): False,
        " ".join(
            word for word in generate_text(102, 600).split() if len(word) > 4
        ): False,
        generate_text(103, 200, "de"): False,
        "A B C D E F G H I J K": True,
        generate_text(104, 200): True,
        "too few words": False,
    }
    rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate(["en", "de"] * 40)
    ]
    rows += [(None, text) for text in expected_kept]
    rare_language_cases = {
        generate_text(105, 99, "ru").upper(): False,
        generate_text(106, 99, "ru"): True,
        generate_text(107, 400, "ru"): True,
    }
    rows += [(99, text, None) for text in rare_language_cases] * 2
    expected_kept |= rare_language_cases
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("kept", "common_words", "row")}
    )
    actual = judged(docs_df).collect()
    assert len(actual) == len(rows) and {
        (row.common_words, row.row) for row in actual
    } == {("mine", "mine")}
    assert all(row.kept == expected_kept.get(row.text, True) for row in actual)
    assert judged(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("n_others", [2, 30])
def test_verdict_is_independent_of_language_document_count(spark, n_others):
    rows = [(n, generate_text(n, 100)) for n in range(n_others)] + [
        (99, generate_text(99, 100).upper())
    ]
    assert {
        row.doc_id for row in judged(documents(spark, rows)).collect() if not row.kept
    } == {99}


def test_quality_verdicts_match_brute_force(spark, small_dir):
    expected = brute.quality_verdicts(
        read_corpus(spark, small_dir, "documents").collect()
    )
    actual = collect_by_id(queries.quality_verdicts(spark, small_dir))
    assert actual.keys() == expected.keys() and {
        row.kept for row in actual.values()
    } == {True, False}
    for doc_id, row in actual.items():
        assert (row.kept, row.char_distance, row.word_distance) == pytest.approx(
            expected[doc_id]
        )


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    rows = (
        queries.quality_verdicts(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert sum(row.kept == row.quality for row in rows) >= 0.95 * len(rows)
    assert sum(row.kept == row.quality for row in rows) > sum(
        row.base_failed != row.quality for row in rows
    )
