import random
from hashlib import sha256

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callsift.llm import queries, queries_sql
from callsift.llm.substrings import remove_repeated_substrings
from callsift.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute
from tests.llm.support import collect_by_id, documents, generate_text

PASSAGE = st.text("abc", max_size=25)


@settings(deadline=None, max_examples=300)
@given(st.lists(PASSAGE, max_size=4), PASSAGE, st.integers(0, 400), st.integers(1, 5))
def test_automaton_detects_earlier_occurrences_of_each_window(
    passages, probe, start, window
):
    indexed_passages = [
        (100 * index, passage) for index, passage in enumerate(passages)
    ]
    expected = [
        any(
            0 <= passage.find(probe[pos : pos + window]) < start + pos - offset
            for offset, passage in indexed_passages
        )
        for pos in range(len(probe) - window + 1)
    ]
    assert (
        SuffixAutomaton.of(indexed_passages).seen_before(start, probe, window)
        == expected
    )


def generate_overlapping_texts(seed, count):
    """Generate texts that mix new words with spans copied from earlier texts, replacing occasional copied words."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed, 2500).split(),
        ["la"] * 90,
        "one two three".split() * 20,
    ]
    while len(texts) < count:
        source = rng.choice(texts[: rng.choice((3, 99))])
        start = rng.randrange(min(len(source), 40))
        copied = source[start : start + rng.choice((19, 20, 21, 60, 2500))]
        mutated = [word if rng.random() > 0.02 else "changed" for word in copied]
        texts.append(
            [
                *generate_text(len(texts), rng.randrange(25)).split(),
                *mutated,
                *generate_text(-len(texts), 3).split(),
            ]
        )
    doc_ids = rng.sample(range(-50, 10**12, 10**9), count)
    return {
        doc_id: rng.choice((" ", "\n", " \t")).join(words)
        for doc_id, words in zip(doc_ids, texts)
    }


@pytest.mark.parametrize(
    "window, broadcast_words, max_shard_copies",
    [(20, 10**6, 64), (20, 0, 64), (20, 400, 3), (3, 60, 3), (1, 9, 9)],
)
def test_result_is_exact_across_broadcast_and_shard_settings(
    spark, window, broadcast_words, max_shard_copies
):
    texts = generate_overlapping_texts(window, 60)
    rows_by_id = collect_by_id(
        remove_repeated_substrings(
            documents(spark, texts.items()), window, broadcast_words, max_shard_copies
        )
    )
    actual = {
        doc_id: (row.n_words, brute.words(row.text))
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute.deduplicate_substrings(texts, window)
    for doc_id, row in rows_by_id.items():
        removed = {
            start + offset
            for start, length in row.removed_spans
            for offset in range(length)
        }
        assert [
            word for pos, word in enumerate(texts[doc_id].split()) if pos not in removed
        ] == row.text.split()
        assert row.n_removed == len(removed) and not any(
            sum(span) in removed for span in row.removed_spans
        )


def test_handles_edge_case_rows_and_whitespace_around_removed_spans(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta b  c\n\ny "),
        (3, "a b c\nz"),
        (4, None),
        (5, ""),
        (None, "a b c"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("n_words", "marks", "stretches")}
    )
    result_df = remove_repeated_substrings(docs_df, window=3).select(
        "doc_id", "text", "n_words", "n_removed", "marks"
    )
    expected = [
        (1, "a b c", 3, 0),
        (2, " x\n\ny ", 5, 3),
        (3, "z", 4, 3),
        (4, None, 0, 0),
        (5, "", 0, 0),
    ]
    assert sorted(result_df.collect()) == [(*row, "mine") for row in expected]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_null_and_blank_texts_hash_as_empty_string(spark, tmp_path):
    documents(spark, [(1, None), (2, " \n")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.repeat_removals(spark, str(tmp_path)).collect()
    assert sorted(actual) == [(doc_id, 0, 0, sha256().hexdigest()) for doc_id in (1, 2)]


def test_repeat_removals_match_brute_force_and_sql(spark, sample_dir):
    texts = {
        row.doc_id: row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, retained_words) in brute.deduplicate_substrings(
            texts, 20
        ).items()
    ]
    assert sorted(queries.repeat_removals(spark, sample_dir).collect()) == expected
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
        assert (
            sorted(conn.execute(queries_sql.REPEAT_REMOVALS_SQL).fetchall()) == expected
        )
