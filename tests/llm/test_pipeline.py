import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from callsift.llm import chat, language, queries
from callsift.llm.corpus import SCHEMAS, is_held_out, deduplicate_by_doc_id, read_corpus
from callsift.workspace import materialize
from tests.llm.support import collect_by_id, documents, generate_text

ITEM = generate_text(1, 30)
SHARED = generate_text(2, 60)
LONG = generate_text(3, 20_000)


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], SCHEMAS["benchmark"]).coalesce(1).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    rows = [
        (1, LONG),
        (1, LONG),
        (2, f"{LONG} again"),
        (3, None),
        (4, "123"),
        (None, generate_text(4, 40)),
    ]
    rows += [
        (5, f"{generate_text(5, 90)} {SHARED}"),
        (6, f"{generate_text(6, 90)}\n{SHARED}"),
        (7, SHARED),
    ]
    rows += [
        (8, f"{generate_text(8, 90)} {ITEM}"),
        (9, generate_text(9, 50), None),
        (10, ""),
    ]
    conflicting_cols = (
        "score",
        "component_id",
        "n_words",
        "removed_spans",
        "others",
        "matches",
        "length",
        "count",
    )
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in conflicting_cols}
    )
    expected_ids_by_stage = [
        {1, 2, None, 5, 6, 7, 8, 9},
        {1, 5, 6, 7, 8, 9},
        {1, 5, 6, 8, 9},
        {1, 5, 6, 9},
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_df.dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    actual = collect_by_id(docs)
    assert (actual[1].text, actual[6].text, actual[6].n_chars) == (
        LONG,
        generate_text(6, 90),
        len(generate_text(6, 90)),
    )
    assert {row[name] for row in actual.values() for name in conflicting_cols} == {
        "mine"
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    } == actual.keys()


def test_language_filter_requires_stored_profiles_for_unlabeled_corpus(spark, data_dir):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 60), None),
            (2, generate_text(2, 60, "ru"), None),
            (3, "123", None),
            (4, None, None),
        ],
    )
    with pytest.raises(ValueError, match="No language was learned"):
        corpus_pipeline.filter_languages(spark, docs, data_dir)
    assert (
        corpus_pipeline.filter_languages(
            spark, docs.where("doc_id > 2"), data_dir
        ).collect()
        == []
    )
    language.rank_ngrams(documents(spark, [(1, LONG)])).write.parquet(
        f"{data_dir}/language_profiles.parquet"
    )
    assert collect_by_id(
        corpus_pipeline.filter_languages(spark, docs, data_dir)
    ).keys() == {1}


def test_language_filter_trains_on_all_labeled_documents_including_held_out(
    spark, data_dir
):
    ids_df = spark.range(20).toDF("doc_id")
    train_id, held_out_id = (
        ids_df.where(is_held_out() == fold).first().doc_id for fold in (False, True)
    )
    rows = [
        (train_id, generate_text(1, 200)),
        (held_out_id, generate_text(2, 200, "ru"), "ru"),
        (20, generate_text(3, 60, "ru"), None),
    ]
    docs = documents(spark, [*rows, (21, "αβγ δεζ ηθι", None)])
    assert collect_by_id(
        corpus_pipeline.filter_languages(spark, docs, data_dir)
    ).keys() == {train_id, held_out_id, 20}


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "same", lang) for lang in ("en", "de", None, "ru")]
    assert (
        len(
            {
                deduplicate_by_doc_id(
                    documents(spark, rows[start:] + rows[:start])
                ).first()
                for start in range(3)
            }
        )
        == 1
    )


@pytest.mark.filterwarnings("ignore:No language was learned")
def test_empty_input_returns_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_rules_and_formatting_run_no_python_on_the_executors(
    spark, small_dir, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    queries.quality_verdicts(spark, small_dir).explain()
    queries.evaluate_pages(read_corpus(spark, small_dir, "pages")).explain()
    queries.compute_chat_digests(
        chat.messages_to_events(read_corpus(spark, small_dir, "conversations"))
    ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
