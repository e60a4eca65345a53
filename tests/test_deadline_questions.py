import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from callsift.functions.free_dates import (
    extract_date_mentions,
    parse_context,
    extract_context_terms,
    format_context,
)
from callsift.models.deadline_primer import build_seed_sentences
from callsift.models.deadline_questions import (
    deadline_questions,
    build_labelling_questions,
)
from callsift.models.free_deadlines import deadline_reader, free_text_deadlines
from callsift.sources.answers import AnswerError, read_answers
from tests.support import TableBuilder, assert_same_rows, read_text_output


def test_context_round_trip_preserves_mention_terms(spark):
    # Synthetic text blocks, including one that looks like a spreadsheet formula.
    pages = [
        [sentence.format(due="2 May 2025", other="1 May 2025")]
        for sentence in build_seed_sentences()
    ]
    pages += [
        ["Papers / posters due", "1 May 2025 – firm"],
        ["İlk [date] (date)", "1 May 2025 to 2 May 2025"],
    ]
    pages += [["1 May 2025"], ["=cmd|x 1 May 2025, 2 May 2025 or 3 May 2025; done"]]
    blocks_df = spark.createDataFrame(zip(pages), "blocks ARRAY<STRING>")
    mentions_df = blocks_df.select(F.inline(extract_date_mentions(F.col("blocks"))))
    formatted_rows = mentions_df.select(
        extract_context_terms().alias("terms"), format_context().alias("wording")
    ).collect()
    wordings_df = spark.createDataFrame(
        [(row.wording,) for row in formatted_rows], "wording STRING"
    )
    parsed_terms = dict(
        wordings_df.withColumns(parse_context(F.col("wording")))
        .select("wording", extract_context_terms())
        .collect()
    )
    assert [
        row.wording for row in formatted_rows if parsed_terms[row.wording] != row.terms
    ] == []
    assert {
        "papers posters due / [date] firm",
        "deadline moved from (date) to [date]",
        "[date]",
    } <= parsed_terms.keys()
    assert all(wording[0].isalpha() or wording[0] == "[" for wording in parsed_terms)


def test_questions_are_scored_by_potentially_affected_pages(spark):
    mentions = [
        ("a", 1, 1, "due", 0.9),
        ("a", 2, 1, "zorp", 0.5),
        ("a", 3, 2, "quux", 0.25),
        ("a", 4, 3, "quux", 0.125),
        ("b", 1, 1, "due", 0.7),
        ("b", 2, 2, "quux", 0.5),
        ("c", 1, 1, "zorp", 0.4),
        ("c", 2, 2, "due", 0.2),
    ]
    scored_df = spark.createDataFrame(
        mentions, "url STRING, place INT, due_date INT, wording STRING, score DOUBLE"
    )
    scored_df = scored_df.selectExpr(
        "*",
        "array('within 3:' || wording, url) AS terms",
        "-score AS doubt",
        "'' AS written",
    )
    assert_same_rows(
        build_labelling_questions(scored_df).select(
            "wording", "reads_as_deadline", "n_pages", "pages_at_stake", "url"
        ),
        [
            ("due", True, 2, 0.4, "b"),
            ("due", False, 1, 0.2, "c"),
            ("zorp", False, 2, 0.4, "c"),
        ]
        + [("quux", False, 2, 0.75, "b")],
    )


def test_few_labels_adapt_model_to_new_language_and_override_seed_data(spark, tmp_path):
    # A synthetic language where 'zorp' precedes the deadline, and a site whose 'closing date' is its shutdown date.
    tables = TableBuilder()
    expected = {"known": date(2025, 6, 30)}
    for day, topic in enumerate(("blik", "frum", "gnar", "plov", "wug"), 1):
        tables.capture(
            topic,
            f"<p>{topic} mo ri quux 2025-07-01</p><p>{topic} ka lu zorp 2025-08-0{day}</p>",
        )
        expected[topic] = date(2025, 8, day)
    tables.capture(
        "known",
        "<p>Submission deadline: 30 June 2025</p><p>Notification: 1 August 2025</p>",
    )
    tables.capture("shop", "Closing date: 1 July 2025")
    data_dir = tables.write(tmp_path)
    questions_dir = tmp_path / "out/deadline-questions"

    deadline_questions(spark, data_dir, str(tmp_path / "out"))
    header, *rows = csv.reader(read_text_output(questions_dir).splitlines())
    assert {(row[1].split()[-2], row[header.index("n_pages")]) for row in rows[:2]} == {
        ("zorp", "5"),
        ("quux", "5"),
    }
    labels = {"zorp": "Yes", "quux": "no", "date": " n "}
    with open(
        questions_dir / "mine.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        csv.writer(file).writerows(
            [
                header,
                *(
                    [labels.get(row[1].split()[-2]), *row[1:], "a\nnote"]
                    for row in rows
                ),
            ]
        )

    unanswered_df = deadline_questions(
        spark, data_dir, str(tmp_path / "out"), answers=str(questions_dir)
    )
    assert {row.wording for row in unanswered_df.collect()} == {
        "submission deadline [date]",
        "notification [date]",
    }
    deadlines_df = free_text_deadlines(
        spark, data_dir, model=f"{tmp_path}/out/deadline-reader/model"
    )
    assert {row.url: row.due_date for row in deadlines_df.collect()} == expected
    assert (questions_dir / "mine.csv").exists()


def test_rejects_answers_that_would_be_silently_ignored(spark, tmp_path):
    # Synthetic answers.
    (tmp_path / "a.csv").write_text(
        "answer,wording\nyes,Due [DATE]\nmaybe,due [date]\nyes,no date here\nno\n,open\n"
    )
    with pytest.raises(AnswerError, match="3 answers .*maybe"):
        read_answers(spark, str(tmp_path))
    with pytest.raises(ValueError, match="either a model or answers"):
        deadline_reader(spark, "tables", None, "model", "answers")
