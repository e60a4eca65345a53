"""Active learning: select the phrases that the deadline classifier is most likely to get wrong on many pages.

Sites reuse their phrasing, so one manual label can resolve thousands of pages. Dates with the same adjacent words and
the same predicted label are grouped into one question, ranked by the number of pages its answer is expected to change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.free_dates import extract_cue_terms
from callsift.models.free_deadlines import MIN_SCORE, deadline_reader, score_dates
from callsift.operators.ordering import keep_first
from callsift.operators.skew import skew_join
from callsift.plans.page_dates import extract_page_dates
from callsift.sources.answers import read_answers
from callsift.sources.sinks import CSV_DIALECT
from callsift.sources.tables import read_table
from callsift.workspace import run_concurrently, materialize, resolve_output_folder

_QUESTION_KEYS = ["cue", "reads_as_deadline"]


def deadline_questions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    min_score: float = MIN_SCORE,
    answers: str | None = None,
) -> DataFrame:
    """Rank date phrases by the number of page deadlines that labelling them is expected to correct.

    The questions are appended to `<output>/deadline-questions` as CSV, highest impact first, with an empty first column
    for a yes or no. Existing files are kept because they may contain answers. When passed back as `answers`, these
    files are used for training, and a question is omitted once the classifier's prediction matches its answer.
    """
    dates, classifier = run_concurrently(
        spark,
        lambda: extract_page_dates(
            read_table(spark, data_dir, "captures"), with_wording=True
        ),
        lambda: deadline_reader(spark, data_dir, output, model, answers),
    )
    questions = build_labelling_questions(score_dates(dates, classifier), min_score)
    if answers:
        answered = (
            read_answers(spark, answers)
            .select(extract_cue_terms(F.col("terms")), "is_deadline")
            .toDF(*_QUESTION_KEYS)
        )
        questions = questions.join(answered, _QUESTION_KEYS, "left_anti")
    output_columns = [
        "wording",
        "reads_as_deadline",
        "score",
        "n_pages",
        "pages_at_stake",
        "url",
        "written",
    ]
    questions = materialize(questions.select(output_columns))
    answer_sheet = questions.orderBy(F.desc("pages_at_stake"), "wording").selectExpr(
        "string(NULL) AS answer", "*"
    )
    answer_sheet.write.options(**CSV_DIALECT).csv(
        resolve_output_folder(spark, output, "deadline-questions"), mode="append"
    )
    return questions


def build_labelling_questions(
    scored: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Group the output of `score_dates` into one question per `cue` and `reads_as_deadline`.

    The expected impact of a page's selected deadline is the probability that it is not a deadline; for any different
    date on the page, it is the probability that it is one. Each page counts once per question in `n_pages` and
    `pages_at_stake`, however often it repeats the phrase. The mention with the highest impact supplies the example
    columns: `wording`, `score`, `url` and `written`.
    """
    score = F.col("score")
    predictions = scored.withColumns(
        {
            "cue": extract_cue_terms(F.col("terms")),
            "reads_as_deadline": score >= min_score,
        }
    )
    predictions = materialize(predictions.drop("terms"))
    best_dates = keep_first(
        predictions.where("reads_as_deadline"), ["url"], ["doubt", "place"]
    )
    best_dates = best_dates.selectExpr(
        "url", "place AS chosen_place", "due_date AS chosen_date"
    )
    impact = (
        F.when(F.col("place") == F.col("chosen_place"), 1 - score)
        .when(F.col("due_date") == F.col("chosen_date"), 0.0)
        .otherwise(score)
    )
    example = F.struct(impact.alias("stake"), "wording", "score", "url", "written")
    by_page = (
        skew_join(predictions, best_dates, "url")
        .groupBy(*_QUESTION_KEYS, "url")
        .agg(F.max(example).alias("example"))
    )
    questions = by_page.groupBy(_QUESTION_KEYS).agg(
        F.count("*").alias("n_pages"),
        F.sum("example.stake").alias("pages_at_stake"),
        F.max("example").alias("example"),
    )
    return questions.select(
        *_QUESTION_KEYS, "n_pages", "pages_at_stake", "example.*"
    ).drop("stake")
