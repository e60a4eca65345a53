"""Learning which of a page's dates is its submission deadline, by distant supervision.

Nobody marks dates in pages. But readers saved detail pages while they read a report, and that report gives the call's
deadline. So where a saved page shows the reported day, that mention is an example of a deadline, and the page's other
dates are examples of the opposite. A logistic regression weighs the words around a date by their distance from it, and
a page's dates are ranked by the result.
"""

from functools import partial

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.deadlines import due_date
from callsift.functions.free_dates import extract_date_mentions, extract_context_terms
from callsift.models.common import (
    build_logistic_regression,
    save_and_reload_model,
    build_hashing_tf,
)
from callsift.models.deadline_primer import build_seed_sentences
from callsift.operators.ordering import keep_first, keep_last
from callsift.operators.skew import skew_join
from callsift.plans.harvest.job import CALL_KEY
from callsift.plans.harvest.run import harvest_calls
from callsift.plans.page_dates import NEXT_DATE, extract_page_dates
from callsift.sources.answers import read_answers
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table, read_table_if_present
from callsift.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

MIN_SCORE = 0.6
N_FOLDS = 4

# Regularization strength relative to the loss of a single context. It does not depend on the number of contexts.
_PRIOR = 0.5
# Sample weight of a manually labelled context, equivalent to about 200 million occurrences on pages.
_ANSWER_WEIGHT = 20.0
_N_FEATURES = 2**18
_CONTEXTS_PER_TASK = 200_000
_SEED_DATES = {"due": "2000-01-02", "other": "2000-01-01"}


def free_text_deadlines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    saved_pages: bool = False,
    min_score: float = MIN_SCORE,
    answers: str | None = None,
) -> DataFrame:
    """Extract submission deadlines from free-text detail pages in several languages, one row per page with a deadline.

    The classifier is trained on saved pages and past reports, and saved to `<output>/deadline-reader/model`; pass such
    a folder as `model` to load it instead. With `saved_pages`, the saved pages are scored instead of the captures.
    Unseen phrasing gets a `score` of about 0.5, so a `min_score` that low also accepts dates in unknown languages.
    `answers` points to completed `deadline_questions` files to use as additional training data.
    """
    get_classifier = partial(deadline_reader, spark, data_dir, output, model, answers)
    pages = (
        _read_saved_pages(spark, data_dir)
        if saved_pages
        else read_table(spark, data_dir, "captures")
    )
    return select_best_dates(
        *run_concurrently(spark, lambda: extract_page_dates(pages), get_classifier),
        min_score,
    )


def call_due_dates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Assign each harvested call the due date from its report, falling back to the one extracted from its detail page.

    `due_from` is 'report', 'page' or null, and `score` is the classifier's confidence in a date taken from the page.
    """

    def load_calls_and_dates() -> tuple[DataFrame, DataFrame]:
        calls = harvest_calls(spark, data_dir, summaries=False).withColumn(
            "reported", due_date(F.col("deadline"))
        )
        calls = calls.withColumn("url", F.when(F.isnull("reported"), F.col("link")))
        return calls, extract_page_dates(
            read_table(spark, data_dir, "captures"), wanted=calls
        )

    get_classifier = partial(deadline_reader, spark, data_dir, output, model, None)
    (calls, dates), classifier = run_concurrently(
        spark, load_calls_and_dates, get_classifier
    )
    calls_with_dates = skew_join(
        calls,
        select_best_dates(dates, classifier).selectExpr(
            "url", "due_date AS on_page", "score"
        ),
        "url",
    )
    due_from = (
        F.when(F.isnotnull("reported"), "report")
        .when(F.isnotnull("on_page"), "page")
        .alias("due_from")
    )
    resolved_due_date = F.coalesce("reported", "on_page").alias("due_date")
    return calls_with_dates.select(
        *CALL_KEY, "job", "title", "link", resolved_due_date, due_from, "score"
    )


def deadline_reader_quality(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_score: float = MIN_SCORE,
    answers: str | None = None,
) -> DataFrame:
    """Train and save the deadline classifier, then evaluate it on the saved pages that have a reported deadline.

    Returns one row for the 'train' URLs and one for the held-out 'test' URLs. Of the `n_pages` with any date, `n_shown`
    mention the reported date, `n_answered` get a prediction and `n_right` are predicted correctly. `accuracy` is
    `n_right / n_shown`.
    """
    dates = _load_reported_dates(spark, data_dir)
    predictions = select_best_dates(
        dates, _fit_from_reported_dates(dates, output, answers), min_score
    )
    pages = dates.groupBy("url", "fold", "reported").agg(
        F.max("is_deadline").alias("is_shown")
    )
    counts = (
        pages.join(predictions, "url", "left")
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if("is_shown").alias("n_shown"),
            F.count("due_date").alias("n_answered"),
            F.count_if(F.col("due_date") == F.col("reported")).alias("n_right"),
        )
    )
    metrics = counts.withColumn("accuracy", F.try_divide("n_right", "n_shown"))
    return write_table(
        metrics, resolve_output_folder(spark, output, "deadline-reader/quality")
    )


def deadline_reader(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    model: str | None,
    answers: str | None,
) -> PipelineModel:
    """Load the deadline classifier from `model` if given; otherwise train and save a new one."""
    if model and answers:
        raise ValueError(
            "A stored reader learns nothing more; give either a model or answers"
        )
    return (
        PipelineModel.load(model)
        if model
        else _fit_from_reported_dates(
            _load_reported_dates(spark, data_dir), output, answers
        )
    )


def score_dates(dates: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Add `score` (deadline probability) and `doubt` (negative log-odds, usable for ranking when `score` saturates)."""
    predictions = classifier.transform(dates).select(
        *dates.columns, vector_to_array("rawPrediction")[0].alias("doubt")
    )
    return predictions.withColumn("score", _compute_score())


def select_best_dates(
    dates: DataFrame, classifier: PipelineModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each page's top-scoring `extract_page_dates` row if it reaches `min_score`. Ties go to the first one."""
    output_columns = ["url", "written", "due_date", "precision", "year_completed"]
    candidates = score_dates(dates, classifier).select(
        *output_columns, "place", "doubt"
    )
    best_dates = keep_first(candidates, ["url"], ["doubt", "place"]).select(
        *output_columns, _compute_score().alias("score")
    )
    return best_dates.where(F.col("score") >= min_score)


def fit_deadline_classifier(
    examples: DataFrame, folder: str, answers: DataFrame | None = None
) -> PipelineModel:
    """Train on rows of `terms` and `is_deadline` plus the seed examples, and save the model in `folder`.

    Identical contexts are deduplicated and given a weight that grows with the log of their count. This keeps one site's
    template from dominating rare contexts, while correct labels still outweigh a few noisy ones. The manual labels in
    `answers` have the same columns, and override page and seed labels for the same context.
    """
    all_examples = examples.select("terms", "is_deadline").union(
        _build_seed_examples(examples.sparkSession)
    )
    weighted = _weight_examples(all_examples, 1 + F.ln("n"))
    if answers is not None:
        is_answered = F.array_remove("terms", NEXT_DATE) == F.col("answered")
        weighted = weighted.join(
            answers.select(F.col("terms").alias("answered")), is_answered, "left_anti"
        )
        weighted = weighted.union(_weight_examples(answers, F.lit(_ANSWER_WEIGHT)))
    weighted, totals = materialize_with_metrics(
        weighted, weight=F.sum("weight"), n_rows=F.count("*")
    )
    # Fit without an intercept so that a context of unseen words favours neither class.
    estimator = (
        build_logistic_regression("label", _PRIOR / totals["weight"])
        .setWeightCol("weight")
        .setFitIntercept(False)
    )
    stages = [build_hashing_tf().setNumFeatures(_N_FEATURES), estimator]
    classifier = Pipeline(stages=stages).fit(
        weighted.coalesce(totals["n_rows"] // _CONTEXTS_PER_TASK + 1)
    )
    return save_and_reload_model(classifier, folder)


def _compute_score() -> Column:
    return 1 / (1 + F.exp("doubt"))


def _weight_examples(examples: DataFrame, weight: Column) -> DataFrame:
    """Return one row per context and `label`, splitting `weight` by the label's share of the context's `n` examples."""
    context_counts = examples.groupBy("terms").agg(
        F.count("*").alias("n"), F.count_if("is_deadline").alias("n_for")
    )
    label_counts = context_counts.selectExpr(
        "terms", "n", "stack(2, 1D, n_for, 0D, n - n_for) AS (label, n_votes)"
    )
    return label_counts.where("n_votes > 0").select(
        "terms", "label", (weight * F.col("n_votes") / F.col("n")).alias("weight")
    )


def _fit_from_reported_dates(
    dates: DataFrame, output: str | None, answers: str | None
) -> PipelineModel:
    """Fit on the training fold, skipping pages without the reported date because their deadline may have changed."""
    train_urls = dates.where((F.col("fold") == "train") & F.col("is_deadline")).select(
        "url"
    )
    folder = resolve_output_folder(dates.sparkSession, output, "deadline-reader")
    manual_labels = read_answers(dates.sparkSession, answers) if answers else None
    return fit_deadline_classifier(
        dates.join(train_urls, "url", "left_semi"), folder, manual_labels
    )


def _build_seed_examples(spark: SparkSession) -> DataFrame:
    sentences = [sentence.format(**_SEED_DATES) for sentence in build_seed_sentences()]
    seed_df = spark.createDataFrame(pa.table({"sentence": sentences}))
    mentions = seed_df.select(
        F.inline_outer(extract_date_mentions(F.array("sentence")))
    )
    return mentions.select(
        extract_context_terms(), F.col("written") == _SEED_DATES["due"]
    )


def _read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved pages using the column names of captures, with `site_id` derived from the URL's host."""
    saved_pages = read_table_if_present(spark, data_dir, "saved_pages").toDF(
        "capture_id", "url", "fetched_at", "html"
    )
    return saved_pages.withColumn(
        "site_id", F.xxhash64(F.substring_index("url", "/", 3))
    )


def _load_reported_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on saved pages with their `fold` and the `reported` deadline from the sheet closest in time."""
    saved_pages = _read_saved_pages(spark, data_dir)
    sheets, sheet_rows = (
        read_table_if_present(spark, data_dir, name)
        for name in ("sheets", "sheet_rows")
    )
    latest_fetches = saved_pages.groupBy(F.col("url").alias("link")).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    sheet_rows = skew_join(sheet_rows, latest_fetches, "link", "inner").withColumn(
        "reported", due_date(F.col("deadline"))
    )
    time_diff = F.abs(F.col("saved_at") - F.col("fetched_at")).alias("apart")
    reports = skew_join(
        sheet_rows.dropna(subset="reported"), sheets, "sheet_id", "inner"
    ).select("link", "reported", time_diff)
    nearest_reports = keep_first(reports, ["link"], ["apart", "reported"]).select(
        F.col("link").alias("url"), "reported"
    )
    fold = F.when(F.pmod(F.xxhash64("url"), N_FOLDS) == 0, "test").otherwise("train")
    labels = {"fold": fold, "is_deadline": F.col("due_date") == F.col("reported")}
    return materialize(
        extract_page_dates(saved_pages).join(nearest_reports, "url").withColumns(labels)
    )
