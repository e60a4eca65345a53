"""Forecast which pages have changed since they were last fetched."""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.nodes import HYPERLINK, Page
from callsift.functions.times import to_epoch_micros
from callsift.models.chance import fit_and_score
from callsift.models.common import prefix_terms
from callsift.operators.ordering import WindowScan, keep_last, apply_window_scans
from callsift.operators.pages import CAPTURE_ORDER, is_ok, extract_from_captures
from callsift.operators.parse import extractor
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

DEFAULT_TEST_FROM = date(2025, 6, 1)
DEFAULT_TODAY = date(2025, 7, 1)
# Prior for the change rate: a page with no history is assumed to change this many times in this many days.
PRIOR_CHANGES, PRIOR_DAYS = 0.5, 15

_MICROS_PER_DAY = 86_400_000_000


@extractor()
def snapshot(page: Page) -> Column:
    """Extract a hash of the page's text as `content`, along with its text length and link count."""
    return let(
        page.text,
        lambda text: make_struct(
            content=F.unhex(F.sha2(text, 256)),
            n_chars=F.length(text),
            n_links=page.count(HYPERLINK),
        ),
    )


def page_change_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Estimate the probability that each successful capture's text has changed by `horizon`, to prioritize recrawls.

    The horizon is the time of the URL's next successful capture or, in the 'current' fold, the start of `today`.
    Features use only the horizon, the capture and earlier captures. Rows with a horizon before `test_from` form the
    training set. The `quality` table reports ROC AUC on each URL's last test row, so that frequently fetched URLs do
    not dominate the metric.
    """
    folder = resolve_output_folder(spark, output, "page-change-forecast")
    history = _build_change_history(read_table(spark, data_dir, "captures"))
    is_train = F.to_date("next_at") < F.lit(test_from)
    fold = (
        F.when(F.isnull("next_at"), "current").when(is_train, "train").otherwise("test")
    )
    examples = history.withColumn(
        "horizon", F.coalesce("next_at", F.lit(today).cast("timestamp_ntz"))
    ).select(
        "capture_id",
        "url",
        "horizon",
        (F.col("next_content") != F.col("content")).alias("changed"),
        fold.alias("fold"),
        "fetched_at",
        _build_feature_terms().alias("terms"),
    )
    scored = materialize(
        fit_and_score(examples, "changed", folder, regularization=0.005)
    )

    latest_test_rows = keep_last(
        scored.where(F.col("fold") == "test"), ["url"], CAPTURE_ORDER
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(
        latest_test_rows.withColumn("label", F.col("changed").cast("double"))
    )
    counts = F.count("*").alias("n_pages"), F.count_if("changed").alias("n_changed")
    write_table(
        latest_test_rows.agg(*counts, F.lit(auc).alias("area_under_roc")),
        f"{folder}/quality",
    )
    return scored.drop("fetched_at")


def _days_between(start: Column | str, end: str) -> Column:
    return (to_epoch_micros(end) - to_epoch_micros(start)) / _MICROS_PER_DAY


def _build_change_history(captures: DataFrame) -> DataFrame:
    """Return each distinct successful capture with its `content` hash, the next hash and its URL's running totals."""
    columns = ["url", "site_id", *CAPTURE_ORDER]
    snapshots = (
        extract_from_captures(captures.where(is_ok()), snapshot, *columns)
        .distinct()
        .select(*columns, "snapshot.*")
    )
    content = F.col("content")
    fetched_at = F.col("fetched_at")
    lag_lead_scan = WindowScan(
        previous={"content_before": content, "fetched_before": fetched_at},
        following={"next_content": content, "next_at": fetched_at},
    )
    is_change = F.coalesce(content != F.col("content_before"), F.lit(False))
    gap_micros = F.zeroifnull(
        to_epoch_micros(fetched_at) - to_epoch_micros("fetched_before")
    )
    running_totals_scan = WindowScan(
        running_sums={
            "n_visits": F.lit(1),
            "n_changes": is_change.cast("int"),
            # Assume that a change happened halfway between the two captures.
            "micros_unchanged": F.when(is_change, F.floor(gap_micros / 2)).otherwise(
                gap_micros
            ),
        },
        previous={
            "version_from": F.when(
                ~content.eqNullSafe(F.col("content_before")), fetched_at
            )
        },
    )
    return apply_window_scans(
        snapshots, ["url"], CAPTURE_ORDER, lag_lead_scan, running_totals_scan
    ).withColumn("is_change", is_change)


def _build_feature_terms() -> Column:
    horizon_days = _days_between("fetched_at", "horizon")
    change_rate = (F.col("n_changes") + PRIOR_CHANGES) / (
        F.col("micros_unchanged") / _MICROS_PER_DAY + PRIOR_DAYS
    )
    version_age_days = F.when(
        ~F.col("is_change"), _days_between("version_from", "fetched_at")
    )
    path = F.regexp_extract("url", "://[^/]*([^?#]*)", 1)
    section = F.concat_ws(
        " ", F.substring_index(path, "/", 2), F.regexp_count(path, F.lit("/"))
    )
    return F.concat(
        prefix_terms("site", F.array("site_id")),
        prefix_terms("section", F.array(section)),
        prefix_terms("just changed", F.array("is_change")),
        _encode_thresholds("wait", horizon_days, range(-12, 16)),
        _encode_thresholds("rate", change_rate, range(-18, 4)),
        _encode_thresholds(
            "expected changes", change_rate * horizon_days, range(-16, 8)
        ),
        _encode_thresholds(
            "changes per visit", F.col("n_changes") / F.col("n_visits"), range(-10, 0)
        ),
        _encode_thresholds("visits", F.col("n_visits"), range(2, 16, 2)),
        _encode_thresholds("age", version_age_days, range(0, 16, 2)),
        _encode_thresholds("links", F.col("n_links"), range(2, 20)),
        _encode_thresholds("length", F.col("n_chars"), range(12, 36, 2)),
    )


def _encode_thresholds(name: str, value: Column, exponents: Iterable[int]) -> Column:
    """Emit a term for each exponent where `value >= sqrt(2) ** exponent`, so a linear model can fit a curve."""
    return prefix_terms(
        name,
        F.filter(
            F.lit(list(exponents)), lambda exponent: 2 * F.log2(value) >= exponent
        ),
    )
