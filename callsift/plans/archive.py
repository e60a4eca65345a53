"""Capture archive maintenance: validated ingestion and a page store with one current record per URL."""

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import is_http_url
from callsift.functions.text import WHITE_SPACE_PATTERN, is_blank
from callsift.functions.times import truncate_to_month
from callsift.operators.pages import CAPTURE_ORDER, is_ok
from callsift.sources import files
from callsift.sources.batch_table import BatchTable
from callsift.sources.tables import SCHEMAS, read_table
from callsift.workspace import materialize, resolve_output_folder

CAPTURES_PER_SALT_BUCKET = 5000
INGESTED_SCHEMA = f"{SCHEMAS['captures']}, n_copies BIGINT, html_bytes BIGINT, verdict STRING, shelf STRING"
PAGE_RECORD_SCHEMA = """
    url STRING, capture_id BIGINT, fetched_at TIMESTAMP_NTZ, status INT, html STRING,
    last_ok STRUCT<fetched_at: TIMESTAMP_NTZ, capture_id: BIGINT>, first_fetched_at TIMESTAMP_NTZ"""


def capture_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest valid captures into `shelf=archive` and invalid ones into `shelf=quarantine`, partitioned by site.

    `verdict` holds the validation result. Redelivered rows are deduplicated and previously ingested captures are
    skipped. Failed requests and late arrivals are valid records. Returns one row per stored capture.
    """
    folder = resolve_output_folder(spark, output, "ingested")
    captures = read_table(spark, data_dir, "captures")
    bucket_counts = materialize(
        captures.groupBy("site_id").agg(
            F.ceil(F.count("*") / CAPTURES_PER_SALT_BUCKET).alias("n_lanes")
        )
    )
    staged = captures.withColumn("is_new", F.lit(True))
    if files.glob_paths(spark, f"{folder}/shelf=*"):
        existing = (
            spark.read.schema(INGESTED_SCHEMA)
            .parquet(folder)
            .selectExpr("site_id", "capture_id", "false AS is_new")
        )
        staged = staged.unionByName(existing, allowMissingColumns=True)
    # A single salted shuffle co-locates duplicates, keeps small sites in few files and spreads large ones across tasks.
    salted = staged.join(bucket_counts, "site_id").withColumn(
        "lane", F.pmod(F.xxhash64("capture_id"), "n_lanes")
    )
    grouped = salted.repartition("site_id", "lane").groupBy(
        "site_id", "lane", "capture_id"
    )
    value_aggs = (
        F.any_value(name).alias(name)
        for name in captures.drop("site_id", "capture_id").columns
    )
    new_captures = grouped.agg(
        *value_aggs, F.count("*").alias("n_copies"), F.every("is_new").alias("is_new")
    ).where("is_new")

    verdict = (
        F.when(F.isnull("layout"), "unknown_site")
        .when(
            ~is_http_url(F.col("url")) | F.col("url").rlike(WHITE_SPACE_PATTERN),
            "bad_url",
        )
        .when(~F.col("status").between(100, 599), "bad_status")
        .when(
            (F.col("status") == 200) & (F.isnull("html") | is_blank("html")),
            "empty_body",
        )
        .when(F.col("stored_at") < F.col("fetched_at"), "clock_skew")
        .otherwise("accepted")
    )
    validated = (
        new_captures.join(
            read_table(spark, data_dir, "sites").select("site_id", "layout"),
            "site_id",
            "left",
        )
        .withColumns(
            {"html_bytes": F.octet_length("html").cast("long"), "verdict": verdict}
        )
        .withColumn(
            "shelf",
            F.when(F.col("verdict") == "accepted", "archive").otherwise("quarantine"),
        )
        .drop("layout", "lane", "is_new")
    )
    validated.write.parquet(folder, mode="append", partitionBy=["shelf", "site_id"])

    ingested = (
        spark.read.schema(INGESTED_SCHEMA)
        .parquet(folder)
        .withColumn("fetch_day", F.to_date("fetched_at"))
    )
    return ingested.select(
        "capture_id", "site_id", "url", "fetch_day", "verdict", "n_copies", "html_bytes"
    )


class CaptureBatch(NamedTuple):
    """The captures that were stored in one calendar month."""

    month: date
    captures: DataFrame


def iter_monthly_batches(captures: DataFrame) -> Iterator[CaptureBatch]:
    """Yield one batch per `stored_at` month, using range filters that can be pushed down to the scan."""
    for (month,) in sorted(
        captures.select(truncate_to_month("stored_at")).distinct().collect()
    ):
        start, end = (
            F.add_months(F.lit(month), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        yield CaptureBatch(
            month,
            captures.where((F.col("stored_at") >= start) & (F.col("stored_at") < end)),
        )


def _merge_page_records(records: DataFrame) -> DataFrame:
    latest_aggs = (
        F.max_by(name, F.struct(*CAPTURE_ORDER)).alias(name)
        for name in (*CAPTURE_ORDER, "status", "html")
    )
    return records.groupBy("url").agg(
        *latest_aggs,
        F.max("last_ok").alias("last_ok"),
        F.min("first_fetched_at").alias("first_fetched_at"),
    )


class PageStore:
    """Stores one record per URL: its latest capture with HTML, latest successful capture and first fetch time.

    Every field is a max or min aggregate, so upserts are idempotent and unaffected by batch order or late arrivals.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = BatchTable(spark, folder, PAGE_RECORD_SCHEMA, _merge_page_records)

    def upsert(self, captures: DataFrame) -> None:
        """Insert new URLs and update existing ones. Only new or changed records are written."""
        incoming = _merge_page_records(
            captures.withColumns(
                {
                    "last_ok": F.when(is_ok(), F.struct(*CAPTURE_ORDER)),
                    "first_fetched_at": F.col("fetched_at"),
                }
            )
        )
        existing = self.read().select(
            "url",
            F.struct(*CAPTURE_ORDER, "last_ok", "first_fetched_at").alias("known"),
        )
        is_noop = (
            (
                F.struct(*CAPTURE_ORDER)
                <= F.struct("known.fetched_at", "known.capture_id")
            )
            & (F.isnull("last_ok") | (F.col("last_ok") <= F.col("known.last_ok")))
            & (F.col("first_fetched_at") >= F.col("known.first_fetched_at"))
        )
        changes = incoming.join(existing, "url", "left").where(
            ~is_noop.eqNullSafe(True)
        )
        self._table.commit(self._table.next_batch(), changes)

    def read(self) -> DataFrame:
        return self._table.read()


def page_store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the archive into a page store in monthly batches, then replay the last batch to simulate a retry."""
    store = PageStore(spark, resolve_output_folder(spark, output, "page-store"))
    batches = list(iter_monthly_batches(read_table(spark, data_dir, "captures")))
    for batch in batches + batches[-1:]:
        store.upsert(batch.captures)
    last_ok_id = F.col("last_ok.capture_id").alias("last_ok_id")
    return store.read().select(
        "url", "capture_id", "fetched_at", "status", last_ok_id, "first_fetched_at"
    )
