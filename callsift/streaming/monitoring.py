"""Streaming crawl metrics. Running aggregates are kept in Spark state, and each batch upserts those that changed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import hour_of, minutes_interval
from callsift.operators.ordering import keep_last
from callsift.operators.pages import is_ok
from callsift.sources.batch_table import BatchTable, KeyedTable
from callsift.streaming.job import UpsertJob

BLOCKING_STATUSES = (403, 429)
LATE_AFTER_MINUTES = 60
SESSION_GAP_MINUTES = 30


def _distinct_requests(captures: DataFrame) -> DataFrame:
    requests = captures.select(
        "capture_id",
        "site_id",
        "fetched_at",
        "stored_at",
        "status",
        "elapsed_ms",
        is_ok().alias("is_ok"),
    )
    return requests.dropDuplicates(["capture_id"])


class FetchHealth(UpsertJob):
    """Aggregate request outcomes by site and hour. Late captures count toward the hour in which they were fetched."""

    name = "fetch-health"
    schema = """
        site_id BIGINT, window_start TIMESTAMP_NTZ, n_requests BIGINT, n_ok BIGINT, n_blocked BIGINT,
        n_no_response BIGINT, n_late BIGINT, mean_elapsed_ms DOUBLE"""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        self._hours = KeyedTable(
            spark, f"{folder}/result", self.schema, ["site_id", "window_start"]
        )

    def changes(self, captures: DataFrame) -> DataFrame:
        return (
            _distinct_requests(captures)
            .groupBy("site_id", hour_of("fetched_at").alias("window_start"))
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if("is_ok").alias("n_ok"),
                F.count_if(F.col("status").isin(*BLOCKING_STATUSES)).alias("n_blocked"),
                F.count_if(F.isnull("status")).alias("n_no_response"),
                F.count_if(
                    F.col("stored_at")
                    > F.col("fetched_at") + minutes_interval(LATE_AFTER_MINUTES)
                ).alias("n_late"),
                F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            )
        )

    def apply(self, hourly_metrics: DataFrame, batch_id: int) -> None:
        self._hours.replace(batch_id, hourly_metrics)

    def result(self) -> DataFrame:
        return self._hours.read()


class CrawlSessions(UpsertJob):
    """Sessionize each site's requests, ending a session after more than 30 minutes of inactivity.

    Requests are pre-aggregated into time slots no longer than the session gap, so a slot never spans two sessions.
    Sessions are then built from the slots, whose count grows with elapsed time rather than request volume. A session
    window would sort all of a site's requests in one task.
    """

    name = "crawl-sessions"
    schema = "site_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, n_requests BIGINT, n_failed BIGINT"

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        self._slots = BatchTable(
            spark,
            f"{folder}/slots",
            f"slot TIMESTAMP_NTZ, {self.schema}",
            self._fullest,
        )
        self._sessions = KeyedTable(spark, f"{folder}/result", self.schema, ["site_id"])

    @staticmethod
    def _fullest(slots: DataFrame) -> DataFrame:
        return keep_last(slots, ["site_id", "slot"], ["n_requests"])

    def changes(self, captures: DataFrame) -> DataFrame:
        minute = F.minute("fetched_at")
        slot_start = hour_of("fetched_at") + minutes_interval(
            minute - minute % SESSION_GAP_MINUTES
        )
        return (
            _distinct_requests(captures)
            .groupBy("site_id", slot_start.alias("slot"))
            .agg(
                F.min("fetched_at").alias("started_at"),
                F.max("fetched_at").alias("ended_at"),
                F.count("*").alias("n_requests"),
                F.count_if(~F.col("is_ok")).alias("n_failed"),
            )
        )

    def apply(self, changed_slots: DataFrame, batch_id: int) -> None:
        affected_sites = (
            self._slots.commit(batch_id, changed_slots).select("site_id").distinct()
        )
        site_window = Window.partitionBy("site_id").orderBy("slot")
        is_new_session = F.col("started_at") > F.lag("ended_at").over(
            site_window
        ) + minutes_interval(SESSION_GAP_MINUTES)
        sessions = (
            self._slots.read()
            .join(affected_sites, "site_id", "left_semi")
            .withColumn("after_pause", is_new_session)
            .withColumn("session", F.count_if("after_pause").over(site_window))
            .groupBy("site_id", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_requests").alias("n_requests"),
                F.sum("n_failed").alias("n_failed"),
            )
        )
        self._sessions.replace(batch_id, sessions)

    def result(self) -> DataFrame:
        return self._sessions.read()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and count hourly request outcomes per site to detect blocking and outages."""
    return FetchHealth.replay(spark, data_dir, output)


def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and group each site's requests into crawl sessions."""
    return CrawlSessions.replay(spark, data_dir, output)
