"""Reminders for calls that are about to close, driven by event-time timers on capture arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from callsift.functions.deadlines import due_date
from callsift.functions.times import (
    from_epoch_micros,
    to_epoch_micros,
    weeks_since_epoch,
)
from callsift.layouts import board
from callsift.operators.pages import is_ok
from callsift.operators.parse import extract, unnest, build_html_prefilter
from callsift.sources.batch_table import PartitionedLog
from callsift.streaming.call_timers import (
    REMINDER_SCHEMA,
    STATE_SCHEMA,
    Observation,
    update_bucket_state,
)
from callsift.streaming.job import EventTimeJob

REMINDER_LEAD_DAYS = 14
# Passing a group to Python takes milliseconds, far longer than updating a call, so calls are hashed into shared state
# groups. The bucket count must not change once a stream has been started.
CALL_BUCKETS = 512


class ClosingReminders(EventTimeJob):
    """Emit one reminder per board call and due date, as soon as that date is at most two weeks away.

    State holds each call's latest observation in capture order, so an extension postpones a pending reminder or
    triggers a new one. A call is evicted once its due date has passed. Every capture advances event time regardless of
    content, and reminders are written once event time passes their timestamp. To advance an idle stream, send a
    heartbeat capture without HTML.
    """

    name = "closing-reminders"
    schema = "url STRING, link STRING, due_date DATE, remind_at TIMESTAMP_NTZ, capture_id BIGINT"

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        self._reminders = PartitionedLog(
            spark, f"{folder}/result", self.schema, weeks_since_epoch("due_date")
        )

    @classmethod
    def deliveries(cls, captures: DataFrame, count: int) -> list[DataFrame]:
        """Split captures into batches, ending with a heartbeat that advances event time just past the last arrival."""
        *earlier_batches, last_batch = super().deliveries(captures, count)
        heartbeat = last_batch.agg(
            (F.max("stored_at") + F.expr("INTERVAL 1 MILLISECOND")).alias("stored_at")
        ).dropna()
        return [
            *earlier_batches,
            last_batch.unionByName(heartbeat, allowMissingColumns=True),
        ]

    def changes(self, captures: DataFrame) -> DataFrame:
        # Null out the HTML of irrelevant captures instead of filtering them, so they still advance the watermark.
        boards = captures.select(
            "url",
            "capture_id",
            to_epoch_micros("stored_at").alias("stored"),
            to_epoch_micros("fetched_at").alias("fetched"),
            F.when(
                is_ok() & build_html_prefilter([board.post_deadlines]), F.col("html")
            ).alias("html"),
        )
        timestamped = extract(boards, board.post_deadlines).withColumn(
            "arrival", F.timestamp_micros("stored")
        )
        posts = unnest(
            timestamped.withWatermark("arrival", "1 millisecond"),
            "post_deadlines",
            "card_pos",
        )
        observations = posts.withColumn(
            "due_day", F.unix_date(due_date(F.col("deadline")))
        ).dropna(subset=["link", "due_day"])
        bucket = F.pmod(F.xxhash64("url", "link"), CALL_BUCKETS).alias("bucket")
        buckets = observations.select(
            bucket, "url", "link", "arrival", *Observation._fields
        ).groupBy("bucket")
        reminders = buckets.applyInPandasWithState(
            lambda _, batches, state: update_bucket_state(
                batches, state, REMINDER_LEAD_DAYS
            ),
            REMINDER_SCHEMA,
            STATE_SCHEMA,
            self.output_mode,
            GroupStateTimeout.EventTimeTimeout,
        )
        return reminders.withColumns(
            {
                "due_date": F.date_from_unix_date("due_day"),
                "remind_at": from_epoch_micros("moment"),
            }
        )

    def apply(self, reminders: DataFrame, batch_id: int) -> None:
        """Append new reminders. Deadlines can revert, so deduplicate against the table rather than in state."""
        self._reminders.append_unknown(reminders, ["url", "link", "due_date"])

    def result(self) -> DataFrame:
        return self._reminders.read()


def stream_closing_reminders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and emit one reminder per board call and due date, at most two weeks ahead."""
    return ClosingReminders.replay(spark, data_dir, output)
