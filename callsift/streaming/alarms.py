"""Per-site failure alarms over one-hour sliding windows. A watermark finalizes the windows and evicts their state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.times import (
    from_epoch_micros,
    to_epoch_micros,
    minutes_interval,
    weeks_since_epoch,
)
from callsift.operators.pages import is_ok
from callsift.sources.batch_table import PartitionedLog
from callsift.sources.tables import SCHEMAS
from callsift.streaming.job import EventTimeJob
from callsift.workspace import materialize

WINDOW_MINUTES, SLIDE_MINUTES = 60, 15
MAX_ARRIVAL_DELAY_MINUTES = 60
MIN_FAILURES, MIN_FAILED_SHARE = 3, 0.25


class SiteAlarms(EventTimeJob):
    """Count requests and failures per site in sliding windows, appending each window once it is finalized.

    A capture is on time if `stored_at` is within an hour of `fetched_at`, in either direction. On-time captures can
    therefore be at most two hours out of order, which is the watermark delay. All other captures are excluded from the
    windows, deduplicated and stored in full in `set_aside`.
    """

    name = "site-alarms"
    schema = """
        site_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, n_requests BIGINT, n_failed BIGINT,
        alarm BOOLEAN"""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        self._windows = PartitionedLog(
            spark, f"{folder}/result", self.schema, weeks_since_epoch("window_start")
        )
        self._set_aside = PartitionedLog(
            spark,
            f"{folder}/set-aside",
            SCHEMAS["captures"],
            weeks_since_epoch("stored_at"),
        )

    def changes(self, captures: DataFrame) -> DataFrame:
        is_on_time = F.abs(
            F.col("stored_at") - F.col("fetched_at")
        ) <= minutes_interval(MAX_ARRIVAL_DELAY_MINUTES)
        quarantined = captures.where(~is_on_time).select(F.struct("*").alias("capture"))
        return _aggregate_windows(captures.where(is_on_time)).unionByName(
            quarantined, allowMissingColumns=True
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        self._windows.append_unknown(
            changes.where(F.isnull("capture")), ["site_id", "window_start"]
        )
        self._set_aside.append_unknown(
            changes.where(F.isnotnull("capture")).select("capture.*"), ["capture_id"]
        )

    def result(self) -> DataFrame:
        return self._windows.read()

    def set_aside(self) -> DataFrame:
        return self._set_aside.read()


def _aggregate_windows(on_time_captures: DataFrame) -> DataFrame:
    # Spark drops rows exactly on the watermark, where an on-time capture may fall. To keep them, truncate the fetch
    # time to the second and add one millisecond, then extend the watermark delay by that millisecond.
    event_time = F.timestamp_millis(
        F.floor(to_epoch_micros("fetched_at") / 1_000_000) * 1000 + 1
    ).alias("moment")
    requests = (
        on_time_captures.select(
            "capture_id", "site_id", event_time, is_ok().alias("is_ok")
        )
        .withWatermark(
            "moment", f"{2 * MAX_ARRIVAL_DELAY_MINUTES} minutes 1 millisecond"
        )
        .dropDuplicates(["capture_id", "moment"])
    )
    windows = requests.groupBy(
        "site_id",
        F.window("moment", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"),
    )
    n_requests = F.col("n_requests")
    n_failed = F.col("n_failed")
    return windows.agg(
        F.count("*").alias("n_requests"), F.count_if(~F.col("is_ok")).alias("n_failed")
    ).select(
        "site_id",
        *(
            from_epoch_micros(F.unix_micros(f"window.{bound}")).alias(f"window_{bound}")
            for bound in ("start", "end")
        ),
        n_requests,
        n_failed,
        (
            (n_failed >= MIN_FAILURES) & (n_failed >= MIN_FAILED_SHARE * n_requests)
        ).alias("alarm"),
    )


def stream_site_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and return each site's finalized windows, flagging high failure rates."""
    return SiteAlarms.replay(spark, data_dir, output)
