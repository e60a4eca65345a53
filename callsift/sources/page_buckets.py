"""A store of current pages, bucketed and sorted by URL so that joining links to pages does not shuffle HTML.

Later crawls are appended as new files in the same buckets, and each task deduplicates its own rows on read. Every
stored row is a valid capture, so an interrupted update leaves the store usable, and retrying it is idempotent.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.operators.ordering import keep_last
from callsift.operators.pages import CAPTURE_ORDER, outcome_columns
from callsift.operators.parse import Extractor, extract, build_html_prefilter
from callsift.sources import files
from callsift.sources.sinks import write_table
from callsift.sources.tables import SCHEMAS

# Empty marker table indicating that a URL may have multiple rows. Overwriting the captures removes it.
_UPDATE_MARKER_PATH = "captures/_updated"


class PageBuckets:
    """An existing page store. `captures` holds the latest capture per URL; filtering on one `url` reads one bucket.

    `versions` also includes captures superseded by updates. Both are snapshots taken when the store was opened.
    Spark only reads bucketing metadata from the catalog, so the folder is registered as a table only while needed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self.n_buckets = spark.read.parquet(f"{folder}/layout").first().n_buckets
        with self._in_catalog() as table_name:
            self.versions = spark.table(table_name)
        # Updates write the marker before their data files, so check for it after listing the files.
        self._was_updated = bool(
            files.glob_paths(spark, f"{folder}/{_UPDATE_MARKER_PATH}")
        )
        self.captures = self._latest(self.versions)

    @classmethod
    def write(cls, captures: DataFrame, folder: str, n_buckets: int) -> "PageBuckets":
        """Write the latest capture per URL, with one file per bucket."""
        spark = captures.sparkSession
        table_name = _generate_table_name()
        latest_df = keep_last(captures, ["url"], CAPTURE_ORDER).repartition(
            n_buckets, "url"
        )
        writer = latest_df.write.bucketBy(n_buckets, "url").sortBy("url")
        writer.saveAsTable(
            table_name, format="parquet", mode="overwrite", path=f"{folder}/captures"
        )
        spark.sql(f"DROP TABLE {table_name}")
        write_table(
            spark.range(1, numPartitions=1).select(F.lit(n_buckets).alias("n_buckets")),
            f"{folder}/layout",
        )
        return cls(spark, folder)

    def newer(self, captures: DataFrame) -> DataFrame:
        """Return the latest capture for each URL that is missing or outdated in the store, partitioned by bucket."""
        incoming_df = keep_last(captures, ["url"], CAPTURE_ORDER).repartition(
            self.n_buckets, "url"
        )
        existing_df = self.versions.select(
            F.col("url").alias("known_url"), F.struct(*CAPTURE_ORDER).alias("known")
        )
        is_stale = (F.col("url") == F.col("known_url")) & (
            F.struct(*CAPTURE_ORDER) <= F.col("known")
        )
        return incoming_df.join(
            existing_df.hint("shuffle_hash"), is_stale, "left_anti"
        ).select(self.versions.columns)

    def update(self, captures: DataFrame) -> "PageBuckets":
        """Append the `newer` captures, at most one file per bucket, and reopen the store. Stored HTML is not read."""
        self._spark.range(0).write.parquet(
            f"{self._folder}/{_UPDATE_MARKER_PATH}", mode="ignore"
        )
        with self._in_catalog() as table_name:
            self.newer(captures).write.insertInto(table_name)
        return PageBuckets(self._spark, self._folder)

    def compact(self, folder: str) -> "PageBuckets":
        """Rewrite the current pages to a new or empty folder, one task per bucket. This store is left unchanged."""
        if files.glob_paths(self._spark, f"{folder}/*"):
            raise FileExistsError(f"{folder} is not empty")
        return PageBuckets.write(self.versions, folder, self.n_buckets)

    def follow(self, links: DataFrame, *extractors: Extractor) -> DataFrame:
        """Return the `get_latest_captures` rows for the URLs in the `url` column, parsing only those pages.

        Links are deduplicated before being shuffled to their buckets, so a frequent URL does not become a hot key.
        """
        # Without this repartition, Spark would shuffle the pages whenever the links have more partitions.
        urls_df = links.select("url").distinct().repartition(self.n_buckets, "url")
        matched_df = self.versions.join(
            urls_df.hint("shuffle_hash"), "url", "left_semi"
        )
        html = F.when(build_html_prefilter(extractors), F.col("html")).alias("html")
        return extract(
            self._latest(matched_df.select(*outcome_columns(), html)), *extractors
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return (
            keep_last(versions, ["url"], CAPTURE_ORDER).select(versions.columns)
            if self._was_updated
            else versions
        )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = _generate_table_name()
        location = f"{self._folder}/captures".replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} ({SCHEMAS['captures']}) USING parquet "
            f"CLUSTERED BY (url) SORTED BY (url) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _generate_table_name() -> str:
    return f"page_buckets_{uuid.uuid4().hex}"
