"""Import legacy report sheets, consolidate them into a call registry, and diff consecutive sheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.text import is_filled, strip, words
from callsift.operators.ordering import WindowScan, apply_window_scans
from callsift.plans.harvest.job import CALL_KEY
from callsift.plans.harvest.run import harvest_calls
from callsift.sources import files
from callsift.sources.batch_table import KeyedTable
from callsift.sources.sheets import ROW_KEY, cell_value, read_sheet_values
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

# Placeholders that indicate why a value is missing.
MISSING_DEADLINE_PLACEHOLDERS = (
    "Prazo não encontrado na descrição inicial",
    "Não há prazo de submissão claramente definido",
)
FETCH_ERROR_PLACEHOLDERS = ("Erro ao acessar o link",)

REGISTRY_FIELDS = ("journal", "title", "deadline", "summary")
REGISTRY_SCHEMA = """
    link STRING, journal STRING, title STRING, deadline STRING, summary STRING, first_seen TIMESTAMP_NTZ,
    last_seen TIMESTAMP_NTZ, n_sheets BIGINT, n_targets BIGINT"""
TRACKED_FIELDS = ("title", "deadline")
HARVESTED_SCHEMA = "link STRING, harvested STRUCT<title: STRING, deadline: STRING>"


def sheet_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sheets into a typed table, converting placeholders to nulls and status values.

    Reimporting a sheet replaces all its rows; sheets that are not in this input are left unchanged.
    """

    def with_status(
        col_name: str, reason: str, placeholders: tuple[str, ...]
    ) -> list[Column]:
        status = F.when(cell_value(col_name).isNotNull(), "found").when(
            strip(col_name).isin(*placeholders), reason
        )
        return [
            cell_value(col_name),
            status.otherwise("missing").alias(f"{col_name}_status"),
        ]

    raw_rows = read_table(spark, data_dir, "sheet_rows").distinct()
    sheets = read_table(spark, data_dir, "sheets")
    rows = raw_rows.join(sheets, "sheet_id", "left").select(
        *ROW_KEY,
        "target_id",
        "saved_at",
        *map(cell_value, ("journal", "journal_link", "kind", "title", "link")),
        *with_status("deadline", "not_in_card", MISSING_DEADLINE_PLACEHOLDERS),
        *with_status("summary", "no_page", FETCH_ERROR_PLACEHOLDERS),
        cell_value("details"),
    )
    table = KeyedTable(
        spark, resolve_output_folder(spark, output, "sheets"), rows.schema, ["sheet_id"]
    )
    with_empty_sheets = rows.unionByName(
        sheets.select("sheet_id"), allowMissingColumns=True
    )
    table.replace(table.next_batch(), with_empty_sheets, is_row=F.isnotnull("row_no"))
    return table.read()


def consolidate_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per link in the known sheets, with the latest non-null value of each field."""
    rows = read_sheet_values(spark, data_dir, "link", *REGISTRY_FIELDS).where(
        F.isnotnull("link")
    )
    recency = F.struct("saved_at", "sheet_id", -F.col("row_no").cast("long"))
    return (
        rows.join(read_table(spark, data_dir, "sheets"), "sheet_id")
        .groupBy("link")
        .agg(
            *(
                F.max_by(name, F.when(F.isnotnull(name), recency)).alias(name)
                for name in REGISTRY_FIELDS
            ),
            F.min("saved_at").alias("first_seen"),
            F.max("saved_at").alias("last_seen"),
            F.count_distinct("sheet_id").alias("n_sheets"),
            F.count_distinct("target_id").alias("n_targets"),
        )
    )


def get_call_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known call's `link` with its title and summary tokenized into `words`."""
    text = F.concat_ws(" ", "title", "summary")
    return consolidate_calls(spark, data_dir).select("link", words(text).alias("words"))


class CallRegistry:
    """One record per call: consolidated sheet data, overridden by harvested titles and deadlines.

    The two sources are stored separately, so reconsolidating the sheets can never undo a merge.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._sheets_path = f"{folder}/from-sheets"
        self._harvested = KeyedTable(
            spark, f"{folder}/from-harvests", HARVESTED_SCHEMA, ["link"]
        )

    def exists(self) -> bool:
        return files.is_committed(self._spark, self._sheets_path)

    def store_consolidated(self, calls: DataFrame) -> DataFrame:
        """Overwrite the consolidated sheet data and return it."""
        return write_table(calls, self._sheets_path)

    def read(self) -> DataFrame:
        return self._overlaid().drop("harvested")

    def merge(self, calls: DataFrame) -> DataFrame:
        """Upsert harvested titles and deadlines, and return the merge outcome for every stored or incoming link."""
        first_values = (
            F.min_by(name, F.when(is_filled(name), F.struct(*CALL_KEY))).alias(name)
            for name in TRACKED_FIELDS
        )
        incoming = (
            calls.where(is_filled("link"))
            .groupBy("link")
            .agg(F.struct(*first_values).alias("incoming"))
        )
        stored = self._overlaid().select(
            "link", "harvested", F.struct(*TRACKED_FIELDS).alias("stored")
        )
        outcome = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.isnull("incoming"), "not_seen")
            .when(_merge_incoming_fields("stored") == F.col("stored"), "unchanged")
            .otherwise("updated")
        )
        merged = materialize(
            stored.join(incoming, "link", "full").withColumn("outcome", outcome)
        )
        changes = merged.where(F.col("outcome").isin("inserted", "updated"))
        self._harvested.replace(
            self._harvested.next_batch(),
            changes.withColumn("harvested", _merge_incoming_fields("harvested")),
        )
        old_deadline = F.col("stored.deadline").alias("old_deadline")
        return merged.withColumn("now", _merge_incoming_fields("stored")).select(
            "link", "now.*", old_deadline, "outcome"
        )

    def _overlaid(self) -> DataFrame:
        sheets = self._spark.read.schema(REGISTRY_SCHEMA).parquet(self._sheets_path)
        joined = sheets.join(self._harvested.read(), "link", "full")
        return joined.withColumns(
            {name: F.coalesce(f"harvested.{name}", name) for name in TRACKED_FIELDS}
        )


def _merge_incoming_fields(fallback_col: str) -> Column:
    return make_struct(
        **{
            name: F.coalesce(f"incoming.{name}", f"{fallback_col}.{name}")
            for name in TRACKED_FIELDS
        }
    )


def call_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consolidate all sheets into the stored registry: one record per call, with each field's latest non-missing value.

    Returns the consolidated records. Values from earlier merges are preserved in the registry.
    """
    registry = CallRegistry(spark, resolve_output_folder(spark, output, "registry"))
    return registry.store_consolidated(consolidate_calls(spark, data_dir))


def call_registry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the current harvest into the stored registry, initializing it from the sheets if it does not exist."""
    registry = CallRegistry(spark, resolve_output_folder(spark, output, "registry"))
    if not registry.exists():
        registry.store_consolidated(consolidate_calls(spark, data_dir))
    return registry.merge(harvest_calls(spark, data_dir, summaries=False))


def sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added, removed or changed in each sheet since the previous sheet for the same target."""
    lag_scan = WindowScan(previous={"previous_sheet_id": F.col("sheet_id")})
    sheets = apply_window_scans(
        read_table(spark, data_dir, "sheets"),
        ["target_id"],
        ["saved_at", "sheet_id"],
        lag_scan,
    )
    # Explode each comparison into its two sheet IDs so that one join and one aggregation cover both sides.
    sides = sheets.where(F.isnotnull("previous_sheet_id")).select(
        "sheet_id",
        "previous_sheet_id",
        F.explode(F.array("sheet_id", "previous_sheet_id")).alias("side"),
    )
    rows = read_sheet_values(spark, data_dir, "link", *TRACKED_FIELDS).where(
        F.isnotnull("link")
    )

    def get_first_entry(sheet_id_col: str) -> Column:
        return F.min_by(
            F.struct(*TRACKED_FIELDS),
            F.when(F.col("side") == F.col(sheet_id_col), F.col("row_no")),
        )

    links = (
        rows.withColumnRenamed("sheet_id", "side")
        .join(sides, "side")
        .groupBy("sheet_id", "link", "previous_sheet_id")
        .agg(
            get_first_entry("previous_sheet_id").alias("old"),
            get_first_entry("sheet_id").alias("new"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    value_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in TRACKED_FIELDS
        for side in ("old", "new")
    )
    return links.where(~F.equal_null("old", "new")).select(
        "sheet_id",
        "link",
        "previous_sheet_id",
        change_type.alias("change_type"),
        *value_cols,
    )
