"""Input tables and their declared schemas. Each table is a Parquet file or folder at `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsift.sources import files

SELECTOR_TYPE = "STRUCT<tag: STRING, class_token: STRING, class_exact: STRING, attr: STRING, attr_value: STRING>"

SCHEMAS = {
    "captures": """
        capture_id BIGINT, site_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, stored_at TIMESTAMP_NTZ, status INT,
        redirect_to STRING, elapsed_ms INT, fetch_error STRING, html STRING""",
    "crawl_targets": """
        target_id BIGINT, site_id BIGINT, job STRING, start_url STRING, subject STRING, added_at TIMESTAMP_NTZ""",
    "watchlists": "target_id BIGINT, file_name STRING, body STRING",
    "sheets": "sheet_id BIGINT, target_id BIGINT, saved_at TIMESTAMP_NTZ, file_name STRING",
    "sheet_rows": """
        sheet_id BIGINT, row_no INT, journal STRING, journal_link STRING, kind STRING, title STRING, link STRING,
        deadline STRING, summary STRING, details STRING""",
    "card_labels": "label_id BIGINT, link STRING, is_call BOOLEAN, labeled_at TIMESTAMP_NTZ",
    "saved_pages": "saved_id BIGINT, url STRING, saved_at TIMESTAMP_NTZ, html STRING",
    "sites": "site_id BIGINT, layout STRING, base_url STRING, site_name STRING",
    "field_rules": f"""
        rule_id BIGINT, layout STRING, field_name STRING, card {SELECTOR_TYPE}, steps ARRAY<{SELECTOR_TYPE}>, nth INT,
        take STRING, fallback STRING""",
    "keyword_sets": """
        set_id BIGINT, set_name STRING, terms ARRAY<STRING>, blocked ARRAY<STRING>, prefix_only BOOLEAN,
        ignore_case BOOLEAN""",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
SETTINGS_TABLES = ("sites", "field_rules", "keyword_sets")
MAX_BROADCAST_BYTES = 1 << 20


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Settings tables get a broadcast hint only if their size on disk is at most `MAX_BROADCAST_BYTES`.
    """
    path = table_path(folder, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    should_broadcast = (
        name in SETTINGS_TABLES
        and files.get_total_bytes(spark, path) <= MAX_BROADCAST_BYTES
    )
    return df.hint("broadcast") if should_broadcast else df


def read_table_if_present(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an optional table, returning an empty DataFrame if it does not exist."""
    is_present = files.glob_paths(spark, table_path(folder, name))
    return (
        read_table(spark, folder, name)
        if is_present
        else spark.createDataFrame([], SCHEMAS[name]).limit(0)
    )


def check_table(spark: SparkSession, folder: str, name: str) -> None:
    """Validate a table against its declared schema, since Spark would silently read a missing column as nulls."""
    actual_types = dict(spark.read.parquet(table_path(folder, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"Table {name}: {'; '.join(mismatches)}")
