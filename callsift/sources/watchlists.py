"""Read watchlists: manually maintained text files with one journal URL per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.text import strip
from callsift.sources.tables import read_table

LINE_BREAK_PATTERN = "\r\n|\n|\r"


def read_watchlists(
    spark: SparkSession, data_dir: str, list_folder: str | None = None
) -> DataFrame:
    """Read watchlists from the text files in `list_folder` if given, otherwise from the `watchlists` table."""
    return (
        read_watchlist_files(spark, list_folder)
        if list_folder
        else read_table(spark, data_dir, "watchlists")
    )


def read_watchlist_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of UTF-8 watchlist files into the schema of the `watchlists` table.

    The last number in a file name is its target ID, as in `journals-17.txt`. Any other file gets a negative ID
    hashed from its name. Raises ValueError if multiple files map to the same target.
    """
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    parsed_id = F.regexp_extract(file_name, "([0-9]+)[^0-9]*$", 1).try_cast("long")
    target_id = F.coalesce(parsed_id, -F.shiftrightunsigned(F.xxhash64(file_name), 1))
    watchlists_df = spark.read.text(folder, wholetext=True).select(
        target_id.alias("target_id"),
        file_name.alias("file_name"),
        F.col("value").alias("body"),
    )
    file_counts_df = watchlists_df.groupBy("target_id").agg(
        F.min("file_name"), F.max("file_name"), F.count("*").alias("n_files")
    )
    if duplicate := file_counts_df.where(F.col("n_files") > 1).first():
        duplicate_id, first_file, last_file, _ = duplicate
        raise ValueError(
            f"The list files {first_file!r} and {last_file!r} both name target {duplicate_id}; give each its own number"
        )
    return watchlists_df


def extract_watchlist_urls(watchlists: DataFrame) -> DataFrame:
    """Return each non-blank line's stripped `url`, its `pos` among non-blank lines and its `line_no` in the file."""
    lines = F.transform(
        F.split("body", LINE_BREAK_PATTERN),
        lambda line, index: make_struct(line_no=index + 1, url=strip(line)),
    )
    non_blank_lines = F.filter(lines, lambda line: line["url"] != "")
    exploded_df = watchlists.select(
        "target_id", F.posexplode(non_blank_lines).alias("index", "line")
    )
    return exploded_df.select("target_id", (F.col("index") + 1).alias("pos"), "line.*")
