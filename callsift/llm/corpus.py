"""Corpus table schemas and the definitions shared by all operators: words, document ids and the held-out fold."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.sources import files
from callsift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
WORD = r"[^\x20\x09-\x0D]+"
N_FOLDS, HELD_OUT_FOLD = 4, 2

_SMALL_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. Documents and pages stored in a few small files are repartitioned to use all cores."""
    path = table_path(folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    is_small = (
        len(df.inputFiles()) < n_cores
        and files.get_total_bytes(spark, path) < n_cores * _SMALL_BYTES_PER_CORE
    )
    return (
        df.repartition(n_cores) if is_small and name in ("documents", "pages") else df
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return F.array_remove(
        F.split(normalize_whitespace(F.coalesce(text, F.lit(""))), " "), ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space. Literal replacements are much faster than a regex."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")), "\t\n\v\f\r", text
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is held out from training, based on the CRC-32 of its id. False for a null id."""
    return (F.crc32(F.col(doc_id).cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that reference documents by id.

    Among duplicates, the row with the greatest text is kept. A hash of all columns breaks ties, so the result does not
    depend on row order. Rows with a null id are dropped. The duplicate check reads only the ids, so a table with unique
    ids is not shuffled.
    """
    docs_with_id = docs.where(F.isnotnull("doc_id"))
    if docs_with_id.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs_with_id
    sort_key = F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files as soon as it ends. Use around actions that materialize results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
