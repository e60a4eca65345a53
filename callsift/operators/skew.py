"""Repartitioning and join helpers that mitigate data skew and maintain parallelism."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITIONS_PER_CORE = 8


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a fan-out join, since Spark sizes tasks by their input alone."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch scan with fewer partitions than cores before expensive work. Other inputs are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores)
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed `df` to `lookup_df` so that a hot key is split across many tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffles and nothing downstream relies on their partitioning. Aggregating by the join key just before or after the
    join silently prevents that. Adding the key's hash to the join keys gives the join its own partitioning.
    The join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_hash = F.xxhash64(*join_keys)
    df, lookup_df = (side.withColumn("_hash", key_hash) for side in (df, lookup_df))
    return df.join(lookup_df, ["_hash", *join_keys], how).drop("_hash")


def fan_out_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], id_col: str
) -> DataFrame:
    """Inner join a narrow `df` to a table of large arrays that are exploded later, spreading the work over all cores.

    AQE sees only the few small rows that share a key, not their size after exploding. Rows are therefore salted by
    `id_col`, and each lookup row is replicated once per salt bucket that references it.
    """
    n_salt_buckets = (
        PARTITIONS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    df = df.withColumn("_lane", F.pmod(F.xxhash64(id_col), n_salt_buckets))
    join_keys = [*on, "_lane"]
    replicated = df.select(join_keys).distinct().join(lookup_df, on)
    return (
        repartition_across_cores(replicated, *join_keys)
        .join(repartition_across_cores(df, *join_keys), join_keys)
        .drop("_lane")
    )
