"""A split-block Bloom filter stored as a table. It is built by an aggregation and probed by a join, at any scale.

Each value hashes to one 512-bit block and sets one bit in each of the block's eight words. With 16 bits per value, the
false positive rate is about 0.1%; there are no false negatives.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.text import any_of
from callsift.workspace import materialize

BITS_PER_VALUE = 16
BLOCKS_PER_FILE = 10_000
# A filter for this many values has a 128 MB bit array.
MAX_VALUES_TO_BROADCAST = 1 << 26
WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def _block(value_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(value_col), F.lit(n_blocks))


def _bit_mask(value_col: str, word: str) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(value_col, F.lit(word)), 64).cast("int"),
    )


def build_bloom_filter(rows: DataFrame, value_col: str, n_distinct: int) -> DataFrame:
    """Build a Bloom filter for a column with about `n_distinct` distinct values. Duplicates have no effect."""
    n_blocks = max(ceil(n_distinct * BITS_PER_VALUE / (64 * len(WORD_COLUMNS))), 1)
    words = (F.bit_or(_bit_mask(value_col, word)).alias(word) for word in WORD_COLUMNS)
    blocks = rows.groupBy(_block(value_col, n_blocks).alias("block")).agg(*words)
    # Every file adds footer overhead, so avoid splitting a small filter across many files.
    return blocks.withColumn("n_blocks", F.lit(n_blocks).cast("long")).coalesce(
        ceil(n_blocks / BLOCKS_PER_FILE)
    )


def probe_bloom_filter(
    rows: DataFrame, value_col: str, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add the boolean column `name`, which is false only if the value is definitely not in the filter."""
    metadata = bloom_filter.select("n_blocks").first()
    probes = rows.withColumn(
        "block", _block(value_col, metadata.n_blocks if metadata else 1)
    ).join(bloom_filter, "block", "left")
    has_unset_bit = any_of(
        F.zeroifnull(word).bitwiseAND(_bit_mask(value_col, word)) == 0
        for word in WORD_COLUMNS
    )
    return probes.select(*rows.columns, (~has_unset_bit).alias(name))


def apply_bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, value_col: str, n_wanted: int
) -> DataFrame:
    """Drop nearly all rows whose `value_col` is not in `wanted` before an exact join, without shuffling them.

    If the filter would be too large to broadcast, return all rows and leave the filtering to the join.
    """
    if n_wanted > MAX_VALUES_TO_BROADCAST:
        return rows
    return (
        add_bloom_match_flag(rows, wanted, value_col, n_wanted, "_may_be_wanted")
        .where("_may_be_wanted")
        .drop("_may_be_wanted")
    )


def add_bloom_match_flag(
    rows: DataFrame, wanted: DataFrame, value_col: str, n_wanted: int, name: str
) -> DataFrame:
    """Add the boolean column `name`, indicating whether `apply_bloom_prefilter` would keep the row."""
    if n_wanted > MAX_VALUES_TO_BROADCAST:
        return rows.withColumn(name, F.lit(True))
    return probe_bloom_filter(
        rows,
        value_col,
        F.broadcast(materialize(build_bloom_filter(wanted, value_col, n_wanted))),
        name,
    )
