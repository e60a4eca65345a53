"""An exact Jaccard similarity join on word sets that uses prefix filtering to avoid comparing all pairs.

The sizes of two sets determine their minimum overlap. With words in a global order, the first k shared words lie within
a short prefix of each set, so the two prefixes have a k-subset in common. Those subsets are the join keys. For
title-sized sets, k is the full required overlap and the join produces only true matches. For larger sets, k shrinks to
limit the number of keys, and rare words are sorted first to keep the keys selective.
"""

from collections.abc import Callable
from fractions import Fraction
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.operators.skew import skew_join
from callsift.workspace import materialize

KEYS_PER_PARTNER_SIZE = 100
MEMBERS_PER_SALT_BUCKET = 1000

# Maximum words per key that stays within the key limit, indexed by the number of unmatched words a set may have.
_KEY_LENGTHS = [
    max(
        length
        for length in range(1, KEYS_PER_PARTNER_SIZE)
        if comb(n_unmatched + length, length) <= KEYS_PER_PARTNER_SIZE
    )
    for n_unmatched in range(16)
]


def find_similar_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return every `item` pair, `one` < `other`, whose distinct `words` have a `similarity` of at least `threshold`.

    Items with identical word sets are matched as one group (`family`) and only expanded to item pairs in the result.
    """
    items = materialize(
        items.withColumn(
            "family", F.unhex(F.sha2(F.array_join(F.sort_array("words"), " "), 256))
        )
    )
    groups = materialize(_sort_words_by_rarity(items))
    self_matches = groups.select(
        F.col("family").alias("left"),
        F.col("family").alias("right"),
        F.lit(1.0).alias("similarity"),
        "n_members",
    )
    matches = _find_similar_groups(groups, threshold).unionByName(
        self_matches.where(F.col("n_members") > 1)
    )

    # Replicate large groups across salt buckets so that no single task has to generate all of a group's pairs.
    n_salt_buckets = F.ceil(F.col("n_members") / MEMBERS_PER_SALT_BUCKET)
    left_items = matches.join(
        items.select(F.col("family").alias("left"), F.col("item").alias("one")), "left"
    )
    right_items = items.join(groups.select("family", "n_members"), "family").select(
        F.col("family").alias("right"),
        F.col("item").alias("other"),
        F.explode(F.sequence(F.lit(1), n_salt_buckets)).alias("lane"),
    )
    pairs = left_items.withColumn(
        "lane", F.pmod(F.xxhash64("one"), n_salt_buckets) + 1
    ).join(right_items, ["right", "lane"])
    return pairs.where(
        (F.col("left") != F.col("right")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
        "similarity",
    )


def _sort_words_by_rarity(items: DataFrame) -> DataFrame:
    group_words = items.groupBy("family", F.sort_array("words").alias("words")).agg(
        F.count("*").alias("n_members")
    )
    group_words = group_words.select(
        "family", "n_members", F.explode("words").alias("word")
    )
    word_counts = (
        items.select(F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_uses"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("n_uses", "word")))["word"]
    return (
        skew_join(group_words, word_counts, "word")
        .groupBy("family", "n_members")
        .agg(sorted_words.alias("words"))
    )


def _find_similar_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs of distinct groups, `left` and `right`, with `similarity` and the right one's `n_members`."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = F.size("words")
    small_set_keys = _generate_blocking_keys(
        groups, F.sequence(size, F.floor(size * denominator / numerator)), threshold
    ).toDF("small", "key")
    large_set_keys = _generate_blocking_keys(
        groups, F.sequence(F.ceil(size * numerator / denominator), size), threshold
    ).toDF("large", "key")
    # Spark's size estimate ignores that each set explodes into many keys, so prevent either side from being broadcast.
    candidates = (
        small_set_keys.join(large_set_keys.hint("merge"), "key")
        .where(F.col("small") != F.col("large"))
        .select(
            F.least("small", "large").alias("left"),
            F.greatest("small", "large").alias("right"),
        )
        .distinct()
        .join(
            groups.select(
                F.col("family").alias("left"), F.col("words").alias("left_words")
            ),
            "left",
        )
        .join(groups.withColumnRenamed("family", "right"), "right")
    )
    intersection_size = F.size(F.array_intersect("left_words", "words"))
    union_size = F.size("left_words") + size - intersection_size
    return candidates.where(
        intersection_size * denominator >= union_size * numerator
    ).select(
        "left",
        "right",
        (intersection_size / union_size).alias("similarity"),
        "n_members",
    )


def _generate_blocking_keys(
    groups: DataFrame, partner_sizes: Column, threshold: Fraction
) -> DataFrame:
    """Generate the blocking keys that join each group to all similar groups with a word count in `partner_sizes`."""
    bucket = _size_bucket(F.size("words").cast("long"))
    size_pairs = groups.withColumn(
        "partner", F.explode(F.array_distinct(F.transform(partner_sizes, _size_bucket)))
    )
    size_pairs = size_pairs.withColumns(
        {"smaller": F.least(bucket, "partner"), "larger": F.greatest(bucket, "partner")}
    )

    smaller = F.col("smaller")
    larger = F.col("larger")
    min_overlap = F.ceil(
        (smaller + larger)
        * threshold.numerator
        / (threshold.numerator + threshold.denominator)
    )
    max_unmatched = (larger + _size_bucket_width(larger) - 1 - min_overlap).cast("int")
    key_length = F.least(
        min_overlap, F.coalesce(F.get(F.lit(_KEY_LENGTHS), max_unmatched), F.lit(1))
    )
    initial_state = make_struct(
        hash=F.xxhash64(smaller, larger),
        to_take=key_length,
        to_skip=F.size("words") - min_overlap,
    )
    return size_pairs.select("family", "words", initial_state.alias("start")).select(
        "family", F.explode(_hash_subsets())
    )


def _size_bucket_width(size: Column) -> Column:
    return F.pow(2, F.greatest(F.length(F.bin(size)) - 5, F.lit(0))).cast("long")


def _size_bucket(size: Column) -> Column:
    """Round `size` down to five significant bits to limit the number of buckets. Sizes below 32 are unchanged."""
    return size - size % _size_bucket_width(size)


def _hash_subsets() -> Column:
    """Hash every subset of the `words` prefix that includes `start.to_take` words and skips `start.to_skip`."""

    def extend_subsets(subsets: Column, word: Column) -> Column:
        def build_branch(
            counter: str, update_hash: Callable[[Column], Column]
        ) -> Column:
            return F.transform(
                F.filter(subsets, lambda subset: subset[counter] > 0),
                lambda subset: subset.withField(counter, subset[counter] - 1).withField(
                    "hash", update_hash(subset["hash"])
                ),
            )

        return F.concat(
            build_branch("to_take", lambda acc: F.xxhash64(acc, word)),
            build_branch("to_skip", lambda acc: acc),
        )

    prefix = F.slice(
        "words", 1, (F.col("start.to_take") + F.col("start.to_skip")).cast("int")
    )
    subsets = F.array("start").cast(
        "array<struct<hash: bigint, to_take: bigint, to_skip: bigint>>"
    )
    return F.aggregate(prefix, subsets, extend_subsets)["hash"]
