"""Item-based collaborative filtering: recommend items missing from a basket based on co-occurrence in other baskets.

A popular item co-occurs with nearly every other item, so scoring all neighbours would approach a cross join of baskets
and items. Instead, the first pass scores only each item's nearest neighbours. The affinities at the cutoffs give an
upper bound on the score of every pruned candidate (Fagin et al. 2003), and only baskets whose top candidates do not
beat that bound are rescored in full. Items that occur in exactly the same baskets have the same affinities, so they are
collapsed into one group, and a large basket of items that occur nowhere else generates no pairs. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.ordering import top_n_per_group
from callsift.operators.skew import fan_out_join, skew_join
from callsift.workspace import materialize

NEAREST_NEIGHBOURS = 256
SCORE_DECIMALS = 9


def recommend_items(
    basket_items: DataFrame,
    eligible_items: DataFrame,
    top_n: int,
    nearest: int = NEAREST_NEIGHBOURS,
) -> DataFrame:
    """Return the `top_n` eligible items per basket with `place` and `score`, given distinct (`basket`, `item`) rows.

    The affinity of two items is their cosine similarity: the number of baskets with both, divided by the geometric mean
    of their basket counts. A candidate's score is the sum of its affinities to the basket's items, and `n_related`
    counts the positive ones. Ties are broken by ascending item. Each basket must fit in a single task. `nearest` only
    affects performance, not the result.
    """
    basket_items = materialize(basket_items)
    # A popular item's baskets are too many to collect into one row, so compare basket sets by a 128-bit hash.
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in range(2))
    ).alias("kind")
    items = (
        basket_items.groupBy("item")
        .agg(fingerprint)
        .join(eligible_items.withColumn("offered", F.col("item")), "item", "left")
    )
    items = materialize(items)
    # Represent each group by its smallest eligible item, so the top groups contain the top items even when scores tie.
    item_groups = items.groupBy("kind").agg(
        F.coalesce(F.min("offered"), F.min("item")).alias("leader"),
        F.count("*").alias("n_items"),
        (F.count("offered") > 0).alias("is_eligible"),
    )
    item_groups = materialize(item_groups).withColumnRenamed("leader", "item")
    top_groups = _recommend_by_item_group(
        materialize(skew_join(basket_items, item_groups, "item", "left_semi")),
        item_groups,
        top_n,
        nearest,
    )
    group_members = top_n_per_group(
        items.dropna(subset="offered"), ["kind"], ["offered"], top_n, "rank"
    ).select("kind", "offered")
    candidates = skew_join(
        top_groups,
        item_groups.join(group_members, "kind").select("item", "offered"),
        "item",
        "inner",
    )
    return _rank_candidates(candidates.withColumn("item", F.col("offered")), top_n)


def _recommend_by_item_group(
    basket_items: DataFrame, item_groups: DataFrame, top_n: int, nearest: int
) -> DataFrame:
    affinities = materialize(_compute_affinities(basket_items, item_groups))
    neighbours = materialize(
        top_n_per_group(
            affinities, ["item"], [F.desc("affinity"), "other"], nearest + 1, "rank"
        )
    )
    cutoffs = neighbours.where(F.col("rank") > nearest).select(
        "item", F.col("affinity").alias("bound")
    )
    popular_items = materialize(skew_join(basket_items, cutoffs, "item", "inner"))

    basket_neighbours = fan_out_join(
        basket_items, neighbours.join(cutoffs, "item", "left"), ["item"], "basket"
    )
    candidate_pairs = (
        basket_neighbours.select("basket", "other")
        .distinct()
        .join(popular_items, "basket")
    )
    contributions = (
        basket_neighbours.where(F.isnull("bound"))
        .drop("rank")
        .unionByName(skew_join(candidate_pairs, affinities, ["item", "other"], "inner"))
    )
    top_candidates = materialize(
        _select_top_candidates(contributions, basket_items, top_n)
    )

    nth_scores = top_candidates.where(F.col("place") == top_n).select("basket", "score")
    bounds = (
        popular_items.groupBy("basket")
        .agg(F.sum("bound").alias("bound"))
        .join(nth_scores, "basket", "left")
    )
    baskets_to_rescore = bounds.where(
        F.zeroifnull("score") <= F.col("bound") + 2 * 10**-SCORE_DECIMALS
    ).select("basket")
    items_to_rescore = basket_items.join(baskets_to_rescore, "basket", "left_semi")
    rescored = _select_top_candidates(
        fan_out_join(items_to_rescore, affinities, ["item"], "basket"),
        items_to_rescore,
        top_n,
    )
    return top_candidates.join(baskets_to_rescore, "basket", "left_anti").unionByName(
        rescored
    )


def _compute_affinities(basket_items: DataFrame, item_groups: DataFrame) -> DataFrame:
    """Compute each group's affinity to each eligible `other`, summed over the group's `n_items`.

    Identical baskets are processed only once.
    """
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    baskets = materialize(
        baskets.groupBy("items").agg(
            F.min("basket").alias("basket"), F.count("*").alias("copies")
        )
    )
    # Distribute large baskets across tasks by item. Each task pre-aggregates its pairs before the shuffle.
    exploded_baskets = fan_out_join(
        baskets.select("basket", F.explode("items").alias("item")),
        baskets,
        ["basket"],
        "item",
    )
    pairs = exploded_baskets.select(
        "item", F.explode("items").alias("other"), "copies"
    ).where("item != other")
    cooccurrences = pairs.groupBy("item", "other").agg(F.sum("copies").alias("n_both"))
    item_counts = basket_items.groupBy("item").count().join(item_groups, "item")
    other_counts = (
        item_counts.where("is_eligible")
        .select("item", "count")
        .toDF("other", "n_other")
    )
    pair_counts = skew_join(
        skew_join(cooccurrences, other_counts, "other", "inner"), item_counts, "item"
    )
    affinity = F.col("n_both") / F.sqrt(F.col("count") * F.col("n_other"))
    return pair_counts.select(
        "item", "other", (affinity * F.col("n_items")).alias("affinity"), "n_items"
    )


def _select_top_candidates(
    contributions: DataFrame, basket_items: DataFrame, top_n: int
) -> DataFrame:
    scores = contributions.groupBy("basket", F.col("other").alias("item")).agg(
        F.sum("affinity").alias("score"), F.sum("n_items").alias("n_related")
    )
    return _rank_candidates(
        scores.join(basket_items, ["basket", "item"], "left_anti"), top_n
    )


def _rank_candidates(scores: DataFrame, top_n: int) -> DataFrame:
    ranked = top_n_per_group(
        scores,
        ["basket"],
        [F.round("score", SCORE_DECIMALS).desc(), "item"],
        top_n,
        "place",
    )
    return ranked.select("basket", "place", "item", "score", "n_related")
