import random

import pytest

from callsift.operators.suggestions import recommend_items
from tests.brute.graphs import suggested_items
from tests.support import assert_same_rows


@pytest.mark.parametrize("nearest", [2, 12])
def test_truncating_neighbour_lists_preserves_recommendations(spark, nearest):
    rng, items = random.Random(nearest), range(60)
    popularity = [1 / (item + 1) for item in items]
    baskets = [
        set(rng.choices(items, popularity, k=rng.randrange(1, 8))) for _ in range(120)
    ]
    baskets = dict(enumerate([*baskets, *baskets[:20], set(items)]))
    basket_items_df = spark.createDataFrame(
        [(basket, item) for basket in baskets for item in baskets[basket]],
        "basket LONG, item LONG",
    )
    actual_df = recommend_items(
        basket_items_df, spark.range(55).toDF("item"), 3, nearest
    )
    assert_same_rows(actual_df, suggested_items(baskets, set(range(55)), 3))


def test_items_with_identical_baskets_are_ranked_individually(spark):
    rng = random.Random(1)
    basket_pairs = [rng.sample(range(30), 2) for _ in range(12)]
    rows = [
        (basket, item)
        for item in range(100)
        for basket in {*rng.choice(basket_pairs), item % 2}
    ]
    baskets = {
        basket: {item for item_basket, item in rows if item_basket == basket}
        for basket, _ in rows
    }
    eligible_df = spark.range(100).where("id % 3 > 0").toDF("item")
    actual_df = recommend_items(
        spark.createDataFrame(rows, "basket LONG, item LONG"), eligible_df, 7, nearest=3
    )
    assert_same_rows(
        actual_df,
        suggested_items(baskets, {item for item in range(100) if item % 3}, 7),
    )


def test_very_large_basket_avoids_pair_explosion(spark):
    basket_items_df = spark.sql(
        "SELECT 0 AS basket, id AS item FROM range(100000) UNION ALL VALUES (1, 0), (1, 2)"
    )
    actual_df = recommend_items(basket_items_df, spark.range(100_000).toDF("item"), 2)
    assert_same_rows(actual_df, [(1, 1, 1, 2**0.5, 2), (1, 2, 3, 2**0.5, 2)])
