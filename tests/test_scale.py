"""Tests for query plan properties that matter on large and skewed tables."""

import re
import time

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.nodes import Selector
from callsift.layouts import board, catalog, library, portal
from callsift.operators import membership, ordering, rules
from callsift.operators.pages import get_latest_captures, extract_from_captures
from callsift.operators.parse import extract, parse_pages
from callsift.operators.skew import skew_join
from callsift.plans.harvest import run
from callsift.sources import tables
from tests import awkward
from tests.brute.archive import load
from tests.support import assert_same_rows
from tests.test_against_brute_force import BRUTE_FORCE, JOBS


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcasts and lowering the skew threshold to a few kilobytes."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_skew_join_splits_hot_key_but_plain_join_does_not(spark, as_if_large, plan_of):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 5 > 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    lookup_df = df.groupBy("key").count()

    def has_skew_split(joined_df):
        totals_df = (
            joined_df.groupBy("key")
            .agg(F.sum("id").alias("ids"), F.max("count"))
            .where("ids < 0")
        )
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    assert has_skew_split(skew_join(df, lookup_df, "key")) and not has_skew_split(
        df.join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize(
    "name", ["search_report", "watchlist_report", "page_versions", "call_lifetimes"]
)
def test_splitting_window_partitions_preserves_results(
    spark, awkward_dir, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", 2)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), BRUTE_FORCE[name](load(awkward_dir))
    )


@pytest.mark.parametrize(
    "job, card",
    [("library", awkward.library_item("/1")), ("board", awkward.post("/1"))],
)
def test_targets_with_shared_listing_are_balanced_across_partitions(
    spark, as_if_large, tmp_path, job, card
):
    tables = awkward.build_site_tables()
    for _ in range(200):
        tables.target(job, "shared")
    tables.capture("shared", card * 50)
    cards_df = run.JOBS[job](
        run.read_inputs(spark, tables.write(tmp_path), [run.JOBS[job]])
    ).entry_cards
    sizes = [
        size for _, size in cards_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 10_000 and max(sizes) <= 1.9 * 10_000 / min(
        spark.sparkContext.defaultParallelism, 8
    )


NOTES = "Guest editors", "Submission deadline: <strong>1 May</strong>"
CARDS = {
    "catalog": (
        catalog.catalog_cards,
        awkward.publication_card("/1", "Call", "Journal", *NOTES),
    ),
    "catalog without a journal or date": (
        catalog.catalog_cards,
        awkward.publication_card("/1", "Call", None, NOTES[0]),
    ),
    "board without a summary": (
        board.board_posts,
        awkward.post("/1", deadline="1 May"),
    ),
    "library without details": (
        library.library_items,
        awkward.library_item("/1", rest=awkward.anchor("/j", "J")),
    ),
    "update without a text": (portal.update_cards, awkward.update("/1", "CFP")),
}


@pytest.mark.parametrize("kind", CARDS)
def test_extraction_overhead_on_unclosed_cards_is_bounded(spark, kind):
    extractor, closed_card = CARDS[kind]

    def time_extraction(card):
        page_df = spark.range(1, numPartitions=1).select(
            F.repeat(F.lit(card), F.col("id").cast("int") + 20_000).alias("html")
        )
        start_time = time.perf_counter()
        [result] = (
            extract(page_df, extractor)
            .select(F.size(extractor.name), F.xxhash64(extractor.name))
            .collect()
        )
        return time.perf_counter() - start_time, result

    (closed_time, expected), (unclosed_time, actual) = (
        min(time_extraction(card), time_extraction(card))
        for card in (closed_card, closed_card.rpartition("</")[0])
    )
    assert (
        actual == expected
        and actual[0] == 20_000
        and unclosed_time <= 3 * closed_time + 1
    )


def test_rule_overhead_on_unclosed_cards_is_bounded_even_for_missing_fields(spark):
    def make_selector(tag):
        return make_struct(
            **{
                field: F.lit(value).cast("string")
                for field, value in vars(Selector(tag)).items()
            }
        )

    cases_df = spark.sql("VALUES ('b', 1), ('i', 1), ('b', 0), ('b', 2147483647)").toDF(
        "tag", "nth"
    )
    common_cols = {
        "rule_id": F.lit(1),
        "field_name": F.lit("field"),
        "take": F.lit("text"),
        "fallback": F.lit(""),
    }
    selector_cols = {
        "card": make_selector("li"),
        "steps": F.array(make_selector(F.col("tag"))),
    }
    rules_df = rules.group_rules_by_scope(
        cases_df.withColumns(common_cols | selector_cols)
    )
    n_matches = F.transform(
        "rules",
        lambda rule: F.size(F.array_remove(rules.check_rule_matches(rule), False)),
    )

    def time_rules(card):
        start_time = time.perf_counter()
        [[counts]] = (
            parse_pages(rules_df.withColumn("html", F.lit(card * 20_000)))
            .select(F.sort_array(n_matches))
            .collect()
        )
        assert counts == [0, 0, 0, 20_000]
        return time.perf_counter() - start_time

    closed_time, unclosed_time = (
        min(time_rules(card), time_rules(card))
        for card in ("<li><b>x</b></li>", "<li><b>x</b>")
    )
    assert unclosed_time <= 3 * closed_time + 1


def test_bloom_prefilter_drops_unmatched_captures_without_shuffle(
    spark, as_if_large, plan_of, monkeypatch
):
    captures_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    candidates_df = membership.apply_bloom_prefilter(captures_df, keys_df, "id", 1000)
    assert "Exchange hashpartitioning" not in plan_of(candidates_df)
    assert (
        candidates_df.where("id % 100 = 0").count() == 1000
        and candidates_df.count() < 1500
    )
    monkeypatch.setattr(membership, "MAX_VALUES_TO_BROADCAST", 999)
    assert (
        membership.apply_bloom_prefilter(captures_df, keys_df, "id", 1000)
        is captures_df
    )


@pytest.fixture
def plans_of_job(spark, small_dir, plan_of, monkeypatch):
    """Provide a function that runs a job and returns the query plans of its written tables and its result."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def get_plans(job_name):
        result_df = JOBS[job_name](spark, small_dir)
        return "".join(map(plan_of, [*written_dfs, result_df]))

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return get_plans


def test_all_six_harvests_share_single_html_parse(plans_of_job):
    plan = plans_of_job("all_calls")
    assert plan.count("MapInArrow") == 1 and not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "update_cards",
        "portal_summaries",
        "page_links",
        "link_repairs",
        "profile_extract",
    ],
)
def test_html_is_scanned_and_parsed_once_after_partial_aggregation(plans_of_job, name):
    plan = plans_of_job(name)
    assert (
        plan.count("MapInArrow")
        == len(re.findall(r"FileScan parquet \[[^]]*html", plan))
        == 1
    )
    assert "partial_max_by" in plan and not re.search(
        "Window|Cartesian|NestedLoop|EvalPython", plan
    )


def test_capture_status_query_prunes_html_column(spark, small_dir, plan_of):
    latest_df = get_latest_captures(tables.read_table(spark, small_dir, "captures"))
    assert "html" not in plan_of(latest_df.select("url", "status", "redirect_to"))


def test_large_scan_is_parsed_without_shuffle(spark, plan_of):
    captures_df = spark.range(0, 1000, numPartitions=500).withColumn(
        "html", F.col("id").cast("string")
    )
    assert "Exchange" not in plan_of(
        extract_from_captures(captures_df, board.board_posts, "id")
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("key", F.col("id") % 3)
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(ordering.top_n_per_group(df, ["key"], ["id"], 10, "place")),
    )


def test_config_tables_are_broadcast_only_within_size_limit(
    spark, small_dir, as_if_large, plan_of, monkeypatch
):
    broadcast_df = JOBS["keyword_matches"](spark, small_dir)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    shuffled_df = JOBS["keyword_matches"](spark, small_dir)
    assert "BroadcastHashJoin" in plan_of(broadcast_df) and "Broadcast" not in plan_of(
        shuffled_df
    )
    assert_same_rows(shuffled_df, broadcast_df)
