import re

import pytest

from callsift.layouts import catalog
from callsift.operators.pages import get_latest_captures
from callsift.plans.harvest.from_buckets import page_bucket_refresh, stored_page_harvest
from callsift.sources.page_buckets import PageBuckets
from callsift.sources.tables import read_table
from tests.brute import harvest
from tests.brute.archive import load
from tests.support import TableBuilder, assert_same_rows


@pytest.fixture(scope="module")
def store(spark, small_dir, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("store") / "reader's pages"
    for n_buckets in (5, 3):
        PageBuckets.write(
            read_table(spark, small_dir, "captures"), str(store_dir), n_buckets
        )
    return store_dir


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_does_not_shuffle_pages(spark, small_dir, store):
    captures_df = read_table(spark, small_dir, "captures")
    buckets = PageBuckets(spark, str(store))
    links_df = captures_df.where("url LIKE '%/call/%'").select("url")
    joined_df = buckets.follow(links_df, catalog.catalog_summary)
    page_side_plan = (
        get_executed_plan(joined_df)
        .partition("ShuffledHashJoin")[2]
        .partition("Bucketed: true")
    )
    assert page_side_plan[1] and not re.search("Exchange|Sort", page_side_plan[0])
    assert_same_rows(
        joined_df,
        get_latest_captures(captures_df, catalog.catalog_summary).where(
            "url LIKE '%/call/%'"
        ),
    )
    assert len(list(store.glob("captures/*.parquet"))) == 3
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_harvests_selected_targets_from_existing_store(spark, small_dir, store):
    calls = list(harvest.stored_page_harvest(load(small_dir)))
    target_ids = list({job: target_id for target_id, _, _, job, *_ in calls}.values())
    actual_df = stored_page_harvest(
        spark, small_dir, store=str(store), target_ids=target_ids
    )
    assert len(target_ids) == 2
    assert_same_rows(actual_df, [row for row in calls if row[0] in target_ids])


def test_updated_store_is_joined_and_compacted_without_shuffling_pages(
    spark, small_dir, tmp_path
):
    captures_df = read_table(spark, small_dir, "captures")
    buckets = PageBuckets.write(
        captures_df.where("capture_id % 2 = 0"), f"{tmp_path}/old", 3
    )
    bucketed_scan = re.search(
        "FileScan.*Bucketed: true", get_executed_plan(buckets.newer(captures_df))
    )
    assert bucketed_scan and "html" not in bucketed_scan[0]
    buckets = buckets.update(captures_df.where("capture_id % 2 = 1"))
    assert len(
        list(tmp_path.glob("old/captures/*.parquet"))
    ) == 6 and "Exchange" not in get_executed_plan(buckets.captures)

    joined_df = buckets.follow(captures_df, catalog.catalog_summary)
    assert "Exchange" not in get_executed_plan(joined_df).partition("Bucketed: true")[0]
    assert_same_rows(
        joined_df, get_latest_captures(captures_df, catalog.catalog_summary)
    )

    compacted = buckets.compact(f"{tmp_path}/new")
    assert_same_rows(compacted.versions, buckets.captures)
    assert (
        len(compacted.versions.inputFiles()) == 3
        and compacted.versions.count() < buckets.versions.count()
    )
    with pytest.raises(FileExistsError):
        buckets.compact(f"{tmp_path}/old")


def test_refresh_handles_late_captures_duplicates_and_partial_commit(spark, tmp_path):
    # Synthetic crawls. The second has a late-arriving capture, a timestamp tie, a failed fetch and a redelivery.
    tables = TableBuilder()
    store = f"{tmp_path}/page-buckets"
    for url in "abcd":
        tables.capture(url, "first")
    page_bucket_refresh(spark, tables.write(tmp_path / "first"), output=str(tmp_path))
    initial_files = set(tmp_path.glob("page-buckets/captures/*.parquet"))
    tables.capture("a", "late", fetched="06-01", stored="06-12")
    tables.capture("b", "tied")
    tables.capture("c", None, fetched="06-11")
    tables.add("captures", **tables.capture("e", "new"))
    second_crawl_dir = tables.write(tmp_path / "second")

    # Simulate a commit that was interrupted after writing one bucket.
    PageBuckets(spark, store).update(
        read_table(spark, second_crawl_dir, "captures").where("url = 'b'")
    )
    for _ in range(2):
        latest_df = page_bucket_refresh(spark, second_crawl_dir, store=store)
    assert {row.url: row.capture_id for row in latest_df.collect()} == {
        "a": 1,
        "b": 6,
        "c": 7,
        "d": 4,
        "e": 8,
    }
    assert sorted(
        row.capture_id for row in PageBuckets(spark, store).versions.collect()
    ) == [1, 2, 3, 4, 6, 7, 8]
    assert initial_files < set(tmp_path.glob("page-buckets/captures/*.parquet"))
