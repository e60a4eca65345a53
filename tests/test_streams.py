"""Tests for streaming jobs under out-of-order batches, redeliveries and crash recovery."""

import random

import pytest

from callsift.sources.batch_table import PartitionedLog
from callsift.streaming import announcements, listings, monitoring, monitoring_sql
from tests import awkward
from tests.brute import history
from tests.brute.archive import load
from tests.support import assert_same_rows, collect_rows, run_sql, write_rows

FINAL_STATES = {
    announcements.BoardMatches: history.stream_board_matches,
    listings.CurrentListings: history.stream_current_listings,
    listings.DeadlineChanges: history.stream_deadline_changes,
    listings.CardDetails: history.stream_card_details,
    monitoring.FetchHealth: lambda archive: run_sql(
        archive.folder, monitoring_sql.FETCH_HEALTH_SQL
    )[1],
    monitoring.CrawlSessions: lambda archive: run_sql(
        archive.folder, monitoring_sql.CRAWL_SESSIONS_SQL
    )[1],
}


def run_stream_with_faults(spark, data_dir, stream, folder, seed):
    """Stream captures in random order, delete one batch's checkpoint commit, then restart with some redelivered."""
    captures = awkward.build_edge_case_tables().rows["captures"]
    random.Random(seed).shuffle(captures)
    input_dir = folder / "inbox"
    output_dir = folder / "output"
    for part in (0, 1):
        write_rows(input_dir / f"{part}.parquet", "captures", captures[part::3])
    stream(spark, data_dir, str(output_dir)).catch_up(str(input_dir), files_per_batch=1)
    for commit_file in (output_dir / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    write_rows(input_dir / "2.parquet", "captures", captures[2::3] + captures[0::3])
    restarted_job = stream(spark, data_dir, str(output_dir))
    restarted_job.catch_up(str(input_dir))
    return restarted_job.result()


@pytest.mark.parametrize("stream", FINAL_STATES)
def test_result_is_unaffected_by_batching_redeliveries_and_restarts(
    spark, awkward_dir, tmp_path, stream
):
    assert_same_rows(
        run_stream_with_faults(spark, awkward_dir, stream, tmp_path, 11),
        FINAL_STATES[stream](load(awkward_dir)),
    )


def assert_one_sighting_per_link(emitted_rows, data_dir):
    sightings = history.call_sightings(load(data_dir))
    assert sightings.issuperset(emitted_rows)
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {sighting[0] for sighting in sightings}
    )


def test_each_call_is_emitted_once(spark, sample_dir):
    assert_one_sighting_per_link(
        collect_rows(announcements.stream_new_calls(spark, sample_dir)), sample_dir
    )


def test_link_deduplication_state_survives_crash(spark, awkward_dir, tmp_path):
    emitted_df = run_stream_with_faults(
        spark, awkward_dir, announcements.NewCalls, tmp_path, 12
    )
    assert_one_sighting_per_link(collect_rows(emitted_df), awkward_dir)


def collect_results_per_capture(spark, stream, tables, folder):
    """Deliver captures one at a time and yield the stream's result after each."""
    data_dir = tables.write(folder / "tables")
    for capture in tables.rows["captures"]:
        write_rows(
            folder / "inbox" / f"{capture['capture_id']}.parquet", "captures", [capture]
        )
        job = stream(spark, data_dir, str(folder / "output"))
        job.catch_up(str(folder / "inbox"))
        yield job.result().collect()


def test_late_capture_merges_two_sessions(spark, tmp_path):
    tables = awkward.build_site_tables()
    for fetched_at in ("01-01 10:00", "01-01 11:00", "01-01 10:30"):
        tables.capture(awkward.PORTAL, "page", fetched_at)
    results = collect_results_per_capture(
        spark, monitoring.CrawlSessions, tables, tmp_path
    )
    assert [[session.n_requests for session in sessions] for sessions in results] == [
        [1],
        [1, 1],
        [3],
    ]


def test_deadline_change_is_reattributed_to_late_capture(spark, tmp_path):
    tables = awkward.build_site_tables()
    for day, deadline in (
        ("01-01", "1 May 2025"),
        ("03-01", "1 June 2025"),
        ("02-01", "2025-06-01"),
    ):
        tables.capture(awkward.BOARD, awkward.post("/1", deadline=deadline), day)
    results = collect_results_per_capture(
        spark, listings.DeadlineChanges, tables, tmp_path
    )
    assert [[change.capture_id for change in changes] for changes in results] == [
        [],
        [2],
        [3],
    ]


@pytest.mark.parametrize(
    "stream, n_parts", [(listings.DeadlineChanges, 1), (listings.CardDetails, 3)]
)
def test_small_batch_reads_only_affected_history_partitions(
    spark, tmp_path, monkeypatch, stream, n_parts
):
    tables = awkward.build_site_tables()
    partitions_read = []
    original_read = PartitionedLog.read
    for day in (*range(10, 30), 20):
        tables.capture(
            f"{awkward.BOARD}/{day}",
            awkward.post("/1", deadline="1 May 2025"),
            f"01-{day}",
        )

    def spy_read(log, partitions):
        df = original_read(log, partitions)
        partitions_read.append({path.rpartition("/")[0] for path in df.inputFiles()})
        return df

    monkeypatch.setattr(PartitionedLog, "read", spy_read)
    for i, captures in enumerate(
        (tables.rows["captures"][:-1], tables.rows["captures"][-1:])
    ):
        write_rows(tmp_path / "inbox" / f"{i}.parquet", "captures", captures)
        stream(spark, tables.write(tmp_path), str(tmp_path / "output")).catch_up(
            str(tmp_path / "inbox")
        )
    assert len(partitions_read[0]) > len(partitions_read[1]) == n_parts


def test_multi_file_archive_is_streamed_in_place(spark, awkward_dir, tmp_path):
    for part in range(4):
        write_rows(
            tmp_path / "captures.parquet" / f"{part}.parquet",
            "captures",
            awkward.build_edge_case_tables().rows["captures"][part::4],
        )
    result_df = listings.stream_current_listings(spark, str(tmp_path), str(tmp_path))
    assert_same_rows(result_df, history.stream_current_listings(load(awkward_dir)))
    assert not (tmp_path / "current-listings" / "inbox").exists()
