"""Tests for watermarked streams: time boundary conditions, restarts and state size."""

import random
from datetime import timedelta
from itertools import pairwise

from callsift.streaming.alarms import SiteAlarms
from callsift.streaming.alarms_sql import SITE_ALARMS_SQL
from callsift.streaming.reminders import ClosingReminders, stream_closing_reminders
from tests import awkward
from tests.brute import history
from tests.brute.archive import load
from tests.support import (
    TableBuilder,
    assert_same_rows,
    make_timestamp,
    run_sql,
    write_rows,
)


def run_with_restarts(spark, stream_cls, tables, folder):
    """Feed captures to the stream in arrival order, restarting it between batches.

    Batch boundaries split rows with the same timestamp, one batch is replayed, and each batch redelivers all earlier
    rows. Return the job and its final number of state rows.
    """
    captures = sorted(tables.rows["captures"], key=lambda capture: capture["stored_at"])
    arrival_pairs = pairwise(capture["stored_at"] for capture in captures)
    tie_indices = [
        index
        for index, (previous, current) in enumerate(arrival_pairs, 1)
        if previous == current
    ]
    emitted_rows = set()
    inbox_dir = folder / "inbox"
    output_dir = folder / "output"
    for batch_no, end in enumerate(
        [
            tie_indices[len(tie_indices) // 3],
            tie_indices[2 * len(tie_indices) // 3],
            None,
        ]
    ):
        write_rows(inbox_dir / f"{batch_no}.parquet", "captures", captures[:end])
        job = stream_cls(spark, str(folder), str(output_dir))
        query = job.start(str(inbox_dir), state_partitions=2)
        query.awaitTermination()
        assert emitted_rows <= (emitted_rows := set(job.result().collect()))
        if not batch_no:
            for commit_file in (output_dir / "progress" / "commits").glob(
                f"*{query.lastProgress.batchId}*"
            ):
                commit_file.unlink()
    return job, sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )


def test_closed_windows_are_final_and_late_captures_are_quarantined(spark, tmp_path):
    rng, tables = random.Random(1), TableBuilder()
    for _ in range(600):
        # Daylight saving time starts in New York on this date, and all timestamps fall on window boundaries.
        fetched_at = make_timestamp("03-09") + timedelta(minutes=15 * rng.randrange(40))
        lag = timedelta(minutes=rng.choice([-75, -60, -60, 0, 60, 60, 75, 3000]))
        status = rng.choice([200, 200, 200, 503])
        timestamps = {"fetched_at": fetched_at, "stored_at": fetched_at + lag}
        tables.capture(
            "u", "page", site_id=rng.randrange(3), status=status, **timestamps
        )
    tables.capture("u", "page", "04-01 09:45")
    tables.capture("u", "page", "04-01 12:00")
    _, expected = run_sql(tables.write(tmp_path), SITE_ALARMS_SQL)
    job, n_state_rows = run_with_restarts(spark, SiteAlarms, tables, tmp_path)

    assert_same_rows(job.result(), expected)
    assert {row[-1] for row in expected} == {True, False} and max(
        row[2] for row in expected
    ) == make_timestamp("04-01 10:00")
    late_rows = [
        row
        for row in tables.rows["captures"]
        if abs(row["stored_at"] - row["fetched_at"]) > timedelta(hours=1)
    ]
    assert_same_rows(
        job.set_aside().select("capture_id", "html"),
        [(row["capture_id"], "page") for row in late_rows],
    )
    # State holds the last capture's ID and its four windows, plus the previous capture's three open windows.
    assert n_state_rows == 8


def test_reminders_are_independent_of_batching_and_evict_all_state(spark, tmp_path):
    rng, tables = random.Random(2), TableBuilder()
    for _ in range(150):
        stored_at = make_timestamp("03-01") + timedelta(hours=12 * rng.randrange(120))
        deadlines = (
            stored_at.date() + timedelta(rng.choice([-1, 0, 3, 14, 15, 20, 40]))
            for _ in range(3)
        )
        html = "".join(
            awkward.post(f"/{rng.randrange(20)}", deadline=str(deadline))
            for deadline in deadlines
        )
        tables.capture(
            "board",
            html,
            fetched_at=stored_at - timedelta(rng.choice([0, 0, 9])),
            stored_at=stored_at,
        )
    tables.capture("no board", None, "08-01")
    expected = list(history.stream_closing_reminders(load(tables.write(tmp_path))))
    job, n_state_rows = run_with_restarts(spark, ClosingReminders, tables, tmp_path)
    assert_same_rows(job.result(), expected)
    assert len(expected) > 100 and n_state_rows == 0


def test_calls_share_state_groups_but_keep_independent_timers(spark, tmp_path):
    tables = TableBuilder()
    n_calls = 2500
    inbox_dir = tmp_path / "inbox"
    deadlines = (
        make_timestamp("02-01").date() + timedelta(call_no % 60)
        for call_no in range(n_calls)
    )
    html = "".join(
        awkward.post(f"/{call_no}", deadline=str(deadline))
        for call_no, deadline in enumerate(deadlines)
    )
    job = ClosingReminders(spark, str(tmp_path), str(tmp_path / "output"))
    tables.capture("board", html, "01-01")
    tables.capture("no board", None, "02-20 12:00")
    for batch_no, capture in enumerate(tables.rows["captures"]):
        write_rows(inbox_dir / f"{batch_no}.parquet", "captures", [capture])
        query = job.start(str(inbox_dir), state_partitions=2)
        query.awaitTermination()
        assert 0 < query.lastProgress.stateOperators[0].numRowsTotal < n_calls / 4
    expected = list(history.stream_closing_reminders(load(tables.write(tmp_path))))
    assert_same_rows(job.result(), expected)
    assert n_calls / 2 < len(expected) < n_calls


def test_timers_track_deadline_changes_and_fire_up_to_the_last_arrival(spark, tmp_path):
    tables = TableBuilder()
    observations = [
        ("quiet", "01-01", "02-15"),
        ("postponed", "01-01", "02-15"),
        ("postponed", "02-01", "03-01"),
        ("extended late", "01-01", "01-20"),
        ("extended late", "01-19 08:00", "01-30"),
        ("returning", "01-02", "01-10"),
        ("returning", "01-03", "01-01"),
        ("returning", "01-04", "01-10"),
        ("on the last midnight", "01-01", "03-15"),
        ("too far", "01-01", "03-16"),
        ("last arrival", "03-01", "03-01"),
    ]
    for link, fetched_at, deadline in observations:
        tables.capture(
            "board", awkward.post(link, deadline=f"2025-{deadline}"), fetched_at
        )
    reminders = stream_closing_reminders(spark, tables.write(tmp_path)).collect()
    assert sorted((row.link, row.remind_at, row.capture_id) for row in reminders) == [
        ("extended late", make_timestamp("01-06"), 4),
        ("extended late", make_timestamp("01-19 08:00"), 5),
        ("last arrival", make_timestamp("03-01"), 11),
        ("on the last midnight", make_timestamp("03-01"), 9),
        ("postponed", make_timestamp("02-15"), 3),
        ("quiet", make_timestamp("02-01"), 1),
        ("returning", make_timestamp("01-02"), 6),
    ]
