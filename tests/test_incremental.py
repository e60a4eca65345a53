"""Tests for incremental table updates with replayed, late-arriving and partial input."""

import random
from datetime import date

import pytest

from callsift.layouts import generic
from callsift.operators.parse import apply_extractors, unnest
from callsift.plans import archive, elements, history, retention, sheets
from callsift.plans.harvest import refresh
from callsift.sources.tables import read_table
from tests import awkward
from tests.brute import harvest, pages
from tests.brute.archive import load
from tests.support import (
    TableBuilder,
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
)


def write_archive_subset(folder, predicate):
    tables = awkward.build_edge_case_tables()
    tables.rows["captures"] = list(filter(predicate, tables.rows["captures"]))
    return tables.write(folder)


def test_reingestion_appends_only_new_captures(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "shelves"
    archive.capture_ingest(
        spark,
        write_archive_subset(tmp_path / "first", lambda row: row["site_id"] == 1),
        str(output_dir),
    )
    assert_same_rows(
        archive.capture_ingest(spark, awkward_dir, str(output_dir)),
        archive.capture_ingest(spark, awkward_dir),
    )
    [quarantined_row] = read_parquet_rows(
        output_dir / "ingested/shelf=quarantine" / "site_id=99"
    )
    assert (
        quarantined_row["verdict"] == "unknown_site"
        and "CFP of an unknown site" in quarantined_row["html"]
    )
    assert {
        row["verdict"]
        for row in read_parquet_rows(
            output_dir / "ingested/shelf=archive" / "site_id=1"
        )
    } == {"accepted"}


def test_page_store_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    captures_df = read_table(spark, awkward_dir, "captures")
    capture_ids = [capture.capture_id for capture in load(awkward_dir).captures]
    random.Random(10).shuffle(capture_ids)
    full_store = archive.PageStore(spark, str(tmp_path / "once"))
    incremental_store = archive.PageStore(spark, str(tmp_path / "parts"))
    full_store.upsert(captures_df)
    for batch_index in (0, 1, 2, 0):
        incremental_store.upsert(
            captures_df.where(captures_df.capture_id.isin(capture_ids[batch_index::3]))
        )
    assert_same_rows(incremental_store.read(), full_store.read())
    assert_same_rows(
        incremental_store.read().select("url", "html"),
        [(url, capture.html) for url, capture in load(awkward_dir).latest.items()],
    )
    assert read_parquet_rows(tmp_path / "parts" / "batch-3") == []


def test_catalog_refresh_resumes_from_previous_run(spark, awkward_dir, tmp_path):
    output_dir = tmp_path / "refresh"
    partial_dir = write_archive_subset(
        tmp_path / "first", lambda row: row["stored_at"].date() < date(2025, 5, 5)
    )
    report_df = refresh.incremental_catalog_refresh(spark, partial_dir, str(output_dir))
    assert_same_rows(report_df, harvest.incremental_catalog_refresh(load(partial_dir)))
    april_files = sorted(
        (output_dir / "catalog-refresh/report" / "batch-202504").iterdir()
    )

    report_df = refresh.incremental_catalog_refresh(spark, awkward_dir, str(output_dir))
    assert_same_rows(report_df, harvest.incremental_catalog_refresh(load(awkward_dir)))
    assert (
        sorted((output_dir / "catalog-refresh/report" / "batch-202504").iterdir())
        == april_files
    )
    assert (
        read_parquet_rows(output_dir / "catalog-refresh/report" / "batch-202506") == []
    )


def test_parsed_but_uncommitted_month_does_not_leak_into_previous_month(
    spark, tmp_path
):
    tables = awkward.build_site_tables()
    tables.target("catalog", awkward.CATALOG, site_id=2)
    for day in ("01-01", "02-01"):
        tables.capture(
            awkward.CATALOG, awkward.publication_card("/x", f"As of {day}"), day
        )
    data_dir = tables.write(tmp_path)
    refresh.incremental_catalog_refresh(spark, data_dir, data_dir)
    (tmp_path / "catalog-refresh/report/batch-202502/_SUCCESS").unlink()
    report_df = refresh.incremental_catalog_refresh(spark, data_dir, data_dir)
    assert_same_rows(
        report_df.select("title", "changed_in"), [("As of 02-01", date(2025, 2, 1))]
    )


def test_reimporting_sheet_overwrites_its_rows(spark, tmp_path):
    first_batch = TableBuilder()
    second_batch = TableBuilder()
    for sheet_id in (1, 2, 3):
        first_batch.sheet(sheet_id, 1, "01-01", {"title": "old"}, {"title": "old"})
    second_batch.sheet(1, 1, "01-01", {"title": "new"})
    second_batch.sheet(2, 1, "01-01")
    sheets.sheet_import(
        spark, first_batch.write(tmp_path / "first"), str(tmp_path / "table")
    )
    imported_df = sheets.sheet_import(
        spark, second_batch.write(tmp_path / "second"), str(tmp_path / "table")
    )
    assert_same_rows(
        imported_df.select("sheet_id", "title"), [(1, "new"), (3, "old"), (3, "old")]
    )


def test_registry_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_rows = collect_rows(
        sheets.call_registry_merge(spark, awkward_dir, str(tmp_path))
    )
    second_rows = collect_rows(
        sheets.call_registry_merge(spark, awkward_dir, str(tmp_path))
    )
    assert {row[-1] for row in second_rows} == {"unchanged", "not_seen"}
    registry_df = sheets.CallRegistry(spark, f"{tmp_path}/registry").read()
    assert_same_rows(
        registry_df.select("link", "title", "deadline"), [row[:3] for row in first_rows]
    )
    assert (
        registry_df.where(registry_df.link == f"{awkward.PORTAL}/c/a").first().summary
        == "Old summary"
    )


def test_reconsolidating_sheets_preserves_merged_rows(spark, awkward_dir, tmp_path):
    consolidated_rows = collect_rows(
        sheets.call_registry(spark, awkward_dir, str(tmp_path))
    )
    merged_rows = collect_rows(
        sheets.call_registry_merge(spark, awkward_dir, str(tmp_path))
    )
    assert {"updated", "inserted"} <= {row[-1] for row in merged_rows}
    assert_same_rows(
        sheets.call_registry(spark, awkward_dir, str(tmp_path)), consolidated_rows
    )
    registry_df = sheets.CallRegistry(spark, f"{tmp_path}/registry").read()
    assert_same_rows(
        registry_df.select("link", "title", "deadline"),
        [row[:3] for row in merged_rows],
    )


def test_compaction_reclaims_storage_and_is_incremental_and_idempotent(spark, tmp_path):
    tables = TableBuilder()
    retention_reasons = {
        "01-05": None,
        "01-20": "month_end",
        "03-01": None,
        "03-02": "last_ok",
        "03-09": "month_end",
    }
    retention_reasons |= {"06-01": "recent", "06-02": "latest"}
    for day in retention_reasons:
        tables.capture("u", day, day, status=200 if day <= "03-02" else 503)
    compacted_archive = retention.CompactedArchive(spark, f"{tmp_path}/archive")
    for _ in range(2):
        compacted_archive.add(read_table(spark, tables.write(tmp_path), "captures"))
    for cutoff in (date(2025, 2, 1), retention.DEFAULT_CUTOFF):
        compacted_archive.thin(cutoff)
    files = set((tmp_path / "archive").glob("*/*.parquet"))
    compacted_archive.thin(cutoff)
    assert set((tmp_path / "archive").glob("*/*.parquet")) == files
    bodies = [
        row["html"]
        for month_dir in {file.parent for file in files}
        for row in read_parquet_rows(month_dir)
    ]
    assert sorted(bodies) == list(filter(retention_reasons.get, retention_reasons))
    assert all(
        retention_reasons[row.html] == row.kept_as
        for row in compacted_archive.judged(cutoff).collect()
    )


def test_retention_rerun_writes_no_files(spark, awkward_dir, tmp_path):
    retained_rows = retention.archive_retention(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    files = set(tmp_path.rglob("*"))
    assert len(retained_rows) < len(load(awkward_dir).captures) and not list(
        tmp_path.rglob("kept")
    )
    assert_same_rows(
        retention.archive_retention(spark, awkward_dir, str(tmp_path)), retained_rows
    )
    assert_same_rows(
        retention.archive_retention(spark, "no tables", str(tmp_path), thin_only=True),
        retained_rows,
    )
    assert set(tmp_path.rglob("*")) == files


def test_interrupted_compaction_loses_no_partitions(spark, tmp_path, monkeypatch):
    tables = awkward.TableBuilder()
    for day in ("01-10", "01-20", "02-10"):
        tables.capture("u", day, day)
    captures_df = read_table(spark, tables.write(tmp_path), "captures")
    archive_dir = tmp_path / "archive"
    failing_archive = retention.CompactedArchive(spark, str(archive_dir))
    failing_archive.add(captures_df)

    def drop_partition_and_fail():
        if list(archive_dir.rglob("kept")):
            (archive_dir / "fetch_month=2025-01-01").rename(tmp_path / "lost")
            raise OSError("made-up crash")

    monkeypatch.setattr(failing_archive, "_finish_thinning", drop_partition_and_fail)
    with pytest.raises(OSError, match="made-up crash"):
        failing_archive.thin(retention.DEFAULT_CUTOFF)
    reopened_archive = retention.CompactedArchive(spark, str(archive_dir))
    assert sorted(row.html for row in reopened_archive.read().collect()) == [
        "01-20",
        "02-10",
    ]
    reopened_archive.add(captures_df)
    assert sorted(
        row.html for row in spark.read.parquet(str(archive_dir)).collect()
    ) == ["01-20", "02-10"]


def test_page_versions_store_html_of_first_capture(spark, awkward_dir, tmp_path):
    n_versions = history.page_versions(spark, awkward_dir, str(tmp_path)).count()
    html_by_capture_id = {
        capture.capture_id: capture.html for capture in load(awkward_dir).captures
    }
    stored_rows = read_parquet_rows(tmp_path / "page-versions")
    assert [
        row["html"] == html_by_capture_id[row["capture_id"]] for row in stored_rows
    ] == [True] * n_versions


def test_applies_new_extractors_to_stored_parsed_pages(spark, awkward_dir, tmp_path):
    elements.page_elements(spark, awkward_dir, str(tmp_path))
    parsed_df = spark.read.parquet(f"{tmp_path}/parsed-pages")
    anchors_df = unnest(apply_extractors(parsed_df, generic.anchors), "anchors", "pos")
    assert_same_rows(
        anchors_df.select("url", "pos", "href", "anchor_text"),
        [row[:4] for row in pages.page_links(load(awkward_dir))],
    )
