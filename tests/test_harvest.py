"""Tests for harvest job outputs, input validation and failure recovery."""

import csv
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsift.plans import frontier, keywords, watchlists
from callsift.plans.harvest import (
    backfill,
    diagnostics,
    reports,
    resume,
    run,
    target_files,
)
from callsift.sources.tables import SchemaError
from tests import awkward
from tests.awkward import BOARD, CATALOG, LIBRARY, PORTAL
from tests.brute import harvest
from tests.brute.archive import group_by, load
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_parquet_rows,
    read_text_output,
)

# Per job: output headers, the first report rows (computed by hand), and issue reasons.
EXPECTED_OUTPUTS = {
    "search": (
        [
            "Nome do Jornal",
            "Link do Jornal",
            "Título do Update",
            "Link do Update",
            "Prazo de Submissão",
            "Resumo",
        ],
        [
            [
                "Journal",
                f"{PORTAL}/j/1",
                "Call for Papers: Alpha",
                f"{PORTAL}/c/a",
                "1 May 2026",
                "Taken unchecked.  Second.",
            ],
            [
                "Journal",
                f"{PORTAL}/j/1",
                "Special Issue Beta",
                f"{PORTAL}/c/b",
                "30 June 2025",
                "One. Two. Three.",
            ],
        ],
        "no_url not_captured no_response no_journal_link no_journal_page no_updates_button no_updates_page no_href",
    ),
    "watchlist": (
        ["Journal", "Special Issue Title", "Link", "Submission Deadline"],
        [
            ["One", "CFP: Gamma", f"{PORTAL}/c/a", "3 July 2025"],
            [
                "One",
                "Special issue Delta",
                f"{PORTAL}/u/2",
                "Não há prazo de submissão claramente definido",
            ],
            [
                "One",
                "Call for papers Eps",
                f"{PORTAL}/u/3",
                "Não há prazo de submissão",
            ],
        ],
        "empty_list no_target no_href not_captured bad_status no_response",
    ),
    "catalog": (
        ["Título", "Revista", "Submission Deadline", "Link", "Resumo"],
        [
            ["Zeta", "Z", "9 Sep 2025", f"{CATALOG}/x", "Hellobigworld contact"],
            ["Theta", "T", "1 Oct", "Link não encontrado", "Resumo não encontrado"],
        ],
        "no_url not_captured no_cards no_href",
    ),
    "board": (
        ["Tipo", "Título", "Link", "Resumo", "Deadline"],
        [
            [" Magazine ", "TopicEta(CFP)", "/p/1", "Text", "1 Dec 2025"],
            ["No type", "No title", "No link", "No summary", "No deadline"],
        ],
        "bad_status not_captured no_href",
    ),
    "library": (
        ["Revista", "Titulo", "Link", "detalhes"],
        [
            ["Journal J", "Theta", f"{LIBRARY}/toc/1", "Volume 1"],
            ["Revista não encontrada", "", LIBRARY, "Data não encontrada"],
        ],
        "no_cards no_href",
    ),
    "homepage": (
        ["Title", "Link", "Deadline"],
        [
            ["Iota", "https://e.example/1", "Due: 1 Dec 2025"],
            ["Kappa", None, "No deadline"],
        ],
        "bad_status no_section no_cards no_href",
    ),
}


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_writes_report_in_order_with_expected_headers(
    spark, awkward_dir, tmp_path, job
):
    headers, first_rows, reasons = EXPECTED_OUTPUTS[job]
    getattr(reports, f"{job}_report")(spark, awkward_dir, str(tmp_path))
    stored_rows = read_parquet_rows(tmp_path / f"{job}-report/report")
    assert list(stored_rows[0]) == ["target_id", "pos", *headers]
    assert [
        list(row.values())[2:] for row in stored_rows[: len(first_rows)]
    ] == first_rows
    assert [tuple(row.values()) for row in stored_rows] == harvest.report(
        load(awkward_dir), job
    )
    assert {
        issue["reason"]
        for issue in read_parquet_rows(tmp_path / f"{job}-report/issues")
    } == set(reasons.split())


def test_empty_run_overwrites_report_with_header_only(
    spark, awkward_dir, empty_dir, tmp_path
):
    report_df = reports.watchlist_report(spark, awkward_dir, str(tmp_path), "csv")
    assert_same_rows(report_df, harvest.report(load(awkward_dir), "watchlist"))
    assert Counter(
        (row["n_urls"], row["is_empty"])
        for row in read_parquet_rows(tmp_path / "watchlist-report/lists")
    ) == {(6, False): 3, (0, True): 4}
    assert (
        reports.watchlist_report(spark, empty_dir, str(tmp_path), "csv").collect() == []
    )
    header = "target_id,pos,Journal,Special Issue Title,Link,Submission Deadline\n"
    assert read_text_output(tmp_path / "watchlist-report/report") == header


def test_writes_homepage_records_as_text(spark, awkward_dir, tmp_path):
    reports.homepage_report(spark, awkward_dir, str(tmp_path))
    assert read_text_output(tmp_path / "homepage-report/records") == "".join(
        f"{row[-1]}\n\n" for row in harvest.homepage_report(load(awkward_dir))
    )


@pytest.mark.parametrize("card_end", ["</li>", ""])
def test_extracts_all_cards_from_large_listing(spark, tmp_path, card_end):
    tables = awkward.build_site_tables()
    tables.target("library", LIBRARY, site_id=4)
    volume = awkward.box("p", "volume-issue", "Volume")
    cards = "".join(
        awkward.library_item(f"/{n}", f"Issue {n}", volume) for n in range(1, 20_001)
    )
    tables.capture(LIBRARY, cards.replace("</li>", card_end))
    report_df = reports.library_report(spark, tables.write(tmp_path))
    assert_same_rows(
        report_df.select("pos", "title"), [(n, f"Issue {n}") for n in range(1, 20_001)]
    )


def test_overwrites_output_of_selected_jobs_only(
    spark, awkward_dir, empty_dir, tmp_path
):
    run.all_calls(spark, awkward_dir, str(tmp_path), ["board", "library"])
    calls_df = run.all_calls(spark, empty_dir, str(tmp_path), ["board"])
    assert_same_rows(
        calls_df,
        [row for row in harvest.all_calls(load(awkward_dir)) if row[3] == "library"],
    )


@pytest.mark.parametrize("jobs", [["board", "newsletter"], []])
def test_rejects_unknown_or_empty_job_selection(spark, awkward_dir, jobs):
    with pytest.raises(ValueError, match="choose one or more"):
        run.all_calls(spark, awkward_dir, jobs=jobs)


def test_missing_columns_and_type_mismatches_raise_schema_error(spark, tmp_path):
    data_dir = awkward.build_site_tables().write(tmp_path)
    pq.write_table(
        pa.table({"site_id": ["1"], "layout": ["portal"], "site_name": ["x"]}),
        tmp_path / "sites.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="site_id should be bigint but is string; base_url should be string but is missing",
    ):
        run.all_calls(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "calls").exists()


def test_csv_export_overwrites_all_partitions(spark, awkward_dir, tmp_path):
    calls_df = run.harvest_calls(spark, awkward_dir)
    run.export_csv(calls_df, str(tmp_path))
    exported_df = run.export_csv(calls_df.where("job = 'board'"), str(tmp_path))
    assert_same_rows(
        exported_df,
        [
            row
            for row in harvest.report_csv_export(load(awkward_dir))
            if row[3] == "board"
        ],
    )
    assert [str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*")] == [
        "site_id=3/job=board"
    ]


def test_issues_include_failure_reason_and_location(spark, awkward_dir):
    issues = (
        run.harvest_issues(spark, awkward_dir).drop("target_id").distinct().collect()
    )
    assert {(row.job, row.reason) for row in issues} == {
        (job, reason)
        for job in EXPECTED_OUTPUTS
        for reason in EXPECTED_OUTPUTS[job][2].split()
    }
    assert set(collect_rows(issues)) >= {
        ("board", "card", "no_href", f"{BOARD}/posts", 3),
        ("watchlist", "card", "no_href", f"{PORTAL}/j/1", 5),
        ("search", "card", "no_href", f"{PORTAL}/j/1/updates", 5),
        ("search", "journal", "no_updates_button", f"{PORTAL}/search?page=1", 6),
    }


def test_strict_mode_reports_all_empty_listings(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(diagnostics, "TARGETS_SHOWN_IN_ERROR", 2)
    outcomes = harvest.target_outcomes(load(awkward_dir))
    failed_ids = [
        row[0]
        for row in outcomes
        if row[1] in ("catalog", "library") and row[2] != "ok"
    ]
    with pytest.raises(diagnostics.EmptyListingError) as exc_info:
        diagnostics.target_outcomes(
            spark, awkward_dir, strict=True, output=str(tmp_path)
        )
    assert str(failed_ids[:2]) in str(
        exc_info.value
    ) and f"{tmp_path}/empty-listings" in str(exc_info.value)
    stored_ids = [
        line.partition(",")[0]
        for line in read_text_output(tmp_path / "empty-listings").splitlines()
    ]
    assert [
        int(cell) for cell in stored_ids if cell != "target_id"
    ] == failed_ids and len(failed_ids) > 2
    diagnostics.target_outcomes(spark, empty_dir, strict=True)


def test_resume_with_different_batching_skips_completed_work(
    spark, awkward_dir, tmp_path
):
    partial_run = resume.ResumableHarvest(
        spark, awkward_dir, str(tmp_path), shards_per_job=2
    )
    *completed_batches, interrupted_batch = partial_run.pending()[:4]
    for batch in completed_batches:
        partial_run.finish(batch)
    partial_run.write_calls(interrupted_batch)
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for name in ("pages", "calls/batch-0")
        for path in (tmp_path / name).iterdir()
    }

    assert_same_rows(
        resume.ResumableHarvest(spark, awkward_dir, str(tmp_path)).run(),
        harvest.all_calls(load(awkward_dir)),
    )
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    assert resume.ResumableHarvest(spark, awkward_dir, str(tmp_path)).pending() == []


def test_backfill_overwrites_only_requested_dates(
    spark, awkward_dir, empty_dir, tmp_path
):
    backfill.search_report_backfill(spark, awkward_dir, str(tmp_path))
    assert (
        backfill.search_report_backfill(
            spark, empty_dir, str(tmp_path), [date(2025, 5, 1)]
        ).collect()
        == []
    )
    expected = Counter(
        row[0]
        for row in harvest.search_report_backfill(load(awkward_dir))
        if row[0].month != 5
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/search-snapshots").groupBy("as_of").count(),
        expected.items(),
    )


def test_reads_watchlists_from_text_files(spark, awkward_dir, tmp_path):
    for target_id, body in load(awkward_dir).lists.items():
        (tmp_path / f"2025 journals+{target_id} (é).txt").write_bytes(body.encode())
    urls_df = watchlists.watchlist_urls(spark, "unused", list_folder=str(tmp_path))
    assert_same_rows(urls_df, watchlists.watchlist_urls(spark, awkward_dir))


def test_unnumbered_watchlist_files_get_distinct_negative_target_ids(spark, tmp_path):
    for subject in ("physics", "biology"):
        (tmp_path / f"{subject}.txt").write_text(f"{PORTAL}/{subject}\n")
    rows = watchlists.watchlist_urls(
        spark, "unused", list_folder=str(tmp_path)
    ).collect()
    assert len({row.target_id for row in rows if row.target_id < 0}) == len(rows) == 2


def test_rejects_watchlist_files_with_duplicate_target_id(spark, tmp_path):
    for subject in ("physics", "biology"):
        (tmp_path / f"{subject}-2025.txt").write_text(f"{PORTAL}/{subject}\n")
    with pytest.raises(
        ValueError,
        match="'biology-2025.txt' and 'physics-2025.txt' both name target 2025",
    ):
        watchlists.watchlist_urls(spark, "unused", list_folder=str(tmp_path))


def test_bom_prefixed_url_is_cleaned_but_treated_as_unlisted_in_suggestions(
    spark, tmp_path
):
    tables = awkward.build_site_tables()
    first_url, second_url, moved_url, gone_url = (
        f"{PORTAL}/{name}" for name in ("one", "two", "old", "gone")
    )
    for url, overrides in (
        (first_url, {}),
        (second_url, {}),
        (moved_url, {"redirect_to": second_url}),
        (gone_url, {"status": 404}),
    ):
        tables.capture(url, "page", **overrides)
    for target_id, body in enumerate(
        [
            f"\N{BOM}{first_url}\n{moved_url}\n{gone_url}",
            f"{first_url}\n{second_url}\n{first_url} x",
        ],
        1,
    ):
        tables.add("watchlists", target_id=target_id, file_name="list.txt", body=body)
    data_dir = tables.write(tmp_path)
    cleaned_df = (
        watchlists.watchlist_cleanup(spark, data_dir)
        .where("target_id = 1")
        .select("action", "clean_url")
    )
    assert_same_rows(
        cleaned_df, [("keep", first_url), ("move", second_url), ("drop_gone", None)]
    )
    assert_same_rows(
        watchlists.watchlist_suggestions(spark, data_dir),
        [(1, 1, first_url, 0.5**0.5, 1)],
    )


def test_keywords_and_summary_budget_are_configurable(spark, awkward_dir):
    calls_df = run.all_calls(
        spark,
        awkward_dir,
        jobs=["search", "catalog"],
        keywords=["BETA", ""],
        summary_budget=9,
    )
    summaries_df = (
        calls_df.where("job = 'search' AND summary IS NOT NULL")
        .select("title", "summary")
        .distinct()
    )
    assert_same_rows(summaries_df, [("Special Issue Beta", "One. Two....")])
    assert (
        calls_df.where("title = 'Zeta'").agg(F.max(F.length("summary"))).first()[0] == 9
    )


def test_writes_one_csv_per_target_and_overwrites_on_rerun(
    spark, awkward_dir, empty_dir, tmp_path
):
    target_files.target_report_files(spark, awkward_dir, str(tmp_path))
    records_by_target = group_by(
        harvest.target_report_files(load(awkward_dir)), lambda record: record[0]
    )
    for target_id, expected in records_by_target.items():
        [file] = (tmp_path / f"target-reports/target_id={target_id}").glob("part-*")
        with file.open(encoding="utf-8", newline="") as lines:
            assert list(csv.reader(lines)) == [
                [cell for cell in record[2:] if cell is not None] for record in expected
            ]
    assert min(map(len, records_by_target.values())) == 1
    assert (
        target_files.target_report_files(spark, empty_dir, str(tmp_path)).collect()
        == []
    )


def test_watchlist_cleanup_follows_redirects_and_drops_duplicate_or_broken_urls(
    spark, awkward_dir, tmp_path
):
    cleanup_df = watchlists.watchlist_cleanup(spark, awkward_dir, str(tmp_path))
    actions_df = (
        cleanup_df.where(F.col("target_id").isin(9, 11))
        .orderBy("target_id", "line_no")
        .select("action")
    )
    expected = "keep keep drop_repeat drop_junk drop_gone keep keep drop_repeat drop_repeat drop_loop drop_junk keep"
    assert [row.action for row in actions_df.collect()] == expected.split()
    assert (
        read_text_output(tmp_path / "clean-lists/target_id=11")
        == f"{PORTAL}/j/1\n{PORTAL}/new\n"
    )


def test_writes_fetch_frontier_in_order_per_site(spark, small_dir, tmp_path):
    frontier.fetch_frontier(spark, small_dir, str(tmp_path))
    expected = [
        row[0] for row in harvest.fetch_frontier(load(small_dir)) if row[1] == 1
    ]
    assert (
        [row["url"] for row in read_parquet_rows(tmp_path / "frontier/site_id=1")]
        == expected
        != []
    )


def test_writes_digest_entries_in_rank_order(spark, awkward_dir, tmp_path):
    digest = (
        keywords.keyword_digest(spark, awkward_dir, str(tmp_path), length=3)
        .where("set_id = 1")
        .orderBy("place")
        .collect()
    )
    assert len(digest) == 3 < digest[0].n_matching
    assert read_text_output(tmp_path / "digests/set_id=1") == "".join(
        f"{row.entry}\n\n" for row in digest
    )
