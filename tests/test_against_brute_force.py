"""Compare every job that has an exact result with its brute-force or SQL reference implementation."""

from functools import partial

import pytest

from callsift.cli import COMMANDS
from callsift.plans import archive_sql, sheets_sql, watchlists_sql
from callsift.plans.harvest import from_buckets_sql
from callsift.streaming import alarms_sql, monitoring_sql
from tests.brute import graphs, harvest, history, pages, selection, titles
from tests.brute.archive import load
from tests.support import assert_same_rows, run_sql

JOBS = {job.__name__: job for job in COMMANDS}

BRUTE_FORCE = {
    f"{job}_report": partial(harvest.report, job=job) for job in harvest.HARVESTERS
} | {
    name: getattr(module, name)
    for module in (graphs, harvest, history, pages, selection, titles)
    for name in JOBS
    if hasattr(module, name)
}
SQL_STATEMENTS = {
    "capture_ingest": archive_sql.CAPTURE_INGEST_SQL,
    "page_store_upsert": archive_sql.PAGE_STORE_SQL,
    "archive_retention": archive_sql.ARCHIVE_RETENTION_SQL,
    "page_bucket_refresh": from_buckets_sql.BUCKETED_PAGES_SQL,
    "watchlist_urls": watchlists_sql.WATCHLIST_URLS_SQL,
    "watchlist_audit": watchlists_sql.WATCHLIST_AUDIT_SQL,
    "sheet_import": sheets_sql.SHEET_IMPORT_SQL,
    "call_registry": sheets_sql.CALL_REGISTRY_SQL,
    "sheet_changes": sheets_sql.SHEET_CHANGES_SQL,
    "deadline_dates": sheets_sql.DEADLINE_DATES_SQL,
    "keyword_matches": sheets_sql.KEYWORD_MATCHES_SQL,
    "frequent_title_terms": sheets_sql.FREQUENT_TITLE_TERMS_SQL,
    "stream_fetch_health": monitoring_sql.FETCH_HEALTH_SQL,
    "stream_crawl_sessions": monitoring_sql.CRAWL_SESSIONS_SQL,
    "stream_site_alarms": alarms_sql.SITE_ALARMS_SQL,
}


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_job_matches_brute_force(spark, data_dir, name):
    expected = list(BRUTE_FORCE[name](load(data_dir)))
    assert expected
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql(spark, data_dir, name):
    columns, expected = run_sql(data_dir, SQL_STATEMENTS[name])
    result_df = JOBS[name](spark, data_dir)
    assert expected and result_df.columns == columns
    assert_same_rows(result_df, expected)


@pytest.mark.slow
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in ("follow", "live_crawl")]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
