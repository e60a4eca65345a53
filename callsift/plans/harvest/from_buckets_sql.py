"""DuckDB reference query for the contents of refreshed page buckets, over views named after the input tables."""

from callsift.plans.archive_sql import LATEST_CAPTURES_SQL

BUCKETED_PAGES_SQL = f"SELECT url, capture_id, fetched_at, status, md5(html) AS html_md5 FROM ({LATEST_CAPTURES_SQL})"
