"""DuckDB reference queries for the watchlist jobs, run against views named after the input tables."""

from callsift.functions.text_sql import strip_sql
from callsift.plans.archive_sql import LATEST_CAPTURES_SQL

WATCHLIST_URLS_SQL = rf"""
WITH bodies AS (SELECT target_id, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM watchlists),
lines AS (SELECT target_id, generate_subscripts(lines, 1) AS line_no, {strip_sql("unnest(lines)")} AS url FROM bodies)
SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY line_no)::INT AS pos, line_no::INT AS line_no, url,
       row_number() OVER (PARTITION BY target_id, url ORDER BY line_no)::INT AS occurrence
FROM lines WHERE url <> ''
"""

WATCHLIST_AUDIT_SQL = f"""
SELECT target_id, file_name IS NOT NULL AS has_file, count(url) AS n_urls, count(DISTINCT url) AS n_distinct,
       count(DISTINCT url) FILTER (is_ok) AS n_ok, count(DISTINCT url) FILTER (NOT is_ok) AS n_failed,
       count(DISTINCT url) FILTER (capture_id IS NULL) AS n_not_captured,
       count(DISTINCT url) FILTER (redirect_to IS NOT NULL) AS n_moved
FROM crawl_targets
LEFT JOIN watchlists USING (target_id)
LEFT JOIN ({WATCHLIST_URLS_SQL}) USING (target_id)
LEFT JOIN ({LATEST_CAPTURES_SQL}) USING (url)
WHERE job = 'watchlist'
GROUP BY ALL
"""
