"""DuckDB SQL for the final results of the monitoring streams, computed over a view of all captures."""

from callsift.plans.archive_sql import DISTINCT_CAPTURES_SQL

FETCH_HEALTH_SQL = f"""
SELECT site_id, date_trunc('hour', fetched_at) AS window_start, count(*) AS n_requests, count(*) FILTER (is_ok) AS n_ok,
       count(*) FILTER (status IN (403, 429)) AS n_blocked, count(*) FILTER (status IS NULL) AS n_no_response,
       count(*) FILTER (stored_at > fetched_at + INTERVAL 1 HOUR) AS n_late, avg(elapsed_ms) AS mean_elapsed_ms
FROM ({DISTINCT_CAPTURES_SQL})
GROUP BY ALL
"""

CRAWL_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY site_id ORDER BY fetched_at) + INTERVAL 30 MINUTE AS opens
    FROM ({DISTINCT_CAPTURES_SQL})),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY fetched_at) AS number FROM marked)
SELECT site_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (NOT is_ok) AS n_failed
FROM numbered
GROUP BY site_id, number
"""
