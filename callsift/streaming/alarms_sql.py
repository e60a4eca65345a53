"""DuckDB SQL for the finalized site alarm windows, computed over a view of all captures."""

from callsift.plans.archive_sql import DISTINCT_CAPTURES_SQL

SITE_ALARMS_SQL = f"""
WITH timely AS (
    SELECT * FROM ({DISTINCT_CAPTURES_SQL})
    WHERE stored_at BETWEEN fetched_at - INTERVAL 1 HOUR AND fetched_at + INTERVAL 1 HOUR),
spread AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - INTERVAL 15 MINUTE * back AS window_start
    FROM timely, range(4) AS quarters(back))
SELECT site_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_requests,
       count(*) FILTER (NOT is_ok) AS n_failed, n_failed >= 3 AND 4 * n_failed >= n_requests AS alarm
FROM spread
WHERE window_start + INTERVAL 3 HOUR <= (SELECT max(fetched_at) FROM timely)
GROUP BY site_id, window_start
"""
