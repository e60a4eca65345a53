"""DuckDB reference queries for the archive maintenance jobs, run against views named after the input tables."""

from callsift.functions.text_sql import strip_sql

DISTINCT_CAPTURES_SQL = "SELECT DISTINCT *, coalesce(status = 200, false) AND html IS NOT NULL AS is_ok FROM captures"
LATEST_CAPTURES_SQL = f"""
SELECT * FROM ({DISTINCT_CAPTURES_SQL})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1
"""

CAPTURE_INGEST_SQL = rf"""
SELECT capture_id, site_id, url, fetched_at::DATE AS fetch_day,
       CASE WHEN layout IS NULL THEN 'unknown_site'
            WHEN NOT regexp_full_match(url, 'https?://[^\pZ\x09-\x0d\x85]*') THEN 'bad_url'
            WHEN status NOT BETWEEN 100 AND 599 THEN 'bad_status'
            WHEN status = 200 AND coalesce({strip_sql("html")}, '') = '' THEN 'empty_body'
            WHEN stored_at < fetched_at THEN 'clock_skew'
            ELSE 'accepted' END AS verdict,
       count(*) AS n_copies, strlen(html) AS html_bytes
FROM captures LEFT JOIN sites USING (site_id)
GROUP BY ALL
"""

PAGE_STORE_SQL = f"""
SELECT url, capture_id, fetched_at, status, last_ok_id, first_fetched_at
FROM ({LATEST_CAPTURES_SQL}) JOIN (
    SELECT url, last(capture_id ORDER BY fetched_at, capture_id) FILTER (is_ok) AS last_ok_id,
           min(fetched_at) AS first_fetched_at
    FROM ({DISTINCT_CAPTURES_SQL}) GROUP BY url) USING (url)
"""

ARCHIVE_RETENTION_SQL = """
WITH distinct_captures AS (
    SELECT DISTINCT capture_id, url, fetched_at, status, strlen(html) AS html_bytes,
        coalesce(status = 200 AND html IS NOT NULL, false) AS is_ok
    FROM captures
)
SELECT capture_id, url, fetched_at, status,
    CASE
        WHEN row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) = 1 THEN 'latest'
        WHEN is_ok AND row_number() OVER (PARTITION BY url, is_ok ORDER BY fetched_at DESC, capture_id DESC) = 1
            THEN 'last_ok'
        WHEN fetched_at >= TIMESTAMP '2025-06-01' THEN 'recent'
        WHEN row_number() OVER (
            PARTITION BY url, date_trunc('month', fetched_at) ORDER BY fetched_at DESC, capture_id DESC
        ) = 1 THEN 'month_end'
    END AS kept_as,
    html_bytes
FROM distinct_captures
QUALIFY kept_as IS NOT NULL
"""
