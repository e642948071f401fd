"""DuckDB reference queries over the full logs for the final output of ``streams`` jobs that do not parse HTML."""

from rostrum.plans.common_sql import (
    CALL_FILES_CTE,
    DELIVERED_RECORDS_CTE,
    FETCHES_CTE,
    HOST_EXPR,
)

STREAM_PAGE_STORE = f"""WITH {FETCHES_CTE}
SELECT url, count(*) OVER (PARTITION BY url) AS n_fetches, f.fetched_at AS last_fetched_at, f.status AS last_status,
       p.fetch_id AS page_fetch_id, p.html
FROM fetches f LEFT JOIN current_pages p USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY f.fetched_at DESC, f.fetch_id DESC) = 1"""

STREAM_FETCH_HEALTH = f"""WITH {FETCHES_CTE}
SELECT coalesce({HOST_EXPR}, '') AS host, to_timestamp(floor(epoch_us(fetched_at) / 3600e6) * 3600) AS hour_start,
       count(*) AS n_fetches, count(*) FILTER (status = 200) AS n_ok,
       count(*) FILTER (status BETWEEN 300 AND 399) AS n_redirected, count(*) FILTER (status = 429) AS n_throttled,
       n_fetches - n_ok - n_redirected - n_throttled AS n_failed
FROM fetches GROUP BY host, hour_start"""

STREAM_QUEUE_FULFILMENT = """
SELECT queue_id, q.url, fetch_id, (epoch_us(fetched_at) - epoch_us(queued_at)) / 1e6 AS wait_s
FROM link_queue q LEFT JOIN fetched_pages f
  ON f.url = q.url AND status = 200 AND epoch_us(fetched_at) - epoch_us(queued_at) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY queue_id ORDER BY fetched_at, fetch_id) = 1"""

STREAM_PAGINATION_PROGRESS = """
WITH RECURSIVE captures AS (SELECT DISTINCT session_id, page_no, captured_at, has_next, failed FROM table_captures),
walks AS (
    SELECT DISTINCT session_id, 0 AS n_kept, true AS goes_on, NULL::TIMESTAMPTZ AS last_kept_at FROM captures
    UNION ALL
    SELECT w.session_id, page_no, has_next IS TRUE, captured_at
    FROM walks w JOIN captures c ON c.session_id = w.session_id AND page_no = n_kept + 1 WHERE goes_on AND NOT failed),
ends AS (FROM walks QUALIFY n_kept = max(n_kept) OVER (PARTITION BY session_id))
SELECT session_id,
       CASE WHEN NOT goes_on THEN 'finished' WHEN bool_or(page_no = n_kept + 1) THEN 'failed'
            ELSE 'waiting' END AS state,
       n_kept, (count(*) - n_kept)::INT AS n_unused, last_kept_at
FROM ends JOIN captures USING (session_id) GROUP BY session_id, goes_on, n_kept, last_kept_at"""

STREAM_DELIVERY_UPSERT = f"""WITH {DELIVERED_RECORDS_CTE}
SELECT file_name, url, record_no, delivery_id, text, title, raw_date AS date
FROM records SEMI JOIN newest USING (delivery_id)"""

STREAM_FILE_DEMAND = f"""WITH {CALL_FILES_CTE}
SELECT make_timestamp(epoch_us(requested_at))::DATE AS day, version, file_name, count(*) AS n_requests,
       count(DISTINCT caller) AS n_callers
FROM call_files JOIN calls USING (request_id) GROUP BY ALL"""
