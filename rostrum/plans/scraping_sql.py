"""DuckDB reference query for the only job in ``scraping`` that does not parse HTML."""

PAGINATION_CUTOFF = """
WITH kept AS (
    FROM (SELECT DISTINCT * FROM table_captures)
    WINDOW earlier AS (PARTITION BY session_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY NOT failed AND NOT coalesce(bool_or(failed OR has_next IS NOT TRUE) OVER earlier, false))
SELECT session_id, page_no, url, captured_at, page_no = max(page_no) OVER (PARTITION BY session_id) AS is_last
FROM kept"""
