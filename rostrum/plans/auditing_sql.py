"""DuckDB reference queries for the exact (non-approximate) ``auditing`` jobs, using default parameters."""

from rostrum.plans.common_sql import PUBLISHED_COLUMNS_SQL, RELEASE_CTE
from rostrum.schema import CODE_COLUMNS, PUBLISHED_COLUMNS

PREVIEW_HEAD_AND_TAIL = """
WITH stacked AS (
    SELECT *, row_number() OVER (PARTITION BY version ORDER BY file_name, row_id) AS position,
           greatest(count(*) OVER (PARTITION BY version) - 5, 0) AS before_tail
    FROM statement_rows)
SELECT version, 'head' AS side, position::INT AS place, row_id, file_name, url, date, text
FROM stacked WHERE position <= 5
UNION ALL
SELECT version, 'tail', (position - before_tail)::INT, row_id, file_name, url, date, text
FROM stacked WHERE position > before_tail"""

RELEASE_DIFF = f"""
WITH statements AS (
    SELECT version, file_name, url, count(*) AS n, list(text ORDER BY row_id) AS texts,
           list(({PUBLISHED_COLUMNS_SQL}) ORDER BY row_id) AS content
    FROM statement_rows WHERE url IS NOT NULL GROUP BY version, file_name, url)
SELECT file_name, url,
       CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed'
            WHEN a.texts IS DISTINCT FROM b.texts THEN 'text_changed' ELSE 'metadata_changed' END AS change,
       coalesce(a.n, 0) AS n_old_rows, coalesce(b.n, 0) AS n_new_rows
FROM (FROM statements WHERE version = '0.10') a
FULL JOIN (FROM statements WHERE version = '1.0.0') b USING (file_name, url)
WHERE a.content IS DISTINCT FROM b.content"""

RELEASE_COLUMN_PROFILE = "\nUNION ALL\n".join(
    rf"""SELECT version, file_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(*) FILTER (trim({name}::VARCHAR, E' \t\r\n') = '') AS n_blank, count(DISTINCT {name}) AS n_distinct
FROM statement_rows GROUP BY version, file_name"""
    for name in PUBLISHED_COLUMNS
)

STATEMENT_CONFLICTS = """
WITH statements AS (
    SELECT version, file_name, url,
           [count(DISTINCT date), count(DISTINCT title), count(DISTINCT executive), count(DISTINCT type),
            count(*) FILTER (year_of_statement IS DISTINCT FROM year(date)),
            count(*) OVER (PARTITION BY version, url)] AS counts
    FROM statement_rows WHERE url IS NOT NULL GROUP BY version, file_name, url)
FROM (SELECT version, file_name, url,
             unnest(['date', 'title', 'executive', 'type', 'year', 'shared_url']) AS problem, unnest(counts) AS n
      FROM statements)
WHERE n > 1 OR (problem = 'year' AND n > 0)"""

CATALOG_RELEASE_AUDIT = """
WITH released AS (
    SELECT version, file_name, coalesce(lower(language), '') AS language, count(*) AS n
    FROM statement_rows GROUP BY ALL),
listed AS (SELECT DISTINCT file_name, lower(language) AS language, true AS is_listed FROM country_catalog),
pairs AS (
    SELECT version, file_name, language FROM released
    UNION SELECT version, file_name, language FROM (SELECT DISTINCT version FROM released), listed)
SELECT version, file_name, language, coalesce(n, 0) AS n_rows,
       CASE WHEN file_name NOT IN (SELECT file_name FROM listed) THEN 'file_not_catalogued'
            WHEN file_name NOT IN (SELECT file_name FROM released r WHERE r.version = p.version)
            THEN 'file_not_released'
            WHEN is_listed IS NULL THEN 'language_not_catalogued'
            WHEN n IS NULL THEN 'language_not_released' ELSE 'ok' END AS finding
FROM pairs p LEFT JOIN released USING (version, file_name, language) LEFT JOIN listed USING (file_name, language)"""

COUNTRY_CODE_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT version, s.country, '{name}' AS code_name, s.{name}::VARCHAR AS found, c.{name}::VARCHAR AS expected,
       c.country IS NOT NULL AS listed, count(*) AS n_rows
FROM statement_rows s LEFT JOIN country_codes c ON s.country = c.country
WHERE s.country IS NOT NULL AND s.{name} IS DISTINCT FROM c.{name} GROUP BY ALL"""
    for name in CODE_COLUMNS
)

COVERAGE_GAPS = f"""WITH {RELEASE_CTE},
neighbours AS (
    SELECT file_name, lag(date) OVER (PARTITION BY file_name ORDER BY date) AS date_before, date AS date_after,
           (date_after - date_before)::INT AS gap_days
    FROM (SELECT DISTINCT file_name, date FROM release WHERE date IS NOT NULL))
SELECT *, (row_number() OVER (PARTITION BY file_name ORDER BY gap_days DESC, date_before))::INT AS gap_rank
FROM neighbours WHERE gap_days > 90"""

UNRELEASED_LINKS = f"""WITH {RELEASE_CTE}
SELECT url, min(queue_id) AS first_queue_id, count(*) AS n_entries,
       EXISTS (FROM statement_rows s WHERE s.url = q.url) AS in_other_release,
       EXISTS (FROM scrape_deliveries d WHERE d.url = q.url AND error IS NULL) AS delivered
FROM link_queue q ANTI JOIN release USING (url) WHERE url IS NOT NULL GROUP BY url"""

LABEL_SPELLING_VARIANTS = f"""WITH {RELEASE_CTE},
cells AS (
    SELECT file_name, unnest(['country', 'executive', 'type', 'language']) AS column_name,
           unnest([country, executive, type, language]) AS value
    FROM release),
spellings AS (SELECT *, count(*) AS n_rows FROM cells WHERE trim(value, ' ') <> '' GROUP BY ALL)
SELECT file_name, column_name, value, first(value) OVER same_label AS usual, n_rows FROM spellings
WINDOW same_label AS (PARTITION BY file_name, column_name, lower(trim(value, ' ')) ORDER BY n_rows DESC, value)
QUALIFY value <> usual"""

SOURCE_LINK_STATUS = f"""WITH {RELEASE_CTE},
latest AS (FROM fetched_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT DISTINCT file_name, url,
       CASE WHEN fetch_id IS NULL THEN 'unchecked' WHEN status = 200 THEN 'live'
            WHEN status IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL THEN 'moved'
            WHEN status IN (404, 410) THEN 'gone' ELSE 'failing' END AS state,
       fetched_at AS checked_at, if(state = 'moved', redirect_to, NULL) AS moved_to
FROM release LEFT JOIN latest USING (url) WHERE url IS NOT NULL"""
