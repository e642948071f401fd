"""DuckDB expressions and common table expressions (CTEs) shared by the ``*_sql`` modules."""

from rostrum.schema import CODE_COLUMNS, PUBLISHED_COLUMNS

PUBLISHED_COLUMNS_SQL = ", ".join(PUBLISHED_COLUMNS)
CODE_COLUMNS_SQL = ", ".join(CODE_COLUMNS)

HOST_EXPR = "nullif(lower(regexp_extract(url, '^https?://([^/?#]*)', 1)), '')"

RELEASE_CTE = "release AS (SELECT * FROM statement_rows WHERE version = '1.0.0')"

# Catalog rows with a lowercased list of the country's name, abbreviation and aliases.
CATALOG_CTE = """catalog AS (
    SELECT file_name, lower(language) AS language,
           [lower(v) FOR v IN [name_in_dataset, abbr] || coalesce(aliases, []) IF v IS NOT NULL] AS names
    FROM country_catalog LEFT JOIN country_aliases USING (file_name))"""

CALLS_CTE = """calls AS (
    SELECT DISTINCT request_id, requested_at, caller, coalesce(version, '1.0.0') AS version,
           coalesce(full_release, false) AS is_full,
           [lower(v) FOR v IN coalesce(countries, []) IF v IS NOT NULL] AS countries,
           [lower(v) FOR v IN coalesce(languages, []) IF v IS NOT NULL] AS languages
    FROM load_requests)"""

CALL_FILES_CTE = f"""{CATALOG_CTE}, {CALLS_CTE},
matched AS (
    SELECT DISTINCT request_id, file_name
    FROM calls JOIN catalog
      ON (countries = [] OR list_has_any(countries, names)) AND (languages = [] OR list_contains(languages, language))
    WHERE NOT is_full AND len(countries || languages) > 0),
call_files AS (FROM matched UNION ALL SELECT request_id, 'full' FROM calls WHERE is_full)"""

# Deduplicated deliveries. ``n`` is the longest list's length; ``fits`` is true if every list's length divides it.
DELIVERIES_CTE = """deliveries AS (
    SELECT DISTINCT *, greatest(len(texts), len(titles), len(dates)) AS n,
           coalesce(len(texts) > 0 AND len(titles) > 0 AND len(dates) > 0, false) AS filled,
           CASE WHEN filled THEN n % len(texts) + n % len(titles) + n % len(dates) = 0 ELSE false END AS fits
    FROM scrape_deliveries)"""

DELIVERED_RECORDS_CTE = f"""{DELIVERIES_CTE},
records AS (
    SELECT * EXCLUDE (i), (i + 1)::INT AS record_no, texts[i % len(texts) + 1] AS text,
           titles[i % len(titles) + 1] AS title, dates[i % len(dates) + 1] AS raw_date
    FROM (SELECT *, unnest(range(n)) AS i FROM deliveries WHERE error IS NULL AND fits)),
newest AS (
    SELECT delivery_id FROM deliveries
    WHERE error IS NULL AND fits AND url IS NOT NULL AND file_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, url ORDER BY scraped_at DESC, delivery_id DESC) = 1)"""

FETCHES_CTE = """fetches AS (SELECT DISTINCT * FROM fetched_pages),
current_pages AS (
    FROM fetches WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""
