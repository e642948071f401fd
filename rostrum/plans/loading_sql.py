"""DuckDB reference queries for the ``loading`` jobs, using their default parameters."""

from rostrum.plans.common_sql import (
    CALL_FILES_CTE,
    CALLS_CTE,
    CATALOG_CTE,
    PUBLISHED_COLUMNS_SQL,
    RELEASE_CTE,
)

_ROWS = f"WITH {RELEASE_CTE}, {CATALOG_CTE} SELECT row_id, file_name, {PUBLISHED_COLUMNS_SQL} FROM release"

LOAD_FULL_RELEASE = _ROWS

LOAD_BY_COUNTRY = f"""{_ROWS}
WHERE file_name IN (
    SELECT file_name FROM catalog
    WHERE list_has_any(names, ['xv', 'upv', 'great ardwyn', 'montclave', 'zrv', 'são virel']))"""

LOAD_BY_LANGUAGE = f"""{_ROWS}
WHERE file_name IN (SELECT file_name FROM catalog WHERE language IN ('english', 'german'))"""

LOAD_BY_COUNTRY_AND_LANGUAGE = f"""{_ROWS}
WHERE file_name IN (
    SELECT file_name FROM catalog
    WHERE list_has_any(names, ['xt', 'montclave', 'hlm']) AND language IN ('hindi', 'french'))"""

LOAD_EXACT_LANGUAGE = f"""{_ROWS}
WHERE file_name IN (SELECT file_name FROM catalog WHERE language IN ('hindi', 'spanish'))
  AND lower(language) IN ('hindi', 'spanish')"""

LOAD_PINNED_VERSION = f"""WITH {CATALOG_CTE}
SELECT row_id, version, file_name, {PUBLISHED_COLUMNS_SQL} FROM statement_rows
WHERE version = '0.10'
  AND file_name IN (SELECT file_name FROM catalog WHERE list_has_any(names, ['velmora', 'teshkara', 'ntv']))"""

LOAD_CACHED_SELECTION = f"""WITH {RELEASE_CTE}, {CATALOG_CTE},
loaded AS (FROM release WHERE file_name IN (SELECT file_name FROM catalog WHERE language = 'spanish'))
SELECT summary, value, count(*) AS n_rows, count(DISTINCT url) AS n_urls
FROM (SELECT url, unnest(['file_name', 'executive', 'type']) AS summary, unnest([file_name, executive, type]) AS value
      FROM loaded)
GROUP BY ALL"""

COUNTRY_YEAR_COVERAGE = f"""WITH {RELEASE_CTE}, {CATALOG_CTE}
SELECT country, year(date)::INT AS year, count(DISTINCT url) AS n_statements, count(*) AS n_paragraphs,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM release
WHERE file_name IN (SELECT file_name FROM catalog WHERE list_has_any(names, ['xv', 'great ardwyn', 'montclave']))
GROUP BY ALL"""

COUNTRY_DICTIONARY = """WITH alias_rows AS (SELECT file_name, unnest(aliases) AS alias FROM country_aliases)
SELECT file_name, lower(language) AS language, lower(abbr) AS abbr, lower(name_in_dataset) AS name_in_dataset
FROM country_catalog
UNION ALL
SELECT file_name, lower(language), lower(if(length(alias) = 2, alias, abbr)),
       lower(if(length(alias) = 2, name_in_dataset, alias))
FROM country_catalog JOIN alias_rows USING (file_name) WHERE alias IS NOT NULL"""

CATALOG_VALID_VALUES = f"""SELECT DISTINCT field, value
FROM (SELECT unnest(['name', 'abbr', 'language']) AS field, unnest([name_in_dataset, abbr, language]) AS value
      FROM ({COUNTRY_DICTIONARY}))"""

_VERDICTS = f"""{CALL_FILES_CTE},
known AS (SELECT flatten(list(names)) AS known_countries, list(language) AS known_languages FROM catalog),
verdicts AS (
    SELECT request_id, version, is_full,
           [v FOR v IN countries IF NOT list_contains(known_countries, v)] AS bad_countries,
           [v FOR v IN languages IF NOT list_contains(known_languages, v)] AS bad_languages,
           CASE WHEN NOT is_full AND len(countries || languages) = 0 THEN 'no_selector'
                WHEN len(bad_countries) > 0 THEN 'bad_country'
                WHEN len(bad_languages) > 0 THEN 'bad_language'
                WHEN request_id NOT IN (SELECT request_id FROM call_files) THEN 'no_match'
                ELSE 'ok' END AS verdict
    FROM calls, known)"""

VALIDATE_LOAD_REQUESTS = f"""WITH {_VERDICTS}
SELECT request_id, verdict,
       CASE verdict WHEN 'bad_country' THEN array_to_string(bad_countries, '|')
                    WHEN 'bad_language' THEN array_to_string(bad_languages, '|') END AS invalid_values
FROM verdicts"""

RESOLVE_REQUEST_FILES = f"""WITH {CALL_FILES_CTE}
SELECT request_id, file_name, 'releases/' || version || '/' || file_name || '.parquet' AS path
FROM call_files JOIN calls USING (request_id)"""

INVALID_REQUEST_VALUES = f"""WITH {CATALOG_CTE}, {CALLS_CTE},
asked AS (
    SELECT request_id, 'country' AS field, unnest(countries) AS value FROM calls
    UNION SELECT request_id, 'language', unnest(languages) FROM calls),
known AS (
    SELECT 'country' AS field, unnest(names) AS value FROM catalog UNION SELECT 'language', language FROM catalog)
SELECT *, count(*) OVER (PARTITION BY field, value) AS n_requests FROM asked ANTI JOIN known USING (field, value)"""

SUGGEST_REQUEST_CORRECTIONS = rf"""
WITH mistakes AS (
    SELECT DISTINCT field, value, n_requests, trim(value, E' \t\n\f\r') AS typed FROM ({INVALID_REQUEST_VALUES})),
accepted AS (SELECT if(field = 'language', field, 'country') AS side, value AS meant FROM ({CATALOG_VALID_VALUES}))
SELECT field, value, n_requests, first(meant ORDER BY meant <> typed, meant) AS suggestion
FROM mistakes LEFT JOIN accepted ON side = field AND (meant = typed OR length(meant) > 3 AND list_bool_or([
    left(typed, i) = left(meant, i)
    AND (typed[i + 2:] IN (meant[i + 1:], meant[i + 2:]) OR typed[i + 1:] = meant[i + 2:])
    FOR i IN range(length(meant) + 1)]))
GROUP BY ALL"""

SERVE_LOAD_REQUESTS = f"""WITH {_VERDICTS},
files AS (SELECT version, file_name, count(*) AS n, sum(length(text)) AS chars FROM statement_rows GROUP BY ALL)
SELECT request_id, version, count(*) AS n_files, sum(n)::BIGINT AS n_rows, coalesce(sum(chars), 0)::BIGINT AS n_chars
FROM verdicts v JOIN files f USING (version)
WHERE verdict = 'ok'
  AND (is_full OR EXISTS (FROM matched m WHERE m.request_id = v.request_id AND m.file_name = f.file_name))
GROUP BY ALL"""
