"""DuckDB reference queries for the ``publishing`` jobs, using their default parameters."""

from rostrum.functions.dates import MONTH_NAMES
from rostrum.plans.common_sql import (
    CODE_COLUMNS_SQL,
    DELIVERED_RECORDS_CTE,
    DELIVERIES_CTE,
    PUBLISHED_COLUMNS_SQL,
    RELEASE_CTE,
)

_MONTHS = " ".join(MONTH_NAMES).split()

_DATED_RECORDS = rf"""{DELIVERED_RECORDS_CTE},
trimmed AS (SELECT *, trim(raw_date, E' \t\n\f\r') AS d, string_split(d, ' ') AS part FROM records),
dated AS (
    SELECT *, try_cast(
        CASE WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\d') THEN d
             WHEN regexp_full_match(d, '\d\d? [^ ]+ \d{{4}}')
             THEN part[3] || '-' || ((list_position({_MONTHS}, lower(part[2])) - 1) % 12 + 1) || '-' || part[1]
        END AS DATE) AS date, year(date)::INT AS year_of_statement, NULL::VARCHAR AS file
    FROM trimmed)"""

PUBLISH_RELEASE = """
SELECT version, if(grouping(file_name) = 0, 'file', 'full') AS scope, coalesce(file_name, '') AS file_name,
       count(*) AS n_rows, count(DISTINCT url) AS n_urls, coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
       min(date) AS first_date, max(date) AS last_date
FROM statement_rows s GROUP BY GROUPING SETS ((version, s.file_name), (version))"""

EXPORT_FLAT_RELEASE = f"""WITH {RELEASE_CTE}
SELECT coalesce(file_name, 'full') || '.parquet' AS asset, count(*) AS n_rows,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars
FROM release GROUP BY ROLLUP (file_name)"""

UPSERT_RELEASE = f"""WITH {RELEASE_CTE}, {_DATED_RECORDS},
incoming AS (FROM dated SEMI JOIN newest USING (delivery_id) LEFT JOIN country_codes USING (country))
SELECT file_name, record_no AS para_no,
       if(EXISTS (FROM release r WHERE r.file_name = i.file_name AND r.url = i.url), 'updated', 'inserted') AS origin,
       {PUBLISHED_COLUMNS_SQL}
FROM incoming i
UNION ALL
SELECT file_name, (row_number() OVER (PARTITION BY file_name, url ORDER BY row_id))::INT, 'kept', {PUBLISHED_COLUMNS_SQL}
FROM release ANTI JOIN incoming USING (file_name, url)"""

ACCEPT_DELIVERIES = f"""WITH {DELIVERIES_CTE},
checked AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN 'failed'
                   WHEN coalesce(url, '') = '' THEN 'no_url'
                   WHEN NOT EXISTS (FROM country_catalog c WHERE c.file_name = d.file_name) THEN 'unknown_file'
                   WHEN NOT filled THEN 'empty_field'
                   WHEN NOT fits THEN 'misaligned' END AS fault
    FROM deliveries d),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, url, fault ORDER BY scraped_at DESC, delivery_id DESC) AS age
    FROM checked)
SELECT delivery_id, coalesce(fault, if(age = 1, 'accepted', 'superseded')) AS verdict,
       if(verdict = 'accepted', n, 0)::INT AS n_records
FROM ranked"""

ASSEMBLE_RECORDS = f"""WITH {DELIVERED_RECORDS_CTE}
SELECT delivery_id, record_no, text, title, raw_date AS date, url FROM records"""

CONFORM_STATEMENTS = f"""WITH {_DATED_RECORDS}
SELECT delivery_id, record_no, {PUBLISHED_COLUMNS_SQL} FROM dated LEFT JOIN (FROM country_codes LIMIT 0) USING (country)"""

ATTACH_COUNTRY_CODES = f"""
SELECT DISTINCT delivery_id, url, d.country, c.country IS NOT NULL AS matched, {CODE_COLUMNS_SQL}
FROM scrape_deliveries d LEFT JOIN country_codes c ON d.country = c.country"""

_USUAL_SPELLINGS = """(
    SELECT file_name, spelling,
           first(spelling) OVER (PARTITION BY file_name, lower(spelling) ORDER BY count(*) DESC, spelling) AS usual
    FROM (SELECT file_name, trim({0}, ' ') AS spelling FROM release) GROUP BY file_name, spelling) {0}s
  ON {0}s.file_name = r.file_name AND {0}s.spelling = trim(r.{0}, ' ')"""

_MENDED_CODES = ", ".join(
    f"if(book.country IS NULL, r.{name}, book.{name}) AS {name}"
    for name in CODE_COLUMNS_SQL.split(", ")
)
_N_CHANGES = " + ".join(
    f"(m.{name} IS DISTINCT FROM r.{name})::INT"
    for name in PUBLISHED_COLUMNS_SQL.split(", ")
)

PUBLISH_CORRECTED_RELEASE = f"""WITH {RELEASE_CTE},
names AS (
    SELECT file_name, min(name_in_dataset) AS name FROM country_catalog
    GROUP BY ALL HAVING count(DISTINCT name_in_dataset) = 1),
mended AS (
    SELECT r.row_id, r.file_name, coalesce(name, r.country) AS country, url, text, date, title,
           executives.usual AS executive, types.usual AS type, language, file, {_MENDED_CODES},
           year(date)::INT AS year_of_statement
    FROM release r LEFT JOIN names ON names.file_name = r.file_name
    LEFT JOIN country_codes book ON book.country = coalesce(name, r.country)
    LEFT JOIN {_USUAL_SPELLINGS.format("executive")}
    LEFT JOIN {_USUAL_SPELLINGS.format("type")})
SELECT m.*, {_N_CHANGES} AS n_changes FROM mended m JOIN release r ON m.row_id = r.row_id"""
