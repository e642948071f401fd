"""DuckDB reference queries for the ``research`` jobs with exact results, using their default parameters."""

from rostrum.plans.common_sql import CODE_COLUMNS_SQL, RELEASE_CTE

# DuckDB lowercases each character independently, so handle the dotted capital I and final sigma before lower().
_WORDED = rf"""{RELEASE_CTE},
worded AS (
    SELECT *, [lower(regexp_replace(replace(w, 'İ', 'i' || chr(775)), '(\pL\pM*)Σ$', '\1ς'))
               FOR w IN regexp_extract_all(coalesce(text, ''), '[\pL\pM\p{{Nd}}]+')] AS words
    FROM release)"""

COUNTRY_YEAR_PANEL = f"""WITH {RELEASE_CTE},
active AS (
    SELECT country, year(date) AS year, count(DISTINCT url) AS urls, count(DISTINCT lower(executive)) AS executives
    FROM release WHERE date IS NOT NULL AND url IS NOT NULL GROUP BY ALL),
years AS (SELECT country, unnest(generate_series(min(year), max(year))) AS year FROM active GROUP BY country)
SELECT country, year::INT AS year, {CODE_COLUMNS_SQL}, coalesce(urls, 0) AS n_statements, coalesce(executives, 0) AS n_executives,
       lag(n_statements) OVER (PARTITION BY country ORDER BY year) AS prev_statements
FROM years JOIN country_codes USING (country) LEFT JOIN active USING (country, year)"""

REASSEMBLE_STATEMENTS = f"""WITH {RELEASE_CTE}
SELECT file_name, url, arg_min(date, row_id) AS date, arg_min(title, row_id) AS title,
       arg_min(executive, row_id) AS executive, arg_min(type, row_id) AS type, arg_min(language, row_id) AS language,
       count(*) AS n_fragments, coalesce(string_agg(text, chr(10) ORDER BY row_id), '') AS text
FROM release WHERE url IS NOT NULL GROUP BY file_name, url"""

STATEMENT_TYPE_ROLLUP = f"""WITH {RELEASE_CTE}
SELECT ['cell', 'file', 'kind', 'all'][grouping(f, k) + 1] AS level, coalesce(f, '') AS file_name,
       coalesce(k, '') AS kind, count(*) AS n_rows, count(DISTINCT url) AS n_statements,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars, count(*) / (SELECT count(*) FROM release) AS row_share
FROM (SELECT file_name AS f, coalesce(nullif(lower(trim(type, ' ')), ''), 'unknown') AS k, url, text FROM release)
GROUP BY CUBE (f, k)"""

EXECUTIVE_SPELLS = f"""WITH {RELEASE_CTE},
holders AS (
    SELECT file_name, date, name, count(DISTINCT url) AS n
    FROM (SELECT *, lower(trim(executive, ' ')) AS name FROM release)
    WHERE url IS NOT NULL AND date IS NOT NULL AND name <> '' GROUP BY file_name, date, name
    QUALIFY row_number() OVER (PARTITION BY file_name, date ORDER BY n DESC, name) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY date)
              - row_number() OVER (PARTITION BY file_name, name ORDER BY date) AS run
    FROM holders)
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY min(date)))::INT AS spell_no, name AS executive,
       min(date) AS first_date, max(date) AS last_date, count(*) AS n_days, sum(n)::BIGINT AS n_statements
FROM runs GROUP BY file_name, name, run"""

FILL_MISSING_EXECUTIVES = f"""WITH {RELEASE_CTE},
sources AS (
    FROM release WHERE executive IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, date ORDER BY row_id DESC) = 1)
SELECT r.row_id, r.file_name, r.date, s.executive, s.row_id AS source_row_id, (r.date - s.date)::INT AS days_since
FROM (FROM release WHERE executive IS NULL) r
ASOF LEFT JOIN sources s ON r.file_name = s.file_name AND r.date >= s.date"""

KEYWORD_TRENDS = f"""WITH {_WORDED},
counted AS (
    SELECT *, len([w FOR w IN words IF w = keyword]) AS hits
    FROM (SELECT *, unnest(['energy', 'security', 'trade', 'health', 'climate']) AS keyword FROM worded)
    WHERE lower(language) = 'english' AND date IS NOT NULL)
SELECT file_name, year(date)::INT AS year, keyword, sum(len(words))::BIGINT AS n_words, sum(hits)::BIGINT AS n_hits,
       count(DISTINCT url) FILTER (hits > 0) AS n_statements, 10000 * n_hits / n_words AS per_10k_words
FROM counted GROUP BY file_name, year, keyword HAVING n_words > 0"""

KEYWORD_IN_CONTEXT = f"""WITH {_WORDED}
SELECT row_id, i::INT AS word_no, file_name, url, date,
       coalesce(array_to_string(words[greatest(i - 5, 1):i - 1], ' '), '') AS left_context,
       coalesce(array_to_string(words[i + 1:i + 5], ' '), '') AS right_context
FROM (SELECT *, unnest([i FOR w, i IN words IF w = 'treaty']) AS i FROM worded)"""

DISTINCTIVE_TERMS = f"""WITH {_WORDED},
uses AS (
    SELECT file_name, executive, word, count(*) AS n_uses
    FROM (SELECT file_name, lower(trim(executive, ' ')) AS executive, unnest(words) AS word FROM worded)
    WHERE executive <> '' GROUP BY ALL),
scored AS (
    SELECT *, n_uses * ln(count(DISTINCT executive) OVER (PARTITION BY file_name)
                          / count(*) OVER (PARTITION BY file_name, word)) AS score
    FROM uses)
SELECT file_name, executive,
       (row_number() OVER (PARTITION BY file_name, executive ORDER BY round(score, 9) DESC, word))::INT AS place,
       word, n_uses, score
FROM scored WHERE score > 0 QUALIFY place <= 10"""

SEARCH_STATEMENTS = f"""WITH {_WORDED},
statements AS (SELECT file_name, url, sum(len(words)) AS size FROM worded WHERE url IS NOT NULL GROUP BY ALL),
totals AS (SELECT count(*) AS n, avg(size) AS mean_size FROM statements),
phrase_words AS (
    SELECT phrase, unnest(string_split(phrase, ' ')) AS word
    FROM (SELECT unnest(['energy prices', 'border security treaty', 'flood harvest']) AS phrase)),
uses AS (
    SELECT file_name, url, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM (SELECT file_name, url, unnest(words) AS word FROM worded WHERE url IS NOT NULL)
    GROUP BY file_name, url, word),
scored AS (
    SELECT phrase, file_name, url,
           sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM uses JOIN phrase_words USING (word) JOIN statements USING (file_name, url), totals GROUP BY ALL)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, file_name, url))::INT AS place,
       file_name, url, score
FROM scored QUALIFY place <= 20"""

COUNTRY_MENTIONS = rf"""WITH {RELEASE_CTE},
names AS (
    SELECT DISTINCT file_name AS mentioned_file, unnest([name_in_dataset] || coalesce(aliases, [])) AS name
    FROM country_catalog LEFT JOIN country_aliases USING (file_name)),
candidates AS MATERIALIZED (
    FROM release JOIN names ON contains(text, name) AND file_name <> mentioned_file
    WHERE length(name) > 2 AND url IS NOT NULL AND date IS NOT NULL)
SELECT file_name, mentioned_file, year(date)::INT AS year, count(DISTINCT row_id) AS n_rows,
       count(DISTINCT url) AS n_statements
FROM candidates
WHERE regexp_matches(text, '(^|[^\pL\pM\p{{Nd}}])' || regexp_escape(name) || '($|[^\pL\pM\p{{Nd}}])')
GROUP BY ALL"""

EXPORT_DOCUMENT_TERM_MATRIX = f"""WITH {_WORDED},
statements AS (
    SELECT file_name, url, coalesce(lower(arg_min(language, row_id)), '') AS language
    FROM release WHERE url IS NOT NULL GROUP BY ALL),
cells AS (
    SELECT file_name, url, language, word, count(*) AS n_uses
    FROM (SELECT file_name, url, unnest(words) AS word FROM worded) JOIN statements USING (file_name, url)
    GROUP BY ALL),
vocabulary AS (
    SELECT language, word, count(*) AS d, row_number() OVER (PARTITION BY language ORDER BY d DESC, word) AS term_no
    FROM cells GROUP BY language, word),
weighted AS (
    SELECT *, n_uses * ln(n / d) AS raw
    FROM cells JOIN vocabulary USING (language, word)
    JOIN (SELECT language, count(*) AS n FROM statements GROUP BY ALL) USING (language))
SELECT file_name, url, language, word, term_no, n_uses,
       coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY file_name, url)), 0), 0) AS weight
FROM weighted"""

COUNTRY_PAIR_SIMILARITY = f"""WITH {_WORDED},
counts AS (
    SELECT language, year, file_name, word, count(*) AS n
    FROM (SELECT lower(language) AS language, year(date)::INT AS year, file_name, unnest(words) AS word FROM worded)
    WHERE language IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
weights AS (
    SELECT *, n * ln(count(DISTINCT (year, file_name)) OVER (PARTITION BY language)
                     / count(*) OVER (PARTITION BY language, word)) AS weight
    FROM counts),
profiles AS (SELECT language, year, file_name, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY ALL),
pairs AS (
    SELECT language, year, a.file_name AS file_a, b.file_name AS file_b, a.norm * b.norm AS norms
    FROM profiles a JOIN profiles b USING (language, year) WHERE a.file_name < b.file_name),
shared AS (
    SELECT language, year, a.file_name AS file_a, b.file_name AS file_b, count(*) AS n, sum(a.weight * b.weight) AS dot
    FROM weights a JOIN weights b USING (language, year, word) GROUP BY ALL)
SELECT language, year, file_a, file_b, coalesce(n, 0) AS n_shared_words,
       coalesce(dot / nullif(norms, 0), 0) AS similarity
FROM pairs LEFT JOIN shared USING (language, year, file_a, file_b)"""
