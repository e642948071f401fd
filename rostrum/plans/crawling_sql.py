"""DuckDB reference queries for the ``crawling`` jobs that do not parse HTML, using default parameters."""

from rostrum.plans.common_sql import FETCHES_CTE, HOST_EXPR

_ROBOTS = rf"""
robots_lines AS (
    SELECT host, generate_subscripts(lines, 1) AS line_no, split_part(unnest(lines), '#', 1) AS line
    FROM (SELECT host, string_split_regex(robots_txt, '\r\n|\r|\n') AS lines FROM robots_files)),
directives AS (
    SELECT host, line_no, lower(trim(split_part(line, ':', 1), E' \t')) AS field,
           trim(substr(line, strpos(line, ':') + 1), E' \t') AS value,
           field = 'user-agent' AND lag(field, 1, '') OVER (PARTITION BY host ORDER BY line_no) <> 'user-agent' AS opens
    FROM robots_lines WHERE contains(line, ':') AND field IN ('user-agent', 'allow', 'disallow', 'crawl-delay')),
addressed AS (
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY line_no) AS group_no FROM directives)
    QUALIFY bool_or(field = 'user-agent' AND value = '*') OVER (PARTITION BY host, group_no)),
delays AS (
    SELECT host, max(try_cast(value AS DOUBLE)) AS delay FROM addressed
    WHERE field = 'crawl-delay' AND regexp_full_match(value, '\d+(\.\d+)?') GROUP BY host),
rules AS (
    SELECT host, strlen(value) AS size, field = 'allow' AS allows,
           regexp_replace(replace(regexp_escape(value), '\*', '.*'), '\\\$$', '$') AS regex
    FROM addressed WHERE field IN ('allow', 'disallow') AND value <> ''),
located AS (
    SELECT queue_id, url, {HOST_EXPR} AS host, regexp_extract(url, '^https?://[^/?#]*([^#]*)', 1) AS written,
           if(starts_with(written, '/'), written, '/' || written) AS target
    FROM link_queue),
permissions AS (
    SELECT queue_id, url, l.host, coalesce(arg_max(allows, (size, allows)) FILTER (size IS NOT NULL), true) AS allowed
    FROM located l LEFT JOIN rules r ON l.host = r.host AND regexp_matches(target, '(?s)^' || regex) GROUP BY ALL)"""

LISTING_URLS = """
SELECT site_id, page_no::INT AS page_no, prefix || page_no || suffix AS url
FROM (SELECT *, unnest(generate_series(first_page, last_page)) AS page_no FROM crawl_sites)"""

TRIAL_BATCH = """
SELECT queue_id, site_id, (row_number() OVER (PARTITION BY site_id ORDER BY queue_id))::INT AS link_no, url
FROM link_queue WHERE site_id IS NOT NULL QUALIFY link_no <= 5"""

ATTACH_PAGES = f"""WITH {FETCHES_CTE}
SELECT queue_id, url, fetch_id, fetched_at, html, (SELECT count(*) FROM fetches f WHERE f.url = q.url) AS n_attempts
FROM link_queue q LEFT JOIN current_pages USING (url)"""

ROBOTS_POLICY = f"""WITH {_ROBOTS}
SELECT queue_id, host, if(host IS NULL, NULL, allowed) AS allowed,
       if(host IS NULL, NULL, coalesce(delay, 5)) AS crawl_delay
FROM permissions LEFT JOIN delays USING (host)"""

CRAWL_SCHEDULE = f"""WITH {FETCHES_CTE}, {_ROBOTS},
due AS (
    SELECT url, host, min(queue_id) AS first_id FROM permissions ANTI JOIN current_pages USING (url)
    WHERE allowed AND host IS NOT NULL GROUP BY ALL)
SELECT url, host, row_number() OVER (PARTITION BY host ORDER BY first_id) AS turn,
       greatest(coalesce(delay, 5), 5) AS delay_s, (turn - 1) * delay_s AS start_s
FROM due LEFT JOIN delays USING (host)"""

CRAWL_DELAY_BREACHES = f"""WITH {FETCHES_CTE}, {_ROBOTS},
gaps AS (
    SELECT host, (micros - lag(micros) OVER (PARTITION BY host ORDER BY micros, fetch_id)) / 1e6 AS gap
    FROM (SELECT {HOST_EXPR} AS host, epoch_us(fetched_at) AS micros, fetch_id FROM fetches) WHERE host IS NOT NULL)
SELECT host, coalesce(delay, 5) AS delay_s, count(*) AS n_fetches,
       count(*) FILTER (gap < coalesce(delay, 5)) AS n_breaches, min(gap) AS min_gap_s
FROM gaps LEFT JOIN delays USING (host) GROUP BY ALL"""

RESOLVE_REDIRECTS = f"""WITH RECURSIVE {FETCHES_CTE},
latest AS (FROM fetches QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1),
moves AS (SELECT url, redirect_to FROM latest WHERE status IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL),
chains AS (
    SELECT url, redirect_to AS reached, [url] AS passed FROM moves
    UNION ALL
    SELECT c.url, m.redirect_to, passed || [reached]
    FROM chains c JOIN moves m ON m.url = reached WHERE NOT list_contains(passed, reached)),
ends AS (FROM chains WHERE reached NOT IN (SELECT url FROM moves))
SELECT m.url, CASE WHEN reached IS NULL THEN 'loop' WHEN l.url IS NULL THEN 'unfetched' ELSE 'resolved' END AS outcome,
       reached AS final_url, len(passed)::INT AS n_hops, l.status AS final_status
FROM moves m LEFT JOIN ends e ON e.url = m.url LEFT JOIN latest l ON l.url = reached"""
