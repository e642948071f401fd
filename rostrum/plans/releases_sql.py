"""DuckDB reference queries for the ``releases`` jobs, using their default parameters."""

_RELEASES = """
polls AS (
    SELECT DISTINCT listing_id, repo, fetched_at,
           try_cast(releases_json AS JSON) AS items, try_cast(latest_json AS JSON) AS latest
    FROM release_listings),
readable AS (
    SELECT *, if(json_type(latest, '$.tag_name') = 'VARCHAR', latest ->> '$.tag_name', NULL) AS published_tag,
           row_number() OVER (PARTITION BY repo ORDER BY fetched_at DESC, listing_id DESC) AS age
    FROM polls WHERE json_type(items) = 'ARRAY'),
elements AS (
    SELECT *, unnest(items -> '$[*]') AS item, generate_subscripts(items -> '$[*]', 1)::INT AS release_no
    FROM readable),
releases AS (
    SELECT *, coalesce(item ->> 'name', '') AS release_name, coalesce(item ->> 'tag_name', '') AS tag_name,
           if(json_type(item, '$.id') IN ('BIGINT', 'UBIGINT'), try_cast(item ->> 'id' AS BIGINT), NULL) AS release_id,
           coalesce((item -> 'draft') = 'true', false) AS draft
    FROM elements WHERE json_type(item) = 'OBJECT')"""

LIST_RELEASES = f"""WITH {_RELEASES}
SELECT listing_id, release_no, split_part(repo, '/', 1) AS owner, substr(repo, length(owner) + 2) AS repo_name,
       release_name, release_id, coalesce(item ->> 'body', '') AS release_body, tag_name, draft,
       coalesce(tag_name = published_tag, false) AS latest,
       coalesce(item ->> 'created_at', '') AS created_at, coalesce(item ->> 'published_at', '') AS published_at,
       coalesce(item ->> 'html_url', '') AS html_url, coalesce(item ->> 'upload_url', '') AS upload_url,
       coalesce(json_array_length(item, '$.assets'), 0)::INT AS n_assets
FROM releases"""

LATEST_RELEASE_PER_REPO = f"""WITH {_RELEASES}
SELECT p.repo, listing_id, count(release_no)::INT AS n_releases, (count(*) FILTER (draft))::INT AS n_drafts,
       arg_min(tag_name, release_no) FILTER (tag_name = p.published_tag) AS latest_tag,
       arg_min(release_name, release_no) FILTER (tag_name = p.published_tag) AS latest_name
FROM readable p LEFT JOIN releases USING (listing_id) WHERE p.age = 1 GROUP BY ALL"""

RELEASE_HISTORY = f"""WITH {_RELEASES},
sightings AS (
    FROM releases WHERE release_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, release_id ORDER BY release_no) = 1)
SELECT repo, release_id, arg_min(release_name, age) AS release_name, count(*) AS n_listings,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
       min(fetched_at) FILTER (NOT draft) AS first_public_at, min(age) > 1 AS withdrawn
FROM sightings GROUP BY repo, release_id"""

RELEASE_ASSET_CHECK = f"""WITH {_RELEASES},
wanted AS (
    SELECT list_sort(list_distinct(list(file_name || '.parquet') || ['full.parquet'])) AS expected
    FROM country_catalog),
compared AS (
    SELECT *, list_distinct(coalesce(item ->> '$.assets[*].name', [])) AS present,
           [name FOR name IN expected IF NOT list_contains(present, name)] AS absent
    FROM releases, wanted WHERE age = 1)
SELECT repo, release_no, release_name, len(absent)::INT AS n_missing,
       len([name FOR name IN present IF NOT list_contains(expected, name)])::INT AS n_unexpected,
       coalesce(array_to_string(absent, ','), '') AS missing
FROM compared"""

INVALID_REQUEST_VERSIONS = f"""WITH {_RELEASES}
SELECT DISTINCT request_id, coalesce(version, '1.0.0') AS version FROM load_requests
WHERE coalesce(version, '1.0.0') NOT IN (
    SELECT release_name FROM releases WHERE age = 1 AND repo = 'velmora-archive/statement-corpus')"""
