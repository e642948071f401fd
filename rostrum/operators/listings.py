"""Parse stored responses from a code host's release API: a JSON array of releases and a JSON object for the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_like,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from rostrum.functions.lists import with_pushdown_barrier, length, drop_nulls
from rostrum.operators.catalog import Catalog
from rostrum.operators.skew import latest_per_key, lookup_join
from rostrum.schema import FULL_FILE

RELEASE_SCHEMA = (
    "id bigint, name string, body string, tag_name string, draft boolean, created_at string, "
    "published_at string, html_url string, upload_url string, assets array<string>"
)

POLL_ORDER = ("fetched_at", "listing_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An object-like string starts like a JSON object and is not the value of a key. The regex scans token by token.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_OBJECT_LIKE_STRING_START = r'"(?:\s|\\[nrt]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB])'
_VALID_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_UP_TO_OBJECT_LIKE_STRING = rf'\G((?:[^":]++|:\s*+(?:"{_STRING_CONTENT}")?+|(?!{_OBJECT_LIKE_STRING_START})"{_STRING_CONTENT}")*+)(?:("){_VALID_STRING_CONTENT}")?'


def _parse_strict_json(json_col: Column | str, data_type: str) -> Column:
    """Parse a string containing exactly one JSON value of type ``data_type``; return null otherwise.

    ``from_json`` ignores trailing content after the first value, so the input is parsed as the first element of an array.
    """
    items = from_json(
        concat(lit("["), json_col, lit(",null]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS,
    )
    return get(
        transform(
            array(items), lambda parsed: when(array_size(parsed) == 2, parsed[0])
        ),
        0,
    )


def _blank_object_like_strings(json_col: str) -> Column:
    """Replace JSON strings that could be mistaken for objects with empty strings.

    Elements are parsed as strings to isolate malformed ones, which strips the quotes from actual string elements.
    """
    sanitized = regexp_replace(json_col, _UP_TO_OBJECT_LIKE_STRING, "$1$2$2")
    return when(
        regexp_like(json_col, lit(_OBJECT_LIKE_STRING_START)), sanitized
    ).otherwise(col(json_col))


def _null_to_empty(field: Column) -> Column:
    return coalesce(field, lit(""))


def parse_listings(listings: DataFrame) -> DataFrame:
    """Parse the JSON columns into ``elements`` (the array items as strings, null if malformed) and ``latest_tag``."""
    tag = from_json(
        _parse_strict_json(_blank_object_like_strings("latest_json"), "string"),
        "tag_name variant",
    )["tag_name"]
    return listings.select(
        "listing_id",
        "repo",
        "fetched_at",
        with_pushdown_barrier(
            _parse_strict_json(
                _blank_object_like_strings("releases_json"), "array<string>"
            )
        ).alias("elements"),
        when(schema_of_variant(tag) == "STRING", tag.cast("string")).alias(
            "latest_tag"
        ),
    )


def _parse_release(element: Column) -> Column:
    """Parse an element into a release struct, or null if it is not an object. A malformed element affects no others."""
    return when(element.startswith("{"), from_json(element, RELEASE_SCHEMA))


def _explode_releases(parsed_listings: DataFrame) -> DataFrame:
    """Return one row per JSON object in each listing, with its position ``release_no`` and a ``release`` struct."""
    items = parsed_listings.select(
        "*", posexplode("elements").alias("index", "element")
    )
    return items.filter(col("element").startswith("{")).select(
        "listing_id",
        "repo",
        "fetched_at",
        "latest_tag",
        (col("index") + 1).alias("release_no"),
        _parse_release(col("element")).alias("release"),
    )


def get_current_listings(listings: DataFrame) -> DataFrame:
    """Return the latest successfully parsed listing for each repository."""
    return latest_per_key(
        parse_listings(listings).filter(col("elements").isNotNull()),
        ["repo"],
        POLL_ORDER,
    )


def flatten_releases(listings: DataFrame) -> DataFrame:
    """Return one row per listing and release, with defaults for missing fields, an asset count and a ``latest`` flag."""
    release = col("release")
    tag = _null_to_empty(release["tag_name"])
    return _explode_releases(parse_listings(listings.distinct())).select(
        "listing_id",
        "release_no",
        substring_index("repo", "/", 1).alias("owner"),
        regexp_extract("repo", "(?s)/(.*)", 1).alias("repo_name"),
        _null_to_empty(release["name"]).alias("release_name"),
        release["id"].alias("release_id"),
        _null_to_empty(release["body"]).alias("release_body"),
        tag.alias("tag_name"),
        coalesce(release["draft"], lit(False)).alias("draft"),
        tag.eqNullSafe(col("latest_tag")).alias("latest"),
        *(
            _null_to_empty(release[name]).alias(name)
            for name in ("created_at", "published_at", "html_url", "upload_url")
        ),
        length(release["assets"]).alias("n_assets"),
    )


def find_listing_problems(listings: DataFrame) -> DataFrame:
    """Return listings that yield no releases, with ``problem`` set to ``unreadable`` or ``empty``."""
    has_release = exists(
        "elements", lambda element: coalesce(element.startswith("{"), lit(False))
    )
    problem = (
        when(col("elements").isNull(), "unreadable")
        .when(~has_release, "empty")
        .alias("problem")
    )
    classified = parse_listings(listings).select(
        "listing_id", "repo", "fetched_at", problem
    )
    return classified.dropna(subset="problem").distinct()


def get_listed_versions(listings: DataFrame, repo: str) -> DataFrame:
    """Return a repository's currently listed release names, including drafts, as a ``version`` column."""
    current_listings = get_current_listings(listings.filter(col("repo") == repo))
    return _explode_releases(current_listings).select(
        _null_to_empty(col("release.name")).alias("version")
    )


def get_latest_releases(listings: DataFrame) -> DataFrame:
    """Return each repository's current release and draft counts and the release marked as latest."""
    current_listings = get_current_listings(listings).withColumn(
        "releases", array_compact(transform("elements", _parse_release))
    )
    latest = get(
        F.filter(
            "releases",
            lambda release: _null_to_empty(release["tag_name"]) == col("latest_tag"),
        ),
        0,
    )
    return current_listings.select(
        "repo",
        "listing_id",
        array_size("releases").alias("n_releases"),
        array_size(F.filter("releases", lambda release: release["draft"])).alias(
            "n_drafts"
        ),
        when(latest.isNotNull(), col("latest_tag")).alias("latest_tag"),
        when(latest.isNotNull(), _null_to_empty(latest["name"])).alias("latest_name"),
    )


def compute_release_lifetimes(listings: DataFrame) -> DataFrame:
    """Return when each release was first seen, last seen and first seen as a non-draft, and whether it was withdrawn."""
    valid_listings = parse_listings(listings).filter(col("elements").isNotNull())
    poll_key = struct(*POLL_ORDER)
    snapshots = (
        _explode_releases(valid_listings)
        .select(
            "repo",
            *POLL_ORDER,
            "release_no",
            "release.id",
            "release.name",
            "release.draft",
        )
        .withColumnRenamed("id", "release_id")
        .filter(col("release_id").isNotNull())
        .groupBy("release_id", "repo", *POLL_ORDER)
        .agg(min_by(struct("name", "draft"), "release_no").alias("release"))
    )
    lifetimes = snapshots.groupBy("release_id", "repo").agg(
        max_by(_null_to_empty(col("release.name")), poll_key).alias("release_name"),
        count("*").alias("n_listings"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max(poll_key).alias("last_seen"),
        F.min(when(~col("release.draft").eqNullSafe(True), col("fetched_at"))).alias(
            "first_public_at"
        ),
    )
    last_polls = valid_listings.groupBy("repo").agg(F.max(poll_key).alias("last_poll"))
    return lookup_join(lifetimes, last_polls, ["repo"]).select(
        "repo",
        "release_id",
        "release_name",
        "n_listings",
        "first_seen_at",
        col("last_seen.fetched_at").alias("last_seen_at"),
        "first_public_at",
        (col("last_seen") != col("last_poll")).alias("withdrawn"),
    )


def check_assets(listings: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare the assets of every currently listed release with the files the loader expects."""
    # Collecting the catalog's files into one array is fine: a release without assets reports them all in one value anyway.
    files = array_union(collect_set("file_name"), array(lit(FULL_FILE)))
    expected = catalog.entries.agg(
        sort_array(transform(files, lambda name: concat(name, lit(".parquet"))))
    )
    asset_names = transform(
        "release.assets", lambda asset: from_json(asset, "name string")["name"]
    )
    releases = _explode_releases(get_current_listings(listings)).withColumns(
        {"expected": expected.scalar(), "present": drop_nulls(asset_names)}
    )
    missing = array_except("expected", "present")
    return releases.select(
        "repo",
        "release_no",
        _null_to_empty(col("release.name")).alias("release_name"),
        array_size(missing).alias("n_missing"),
        array_size(array_except("present", "expected")).alias("n_unexpected"),
        array_join(missing, ",").alias("missing"),
    )
