"""Apply the loader's validation and catalog lookups to a DataFrame of calls.

Calls are joined to the catalog map-side. Duplicate log rows are then removed by the aggregation each function
already performs, so no separate deduplication pass is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    left,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from rostrum.functions.lists import drop_nulls
from rostrum.functions.text import total_length, trim_whitespace
from rostrum.operators.catalog import Catalog, asset_path
from rostrum.operators.skew import lookup_join
from rostrum.schema import DEFAULT_VERSION, FULL_FILE
from rostrum.sources.workspace import materialize

TERM_KEY = ["field", "value"]

# Almost any short string is one edit away from some code, so codes are excluded from fuzzy matching.
MAX_CODE_LENGTH = 3


def normalize_calls(requests: DataFrame) -> DataFrame:
    """Fill in the loader's defaults, lowercase ``countries`` and ``languages``, and drop their null elements."""
    normalized_arrays = {
        name: transform(drop_nulls(name), lower) for name in ("countries", "languages")
    }
    return requests.withColumns(normalized_arrays).fillna(
        {"version": DEFAULT_VERSION, "full_release": False, "use_cache": True}
    )


def _explode_requested_values(requests: DataFrame) -> DataFrame:
    """Explode each call into one row per requested ``value``, with its ``field`` and its index in ``place``.

    A call with no countries or languages produces one row with a null value.
    """
    values = posexplode_outer(concat("countries", "languages")).alias("place", "value")
    field = when(col("place") < array_size("countries"), "country").otherwise(
        "language"
    )
    return normalize_calls(requests).select("*", values).withColumn("field", field)


def _filter_unknown_values(requests: DataFrame, catalog: Catalog) -> DataFrame:
    return (
        _explode_requested_values(requests)
        .filter(col("value").isNotNull())
        .join(catalog.terms(), TERM_KEY, "left_anti")
    )


def _language_is_accepted() -> Column:
    """Return whether a call's ``languages`` filter is empty or contains the joined catalog row's language."""
    return (array_size("languages") == 0) | array_contains("languages", col("language"))


def validate_calls(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate calls against the catalog, returning one row per call with its ``version`` and ``verdict``.

    The verdict is the first failure among ``no_selector``, ``bad_country``, ``bad_language`` and ``no_match``, or
    ``ok`` if all checks pass.
    """
    matched = _explode_requested_values(requests).join(
        catalog.terms().drop("file_name").distinct(), TERM_KEY, "left"
    )
    is_full_release = col("full_release")
    is_country = col("field") == "country"
    has_value = col("value").isNotNull()
    is_unknown = col("language").isNull()
    matches_file = (
        is_full_release
        | (array_size("countries") == 0)
        | (is_country & _language_is_accepted())
    )
    verdict = (
        when(~bool_or(is_full_release | has_value), "no_selector")
        .when(bool_or(has_value & is_unknown & is_country), "bad_country")
        .when(bool_or(has_value & is_unknown), "bad_language")
        .when(~bool_or(matches_file), "no_match")
        .otherwise("ok")
    )
    return matched.groupBy("request_id", "version").agg(verdict.alias("verdict"))


def validate_calls_with_details(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Like :func:`validate_calls`, but add the first failing field's ``invalid_values`` in request order, or null."""
    sorted_errors = sort_array(collect_set(struct("place", *TERM_KEY)))
    failures = (
        _filter_unknown_values(requests, catalog)
        .groupBy("request_id", "version")
        .agg(sorted_errors.alias("misses"))
    )
    first_field_errors = F.filter(
        "misses", lambda error: error["field"] == col("misses")[0]["field"]
    )
    invalid_values = failures.select(
        "request_id", "version", first_field_errors["value"].alias("invalid_values")
    )
    return validate_calls(requests, catalog).join(
        invalid_values, ["request_id", "version"], "left"
    )


def match_catalog_files(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per call and distinct matching ``file_name``; a single null represents the full release.

    Calls are not validated: an unknown value simply matches no file.
    """
    is_full_release = col("full_release")
    has_countries = array_size("countries") > 0
    lookup_values = when(has_countries, col("countries")).otherwise(col("languages"))
    return (
        normalize_calls(requests)
        .withColumn("value", explode_outer(when(~is_full_release, lookup_values)))
        .withColumn("field", when(has_countries, "country").otherwise("language"))
        .join(catalog.terms(), TERM_KEY, "left")
        .filter(
            is_full_release | (col("file_name").isNotNull() & _language_is_accepted())
        )
        .select("request_id", "requested_at", "caller", "version", "file_name")
        .distinct()
    )


def get_requested_files(
    requests: DataFrame, catalog: Catalog, base_path: str = "releases"
) -> DataFrame:
    """Return one row per call and distinct file it would fetch, with the file's ``path`` under ``base_path``."""
    files = match_catalog_files(requests, catalog).fillna({"file_name": FULL_FILE})
    return files.withColumn(
        "path", asset_path(base_path, col("version"), col("file_name"))
    )


def find_unknown_values(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each call's unknown countries and languages, with the number of calls requesting the same value."""
    unknown = (
        _filter_unknown_values(requests, catalog)
        .select("request_id", *TERM_KEY)
        .distinct()
    )
    return lookup_join(
        unknown,
        unknown.groupBy(*TERM_KEY).agg(count("*").alias("n_requests")),
        TERM_KEY,
    )


def _single_deletion_variants(text: Column) -> Column:
    """Return ``text`` and all its single-character deletions. Strings one edit apart share at least one variant."""

    def delete_char_at(index: Column) -> Column:
        return concat(left(text, index), substr(text, index + 2))

    return array_distinct(transform(sequence(lit(0), length(text)), delete_char_at))


def suggest_corrections(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each unknown value with its ``n_requests`` and a ``suggestion`` from the catalog, if any.

    The suggestion is an exact match after trimming whitespace or, failing that, the first value at edit distance 1,
    excluding codes. Candidates come from an equi-join on deletion variants, which avoids a cross join.
    """
    unknown_values = materialize(
        _filter_unknown_values(requests, catalog)
        .groupBy(*TERM_KEY)
        .agg(count_distinct("request_id").alias("n_requests"))
    )
    trimmed = trim_whitespace("value")
    suggestion = col("suggestion")
    valid_values = (
        catalog.terms().select("field", col("value").alias("suggestion")).distinct()
    )
    length_filtered = unknown_values.filter(
        length(trimmed) <= valid_values.agg(F.max(length(suggestion)) + 1).scalar()
    )
    candidates = length_filtered.withColumn(
        "shared", explode(_single_deletion_variants(trimmed))
    ).join(
        valid_values.withColumn(
            "shared", explode(_single_deletion_variants(suggestion))
        ),
        ["field", "shared"],
    )
    distance = levenshtein(trimmed, suggestion)
    matches = candidates.filter(
        distance <= when(length(suggestion) > MAX_CODE_LENGTH, 1).otherwise(0)
    )
    best_matches = matches.groupBy(*TERM_KEY).agg(
        min_by(suggestion, struct(distance, suggestion)).alias("suggestion")
    )
    return unknown_values.join(best_matches, TERM_KEY, "left")


def find_unknown_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the calls whose version has no exact string match in the ``version`` column of ``versions``."""
    calls = normalize_calls(requests).select("request_id", "version")
    return lookup_join(calls, versions, ["version"], "left_anti").distinct()


def serve_requests(
    requests: DataFrame, catalog: Catalog, corpus: DataFrame
) -> DataFrame:
    """Compute the ``n_files``, ``n_rows`` and ``n_chars`` that each call returns from the versioned ``corpus``.

    A call that returns no data gets a ``reason`` instead: its verdict, or ``no_rows``. The corpus is scanned once
    and aggregated per file, regardless of the number of calls.
    """
    call_keys = ["request_id", "version"]
    metric_cols = ("n_files", "n_rows", "n_chars")
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    file_totals = corpus.groupBy("version", "file_name").agg(
        lit(1).alias("n_files"),
        count("*").alias("n_rows"),
        total_length("text").alias("n_chars"),
    )
    # Version subtotals have a null file_name, which matches the join key of full-release calls.
    rollup_totals = file_totals.groupingSets(
        [["version", "file_name"], ["version"]], "version", "file_name"
    ).agg(*sum_exprs)
    matched_files = lookup_join(
        match_catalog_files(requests, catalog),
        materialize(rollup_totals),
        ["version", "file_name"],
        "inner",
    )
    call_totals = matched_files.groupBy(*call_keys).agg(*sum_exprs)

    is_valid = col("verdict") == "ok"
    reason = when(~is_valid, col("verdict")).when(col("n_rows").isNull(), "no_rows")
    results = validate_calls(requests, catalog).join(call_totals, call_keys, "left")
    return results.select(
        *call_keys,
        *(when(is_valid, col(name)).alias(name) for name in metric_cols),
        reason.alias("reason"),
    )
