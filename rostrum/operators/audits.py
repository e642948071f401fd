"""Data quality checks for a release. Input DataFrames need a ``version`` column unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
    xxhash64,
    year,
)

from rostrum.functions.text import fingerprint, normalize_label
from rostrum.operators.bloom import build_bloom_filter
from rostrum.operators.catalog import Catalog
from rostrum.operators.pages import (
    GONE_STATUSES,
    get_latest_fetches,
    is_redirect,
    is_success,
)
from rostrum.operators.skew import lookup_join, with_row_numbers
from rostrum.operators.statements import validate_code_book
from rostrum.schema import CODE_COLUMNS, PUBLISHED_COLUMNS, STATEMENT_KEY

SINGLE_VALUED_COLUMNS = ("date", "title", "executive", "type")

# Length of a SHA-256 hex digest. Values at least this long are hashed before grouping.
_DIGEST_LENGTH = 64


def build_manifest(df: DataFrame) -> DataFrame:
    """Return the size and date range of each file (``scope`` is ``file``) and each version (``full``)."""
    per_url = df.groupBy("version", *STATEMENT_KEY).agg(
        count("*").alias("n_rows"),
        F.sum(length("text")).alias("n_chars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    totals = per_url.groupingSets(
        [["version", "file_name"], ["version"]], "version", "file_name"
    ).agg(
        when(grouping("file_name") == 0, "file").otherwise("full").alias("scope"),
        F.sum("n_rows").alias("n_rows"),
        count_distinct("url").alias("n_urls"),
        F.sum("n_chars").alias("n_chars"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    filled = totals.fillna({"file_name": "", "n_chars": 0})
    return filled.select(
        "version",
        "scope",
        "file_name",
        "n_rows",
        "n_urls",
        "n_chars",
        "first_date",
        "last_date",
    )


def find_changed_statements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the statements that differ between two releases, with the type of change.

    Only fragment digests are shuffled, and no statement is collected into a single task. Each digest is hashed with
    its position in the statement, and a statement's hashes from both releases are XOR-ed. The result is zero if the
    statement is unchanged; the probability of missing a change is about one in 2**128.
    """
    metadata_columns = [
        name for name in PUBLISHED_COLUMNS if name not in ("url", "text")
    ]
    digests = fingerprint("text").alias("text"), fingerprint(*metadata_columns).alias(
        "metadata"
    )

    def select_digests(df: DataFrame, is_new: bool) -> DataFrame:
        return df.dropna(subset="url").select(
            *STATEMENT_KEY, lit(is_new).alias("is_new"), "row_id", *digests
        )

    def checksums_match(digest_column: str) -> Column:
        low, high = (
            bit_xor(xxhash64(lit(seed), "place", digest_column)) for seed in (0, 1)
        )
        return (low == 0) & (high == 0)

    combined = select_digests(old_df, False).unionByName(select_digests(new_df, True))
    statements = (
        with_row_numbers(combined, [*STATEMENT_KEY, "is_new"], "row_id", "place")
        .groupBy(*STATEMENT_KEY)
        .agg(
            count_if(~col("is_new")).alias("n_old_rows"),
            count_if("is_new").alias("n_new_rows"),
            checksums_match("text").alias("same_text"),
            checksums_match("metadata").alias("same_metadata"),
        )
    )
    change = (
        when(col("n_old_rows") == 0, "added")
        .when(col("n_new_rows") == 0, "removed")
        .when(~col("same_text"), "text_changed")
        .when(~col("same_metadata"), "metadata_changed")
    )
    return statements.select(
        *STATEMENT_KEY, change.alias("change"), "n_old_rows", "n_new_rows"
    ).dropna(subset="change")


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, blank strings and distinct values per version, file and published column."""
    as_strings = df.select(
        "version",
        "file_name",
        *(col(name).cast("string") for name in PUBLISHED_COLUMNS),
    )
    unpivoted = as_strings.unpivot(
        ["version", "file_name"], list(PUBLISHED_COLUMNS), "column_name", "value"
    )
    value = col("value")
    group_keys = ["version", "file_name", "column_name"]
    value_counts = unpivoted.groupBy(
        *group_keys,
        when(octet_length(value) >= _DIGEST_LENGTH, sha2(value, 256))
        .otherwise(value)
        .alias("value"),
        value.rlike(r"^[ \t\r\n]*+\z").alias("blank"),
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(col("blank")).alias("n_blank"),
        count("value").alias("n_distinct"),
    )


def _find_conflict_candidates(df: DataFrame, year_mismatch: Column) -> DataFrame:
    """Return all rows for URLs with a year mismatch or inconsistent file or metadata within a version.

    Values are compared exactly. URL hash collisions and Bloom filter false positives only add a few extra candidates.
    """
    hashed = df.withColumn("url_hash", xxhash64("version", "url"))
    variants = hashed.groupBy("url_hash", "file_name", *SINGLE_VALUED_COLUMNS).agg(
        bool_or(year_mismatch).alias("wrong_year")
    )
    urls = variants.groupBy("url_hash").agg(
        ((count("*") > 1) | bool_or("wrong_year")).alias("suspect")
    )
    return (
        build_bloom_filter(urls.filter("suspect").drop("suspect"))
        .passing(hashed, "url_hash")
        .drop("url_hash")
    )


def find_conflicts(df: DataFrame) -> DataFrame:
    """Return one row per statement and ``problem``, with the number ``n`` of values, rows or files involved.

    A problem is a single-valued column with multiple values, a ``year`` that does not match the date, or a
    ``shared_url`` that appears in multiple files. Distinct counts shuffle each statement several times, so URLs
    with consistent rows are filtered out first.
    """
    group_keys = ["version", *STATEMENT_KEY]
    year_mismatch = ~col("year_of_statement").eqNullSafe(year("date"))
    candidates = _find_conflict_candidates(
        df.filter(col("url").isNotNull()), year_mismatch
    )
    variants = candidates.groupBy(*group_keys, *SINGLE_VALUED_COLUMNS).agg(
        count_if(year_mismatch).alias("year")
    )
    statements = variants.groupBy(*group_keys).agg(
        *(count_distinct(name).alias(name) for name in SINGLE_VALUED_COLUMNS),
        F.sum("year").alias("year"),
    )
    files_per_url = candidates.groupBy("version", "url").agg(
        count_distinct("file_name").alias("shared_url")
    )
    joined = lookup_join(
        statements, files_per_url.filter(col("shared_url") > 1), ["version", "url"]
    )
    counts = joined.unpivot(
        group_keys, [*SINGLE_VALUED_COLUMNS, "year", "shared_url"], "problem", "n"
    )
    return counts.filter(col("n") > when(col("problem") == "year", 0).otherwise(1))


def reconcile_catalog(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare each version with the catalog, returning a ``finding`` for every (file, language) pair in either."""
    language = coalesce(lower("language"), lit("")).alias("language")
    released = df.groupBy("version", "file_name", language).agg(
        count("*").alias("n_rows")
    )
    versions = released.agg(collect_set("version")).scalar()
    pairs = (
        catalog.entries.select("file_name", language)
        .distinct()
        .withColumn("versions", versions)
    )
    expected = (
        pairs.withColumn("version", explode("versions"))
        .withColumn("listed", lit(True))
        .drop("versions")
    )
    joined = released.join(
        expected, ["version", "file_name", "language"], "full"
    ).fillna({"n_rows": 0, "listed": False})
    file_stats = joined.groupBy("version", "file_name").agg(
        bool_or("listed").alias("file_listed"), F.sum("n_rows").alias("file_rows")
    )
    finding = (
        when(~col("file_listed"), "file_not_catalogued")
        .when(col("file_rows") == 0, "file_not_released")
        .when(~col("listed"), "language_not_catalogued")
        .when(col("n_rows") == 0, "language_not_released")
        .otherwise("ok")
    )
    enriched = lookup_join(joined, file_stats, ["version", "file_name"])
    return enriched.select(
        "version", "file_name", "language", "n_rows", finding.alias("finding")
    )


def find_code_mismatches(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Return country codes that differ from the code book, with ``found`` and ``expected`` values and row counts."""
    variants = (
        df.filter(col("country").isNotNull())
        .groupBy("version", "country", *CODE_COLUMNS)
        .count()
    )
    code_book = validate_code_book(codes).select(
        "country", struct(*CODE_COLUMNS).alias("book")
    )
    comparisons = (
        struct(
            lit(name).alias("code_name"),
            col(name).cast("string").alias("found"),
            col("book")[name].cast("string").alias("expected"),
        )
        for name in CODE_COLUMNS
    )
    return (
        lookup_join(variants, code_book, ["country"])
        .select(
            "*", col("book").isNotNull().alias("listed"), inline(array(*comparisons))
        )
        .filter(~col("found").eqNullSafe(col("expected")))
        .groupBy("version", "country", "code_name", "found", "expected", "listed")
        .agg(F.sum("count").alias("n_rows"))
    )


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values in a single release that differ from their file's ``usual`` spelling only in case or padding.

    The ``usual`` spelling is the most frequent one, with ties broken by code point order.
    """
    label_keys = ["file_name", "column_name", "label"]
    combinations = df.groupBy("file_name", *columns).count()
    spellings = (
        combinations.unpivot(
            ["file_name", "count"], list(columns), "column_name", "value"
        )
        .withColumn("label", normalize_label("value"))
        .dropna(subset="label")
        .groupBy(*label_keys, "value")
        .agg(F.sum("count").alias("n_rows"))
    )
    most_common = spellings.groupBy(*label_keys).agg(
        min_by("value", struct(-col("n_rows"), "value")).alias("usual")
    )
    variants = lookup_join(spellings, most_common, label_keys).filter(
        col("value") != col("usual")
    )
    return variants.select("file_name", "column_name", "value", "usual", "n_rows")


def classify_source_urls(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Classify the URL of each statement in a single release by its latest fetch.

    ``state`` is ``live``, ``moved`` (see ``moved_to``), ``gone``, ``failing`` for any other response, or ``unchecked``.
    """
    statements = df.select(*STATEMENT_KEY).dropna().distinct()
    state = (
        when(col("fetch_id").isNull(), "unchecked")
        .when(is_success(), "live")
        .when(is_redirect(), "moved")
        .when(col("status").isin(*GONE_STATUSES), "gone")
        .otherwise("failing")
    )
    return statements.join(get_latest_fetches(fetches), "url", "left").select(
        *STATEMENT_KEY,
        state.alias("state"),
        col("fetched_at").alias("checked_at"),
        when(is_redirect(), col("redirect_to")).alias("moved_to"),
    )


def find_unreleased_urls(
    queue: DataFrame, releases: DataFrame, deliveries: DataFrame, version: str
) -> DataFrame:
    """Return queued URLs missing from ``version``, flagging those in another version or delivered by a contributor.

    The three tables are unioned and grouped by URL, which takes one shuffle instead of three joins.
    """
    combined = (
        queue.select("url", "queue_id")
        .unionByName(
            releases.select("url", (col("version") == version).alias("current")),
            allowMissingColumns=True,
        )
        .unionByName(
            deliveries.select("url", col("error").isNull().alias("delivered")),
            allowMissingColumns=True,
        )
    )
    urls = (
        combined.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.min("queue_id").alias("first_queue_id"),
            count("queue_id").alias("n_entries"),
            (count_if("current") > 0).alias("released"),
            (count_if(~col("current")) > 0).alias("in_other_release"),
            (count_if("delivered") > 0).alias("delivered"),
        )
    )
    return urls.filter((col("n_entries") > 0) & ~col("released")).drop("released")
