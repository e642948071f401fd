"""Jobs that load subsets of the corpus, for a single request or a table of logged requests.

Loads read from the release store at ``releases_dir``. If it is not set, the required data is first published from the
``statement_rows`` table to a temporary store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from rostrum.corpus import Corpus, Values
from rostrum.operators import coverage, requests
from rostrum.operators.reshape import union_strict
from rostrum.plans.inputs import open_corpus, read_catalog
from rostrum.sources.mirror import FlatMirror
from rostrum.sources.tables import read_table
from rostrum.sources.workspace import materialize, get_output_folder, write_tables


def load_full_release(
    spark: SparkSession, data_dir: str, releases_dir: str | None = None
) -> DataFrame:
    """Load all rows of the default release, including files missing from the catalog."""
    return open_corpus(spark, data_dir, releases_dir).lazy_load(full=True)


def load_by_country(
    spark: SparkSession,
    data_dir: str,
    countries: Values = ("xv", "UPV", "Great Ardwyn", "MONTCLAVE", "zrv", "SÃO VIREL"),
    releases_dir: str | None = None,
) -> DataFrame:
    """Load the distinct files matching the given country names, codes or aliases."""
    return open_corpus(spark, data_dir, releases_dir).lazy_load(country=countries)


def load_by_language(
    spark: SparkSession,
    data_dir: str,
    languages: Values = ("ENGLISH", "german"),
    releases_dir: str | None = None,
) -> DataFrame:
    """Load all rows of the files cataloged under any of the given languages."""
    return open_corpus(spark, data_dir, releases_dir).lazy_load(language=languages)


def load_by_country_and_language(
    spark: SparkSession,
    data_dir: str,
    countries: Values = ("XT", "Montclave", "hlm"),
    languages: Values = ("Hindi", "FRENCH"),
    releases_dir: str | None = None,
) -> DataFrame:
    """Load the files that match both the country filter and the language filter."""
    return open_corpus(spark, data_dir, releases_dir).lazy_load(
        country=countries, language=languages
    )


def load_exact_language(
    spark: SparkSession,
    data_dir: str,
    languages: Values = ("hindi", "Spanish"),
    releases_dir: str | None = None,
) -> DataFrame:
    """Load only rows in the given languages, filtering out other languages in bilingual files."""
    return open_corpus(spark, data_dir, releases_dir).lazy_load(
        language=languages, exact_language=True
    )


def load_pinned_version(
    spark: SparkSession,
    data_dir: str,
    countries: Values = ("Velmora", "Teshkara", "NTV"),
    version: str = "0.10",
    releases_dir: str | None = None,
) -> DataFrame:
    """Load the given countries from a pinned release, to reproduce a study that used it."""
    corpus = open_corpus(spark, data_dir, releases_dir, version=None)
    rows = corpus.lazy_load(country=countries, version=version)
    return rows.select(
        "row_id", lit(version).alias("version"), *rows.drop("row_id").columns
    )


def load_flat_download(
    spark: SparkSession,
    data_dir: str,
    countries: Values = ("Velmora", "mcv"),
    download_dir: str | None = None,
) -> DataFrame:
    """Union a lazy full load and an eager, uncached country load from an unmodified download.

    Reads ``<version>/<asset>.parquet`` under ``download_dir``, which defaults to ``<data_dir>/download``.
    The ``load_name`` column identifies the load that produced each row.
    """
    corpus = Corpus(
        FlatMirror(spark, download_dir or f"{data_dir}/download"),
        read_catalog(spark, data_dir),
    )
    loads = {
        "full": corpus.lazy_load(full=True),
        "countries": corpus.load(country=countries, cache=False),
    }
    return union_strict(
        [rows.select(lit(name).alias("load_name"), "*") for name, rows in loads.items()]
    )


def load_cached_selection(
    spark: SparkSession,
    data_dir: str,
    languages: Values = ("Spanish",),
    cache: bool = True,
    releases_dir: str | None = None,
) -> DataFrame:
    """Load a selection once, compute value counts by file, executive and type, then clear the cache."""
    corpus = open_corpus(spark, data_dir, releases_dir)
    try:
        rows = corpus.load(language=languages, cache=cache)
        return materialize(
            coverage.value_counts(rows, ["file_name", "executive", "type"])
        )
    finally:
        corpus.clear_cache()


def country_year_coverage(
    spark: SparkSession,
    data_dir: str,
    countries: Values = ("XV", "Great Ardwyn", "Montclave"),
    releases_dir: str | None = None,
) -> DataFrame:
    """Count statements, paragraphs and characters per year for each of the given countries."""
    return coverage.summarize_by_country_and_year(
        open_corpus(spark, data_dir, releases_dir).lazy_load(country=countries)
    )


def country_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cataloged file with its languages, codes and names, including aliases."""
    return read_catalog(spark, data_dir).dictionary()


def catalog_valid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, codes and languages that the loader accepts."""
    return read_catalog(spark, data_dir).valid_values()


def validate_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of the loader's argument validation for each logged request."""
    validated = requests.validate_calls_with_details(
        read_table(spark, data_dir, "load_requests"), read_catalog(spark, data_dir)
    )
    return validated.select(
        "request_id",
        "verdict",
        array_join("invalid_values", "|").alias("invalid_values"),
    )


def resolve_request_files(
    spark: SparkSession, data_dir: str, base: str = "releases"
) -> DataFrame:
    """Resolve each logged request to the distinct release files and paths it would fetch."""
    files = requests.get_requested_files(
        read_table(spark, data_dir, "load_requests"),
        read_catalog(spark, data_dir),
        base,
    )
    return files.select("request_id", "file_name", "path")


def invalid_request_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown countries and languages with their request counts, as candidates for new aliases."""
    return requests.find_unknown_values(
        read_table(spark, data_dir, "load_requests"), read_catalog(spark, data_dir)
    )


def suggest_request_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a valid value for each unknown requested value, where a close match exists."""
    return requests.suggest_corrections(
        read_table(spark, data_dir, "load_requests"), read_catalog(spark, data_dir)
    )


def serve_load_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the files, rows and characters returned by each logged request.

    Writes requests that return no data to ``unserved``, with the reason.
    """
    load_requests = read_table(spark, data_dir, "load_requests")
    rows = read_table(spark, data_dir, "statement_rows")
    outcomes = materialize(
        requests.serve_requests(load_requests, read_catalog(spark, data_dir), rows)
    )
    unserved = outcomes.filter(col("reason").isNotNull()).select(
        "request_id", "version", "reason"
    )
    write_tables(
        get_output_folder(spark, output_dir, "serve_load_requests"), unserved=unserved
    )
    return outcomes.filter(col("reason").isNull()).drop("reason")
