"""Data quality and profiling jobs for auditing releases before use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators import audits, coverage, estimates, statements
from rostrum.plans.inputs import read_catalog
from rostrum.schema import DEFAULT_VERSION
from rostrum.sources.tables import read_table, read_version
from rostrum.sources.workspace import get_output_folder, write_tables


def preview_head_and_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows of each release."""
    preview_df = statements.preview(read_table(spark, data_dir, "statement_rows"), n)
    return preview_df.select(
        "version", "side", "place", "row_id", "file_name", "url", "date", "text"
    )


def release_diff(
    spark: SparkSession, data_dir: str, old: str = "0.10", new: str = DEFAULT_VERSION
) -> DataFrame:
    """Find statements that were added, removed or changed between two releases."""
    return audits.find_changed_statements(
        read_version(spark, data_dir, old), read_version(spark, data_dir, new)
    )


def release_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in every column of every country file."""
    return audits.profile_columns(
        read_table(spark, data_dir, "statement_rows", spread=True)
    )


def statement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that have conflicting metadata across fragments or appear in multiple country files."""
    return audits.find_conflicts(read_table(spark, data_dir, "statement_rows"))


def catalog_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the files and languages in each release against the catalog."""
    return audits.reconcile_catalog(
        read_table(spark, data_dir, "statement_rows"), read_catalog(spark, data_dir)
    )


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published country codes that differ from the code book and would break joins with other datasets."""
    rows_df = read_table(spark, data_dir, "statement_rows")
    return audits.find_code_mismatches(
        rows_df, read_table(spark, data_dir, "country_codes")
    )


def label_spelling_variants(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("country", "executive", "type", "language"),
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Find name and category spelling variants that would split a group, each with its most frequent spelling."""
    return audits.find_spelling_variants(
        read_version(spark, data_dir, version), columns
    )


def source_link_status(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Classify each statement's source URL as live, moved, gone, failing or unchecked."""
    return audits.classify_source_urls(
        read_version(spark, data_dir, version),
        read_table(spark, data_dir, "fetched_pages"),
    )


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    version: str = DEFAULT_VERSION,
    longer_than_days: int = 90,
) -> DataFrame:
    """Find long date gaps in each country's data, where the scraper has probably missed statements."""
    return coverage.find_date_gaps(
        read_version(spark, data_dir, version), longer_than_days
    )


def unreleased_links(
    spark: SparkSession, data_dir: str, version: str = DEFAULT_VERSION
) -> DataFrame:
    """Find queued URLs that are missing from a release, for incremental scraping."""
    queue_df = read_table(spark, data_dir, "link_queue")
    rows_df = read_table(spark, data_dir, "statement_rows")
    return audits.find_unreleased_urls(
        queue_df, rows_df, read_table(spark, data_dir, "scrape_deliveries"), version
    )


def approx_statement_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate statement counts per file and release, and overall. Writes the underlying ``sketches``."""
    sketches_df = estimates.build_url_sketches(
        read_table(spark, data_dir, "statement_rows")
    )
    output_tables = write_tables(
        get_output_folder(spark, output_dir, "approx_statement_counts"),
        sketches=sketches_df,
    )
    return estimates.estimate_statement_counts(output_tables["sketches"])


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fragment length quantiles per file, to show whether rows hold single lines or whole speeches."""
    return estimates.estimate_length_quantiles(
        read_table(spark, data_dir, "statement_rows")
    )
