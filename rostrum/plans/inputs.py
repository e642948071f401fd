"""Shared job setup: build the catalog, release store and corpus from the input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from rostrum.corpus import Corpus
from rostrum.operators.catalog import Catalog
from rostrum.operators.statements import with_paragraph_numbers
from rostrum.schema import DEFAULT_VERSION
from rostrum.sources.release_store import ReleaseStore, is_clustered_by_file
from rostrum.sources.tables import (
    is_small_table,
    read_table,
    require_stored_statement_columns,
    get_table_folder,
)
from rostrum.sources.workspace import get_scratch_folder


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the catalog from the ``country_catalog`` and ``country_aliases`` tables."""
    return Catalog(
        read_table(spark, data_dir, "country_catalog"),
        read_table(spark, data_dir, "country_aliases"),
    )


def publish_statement_rows(
    store: ReleaseStore, data_dir: str, version: str | None = None
) -> None:
    """Publish one or all versions of the ``statement_rows`` table, skipping any already in the store.

    The schema of the source files is validated first. Paragraphs are numbered in the same shuffle that clusters rows
    by country. A large table that is already sorted by version and file skips the shuffle, deferring paragraph
    numbering to the first job that needs it.
    """
    if version in store.versions():
        return
    require_stored_statement_columns(store.spark, data_dir)
    rows_df = read_table(store.spark, data_dir, "statement_rows")
    if version is not None:
        rows_df = rows_df.filter(col("version") == version)
    if is_small_table(
        store.spark, data_dir, "statement_rows"
    ) or not is_clustered_by_file(rows_df):
        rows_df = with_paragraph_numbers(rows_df, ["version", "file_name"])
    store.publish_missing(rows_df, clustered=True)


def get_temp_release_store(
    spark: SparkSession, data_dir: str, version: str | None = None
) -> ReleaseStore:
    """Return a temporary release store with one or all versions of ``statement_rows``, for jobs run without a store.

    The store lasts for the lifetime of the Spark application and is shared across jobs until the table changes.
    """
    fingerprint = get_table_folder(spark, data_dir, "statement_rows").stamp()
    store = ReleaseStore(
        spark, get_scratch_folder(spark, f"releases-{fingerprint}").path
    )
    publish_statement_rows(store, data_dir, version)
    return store


def open_corpus(
    spark: SparkSession,
    data_dir: str,
    releases_dir: str | None,
    version: str | None = DEFAULT_VERSION,
) -> Corpus:
    """Open a corpus using the catalog in ``data_dir`` and the store at ``releases_dir`` (a temporary one if unset)."""
    store = (
        ReleaseStore(spark, releases_dir)
        if releases_dir
        else get_temp_release_store(spark, data_dir, version)
    )
    return Corpus(store, read_catalog(spark, data_dir))
