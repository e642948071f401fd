"""Jobs that analyze polled responses from a code host's release API for the corpus and its forks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators import listings, requests
from rostrum.plans.inputs import read_catalog
from rostrum.sources.tables import read_table
from rostrum.sources.workspace import get_output_folder, write_tables


def list_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per poll and listed release. Writes unparseable and empty responses to ``problems``."""
    polls = read_table(spark, data_dir, "release_listings")
    write_tables(
        get_output_folder(spark, output_dir, "list_releases"),
        problems=listings.find_listing_problems(polls),
    )
    return listings.flatten_releases(polls)


def latest_release_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's current release count and the release it marks as latest."""
    return listings.get_latest_releases(read_table(spark, data_dir, "release_listings"))


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each release first appeared and left draft state, and whether it has been withdrawn."""
    return listings.compute_release_lifetimes(
        read_table(spark, data_dir, "release_listings")
    )


def release_asset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each listed release for missing assets that the loader expects."""
    return listings.check_assets(
        read_table(spark, data_dir, "release_listings"), read_catalog(spark, data_dir)
    )


def invalid_request_versions(
    spark: SparkSession,
    data_dir: str,
    publisher: str = "velmora-archive/statement-corpus",
) -> DataFrame:
    """Find logged load requests for versions that the publishing repository does not list."""
    versions = listings.get_listed_versions(
        read_table(spark, data_dir, "release_listings"), publisher
    )
    return requests.find_unknown_versions(
        read_table(spark, data_dir, "load_requests"), versions
    )
