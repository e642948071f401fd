"""Input tables and their declared schemas. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.schema import (
    CODE_COLUMNS,
    DEFAULT_VERSION,
    STORED_COLUMNS,
    to_ddl,
    require_columns,
)
from rostrum.sources.filesystem import Folder
from rostrum.sources.footers import find_distinct_schemas

SCHEMAS = {
    "statement_rows": to_ddl({"version": "string", **STORED_COLUMNS}),
    "country_catalog": "file_name string, language string, abbr string, name_in_dataset string",
    "country_aliases": "file_name string, aliases array<string>",
    "country_codes": to_ddl({"country": "string", **CODE_COLUMNS}),
    "load_requests": (
        "request_id bigint, requested_at timestamp, caller string, countries array<string>, "
        "languages array<string>, full_release boolean, version string, use_cache boolean"
    ),
    "release_listings": (
        "listing_id bigint, repo string, fetched_at timestamp, releases_json string, latest_json string"
    ),
    "crawl_sites": (
        "site_id bigint, file_name string, country string, language string, prefix string, suffix string, "
        "first_page int, last_page int, link_base string, text_css string, title_xpath string, date_css string"
    ),
    "link_queue": "queue_id bigint, site_id bigint, url string, queued_at timestamp",
    "fetched_pages": "fetch_id bigint, url string, fetched_at timestamp, status int, redirect_to string, html string",
    "robots_files": "host string, fetched_at timestamp, robots_txt string",
    "table_captures": (
        "session_id bigint, page_no int, url string, captured_at timestamp, html string, "
        "has_next boolean, failed boolean"
    ),
    "scrape_deliveries": (
        "delivery_id bigint, scraped_at timestamp, file_name string, country string, language string, "
        "executive string, type string, url string, texts array<string>, titles array<string>, "
        "dates array<string>, error string"
    ),
    "pages": "page_id bigint, url string, html string",
}

# Tables below this size may have too few row groups to use all cores.
SMALL_TABLE_BYTES = 64 * 1024 * 1024


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the storage location of the table ``name``."""
    return Folder(spark, f"{data_dir}/{name}.parquet")


def is_small_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is small enough that a shuffle costs less than leaving cores idle."""
    return get_table_folder(spark, data_dir, name).size_in_bytes() < SMALL_TABLE_BYTES


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` in jobs that parse or tokenize every row to repartition a small table across all cores. Large
    tables keep the partitioning of the scan.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(
        get_table_folder(spark, data_dir, name).path
    )
    if spread and is_small_table(spark, data_dir, name):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def require_stored_statement_columns(spark: SparkSession, data_dir: str) -> None:
    """Raise ``SchemaMismatch`` unless every ``statement_rows`` file has the expected columns and data types."""
    path = get_table_folder(spark, data_dir, "statement_rows").path
    expected = {"version": "string", **STORED_COLUMNS}
    df = spark.read.parquet(path)
    for source, file_df in (
        {path: df}
        if len(df.inputFiles()) == 1
        else find_distinct_schemas(spark, [path])
    ).items():
        # Partition columns are stored in the directory names, not in the files.
        partition_cols = {
            name
            for name in expected
            if any(f"/{name}=" in file for file in file_df.inputFiles())
        }
        require_columns(
            file_df,
            {
                name: dtype
                for name, dtype in expected.items()
                if name not in partition_cols
            },
            source,
        )


def read_version(
    spark: SparkSession,
    data_dir: str,
    version: str = DEFAULT_VERSION,
    spread: bool = False,
) -> DataFrame:
    """Read the rows of one version from the ``statement_rows`` table."""
    return (
        read_table(spark, data_dir, "statement_rows", spread)
        .filter(col("version") == version)
        .drop("version")
    )
