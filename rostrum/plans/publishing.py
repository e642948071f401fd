"""Jobs that build and publish releases from scraped pages and contributor deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from rostrum.functions.text import total_length
from rostrum.operators import (
    audits,
    corrections,
    deliveries,
    pages,
    scraping,
    statements,
)
from rostrum.plans.inputs import (
    publish_statement_rows,
    read_catalog,
    get_temp_release_store,
)
from rostrum.schema import CODE_COLUMNS, DEFAULT_VERSION, FULL_FILE, PUBLISHED_COLUMNS
from rostrum.sources.mirror import PARQUET_SUFFIX, FlatMirror
from rostrum.sources.release_store import ReleaseStore
from rostrum.sources.tables import (
    read_table,
    read_version,
    require_stored_statement_columns,
)
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    get_output_folder,
    write_tables,
)

NEXT_VERSION = "1.1.0"
PATCH_VERSION = "1.0.1"


def publish_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version under ``releases`` and return a manifest computed from the stored files.

    Existing versions are skipped, so rerunning the job resumes an interrupted run.
    """
    store = ReleaseStore(
        spark,
        (get_output_folder(spark, output_dir, "publish_release") / "releases").path,
    )
    publish_statement_rows(store, data_dir)
    return audits.build_manifest(store.read_all())


def export_flat_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Export a release to ``mirror`` in its distribution layout and return asset sizes read back from the output.

    The assets are one ``<file_name>.parquet`` per country and ``full.parquet`` with all of their rows.
    """
    mirror = FlatMirror(
        spark,
        (get_output_folder(spark, output_dir, "export_flat_release") / "mirror").path,
    )
    require_stored_statement_columns(spark, data_dir)
    mirror.publish(read_version(spark, data_dir, version), version)
    country_rows = mirror.statement_rows(version).select("file_name", "text")
    full_rows = mirror.read(version).select(lit(FULL_FILE).alias("file_name"), "text")
    by_asset = country_rows.unionByName(full_rows).groupBy(
        concat("file_name", lit(PARQUET_SUFFIX)).alias("asset")
    )
    return by_asset.agg(
        count("*").alias("n_rows"), total_length("text").alias("n_chars")
    )


def import_flat_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEFAULT_VERSION,
    full_file: str | None = None,
) -> DataFrame:
    """Import a downloaded release into ``releases`` so it can be loaded and extended, and return its manifest.

    Here ``data_dir`` is the mirror root, containing ``<version>/<country file>.parquet`` and an optional full file.
    Set ``full_file`` only if that file is not named ``full`` or ``full_<anything>``.
    """
    store = ReleaseStore(
        spark,
        (get_output_folder(spark, output_dir, "import_flat_mirror") / "releases").path,
    )
    store.publish(
        FlatMirror(spark, data_dir, full_file).statement_rows(version),
        version,
        clustered=True,
    )
    return audits.build_manifest(
        store.read(version).withColumn("version", lit(version))
    )


def _load_base_release(store: ReleaseStore, data_dir: str, version: str) -> DataFrame:
    """Load the base release, including ``para_no`` if it was stored.

    Reads from the target store if it has the version, otherwise falls back to the input data.
    """
    source = (
        store
        if version in store.versions()
        else get_temp_release_store(store.spark, data_dir, version)
    )
    return source.read(
        version,
        extra_columns=(
            {"para_no": "int"} if source.has_column(version, "para_no") else None
        ),
    )


def extend_release_from_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_version: str = DEFAULT_VERSION,
    version: str = NEXT_VERSION,
) -> DataFrame:
    """Scrape queued URLs missing from the base release, publish the combined rows, and return the new rows.

    Writes the new version under ``releases``. URLs that produced no records go to its ``rescrape`` side table.
    """
    store = ReleaseStore(
        spark,
        (
            get_output_folder(spark, output_dir, "extend_release_from_pages")
            / "releases"
        ).path,
    )
    store.require_unpublished(version)
    base = _load_base_release(store, data_dir, base_version)

    queue = read_table(spark, data_dir, "link_queue")
    sites = read_table(spark, data_dir, "crawl_sites")
    fetches = pages.prefilter_fetches(
        read_table(spark, data_dir, "fetched_pages"), queue
    )
    scraped = materialize(
        scraping.scrape_urls(statements.find_new_urls(queue, sites, base), fetches)
    )
    failed = scraped.filter(col("status") != "ok").select(*queue.columns, "status")

    array_columns = {name: name for name in scraping.STATEMENT_FIELDS}
    new_rows = statements.build_new_rows(
        scraped, array_columns, read_table(spark, data_dir, "country_codes"), base
    )
    if "para_no" in base.columns:
        new_rows = new_rows.withColumn("para_no", col("record_no"))
    store.publish(
        statements.append_statements(base, new_rows),
        version,
        clustered=True,
        rescrape=failed,
    )
    stored = store.read(version, extra_columns={"record_no": "int"})
    return stored.filter(col("record_no").isNotNull()).select(
        "file_name", "record_no", *PUBLISHED_COLUMNS
    )


def upsert_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_version: str = DEFAULT_VERSION,
    version: str = NEXT_VERSION,
) -> DataFrame:
    """Upsert each statement's latest valid delivery into the base release and publish it as a new version.

    Writes the new version under ``releases`` and returns its rows with their ``origin``. Invalid deliveries go to
    its ``quarantine`` side table, with the rejection reason.
    """
    store = ReleaseStore(
        spark,
        (get_output_folder(spark, output_dir, "upsert_release") / "releases").path,
    )
    store.require_unpublished(version)
    base = _load_base_release(store, data_dir, base_version)
    if "para_no" not in base.columns:
        base = statements.with_paragraph_numbers(base)

    raw_deliveries = read_table(spark, data_dir, "scrape_deliveries")
    latest_deliveries = materialize(deliveries.newest_usable(raw_deliveries))
    codes = read_table(spark, data_dir, "country_codes")
    new_rows = statements.build_new_rows(
        latest_deliveries, deliveries.DELIVERED_LISTS, codes, base
    )
    merged = statements.upsert_statements(
        base, new_rows.withColumnRenamed("record_no", "para_no")
    )
    store.publish(
        merged, version, clustered=True, quarantine=deliveries.unusable(raw_deliveries)
    )
    discard_materialized(latest_deliveries)

    stored = store.read(version, extra_columns={"para_no": "int", "origin": "string"})
    return stored.select("file_name", "para_no", "origin", *PUBLISHED_COLUMNS)


def publish_corrected_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_version: str = DEFAULT_VERSION,
    version: str = PATCH_VERSION,
) -> DataFrame:
    """Publish a patch release with corrected country names, codes, label spellings and years.

    Writes the new version under ``releases`` and returns its rows with ``n_changes``. Every changed value is
    logged in its ``changes`` side table.
    """
    store = ReleaseStore(
        spark,
        (
            get_output_folder(spark, output_dir, "publish_corrected_release")
            / "releases"
        ).path,
    )
    store.require_unpublished(version)
    base = _load_base_release(store, data_dir, base_version)

    corrected = corrections.apply_corrections(
        base,
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "country_codes"),
    )
    store.publish(corrected.rows, version, clustered=True, changes=corrected.changes)
    return store.read(version, extra_columns={"n_changes": "int"})


def accept_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each delivery, writing accepted ones to ``staging`` and all others to ``quarantine``."""
    raw_deliveries = read_table(spark, data_dir, "scrape_deliveries")
    classified = materialize(
        deliveries.classify_deliveries(raw_deliveries, read_catalog(spark, data_dir))
    )
    is_accepted = col("verdict") == "accepted"
    folder = get_output_folder(spark, output_dir, "accept_deliveries")
    stored = write_tables(
        folder,
        staging=classified.filter(is_accepted),
        quarantine=classified.filter(~is_accepted),
    )
    return (
        stored["staging"]
        .unionByName(stored["quarantine"])
        .select("delivery_id", "verdict", "n_records")
    )


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each delivery's text, title and date arrays into records."""
    records = deliveries.explode_delivery_records(
        read_table(spark, data_dir, "scrape_deliveries")
    )
    return records.select("delivery_id", "record_no", "text", "title", "date", "url")


def conform_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform delivery records to the 16-column published schema and parse their dates."""
    records = deliveries.explode_delivery_records(
        read_table(spark, data_dir, "scrape_deliveries")
    )
    return statements.conform_to_schema(records, keep=["delivery_id", "record_no"])


def attach_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery with its six country codes and flag whether its country is in the lookup table."""
    distinct_deliveries = (
        read_table(spark, data_dir, "scrape_deliveries")
        .select("delivery_id", "url", "country")
        .distinct()
    )
    enriched = statements.with_country_codes(
        distinct_deliveries, read_table(spark, data_dir, "country_codes")
    )
    return enriched.select(*distinct_deliveries.columns, "matched", *CODE_COLUMNS)
