"""Streaming jobs that replay the stored logs. Rerunning a job with the same ``output_dir`` resumes it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans.inputs import read_catalog
from rostrum.sources.workspace import get_output_folder
from rostrum.streaming.contributions import (
    DeliveryStaging,
    FileDemand,
    PaginationProgress,
)
from rostrum.streaming.fetches import (
    FetchHealth,
    PageStore,
    QueueFulfilment,
    RecordScraper,
)
from rostrum.streaming.job import StreamJob
from rostrum.streaming.replay import replay_table


def _replay(job: StreamJob, data_dir: str, *tables: str) -> DataFrame:
    return job.catch_up(
        *(
            replay_table(job.folder.spark, data_dir, table, job.folder)
            for table in tables
        )
    )


def stream_scrape_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract records from each page as it is fetched."""
    return _replay(
        RecordScraper(get_output_folder(spark, output_dir, "stream_scrape_records")),
        data_dir,
        "fetched_pages",
    )


def stream_page_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current page and the latest fetch for each URL."""
    return _replay(
        PageStore(get_output_folder(spark, output_dir, "stream_page_store")),
        data_dir,
        "fetched_pages",
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count successful, redirected, throttled and failed fetches per host and hour."""
    return _replay(
        FetchHealth(get_output_folder(spark, output_dir, "stream_fetch_health")),
        data_dir,
        "fetched_pages",
    )


def stream_queue_fulfilment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which queued links were fetched within a day, and their wait times."""
    job = QueueFulfilment(
        get_output_folder(spark, output_dir, "stream_queue_fulfilment")
    )
    return _replay(job, data_dir, "link_queue", "fetched_pages")


def stream_pagination_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the state of each browser session: finished, failed or waiting for a page."""
    job = PaginationProgress(
        get_output_folder(spark, output_dir, "stream_pagination_progress")
    )
    return _replay(job, data_dir, "table_captures")


def stream_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert deliveries, keeping the latest delivered records for each statement."""
    job = DeliveryStaging(
        get_output_folder(spark, output_dir, "stream_delivery_upsert")
    )
    return _replay(job, data_dir, "scrape_deliveries")


def stream_file_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily requests and distinct callers for each release file."""
    job = FileDemand(
        get_output_folder(spark, output_dir, "stream_file_demand"),
        read_catalog(spark, data_dir),
    )
    return _replay(job, data_dir, "load_requests")
