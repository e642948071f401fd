"""Test that streaming jobs produce the same output regardless of micro-batch boundaries, restarts and replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rostrum.cli import discover_jobs
from rostrum.plans.inputs import read_catalog
from rostrum.sources.tables import SCHEMAS, read_table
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
from rostrum.streaming.replay import replay_table
from rostrum.streaming.sink import BatchTable
from tests import awkward_tables
from tests.support import assert_rows, timestamp_at, get_final_plan, table

STREAM_JOBS = {
    "stream_scrape_records": (RecordScraper, ["fetched_pages"]),
    "stream_page_store": (PageStore, ["fetched_pages"]),
    "stream_fetch_health": (FetchHealth, ["fetched_pages"]),
    "stream_queue_fulfilment": (QueueFulfilment, ["link_queue", "fetched_pages"]),
    "stream_pagination_progress": (PaginationProgress, ["table_captures"]),
    "stream_delivery_upsert": (DeliveryStaging, ["scrape_deliveries"]),
    "stream_file_demand": (FileDemand, ["load_requests"]),
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, folder, name
):
    job_class, source_tables = STREAM_JOBS[name]
    job_args = (
        (folder, read_catalog(spark, awkward_dir))
        if job_class is FileDemand
        else (folder,)
    )

    class FailingJob(job_class):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before Spark could record the batch")

    def create_streams():
        return [
            replay_table(spark, awkward_dir, source, folder, batches=5)
            for source in source_tables
        ]

    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailingJob(*job_args).catch_up(*create_streams())
    expected = discover_jobs()[name](spark, awkward_dir).collect()
    for _ in range(2):
        assert_rows(job_class(*job_args).catch_up(*create_streams()), expected)


def test_pages_without_records_and_invalid_deliveries_are_written_to_side_tables(
    spark, awkward_dir, folder
):
    scraper = RecordScraper(folder / "scraper")
    scraped_df = (
        scraper.catch_up(replay_table(spark, awkward_dir, "fetched_pages", folder))
        .select("fetch_id")
        .distinct()
    )
    fetched_df = (
        read_table(spark, awkward_dir, "fetched_pages")
        .filter("status = 200")
        .select("fetch_id")
        .distinct()
    )
    assert_rows(
        scraper.failures.read().select("fetch_id").union(scraped_df),
        fetched_df.collect(),
    )

    staging = DeliveryStaging(folder / "staging")
    staging.catch_up(replay_table(spark, awkward_dir, "scrape_deliveries", folder))
    assert_rows(
        staging.quarantine.read().select("delivery_id"),
        [(3,), (4,), (7,), (9,), (10,), (11,), (12,)],
    )


def test_page_store_aggregates_in_jvm_without_shuffling_html(
    spark, awkward_dir, folder
):
    plan = get_final_plan(
        PageStore(folder).prepare(read_table(spark, awkward_dir, "fetched_pages"))
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("Exchange") == 1 and "html" not in plan.partition("Exchange")[2]


def test_max_batch_bytes_limits_batch_size(spark, awkward_dir, folder, tmp_path):
    fetches_df = read_table(spark, awkward_dir, "fetched_pages")
    fetches_df.repartition(5).write.parquet(str(tmp_path / "fetched_pages.parquet"))
    job = FetchHealth(folder)
    job.catch_up(
        replay_table(
            spark, str(tmp_path), "fetched_pages", folder, batches=1, max_batch_bytes=1
        )
    )
    assert len(job.hours.folder.children()) == 5


def test_compaction_preserves_merged_rows_and_marks_old_batches_obsolete(spark, folder):
    sink = BatchTable(
        folder,
        "id bigint, n bigint",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        3,
    )
    assert sink.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 4, 5):
        sink.write(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)
    assert_rows(sink.read(), [(i, 6 - i) for i in range(6)])
    obsolete_paths = sink.obsolete_paths()
    assert len(obsolete_paths) == 6
    assert not any(
        path in file for path in obsolete_paths for file in sink.read().inputFiles()
    )


def test_compaction_skips_large_folders(spark, folder):
    sink = BatchTable(folder, "id bigint", compact_after=2, sort_by="id")
    for batch_id in range(7):
        sink.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(sink.read(), zip(range(7)))
    active_folders = {Path(file).parent.name for file in sink.read().inputFiles()}
    assert active_folders == {
        f"batches-{first:09d}-{last:09d}" for first, last in [(0, 3), (4, 5), (6, 6)]
    }


@pytest.mark.parametrize("max_lateness, n_counted", [(None, 4), ("2 days", 3)])
def test_late_fetches_are_dropped_only_when_max_lateness_is_set(
    spark, folder, max_lateness, n_counted
):
    source_path = (folder / "log").path
    job = FetchHealth(folder, max_lateness)
    for days in ([0] * 30_000, [9], [9, 8, 1, 0]):
        fetches = (
            {
                "fetch_id": day,
                "url": "http://a",
                "fetched_at": timestamp_at(day * 86_400),
            }
            for day in days
        )
        table(spark, "fetched_pages", *fetches).write.mode("append").parquet(
            source_path
        )
        hourly_df = job.catch_up(
            spark.readStream.schema(SCHEMAS["fetched_pages"]).parquet(source_path)
        )
    assert hourly_df.agg(F.sum("n_fetches")).first()[0] == n_counted


@pytest.mark.parametrize("name", ["stream_fetch_health", "stream_queue_fulfilment"])
def test_resumed_job_processes_new_source_rows(
    spark, awkward_dir, folder, tmp_path, name
):
    full_tables = awkward_tables.build_tables()
    for snapshot in (
        {table_name: rows[::2] for table_name, rows in full_tables.items()},
        full_tables,
    ):
        awkward_tables.write(tmp_path, snapshot)
        result_df = discover_jobs()[name](spark, str(tmp_path), folder.path)
    assert_rows(result_df, discover_jobs()[name](spark, awkward_dir).collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_queue_entries_join_fetches_across_empty_reordered_and_replayed_batches(
    spark, folder, order
):
    seconds_per_day = 86_400
    entries = [
        (1, "a", timestamp_at()),
        (1, "a", timestamp_at()),
        (2, None, timestamp_at()),
        (3, "b", timestamp_at()),
        (4, "c", timestamp_at()),
        (5, "a", None),
    ]
    fetches = [
        (9, "a", timestamp_at(5)),
        (8, "a", timestamp_at(5)),
        (8, "a", timestamp_at(5)),
        (7, "b", timestamp_at(seconds_per_day)),
        (6, "c", timestamp_at(seconds_per_day + 1)),
    ]
    queue_df = table(
        spark,
        "link_queue",
        *(dict(zip(("queue_id", "url", "queued_at"), row)) for row in entries),
    )
    fetches_df = table(
        spark,
        "fetched_pages",
        *(dict(zip(("fetch_id", "url", "fetched_at"), row)) for row in fetches),
    )
    fetches_df = fetches_df.withColumn("status", lit(200))
    job = QueueFulfilment(folder)
    batches = [
        (queue_df, fetches_df.limit(0)),
        (queue_df.limit(0), fetches_df.limit(0)),
        (queue_df.limit(0), fetches_df),
    ]
    for batch_id in (0, 0, 1, 2, 2):
        job.write_batch(job.prepare(*batches[order[batch_id]]), batch_id)
    assert_rows(
        job.result(),
        [
            (1, "a", 8, 5.0),
            (2, None, None, None),
            (3, "b", 7, 86_400.0),
            (4, "c", None, None),
        ],
    )


def test_multi_file_table_is_streamed_without_copying(
    spark, awkward_dir, folder, tmp_path
):
    fetches_df = read_table(spark, awkward_dir, "fetched_pages")
    fetches_df.repartition(6).write.parquet(str(tmp_path / "fetched_pages.parquet"))
    job = FetchHealth(folder)
    hourly_df = job.catch_up(
        replay_table(spark, str(tmp_path), "fetched_pages", folder)
    )
    assert hourly_df.agg(F.sum("n_fetches")).first()[0] == fetches_df.distinct().count()
    assert folder.children() == ["hours", "progress"]
    assert len(job.hours.folder.children()) == 3
