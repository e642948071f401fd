"""Streaming views of the fetch log.

By default each fetch is counted exactly once, even if it is late or duplicated. To deduplicate, the jobs keep every
``fetch_id`` in Spark's state store, or only those within ``max_lateness`` if set. Pages and counts are stored in the
output tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros, when

from rostrum.functions.dates import MICROS_PER_SECOND, utc_hour
from rostrum.functions.urls import host_of
from rostrum.operators.pages import FETCH_ORDER, join_first_fetch_within, is_success
from rostrum.operators.scraping import (
    STATEMENT_FIELDS,
    Fields,
    scrape_pages,
    explode_records,
)
from rostrum.operators.skew import lookup_join
from rostrum.schema import to_ddl
from rostrum.sources.filesystem import Folder
from rostrum.sources.workspace import discard_materialized, materialize
from rostrum.streaming.job import StreamJob, deduplicate_events, kept_in_memory
from rostrum.streaming.sink import BatchTable


class RecordScraper(StreamJob):
    """Appends the records scraped from each fetched page to ``records``, and pages that yield none to ``failures``."""

    def __init__(
        self,
        folder: Folder,
        fields: Fields = STATEMENT_FIELDS,
        max_lateness: str | None = None,
    ):
        super().__init__(folder)
        self.fields = fields
        self.max_lateness = max_lateness
        columns = {
            "fetch_id": "bigint",
            "record_no": "int",
            **dict.fromkeys(fields, "string"),
            "url": "string",
        }
        self.records = BatchTable(folder / "records", to_ddl(columns))
        self.failures = BatchTable(
            folder / "failures", "fetch_id bigint, url string, status string"
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        # Deduplicate after parsing: parsing a few duplicates is cheaper than shuffling all of the HTML.
        scraped = scrape_pages(
            fetches.filter(is_success()).select(*FETCH_ORDER, "url", "html"),
            self.fields,
        )
        return deduplicate_events(
            scraped, "fetch_id", "fetched_at", self.max_lateness
        ).drop("fetched_at")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with kept_in_memory(batch):
            self.records.write(explode_records(batch, self.fields), batch_id)
            self.failures.write(
                batch.filter(col("status") != "ok").select("fetch_id", "url", "status"),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.records.read()


class PageStore(StreamJob):
    """Maintains one row per URL with its latest fetch and latest page, by event time rather than arrival order.

    Duplicates cannot change which fetch is the latest, so only the fetch count uses the state store, and only the
    count excludes events later than ``max_lateness``. HTML is shuffled once, by URL.
    """

    def __init__(self, folder: Folder, max_lateness: str | None = None):
        super().__init__(folder)
        self.max_lateness = max_lateness
        schema = (
            "url string, n_fetches bigint, latest struct<fetched_at: timestamp, fetch_id: bigint, status: int>, "
            "page struct<fetched_at: timestamp, fetch_id: bigint, html: string>"
        )
        self.pages = BatchTable(folder / "pages", schema, self._merge, sparse_key="url")

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("url").agg(
            F.sum("n_fetches").alias("n_fetches"),
            F.max("latest").alias("latest"),
            F.max("page").alias("page"),
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        deduped = deduplicate_events(
            fetches.select("url", *FETCH_ORDER),
            "fetch_id",
            "fetched_at",
            self.max_lateness,
        )
        page_updates = fetches.select(
            "url",
            lit(0).alias("n_fetches"),
            struct(*FETCH_ORDER, "status").alias("latest"),
            when(is_success(), struct(*FETCH_ORDER, "html")).alias("page"),
        )
        return page_updates.unionByName(
            deduped.select("url", lit(1).alias("n_fetches")), allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.pages.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.pages.read().select(
            "url",
            "n_fetches",
            col("latest.fetched_at").alias("last_fetched_at"),
            col("latest.status").alias("last_status"),
            col("page.fetch_id").alias("page_fetch_id"),
            "page.html",
        )


class FetchHealth(StreamJob):
    """Counts each host's successes, redirects, throttled requests and failures per UTC hour."""

    COUNTS = ("n_fetches", "n_ok", "n_redirected", "n_throttled", "n_failed")

    def __init__(self, folder: Folder, max_lateness: str | None = None):
        super().__init__(folder)
        self.max_lateness = max_lateness
        schema = to_ddl(
            {
                "host": "string",
                "hour_start": "timestamp",
                **dict.fromkeys(self.COUNTS, "bigint"),
            }
        )
        self.hours = BatchTable(folder / "hours", schema, self._merge)

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return df.groupBy("host", "hour_start").agg(
            *(F.sum(name).alias(name) for name in cls.COUNTS)
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        status = coalesce("status", lit(0))
        is_ok = status == 200
        is_redirected = status.between(300, 399)
        is_throttled = status == 429
        conditions = (
            lit(True),
            is_ok,
            is_redirected,
            is_throttled,
            ~(is_ok | is_redirected | is_throttled),
        )
        outcomes = fetches.select(
            *FETCH_ORDER, coalesce(host_of("url"), lit("")).alias("host"), "status"
        )
        return deduplicate_events(
            outcomes, "fetch_id", "fetched_at", self.max_lateness
        ).select(
            "host",
            utc_hour("fetched_at").alias("hour_start"),
            *(
                condition.cast("int").alias(name)
                for condition, name in zip(conditions, self.COUNTS)
            ),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class QueueFulfilment(StreamJob):
    """Matches each queue entry to the first successful fetch of its URL within ``deadline_hours``.

    Either side may arrive first. A stream-stream join would pair every entry for a URL with every fetch of it.
    Instead, both streams are appended to one narrow event log, and each batch reruns an as-of join for only the
    affected URLs and time range.
    """

    def __init__(self, folder: Folder, deadline_hours: int = 24):
        super().__init__(folder)
        self.deadline_micros = deadline_hours * 3_600 * MICROS_PER_SECOND
        event_ddl = "url string, micros bigint, queue_id bigint, fetch_id bigint"
        entry_ddl = "queue_id bigint, url string, served struct<wait_micros: bigint, fetch_id: bigint>"
        self.events = BatchTable(folder / "events", event_ddl, sort_by="micros")
        self.entries = BatchTable(folder / "entries", entry_ddl, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("queue_id", "url").agg(F.min("served").alias("served"))

    def prepare(self, queue: DataFrame, fetches: DataFrame) -> DataFrame:
        entries = queue.select(
            "url", unix_micros("queued_at").alias("micros"), "queue_id"
        )
        pages = fetches.filter(is_success()).select(
            "url", unix_micros("fetched_at").alias("micros"), "fetch_id"
        )
        return entries.unionByName(pages, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # On replay, the log already contains this batch's events. Duplicates do not change an entry's first fetch.
        prior_events = self.events.read()
        new_events = self.events.write(batch, batch_id)
        min_micros, max_micros = new_events.agg(
            F.min("micros"), F.max("micros")
        ).first()
        if min_micros is None:
            return
        in_time_range = col("micros").between(
            min_micros - self.deadline_micros, max_micros + self.deadline_micros
        )
        related_events = lookup_join(
            prior_events, new_events.select("url").distinct(), ["url"], "left_semi"
        )
        events = new_events.unionByName(related_events) if batch_id > 0 else new_events
        affected_events = materialize(events.filter(in_time_range))
        self.entries.write(
            join_first_fetch_within(affected_events, self.deadline_micros), batch_id
        )
        discard_materialized(affected_events)

    def result(self) -> DataFrame:
        wait_seconds = (col("served.wait_micros") / MICROS_PER_SECOND).alias("wait_s")
        return self.entries.read().select(
            "queue_id", "url", "served.fetch_id", wait_seconds
        )
