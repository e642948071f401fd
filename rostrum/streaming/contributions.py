"""Streaming views of browser session captures, contributor deliveries and load requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rostrum.functions.dates import utc_day
from rostrum.operators.captures import CAPTURE_KEY, session_progress
from rostrum.operators.catalog import Catalog
from rostrum.operators.deliveries import DELIVERED_LISTS, newest_usable, unusable
from rostrum.operators.requests import get_requested_files
from rostrum.operators.reshape import explode_cycled
from rostrum.operators.skew import latest_per_key, lookup_join
from rostrum.schema import STATEMENT_KEY
from rostrum.sources.filesystem import Folder
from rostrum.sources.tables import SCHEMAS
from rostrum.sources.workspace import run_concurrently
from rostrum.streaming.job import StreamJob, deduplicate_events
from rostrum.streaming.sink import BatchTable


class DeliveryStaging(StreamJob):
    """Upserts each statement's latest valid delivery into ``staged`` and routes invalid ones to ``quarantine``.

    A statement is stored as a single row with array columns, so a revision replaces all of its records at once.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.staged = BatchTable(
            folder / "staged", SCHEMAS["scrape_deliveries"], newest_usable
        )
        self.quarantine = BatchTable(
            folder / "quarantine",
            f"{SCHEMAS['scrape_deliveries']}, reason string",
            unusable,
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.folder.spark,
            lambda table: table.write(batch, batch_id),
            [self.staged, self.quarantine],
        )

    def result(self) -> DataFrame:
        records = explode_cycled(self.staged.read(), DELIVERED_LISTS)
        return records.select(
            *STATEMENT_KEY, "record_no", "delivery_id", *DELIVERED_LISTS.values()
        )


class PaginationProgress(StreamJob):
    """Tracks each browser session's state: ``waiting`` for its next page, ``finished`` or ``failed``.

    Pages may arrive out of order, so their flags are appended to a log from which each batch recomputes the affected
    sessions. Unlike a per-session state object, this does not limit how many pages can be buffered after a gap.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        capture_ddl = "session_id bigint, page_no int, captured_at timestamp, has_next boolean, failed boolean"
        state_ddl = "session_id bigint, state string, n_kept int, n_unused int, last_kept_at timestamp, batch_id bigint"
        self.captures = BatchTable(
            folder / "captures", capture_ddl, sort_by="session_id"
        )
        self.sessions = BatchTable(folder / "sessions", state_ddl, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["session_id"], ["batch_id"])

    def prepare(self, captures: DataFrame) -> DataFrame:
        return captures.select(*CAPTURE_KEY, "captured_at", "has_next", "failed")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        active_sessions = self.captures.write(batch, batch_id).select("session_id")
        # The range filter lets the scan skip the parts of the log that contain only older sessions.
        min_id, max_id = active_sessions.agg(
            F.min("session_id"), F.max("session_id")
        ).first()
        capture_log = self.captures.read().filter(
            col("session_id").between(min_id, max_id)
        )
        progress = session_progress(
            lookup_join(
                capture_log, active_sessions.distinct(), ["session_id"], "left_semi"
            )
        )
        self.sessions.write(
            progress.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("batch_id")


class FileDemand(StreamJob):
    """Counts deduplicated requests and distinct callers per UTC day, version and release file."""

    GROUP = ("day", "version", "file_name")

    def __init__(
        self, folder: Folder, catalog: Catalog, max_lateness: str | None = None
    ):
        super().__init__(folder)
        self.catalog = catalog
        self.max_lateness = max_lateness
        schema = "day date, version string, file_name string, caller string, n_requests bigint"
        self.by_caller = BatchTable(folder / "by_caller", schema, self._merge)

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return df.groupBy(*cls.GROUP, "caller").agg(
            F.sum("n_requests").alias("n_requests")
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return deduplicate_events(
            requests, "request_id", "requested_at", self.max_lateness
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        files = get_requested_files(batch, self.catalog)
        self.by_caller.write(
            files.withColumns({"day": utc_day("requested_at"), "n_requests": lit(1)}),
            batch_id,
        )

    def result(self) -> DataFrame:
        return (
            self.by_caller.read()
            .groupBy(*self.GROUP)
            .agg(
                F.sum("n_requests").alias("n_requests"),
                count("caller").alias("n_callers"),
            )
        )
