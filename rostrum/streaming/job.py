"""Base class and helpers for streaming jobs: startup, checkpoint recovery and event deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rostrum.sources.filesystem import Folder


def deduplicate_events(
    events: DataFrame, id_col: str, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    """Drop duplicate events from a stream.

    Without ``max_lateness``, every ID stays in Spark's state store and late events are always accepted. With an
    interval such as ``"7 days"``, a watermark bounds the state and events behind it are dropped. Rows are shuffled by
    ID, so pass only the required columns. Skew from a burst of duplicates is bounded by the micro-batch size.
    """
    if max_lateness is None:
        return events.dropDuplicates([id_col])
    return events.withWatermark(event_time_col, max_lateness).dropDuplicates(
        [id_col, event_time_col]
    )


@contextmanager
def kept_in_memory(batch: DataFrame) -> Iterator[None]:
    """Persist a micro-batch within the context so that writing it to several tables does not recompute it."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder and resumes from that checkpoint."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last batch."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the options of ``DataStreamWriter.trigger``."""
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", (self.folder / "progress").path
        )
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(self.write_batch)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()
