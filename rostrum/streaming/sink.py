"""Exactly-once appends and upserts from ``foreachBatch`` to plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rostrum.operators.bloom import BloomFilter
from rostrum.sources.filesystem import Folder, write_table


class _BatchRange(NamedTuple):
    """The inclusive range of micro-batch IDs stored in one folder."""

    first: int
    last: int


class BatchTable:
    """A table that writes each micro-batch atomically to its own folder, making replays idempotent.

    With a ``merge`` function that reduces rows to one per key, writes are merge-on-read upserts: each batch stores
    only its own merged changes, and reads merge across batches. For wide rows that are rarely updated, set
    ``sparse_key`` to the key column so that reads shuffle only the rows whose key appears in multiple folders.

    Every ``compact_after`` folders covering the same number of batches are compacted into one, sorted by ``sort_by``
    if given. A table of n batches therefore has O(log n) active folders, and each row is rewritten O(log n) times.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 16,
        sort_by: str | None = None,
        sparse_key: str | None = None,
    ):
        if compact_after < 2:
            raise ValueError(f"compact_after must be at least 2, not {compact_after}")
        self.folder = folder
        self.schema = schema
        self.merge = merge or (lambda df: df)
        self.compact_after = compact_after
        self.sort_by = sort_by
        self.sparse_key = sparse_key

    def write(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless a previous attempt already committed it, and return its stored rows."""
        part = _BatchRange(batch_id, batch_id)
        if self._folder_of(part).exists():
            # Upstream state only advances when the batch is consumed, so a replay must still read it.
            changes.write.format("noop").mode("append").save()
        else:
            write_table(self.merge(changes), self._folder_of(part))
        self._compact(batch_id)
        return self._scan([part])

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._merged(self._current_parts())

    def obsolete_paths(self) -> list[str]:
        """Return the paths superseded by compaction. They can be deleted once no reader is using them."""
        current_parts = self._current_parts()
        return [
            self._folder_of(part).path
            for part in self._parts()
            if part not in current_parts
        ]

    def _compact(self, batch_id: int) -> None:
        n_batches, range_size = batch_id + 1, 1
        while n_batches % (range_size * self.compact_after) == 0:
            range_size *= self.compact_after
        compacted_part = _BatchRange(n_batches - range_size, batch_id)
        if not self._folder_of(compacted_part).exists():
            df = self._merged(
                part
                for part in self._current_parts()
                if part.first >= compacted_part.first
            )
            write_table(
                df.orderBy(self.sort_by) if self.sort_by else df,
                self._folder_of(compacted_part),
            )

    def _folder_of(self, part: _BatchRange) -> Folder:
        return self.folder / f"batches-{part.first:09d}-{part.last:09d}"

    def _parts(self) -> list[_BatchRange]:
        return [
            _BatchRange(*map(int, name.split("-")[1:]))
            for name in self.folder.children()
        ]

    def _current_parts(self) -> list[_BatchRange]:
        current_parts = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            if not current_parts or part.first > current_parts[-1].last:
                current_parts.append(part)
        return current_parts

    def _scan(self, parts: Iterable[_BatchRange]) -> DataFrame:
        spark = self.folder.spark
        paths = [self._folder_of(part).path for part in parts]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else spark.createDataFrame([], self.schema)
        )

    def _merged(self, parts: Iterable[_BatchRange]) -> DataFrame:
        df = self._scan(parts)
        if self.sparse_key is None:
            return self.merge(df).select(*df.columns)
        updated_keys = BloomFilter(
            df.groupBy(self.sparse_key).count().filter("count > 1").drop("count"),
            df.count(),
        )
        merged_df = self.merge(updated_keys.passing(df, self.sparse_key))
        return updated_keys.failing(df, self.sparse_key).unionByName(merged_df)
