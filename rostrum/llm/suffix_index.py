"""Find all long repeated substrings in a growing corpus, using a log-structured index of suffix arrays.

Each new batch of documents gets a suffix array and is merge-scanned against the existing levels. It then becomes a
level itself, and levels of similar size are merged (Bentley and Saxe, 1980). After n batches there are O(log n) levels,
each suffix has been rewritten O(log n) times, and no previously indexed text has been sorted or shuffled again.

The arrays are sparse (see ``rostrum.llm.suffix_arrays``): for 200-byte substrings they store one suffix in 85, yet
every repeated substring yields a match. Matches are then extended against the original texts, so the result is
byte-exact. Levels are sharded by a hash of each suffix's prefix, and a task reads and writes only
its own shard of each level. A frequent prefix is sent to its shard once per batch of rows, not once per occurrence.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from rostrum.llm import suffix_arrays as arrays
from rostrum.llm.arrays import binary_column, flatten_bytes, mix64, run_start_mask
from rostrum.llm.copies import find_exact_duplicates, text_digest
from rostrum.llm.files import new_file, open_file
from rostrum.llm.spans import extend_matches, with_merged_spans
from rostrum.llm.tasks import map_batches, map_shards, num_partitions_for, iter_slices
from rostrum.operators.bloom import bloom_anti_join
from rostrum.sources.filesystem import Folder, OwnedFolder
from rostrum.sources.workspace import (
    SCRATCH_OPTIONS,
    discard_materialized,
    get_scratch_folder,
)

DEFAULT_MIN_LENGTH = 200
DEFAULT_BATCHES = 4

# A task holds its shard of the batch and of the levels in memory. The shard count doubles when shards would exceed this.
ENTRIES_PER_SHARD = 400_000

_SAMPLE_SLICE_BYTES = 16 * 1024 * 1024
_MATCH_SCHEMA = (
    "node bigint, start int, count int, lead int, key bigint, periodic boolean"
)
_ENTRY_SCHEMA = "shard int, entries binary"
_COPY_SCHEMA = "node bigint, other bigint"


class IndexLevel(NamedTuple):
    """Metadata for a stored suffix array: its folder name, shard count and bytes of indexed text."""

    name: str
    n_shards: int
    n_bytes: int


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = DEFAULT_MIN_LENGTH,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Add a ``spans`` column with each document's repeated byte ranges; see ``SuffixIndex.documents``.

    Documents are added to a temporary index in ``n_batches`` batches. The batch count does not affect the result.
    """
    folder = OwnedFolder(get_scratch_folder(docs.sparkSession))
    index = SuffixIndex(folder, min_length)
    index.add(docs, n_batches)
    index.release("levels")
    docs_with_spans = index.documents()
    index.release("matches", "copies")
    return docs_with_spans


class SuffixIndex:
    """A suffix index created in or reopened from ``folder``. Only one application may write to it at a time.

    ``add`` commits by writing a small state file as its last step, so a failed call leaves the index unchanged.
    """

    def __init__(self, folder: Folder, min_length: int = DEFAULT_MIN_LENGTH):
        if not arrays.PREFIX_BYTES <= min_length <= arrays.MAX_WINDOW:
            raise ValueError(
                f"min_length must lie between {arrays.PREFIX_BYTES} and {arrays.MAX_WINDOW}"
            )
        self._folder = folder
        self._spark = folder.spark
        self._min_length = min_length
        self._made: dict[str, OwnedFolder] = {}
        self._state = dict(
            min_length=min_length,
            next_node=0,
            documents=[],
            copies=[],
            matches=[],
            levels=[],
        )
        if state_files := (folder / "states").children():
            self._state = json.loads((folder / "states" / state_files[-1]).read_bytes())
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"The index at {folder.path} was built for min_length={self._state['min_length']}"
            )

    @property
    def levels(self) -> list[IndexLevel]:
        """The index levels, ordered from oldest (largest) to newest."""
        return [IndexLevel(*level) for level in self._state["levels"]]

    def add(self, docs: DataFrame, n_batches: int = 1) -> None:
        """Store and index additional documents in ``n_batches`` batches of whole partitions.

        A ``text`` column is required. Other columns are stored too, and the schema must be the same in every call.
        """
        state = json.loads(json.dumps(self._state))
        docs_with_ids = docs.select(
            (monotonically_increasing_id() + state["next_node"]).alias("node"),
            struct("*").alias("row"),
            octet_length("text").alias("n_bytes"),
            text_digest("text").alias("digest"),
        )
        stored_docs = self._write(docs_with_ids, "documents", state)[0]
        if (
            state.setdefault("schema", stored_docs.schema.jsonValue())
            != stored_docs.schema.jsonValue()
        ):
            raise ValueError(
                "The documents do not have the columns of those already in the index"
            )
        eligible_docs = stored_docs.filter(col("n_bytes") >= self._min_length)
        duplicates, n_duplicates = self._write(
            find_exact_duplicates(eligible_docs, col("node")), "copies", state
        )
        distinct_texts = bloom_anti_join(
            eligible_docs.select("node", "row.text"), duplicates, "node", n_duplicates
        )

        levels = self.levels
        for first, last, n_bytes in _plan_batches(stored_docs, n_batches):
            levels = self._add_batch(
                distinct_texts.filter(col("node").between(first, last)),
                n_bytes,
                levels,
                state,
            )
            state["next_node"] = _next_partition_start(last)
        state["levels"] = levels
        (self._folder / "states" / f"{len(state['documents']):09d}.json").write_bytes(
            json.dumps(state).encode()
        )
        self._remove(
            {level.name for level in self.levels} - {level.name for level in levels}
        )
        self._state = state

    def documents(self) -> DataFrame:
        """Return all documents added so far, each with ``spans``: its sorted, maximal ranges of repeated bytes.

        A byte is repeated if it is in a ``min_length``-byte substring of the UTF-8 text that also occurs elsewhere,
        in another document or in the same one, overlapping or not. All occurrences are marked, and no match crosses
        a document boundary. A span is a ``start`` and an exclusive ``stop``. Null, empty and short texts have no
        spans. Each row is a separate document regardless of its other columns, so duplicate rows are fully repeated.
        An existing ``spans`` column is replaced. Empty input produces an empty result.

        A new document can add spans to an existing one, so each call extends the matches of all batches.
        """
        if not self._state["documents"]:
            raise ValueError(
                f"Nothing has been added to the index at {self._folder.path}"
            )
        docs = self._read("documents", StructType.fromJson(self._state["schema"]))
        duplicates = (
            self._read("copies", _COPY_SCHEMA)
            .select(explode(array("node", "other")).alias("node"))
            .distinct()
        )
        full_spans = docs.join(duplicates, "node").select(
            "node", lit(0).alias("start"), col("n_bytes").alias("stop")
        )
        matches = self._read("matches", _MATCH_SCHEMA)
        match_spans = extend_matches(
            matches, docs.select("node", "row.text"), self._min_length
        )
        docs_with_spans = with_merged_spans(
            docs.select("node", "row"), match_spans.unionByName(full_spans)
        )
        discard_materialized(match_spans)
        input_cols = (
            col("row").getField(name).alias(name)
            for name in docs.select("row.*").drop("spans").columns
        )
        return docs_with_spans.select(
            *input_cols, coalesce("spans", array()).alias("spans")
        )

    def release(self, *kinds: str) -> None:
        """Delete the ``levels``, ``matches`` or ``copies`` this instance wrote, once they are no longer needed."""
        self._remove({name for name in self._made if name.startswith(kinds)})

    def _add_batch(
        self, texts: DataFrame, n_bytes: int, levels: list[IndexLevel], state: dict
    ) -> list[IndexLevel]:
        """Sort one batch's suffixes, store their matches, and return the levels with the batch merged in."""
        retained = list(levels)
        # Merge levels up to 1.5x the size of the new one, so each level is at least 1.5x as large as the next.
        while retained and 2 * retained[-1].n_bytes <= 3 * n_bytes:
            n_bytes += retained.pop().n_bytes
        n_entries = (
            2
            * (n_bytes + sum(level.n_bytes for level in retained))
            // (self._min_length - arrays.PREFIX_BYTES + 2)
        )
        shard_counts = [
            num_partitions_for(n_entries, ENTRIES_PER_SHARD),
            self._spark.sparkContext.defaultParallelism,
        ]
        n_shards = (
            1
            << (
                max(shard_counts + [level.n_shards for level in levels]) - 1
            ).bit_length()
        )

        target = self._new_folder("levels")
        target.create()
        sources = [
            ((self._folder / level.name).uri, level.n_shards, level not in retained)
            for level in reversed(levels)
        ]
        entries = map_batches(
            texts,
            partial(_partition_suffixes, self._min_length, n_shards),
            _ENTRY_SCHEMA,
        )
        # A shard with no new suffixes must still rewrite its part of the merged levels.
        shard_placeholders = self._spark.range(0, n_shards, 1, 1).select(
            col("id").cast("int"), lit(b"")
        )
        # Use one task per shard, since the number of new rows underestimates a shard's cost.
        entries = entries.union(shard_placeholders).repartitionById(n_shards, "shard")
        matches = map_shards(
            entries, partial(_add_shard, sources, target.uri, n_shards), _MATCH_SCHEMA
        )
        self._write(matches, "matches", state)
        self._remove(
            {
                level.name
                for level in levels
                if level not in retained and level not in self.levels
            }
        )
        return [*retained, IndexLevel(target.name, n_shards, n_bytes)]

    def _new_folder(self, kind: str) -> OwnedFolder:
        folder = OwnedFolder(self._folder, f"{kind}-")
        self._made[folder.name] = folder
        return folder

    def _remove(self, names: set[str]) -> None:
        """Delete the named folders if this instance created them. Folders from earlier runs are left to their owner."""
        for name in names & self._made.keys():
            self._made.pop(name).remove()

    def _write(self, rows: DataFrame, kind: str, state: dict) -> tuple[DataFrame, int]:
        folder = self._new_folder(kind)
        observation = Observation()
        rows.observe(observation, count("*").alias("n")).write.options(
            **SCRATCH_OPTIONS
        ).parquet(folder.path)
        state[kind].append(folder.name)
        return (
            self._spark.read.schema(rows.schema).parquet(folder.path),
            observation.get["n"],
        )

    def _read(self, kind: str, schema: StructType | str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *((self._folder / name).path for name in self._state[kind])
        )


# Number of low bits in a monotonically increasing ID that hold the row number within a partition.
_ROW_BITS = 33


def _partition_id(node: Column | str) -> Column:
    return shiftright(node, _ROW_BITS)


def _next_partition_start(node: int) -> int:
    return (node >> _ROW_BITS) + 1 << _ROW_BITS


def _plan_batches(docs: DataFrame, n_batches: int) -> list[tuple[int, int, int]]:
    """Return ``(first node, last node, bytes)`` for up to ``n_batches`` similarly sized ranges of partitions."""
    size = coalesce(F.sum("n_bytes"), lit(0))
    partition_stats = docs.groupBy(_partition_id("node")).agg(
        F.min("node"), F.max("node"), size
    )
    _, min_ids, max_ids, sizes = (
        np.array(sorted(partition_stats.collect()), np.int64).reshape(-1, 4).T
    )
    batch_ids = (np.cumsum(sizes) - sizes / 2) * n_batches // (sizes.sum() + 1)
    bounds = [*np.flatnonzero(run_start_mask(batch_ids)).tolist(), len(batch_ids)]
    return [
        (int(min_ids[low]), int(max_ids[high - 1]), int(sizes[low:high].sum()))
        for low, high in pairwise(bounds)
    ]


def _partition_suffixes(
    min_length: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample and sort the texts' suffixes, and pack them by shard. Entries that need no lookup are spread evenly.

    A suffix's shard depends on the other texts in its slice, so a retried task must receive them in the same order.
    """
    for chunk in (
        batch[part]
        for batch in batches
        for part in iter_slices(batch["text"], _SAMPLE_SLICE_BYTES)
    ):
        sampled = arrays.sample_suffixes(
            chunk["node"].to_numpy(), chunk["text"], min_length
        )
        is_periodic = sampled["state"] == arrays.PERIODIC
        suffix_array, extra = arrays.build_suffix_array(sampled[~is_periodic])
        passthrough = np.concatenate([extra, sampled[is_periodic]])
        salts = mix64(
            mix64(passthrough["node"].astype(np.uint64))
            + passthrough["start"].astype(np.uint64)
        ).view(np.int64)
        shards = (
            np.concatenate([arrays.prefix_hashes(suffix_array), salts]) % n_shards
        ).astype(np.int32)
        order = np.argsort(shards, kind="stable")
        starts = np.flatnonzero(run_start_mask(shards[order]))
        packed = np.concatenate([suffix_array, passthrough])[order].view(np.uint8)
        offsets = np.append(starts, len(order)) * arrays.ENTRY_DTYPE.itemsize
        yield pa.record_batch(
            {"shard": shards[order[starts]], "entries": binary_column(packed, offsets)}
        )


def _add_shard(
    sources: list[tuple[str, int, bool]],
    target_uri: str,
    n_shards: int,
    dealt: pa.Table,
) -> pa.Table:
    """Merge-scan one shard of a batch against the levels, newest first, write its new level, and return the matches.

    Each matching suffix is emitted once, in the first batch where it is found to share its prefix.
    """
    shard = dealt["shard"][0].as_py()
    entries = flatten_bytes(dealt["entries"])[0].view(arrays.ENTRY_DTYPE)
    needs_lookup = entries["state"] <= arrays.SHARED
    suffix_array, extra = arrays.build_suffix_array(entries[needs_lookup])
    matches, levels_to_merge = [entries[~needs_lookup], extra], []
    unmatched = np.ones(len(suffix_array), bool)
    for level_uri, level_shards, should_merge in sources:
        level = _read_shard(level_uri, shard % level_shards)
        if level_shards < n_shards:
            level = level[arrays.prefix_hashes(level) % n_shards == shard]
        batch_indices, level_indices = arrays.merge_scan(suffix_array, level)
        level_matches = level[level_indices[unmatched[batch_indices]]]
        matches.append(level_matches[level_matches["state"] == arrays.LONE])
        suffix_array["state"][batch_indices], unmatched[batch_indices] = (
            arrays.SHARED,
            False,
        )
        levels_to_merge += [level] * should_merge
    matches = np.concatenate(
        [*matches, suffix_array[suffix_array["state"] == arrays.SHARED]]
    )

    for level in levels_to_merge:
        suffix_array = arrays.merge(suffix_array, level)
    with new_file(f"{target_uri}/{shard:07d}.zst") as file:
        file.write(pa.Codec("zstd", 1).compress(suffix_array.view(np.uint8)))
    columns = {
        name: np.ascontiguousarray(matches[name]) for name in ("node", "start", "count")
    }
    lead = matches["lead"].astype(np.int32)
    is_periodic = matches["state"] == arrays.PERIODIC
    return pa.table(
        {
            **columns,
            "lead": lead,
            "key": arrays.prefix_hashes(matches),
            "periodic": is_periodic,
        }
    )


def _read_shard(level_uri: str, shard: int) -> np.ndarray:
    with open_file(f"{level_uri}/{shard:07d}.zst") as file:
        return np.frombuffer(
            pa.CompressedInputStream(file, "zstd").read(), arrays.ENTRY_DTYPE
        )
