"""Extend suffix index matches into exact spans of repeated bytes, and remove spans from texts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rostrum.llm.suffix_arrays import find_repeated_windows
from rostrum.llm.tasks import (
    arrow_schema,
    map_batches,
    map_columns,
    map_shards,
    num_partitions_for,
    hash_to_shard,
    iter_slices,
)
from rostrum.operators import skew
from rostrum.operators.bloom import BloomFilter, bloom_left_join
from rostrum.sources.workspace import (
    discard_materialized,
    materialize,
    materialize_observing,
)

# Target number of segment bytes compared per task.
SEGMENT_BYTES_PER_SHARD = 12 * 1024 * 1024

# A prefix with more matches than this is a hot key: its matches are sharded by window instead of going to one task.
MAX_MATCHES_PER_PREFIX = 20_000

# Chunk size for map-side deduplication of segments before the shuffle.
SEGMENTS_PER_COMBINE = 50_000

# Estimated broadcast hash table size per text entry and per span.
_BYTES_PER_TEXT, _BYTES_PER_SPAN = 128, 32

_SEGMENT_SCHEMA = (
    "node bigint, start int, count int, lead int, key bigint, bytes binary"
)


def extend_matches(matches: DataFrame, texts: DataFrame, min_length: int) -> DataFrame:
    """Materialize possibly overlapping ``(node, start, stop)`` spans that exactly cover the matches' repeated windows.

    Only texts with a match are shuffled, and after that only the bytes around their matches.
    """
    spark = texts.sparkSession
    seeds = matches.filter("not periodic")
    n_seeds, n_texts = seeds.agg(F.count("*"), approx_count_distinct("node")).first()
    hot_keys = (
        seeds.groupBy("key")
        .agg((F.count("*") > MAX_MATCHES_PER_PREFIX).alias("crowded"))
        .filter("crowded")
    )
    n_shards = num_partitions_for(
        n_seeds * min_length * 3 // 2, SEGMENT_BYTES_PER_SHARD
    )
    n_shards = max(n_shards, 8 * spark.sparkContext.defaultParallelism)
    hot_keys = materialize(hot_keys.coalesce(n_shards // 8))

    candidate_texts = BloomFilter(seeds.select("node"), n_texts).passing(texts, "node")
    texts_with_seeds = _join_seed_matches(
        candidate_texts, seeds.join(hot_keys, "key", "left")
    )
    segments = map_batches(
        texts_with_seeds, partial(_emit_distinct_segments, min_length), _SEGMENT_SCHEMA
    )
    shard = hash_to_shard(n_shards, coalesce("key", xxhash64("node", "start"))).cast(
        "int"
    )
    sharded = (
        segments.withColumn("shard", shard)
        .drop("key")
        .repartitionById(n_shards, "shard")
    )
    spans = map_shards(
        sharded,
        partial(_compare_segments, min_length),
        "node bigint, start int, stop int",
    )

    stop = (col("start") + col("count") + min_length - 1).alias("stop")
    all_spans = materialize(
        spans.unionByName(matches.filter("periodic").select("node", "start", stop))
    )
    discard_materialized(hot_keys)
    return all_spans


def _join_seed_matches(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Inner-join each text to its list of seed matches, with both texts and matches in a deterministic order.

    The order determines which segments are combined, and therefore which shard receives them. A task retried after
    executor loss must partition them identically, since some shards have already read its original output.
    """
    seed = struct("start", "count", "lead", "key", coalesce("crowded", lit(False)))
    # A text's matches are spread across all tasks, so map-side aggregation would not reduce the shuffle.
    seeds_by_text = (
        seeds.repartition("node")
        .groupBy("node")
        .agg(sort_array(collect_list(seed)).alias("seeds"))
    )
    return texts.join(seeds_by_text, "node").sortWithinPartitions("node")


def with_merged_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the merged ``spans`` for each row's ``node``, or null if it has none.

    Spans are far smaller than texts and are broadcast if they fit. Otherwise, only rows with spans are shuffled.
    """
    n_bytes = coalesce(
        F.sum(_BYTES_PER_TEXT + _BYTES_PER_SPAN * size("spans").cast("bigint")), lit(0)
    )
    merged, metrics = materialize_observing(
        _merge_spans(spans), n_rows=F.count("*"), n_bytes=n_bytes
    )
    if metrics["n_bytes"] <= skew.MAX_BROADCAST_BYTES:
        return rows.join(broadcast(merged), "node", "left")
    return bloom_left_join(rows, merged, "node", metrics["n_rows"])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(node, start, stop)`` rows into a sorted ``spans`` array per node."""
    window = Window.partitionBy("node").orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", previous_max_stop < col("start"))
    runs = flagged.withColumn("run", count_if("opens").over(window))
    merged = runs.groupBy("node", "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy("node").agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )


def bytes_outside(text: Column | str, spans: Column | str) -> Column:
    """Return a text's UTF-8 bytes outside its sorted spans. A span may split a character. Nulls are preserved."""
    return _remove_spans(text, spans, whole_characters=False)


def text_outside(text: Column | str, spans: Column | str) -> Column:
    """Remove every character that overlaps one of the text's sorted spans. Nulls are preserved."""
    return _remove_spans(text, spans, whole_characters=True).cast("string")


def _remove_spans(
    text: Column | str, spans: Column | str, whole_characters: bool
) -> Column:
    data = (col(text) if isinstance(text, str) else text).cast("binary")
    # Texts without spans stay in the JVM.
    cleaned = map_columns(
        [when(size(spans) > 0, data), spans],
        partial(_remove_spans_batch, whole_characters),
        "binary",
    )
    return coalesce(cleaned, data)


def _iter_rows(
    texts: pa.Array, lists: pa.Array
) -> Iterator[tuple[bytes | None, list[tuple]]]:
    """Yield each text as bytes, with its list of structs converted to tuples."""
    for row_slice in iter_slices(texts):
        items = list(
            zip(
                *(
                    field.to_numpy(zero_copy_only=False).tolist()
                    for field in lists[row_slice].flatten().flatten()
                )
            )
        )
        offsets = lists[row_slice].offsets.to_numpy()
        bounds = pairwise((offsets - offsets[0]).tolist())
        for text, (start, stop) in zip(
            texts[row_slice].cast(pa.large_binary()).to_pylist(), bounds
        ):
            yield text, items[start:stop]


def _remove_spans_batch(
    whole_characters: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    def remove_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
        parts = (
            text[start:stop]
            for (_, start), (stop, _) in pairwise([(0, 0), *ranges, (len(text), 0)])
        )
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    return pa.array(
        (
            text and remove_ranges(text, ranges)
            for text, ranges in _iter_rows(texts, spans)
        ),
        pa.binary(),
    )


def _iter_segments(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield one segment per match. For hot keys, yield one per window, keyed by a hash of its bytes."""
    for batch in batches:
        for node, (text, seeds) in zip(
            batch["node"].to_numpy().tolist(), _iter_rows(batch["text"], batch["seeds"])
        ):
            for start, count, lead, key, is_hot_key in seeds:
                if not is_hot_key:
                    yield node, start, count, lead, key, text[
                        start : start + count + min_length - 1
                    ]
                    continue
                for position in range(start, start + count):
                    window = text[position : position + min_length]
                    yield node, position, 1, 0, zlib.crc32(window), window


def _emit_distinct_segments(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments per chunk. A row with null bytes marks each occurrence of a duplicate as fully repeated."""
    segments = _iter_segments(min_length, batches)
    while chunk := list(islice(segments, SEGMENTS_PER_COMBINE)):
        groups: dict[tuple, list[tuple]] = {}
        for segment in chunk:
            groups.setdefault(segment[3:], []).append(segment[:3])
        rows = [locations[0] + content for content, locations in groups.items()]
        rows += [
            (*loc, None, None, None)
            for locations in groups.values()
            if len(locations) > 1
            for loc in locations
        ]
        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema(_SEGMENT_SCHEMA))


def _compare_segments(min_length: int, segments: pa.Table) -> pa.Table:
    """Return one span per segment with repeated windows. These all overlap, so the first and last define the span."""
    is_duplicate = segments["bytes"].is_null().to_numpy()
    first = np.zeros(len(segments), np.int32)
    last = segments["count"].to_numpy() - 1
    first[~is_duplicate], last[~is_duplicate] = find_repeated_windows(
        segments.filter(~is_duplicate), min_length
    )
    start = segments["start"].to_numpy()
    spans = pa.table(
        {
            "node": segments["node"],
            "start": start + first,
            "stop": start + last + min_length,
        }
    )
    return spans.filter(first >= 0)
