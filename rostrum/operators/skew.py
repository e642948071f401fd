"""Joins and window operations that stay parallel when data is skewed toward one site, host or URL.

A standard window sends all rows for a key to one task. These operators split each key's rows into consecutive
blocks, apply the window within each block, and propagate only one aggregate per block across the key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    last,
    lit,
    max_by,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rostrum.functions.dates import MICROS_PER_MINUTE
from rostrum.sources.workspace import materialize

# IDs are unique, so this is also the maximum number of rows per block.
IDS_PER_BLOCK = 2**16

# Sparse IDs produce nearly as many blocks as rows, so blocks are grouped into spans for a second-level scan.
# This is both the maximum number of blocks per span and the maximum number of spans for 64-bit IDs.
BLOCKS_PER_SPAN = 2**24

MAX_BROADCAST_BYTES = 128 * 1024 * 1024

# Conservative estimate of the hash table overhead per row.
_BYTES_PER_ENTRY = 96

# Spread small jobs across idle cores as long as each task gets at least this fraction of a full load.
_LEAST_TASK_LOAD = 1 / 16

# A key is hot once its rows reach this fraction of the average shuffle partition size.
_HOT_TASK_LOAD = 1 / 4

# Minimum support accepted by Spark's ``freqItems``.
_LEAST_HOT_SHARE = 1e-4

# Temporary columns that identify a key, block and span during a scan.
_KEY = ("_prefix", "_key")
_BLOCK = (*_KEY, "_block")
_SPAN = (*_KEY, "_span")


def fits_broadcast(keys: DataFrame) -> bool:
    """Scan a DataFrame of strings and return whether its estimated broadcast size is within ``MAX_BROADCAST_BYTES``."""
    size = F.sum(octet_length(concat_ws("", *keys.columns)) + _BYTES_PER_ENTRY)
    return (keys.agg(size).first()[0] or 0) <= MAX_BROADCAST_BYTES


def compute_num_tasks(spark: SparkSession, size: int, size_per_task: int) -> int:
    """Return the number of tasks for a workload of ``size``, targeting at most ``size_per_task`` each."""
    full_tasks = size / size_per_task
    return math.ceil(
        max(
            1,
            full_tasks,
            min(spark.sparkContext.defaultParallelism, full_tasks / _LEAST_TASK_LOAD),
        )
    )


def sort_prefix(*keys: Column | str) -> Column:
    """Return a hash to use as the leading sort key when Spark sorts only to group equal keys.

    Spark sorts fastest when keys differ in their first eight bytes, but URLs share a common prefix.
    """
    return xxhash64(*keys)


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Scan ``rows`` and return a predicate matching every key too frequent for a standard window.

    It may have a few false positives, but matches at most four keys per shuffle partition and 10,000 in total,
    regardless of row count. It never evaluates to null.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    support = max(_HOT_TASK_LOAD / n_partitions, _LEAST_HOT_SHARE)
    key_hash = sort_prefix(*keys)
    return key_hash.isin(
        rows.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup_table`` on ``keys`` with null-safe equality, adding its non-key columns.

    Adaptive query execution splits skewed partitions only when both sides are shuffled for the join itself, which
    is not the case when ``lookup_table`` was just aggregated by those keys. A derived join key forces that shuffle.
    Spark still broadcasts ``lookup_table`` if it is small enough.
    """
    prefix = sort_prefix(*keys)
    join_key = struct(*keys)
    value_cols = [name for name in lookup_table.columns if name not in keys]
    keyed = lookup_table.select(
        prefix.alias("_prefix"), join_key.alias("_key"), *value_cols
    )
    return rows.join(
        keyed, (prefix == col("_prefix")) & (join_key == col("_key")), how
    ).drop("_prefix", "_key")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Partial aggregation avoids skew from hot keys."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in column ``name``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit before the shuffle.
    """
    return rows.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ).filter(col(name) <= n)


def id_block(unique_id: str) -> Column:
    """Return the block number for rows ordered by a unique integer ID."""
    return expr(f"`{unique_id}` div {IDS_PER_BLOCK}")


def minute_block(micros_col: str) -> Column:
    """Return the one-minute block number for a microsecond timestamp. Assumes few rows per key share a timestamp."""
    return expr(f"`{micros_col}` div {MICROS_PER_MINUTE}")


def with_range_blocks(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Range-partition rows into evenly sized blocks for any ordering, and add the block number as ``name``.

    The result is materialized because the range boundaries come from sampling.
    """
    return materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(name, spark_partition_id())
    )


def _with_block_columns(
    rows: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    key = struct(*keys)
    return rows.withColumns(dict(zip(_BLOCK, (sort_prefix(key), key, block))))


def _preceding_rows_window(partition_by: Sequence[str], *order_by: str) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_carry(
    rows: DataFrame, group_cols: Sequence[str], aggregates: DataFrame, carry: Column
) -> DataFrame:
    """Evaluate ``carry`` over ``aggregates`` and join it to ``rows`` as ``_carry``; null for a key's first group."""
    carry_lookup = aggregates.select(*group_cols, carry.alias("_carry")).filter(
        col("_carry").isNotNull()
    )
    return rows.join(carry_lookup, list(group_cols), "left")


def _add_carry(name: str) -> Column:
    return coalesce(col(name) + col("_carry"), name, "_carry")


def _with_prefix_sums(block_totals: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``total`` over each key's blocks; null for the first block."""
    blocks_by_span = block_totals.withColumn(
        "_span", expr(f"_block div {BLOCKS_PER_SPAN}")
    ).repartition(*_SPAN)
    local_sums = blocks_by_span.withColumn(
        "before", F.sum("total").over(_preceding_rows_window(_SPAN, "_block"))
    )
    span_totals = blocks_by_span.groupBy(*_SPAN).agg(F.sum("total").alias("total"))
    sums_with_carry = _with_carry(
        local_sums,
        _SPAN,
        span_totals,
        F.sum("total").over(_preceding_rows_window(_KEY, "_span")),
    )
    return sums_with_carry.withColumn("before", _add_carry("before"))


def compute_block_offsets(
    rows: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Return the ``keys``, ``block`` number and row offset (``before``) of every block except each key's first."""
    blocks = _with_prefix_sums(
        _with_block_columns(rows, keys, block)
        .groupBy(*_BLOCK)
        .agg(count("*").alias("total"))
    )
    return blocks.filter(col("before").isNotNull()).select(
        "_key.*", col("_block").alias("block"), "before"
    )


def with_running_count(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    condition: Column,
    name: str,
) -> DataFrame:
    """Add a per-key running count of rows matching ``condition``, including the current row.

    ``block`` must be non-decreasing when a key's rows are sorted by ``order_by``.
    """
    rows_with_blocks = _with_block_columns(rows, keys, block)
    running_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_counts = rows_with_blocks.withColumn(
        name, count_if(condition).over(running_window)
    )
    block_offsets = _with_prefix_sums(
        rows_with_blocks.groupBy(*_BLOCK).agg(count_if(condition).alias("total"))
    )
    return _with_carry(local_counts, _BLOCK, block_offsets, col("before")).select(
        *rows.columns, _add_carry(name).alias(name)
    )


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], unique_id: str, name: str
) -> DataFrame:
    """Add a 1-based row number within each key, ordered by ``unique_id``."""
    return with_running_count(
        rows, keys, [unique_id], id_block(unique_id), lit(True), name
    )


def with_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` from preceding rows with the same key.

    ``block`` must be non-decreasing when a key's rows are sorted by ``order_by``.
    """
    rows_with_blocks = _with_block_columns(rows, keys, block)
    lagged = rows_with_blocks.withColumn(
        name,
        last(value, ignorenulls=True).over(_preceding_rows_window(_BLOCK, *order_by)),
    )
    last_non_null = max_by(value, when(col(value).isNotNull(), struct(*order_by)))
    block_values = rows_with_blocks.groupBy(*_BLOCK).agg(last_non_null.alias("last"))
    rows_with_carry = _with_carry(
        lagged,
        _BLOCK,
        block_values,
        last("last", ignorenulls=True).over(_preceding_rows_window(_KEY, "_block")),
    )
    return rows_with_carry.select(*rows.columns, coalesce(name, "_carry").alias(name))
