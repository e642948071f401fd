"""Run NumPy and Arrow code inside Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from rostrum.sources.workspace import get_scratch_folder

# Intermediate arrays use tens of bytes per byte of text. At this slice size they fit in the CPU cache.
SLICE_BYTES = 256 * 1024

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
}

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not need to be installed there."""
    package = Path(__file__).resolve().parents[1]
    with _SHIP_LOCK:
        # If the package is not a directory, it was already submitted as an archive.
        if spark.sparkContext in _SHIPPED_CONTEXTS or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        target = get_scratch_folder(spark) / f"{package.name}-library.zip"
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a flat DDL schema string to an Arrow schema."""
    return pa.schema(
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    )


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Split a string or binary column into slices of about ``max_bytes``, counting ``row_bytes`` of overhead per row.

    Rows are never split, so memory usage depends on the longest value rather than the batch size.
    """
    cumulative_bytes = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    split_points = (np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1).tolist()
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points, len(values)])
        if stop > start
    )


def map_column(
    column: Column | str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
    row_bytes: int = 64,
) -> Column:
    """Apply ``function`` to slices of a string or binary column. It must return one value per row."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, max_bytes, row_bytes):
                yield function(values[row_slice])

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer duplicating it in downstream filters.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_columns(
    columns: Iterable[Column | str], function: Callable[..., pa.Array], return_type: str
) -> Column:
    """Apply ``function`` to batches of several columns. It must return one value per row."""
    ship_library(SparkSession.active())

    def apply(*values: pa.Array) -> pa.Array:
        return function(*values)

    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each partition as an iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_shards(
    df: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by ``shard`` and apply ``function`` to each group as one Arrow table. The caller must bound shard size."""
    ship_library(df.sparkSession)

    def apply(shard: pa.Table) -> pa.Table:
        return function(shard.combine_chunks())

    return df.groupBy("shard").applyInArrow(apply, schema)


def hash_to_shard(n_shards: int, *keys: Column | str) -> Column:
    """Hash the keys to a shard ID in ``[0, n_shards)``."""
    return pmod(xxhash64(*keys), lit(n_shards))


def num_partitions_for(n_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for ``n_rows`` rows, with a minimum of one."""
    return max(1, -(-n_rows // rows_per_partition))
