"""Replay a stored table as a stream to backfill or test a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from rostrum.sources.filesystem import Folder, write_table
from rostrum.sources.tables import SCHEMAS, read_table, get_table_folder

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

_BYTES_PER_CHUNK = 8 * 1024 * 1024


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job_folder: Folder,
    batches: int = 3,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a table with its declared schema in roughly ``batches`` or more micro-batches.

    Multi-file batches are capped at ``max_batch_bytes``, which defaults to ``BATCH_BYTES_PER_CORE`` per core.

    Spark's file source never splits a file across batches. A table with enough files is read in place. Otherwise it
    is first repartitioned into a staging copy under ``job_folder``, which is reused on restart. If the table has
    changed since it was staged, it is replayed in full, which is safe because the jobs ignore duplicate rows.
    """
    source = get_table_folder(spark, data_dir, name)
    path = source.path
    if source.file_count() < batches:
        n_partitions = batches * max(
            1, math.ceil(source.size_in_bytes() / (batches * _BYTES_PER_CHUNK))
        )
        staging_folder = job_folder / f"replay_{name}"
        source = staging_folder / source.stamp()
        path = staging_folder.path
        if not source.exists():
            write_table(
                read_table(spark, data_dir, name).repartition(n_partitions), source
            )
    # Add half a file of headroom so each batch gets its share of files even if their sizes vary slightly.
    target_bytes = source.size_in_bytes() * (
        1 / batches + 0.5 / max(source.file_count(), 1)
    )
    max_bytes = (
        max_batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    options = {
        "maxBytesPerTrigger": max(1, min(int(target_bytes), max_bytes)),
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
