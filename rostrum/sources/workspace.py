"""Working folders under the shared location that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from rostrum.sources.filesystem import Folder, OwnedFolder, write_table

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8

# Intermediate tables are read a few times at most, so use a high-ratio codec at its fastest level.
SCRATCH_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rostrum-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    return Folder(
        spark, f"{get_checkpoint_root(spark)}/rostrum-{sc.applicationId}-{sc.startTime}"
    )


def _get_scratch_root(spark: SparkSession) -> Folder:
    scratch_root = _get_application_folder(spark) / "scratch"
    scratch_root.create_temporary()
    return scratch_root


def get_scratch_folder(spark: SparkSession, name: str | None = None) -> Folder:
    """Return an application-scoped folder for intermediate data. Without ``name``, each call returns a new one."""
    return (
        _get_scratch_root(spark) / name
        if name
        else OwnedFolder(_get_scratch_root(spark))
    )


def get_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new folder whose path is logged."""
    if output_dir:
        return Folder(spark, output_dir)
    folder = _get_application_folder(spark) / f"{job_name}-{uuid.uuid4().hex[:12]}"
    log.info("%s writes its tables to %s", job_name, folder.path)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and return a DataFrame that reads it back.

    This truncates lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    """
    folder = OwnedFolder(_get_scratch_root(frame.sparkSession))
    frame.write.options(**SCRATCH_OPTIONS).parquet(folder.path)
    materialized_df = frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_observing(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and, in the same job, compute the named aggregates over its rows."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_counting(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and, in the same job, count the rows matching ``condition`` (all rows by default)."""
    df, metrics = materialize_observing(
        frame, n=count("*") if condition is None else count_if(condition)
    )
    return df, metrics["n"]


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def write_tables(folder: Folder, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to a subfolder named after it and return the stored tables. Nothing is overwritten."""
    stored_dfs = run_concurrently(
        folder.spark, lambda name: write_table(tables[name], folder / name), tables
    )
    return dict(zip(tables, stored_dfs))
