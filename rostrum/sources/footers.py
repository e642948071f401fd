"""Read the physical schemas of part files from their Parquet footers.

Spark reads a table with a single schema, declared or inferred from one file, and silently null-fills missing columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, regexp_replace

from rostrum.sources import locations
from rostrum.sources.locations import resolve_filesystem
from rostrum.sources.workspace import run_concurrently

# Pickle the helper module with the UDF so executors do not need this library installed.
cloudpickle.register_pickle_by_value(locations)


def find_distinct_schemas(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, DataFrame]:
    """Load one sample part file per distinct schema in each folder under ``paths``, keyed by file path.

    Footers are read on the executors, and only one path per schema and folder is collected to the driver.
    """

    def hash_schema(uri: str) -> str:
        try:
            filesystem, path = resolve_filesystem(uri)
            return hashlib.sha256(
                pq.read_schema(path, filesystem=filesystem)
                .remove_metadata()
                .serialize()
            ).hexdigest()
        except (OSError, pa.ArrowException):
            # If Arrow cannot access or read the file, use its URI as a unique signature and defer to Spark's reader.
            return uri

    def hash_schemas(uris: pa.Array) -> pa.Array:
        return pa.array(map(hash_schema, uris.to_pylist()), pa.string())

    part_files = spark.read.load(list(paths), format="binaryFile").select("path")
    folder = regexp_replace("path", "/[^/]*$", "")
    signatures = part_files.select(
        "path",
        folder.alias("folder"),
        arrow_udf(hash_schemas, "string")("path").alias("signature"),
    )
    sample_paths = sorted(
        path
        for _, _, path in signatures.groupBy("folder", "signature")
        .agg(F.min("path"))
        .collect()
    )
    return dict(
        zip(
            sample_paths,
            run_concurrently(
                spark, lambda path: spark.read.parquet(path), sample_paths
            ),
        )
    )
