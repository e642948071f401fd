"""Read and write releases in the flat distribution layout: ``<root>/<version>/<country file>.parquet``.

Each file, or folder of part files, contains only the 16 published columns. ``file_name`` and ``row_id`` are
derived from its name and row order.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Collection, Iterable
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, regexp_replace

from rostrum.functions.text import total_length
from rostrum.schema import (
    FULL_FILE,
    PUBLISHED_COLUMNS,
    STORED_COLUMNS,
    SchemaMismatch,
    to_ddl,
    require_columns,
    require_exact_columns,
)
from rostrum.sources.filesystem import Folder
from rostrum.sources.footers import find_distinct_schemas
from rostrum.sources.release_store import get_version_folder
from rostrum.sources.workspace import run_concurrently

PARQUET_SUFFIX = ".parquet"

# Number of row IDs reserved for each Parquet file.
IDS_PER_PART = 2**32

# Matches the scheme and authority of a URI, which Spark formats inconsistently.
_URI_ORIGIN_PATTERN = "^[^:/]+:(//[^/]*)?"


def _parse_file_name(entry: str) -> str:
    return unquote(entry.removesuffix(PARQUET_SUFFIX))


def read_parquet_strict(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read the deduplicated Parquet paths as one table, requiring identical column names, order and types.

    By default Spark uses one file's schema and silently null-fills or drops columns in the others. This raises
    ``SchemaMismatch`` for the first file whose schema, or that of any of its parts, differs from the first path's.
    """
    unique_paths = list(dict.fromkeys(Folder(spark, path).uri for path in paths))
    if not unique_paths:
        raise ValueError("There are no files to stack")
    dfs_by_path = dict(
        zip(
            unique_paths,
            run_concurrently(
                spark, lambda path: spark.read.parquet(path), unique_paths
            ),
        )
    )
    multipart_paths = [
        path for path, df in dfs_by_path.items() if len(df.inputFiles()) > 1
    ]
    schema_samples = (
        find_distinct_schemas(spark, multipart_paths) if multipart_paths else {}
    )
    reference_df = dfs_by_path[unique_paths[0]]
    for path, df in dfs_by_path.items():
        for part in [
            df,
            *(
                part
                for part_path, part in schema_samples.items()
                if part_path.startswith(f"{path}/")
            ),
        ]:
            require_exact_columns(part, dict(reference_df.dtypes), path)
    return spark.read.schema(reference_df.schema).parquet(*unique_paths)


def write_country_files(df: DataFrame, folder: Folder) -> None:
    """Write each ``file_name`` partition to ``<file_name>.parquet`` in ``folder``, omitting the partition column."""
    with folder.staging() as staging_dir:
        df.write.partitionBy("file_name").parquet(staging_dir.path)
        for partition in staging_dir.children():
            name = partition.removeprefix("file_name=")
            if name.startswith(("_", ".")):
                raise ValueError(
                    "A file name must not be empty or start with '_' or '.'"
                )
            (staging_dir / partition).move_to(folder / f"{name}{PARQUET_SUFFIX}")


class FlatMirror:
    """Releases in the distribution layout. A ``Corpus`` can load from a mirror instead of a ``ReleaseStore``.

    The full file combines all countries and is never treated as a country file. It is named ``full`` or
    ``full_<anything>`` unless ``full_file`` overrides this. A version with multiple full files is rejected.
    """

    def __init__(self, spark: SparkSession, root: str, full_file: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.full_file = full_file

    def country_files(self, version: str) -> list[str]:
        """Return a version's country file names, without the extension, sorted by code point."""
        return [name for name in self._paths(version) if not self._is_full(name)]

    def read(self, version: str, files: Collection[str] | None = None) -> DataFrame:
        """Lazily read a version, optionally limited to the given country files. Missing files are ignored."""
        paths_by_name = self._paths(version)
        full_files = set(filter(self._is_full, paths_by_name))
        files = (
            (full_files or paths_by_name) if files is None else set(files) - full_files
        )
        paths = [path for name, path in paths_by_name.items() if name in files]
        return (
            read_parquet_strict(self.spark, paths)
            if paths
            else self.spark.createDataFrame([], to_ddl(PUBLISHED_COLUMNS))
        )

    def statement_rows(self, version: str) -> DataFrame:
        """Read a version and add the ``file_name`` and ``row_id`` required by ``ReleaseStore`` and the analyses.

        IDs are derived from each row's position in its Parquet file, so they are deterministic and need no shuffle.
        """
        names = self.country_files(version)
        if not names:
            return self.spark.createDataFrame([], to_ddl(STORED_COLUMNS))
        df = self.read(version, names)
        depth = (
            re.sub(
                _URI_ORIGIN_PATTERN, "", get_version_folder(self.root, version).uri
            ).count("/")
            + 1
        )
        # Sort by length first so that part-99999 comes before part-100000.
        paths = sorted(
            (re.sub(_URI_ORIGIN_PATTERN, "", uri) for uri in df.inputFiles()),
            key=lambda path: (len(path), path),
        )
        part_metadata = {
            "path": paths,
            "file_name": [
                _parse_file_name(unquote(path.split("/")[depth])) for path in paths
            ],
            "first_id": [part_index * IDS_PER_PART for part_index in range(len(paths))],
        }
        path = regexp_replace("_metadata.file_path", _URI_ORIGIN_PATTERN, "").alias(
            "path"
        )
        return (
            df.select("*", path, "_metadata.row_index")
            .join(self.spark.createDataFrame(pa.table(part_metadata)), "path", "left")
            .select(
                (col("first_id") + col("row_index")).alias("row_id"),
                "file_name",
                *df.columns,
            )
        )

    def publish(self, df: DataFrame, version: str) -> None:
        """Atomically publish a version's country files, sorted by ``row_id``, and its full file."""
        require_columns(df, STORED_COLUMNS, "the rows to publish")
        target = self.root / quote(version, safe="")
        if target.exists():
            raise FileExistsError(
                f"Version {version!r} is already published under {self.root.path}"
            )
        with self.root.staging() as staging_dir:
            write_country_files(
                df.orderBy("file_name", "row_id").select(
                    "file_name", *PUBLISHED_COLUMNS
                ),
                staging_dir,
            )
            if conflicts := [
                name
                for name in map(_parse_file_name, staging_dir.children())
                if self._is_full(name)
            ]:
                raise ValueError(
                    f"The country files {conflicts} would be taken for the full file"
                )
            paths = [f"{staging_dir.path}/{name}" for name in staging_dir.children()]
            full_df = self.spark.read.schema(to_ddl(PUBLISHED_COLUMNS)).parquet(*paths)
            full_df.write.parquet(
                f"{staging_dir.path}/{self.full_file or FULL_FILE}{PARQUET_SUFFIX}"
            )
            staging_dir.move_to(target)

    def check(self, version: str) -> DataFrame:
        """Check that a version's country files share a schema. Return one row with totals or the first mismatch."""
        files = self.country_files(version)
        try:
            totals = self.read(version, files).agg(
                count("*").alias("n_rows"), total_length("text").alias("n_chars")
            )
            bad_file = bad_column = None
        except SchemaMismatch as exc:
            totals = self.spark.sql(
                "SELECT bigint(NULL) AS n_rows, bigint(NULL) AS n_chars"
            )
            bad_file, bad_column = (
                _parse_file_name(posixpath.basename(exc.source)),
                exc.column,
            )
        return totals.select(
            lit(bad_file is None).alias("accepted"),
            lit(len(files)).cast("bigint").alias("n_files"),
            "*",
            lit(bad_file).cast("string").alias("bad_file"),
            lit(bad_column).cast("string").alias("bad_column"),
        )

    def _is_full(self, name: str) -> bool:
        return (
            name == self.full_file
            if self.full_file
            else name.partition("_")[0] == FULL_FILE
        )

    def _paths(self, version: str) -> dict[str, str]:
        folder = get_version_folder(self.root, version)
        entries = (
            entry for entry in folder.children() if entry.endswith(PARQUET_SUFFIX)
        )
        paths = dict(
            sorted(
                (_parse_file_name(entry), f"{folder.path}/{entry}") for entry in entries
            )
        )
        if len(full_files := list(filter(self._is_full, paths))) > 1:
            raise ValueError(
                f"Version {version!r} has several full files: {full_files}"
            )
        return paths
