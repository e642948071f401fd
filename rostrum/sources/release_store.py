"""Storage for published corpus versions: ``<root>/<version>/file_name=<country file>/*.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, spark_partition_id

from rostrum.schema import STORED_COLUMNS, to_ddl, require_columns
from rostrum.sources.filesystem import Folder

_PARTITION_COLUMNS = ("version", "file_name")

# The leading underscore makes Spark skip this folder when scanning a version.
_SIDE_TABLES_DIR = "_side_tables"


def get_version_folder(root: Folder, version: str) -> Folder:
    """Return the folder that exactly matches ``version``, or raise ``ValueError`` listing the available versions."""
    folders = {unquote(name): name for name in root.children()}
    if version not in folders:
        raise ValueError(
            f"Unknown version {version!r}. The versions present are {sorted(folders)}"
        )
    return root / folders[version]


def parse_partition_value(folder_name: str) -> str:
    """Parse the value from a ``column=value`` folder name, treating the Hive default partition as an empty string."""
    return unquote(
        folder_name.partition("=")[2].removeprefix("__HIVE_DEFAULT_PARTITION__")
    )


def is_clustered_by_file(df: DataFrame) -> bool:
    """Return whether each Spark partition spans few enough versions and files to be written without a shuffle."""
    task_partitions = df.select(
        spark_partition_id().alias("task"), *_PARTITION_COLUMNS
    ).distinct()
    baseline_file_count = count_distinct("task") + count_distinct(*_PARTITION_COLUMNS)
    return task_partitions.agg(count("*") <= 2 * baseline_file_count).first()[0]


class ReleaseStore:
    """Immutable releases under one root folder.

    Each version is written to a hidden staging folder and then renamed into place, so readers never see a partial
    version and an interrupted run is safe to retry. The file system must support atomic folder renames.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def versions(self) -> list[str]:
        """Return the fully published versions."""
        return [unquote(name) for name in self.root.children()]

    def read(
        self,
        version: str,
        files: Collection[str] | None = None,
        extra_columns: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Lazily read a version, optionally limited to the given country files. Missing files are ignored.

        ``extra_columns`` declares columns that were published in addition to the standard schema.
        """
        folder = get_version_folder(self.root, version)
        columns = {**STORED_COLUMNS, **(extra_columns or {})}
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", folder.path)
        # Pass explicit partition paths so Spark does not list the files of every other country.
        partitions = (
            [name for name in folder.children() if parse_partition_value(name) in files]
            if files
            else []
        )
        paths = [f"{folder.path}/{name}" for name in partitions] or [folder.path]
        df = reader.parquet(*paths).fillna({"file_name": ""}).select(*columns)
        return df if files is None else df.filter(col("file_name").isin(list(files)))

    def has_column(self, version: str, name: str) -> bool:
        """Return whether a version was published with the extra column ``name``."""
        folder = get_version_folder(self.root, version)
        return (
            name
            in self.spark.read.parquet((folder / folder.children()[0]).path).columns
        )

    def side_table(self, version: str, name: str) -> DataFrame:
        """Read an auxiliary table that was published with a version."""
        return self.spark.read.parquet(
            (get_version_folder(self.root, version) / _SIDE_TABLES_DIR / name).path
        )

    def read_all(self) -> DataFrame:
        """Return the union of all published versions, with a ``version`` column."""
        releases = [
            self.read(version).withColumn("version", lit(version))
            for version in self.versions()
        ]
        if not releases:
            return self.spark.createDataFrame(
                [], to_ddl({**STORED_COLUMNS, "version": "string"})
            )
        return reduce(DataFrame.unionByName, releases)

    def require_unpublished(self, version: str) -> None:
        """Raise ``FileExistsError`` if ``version`` already exists. Long-running jobs call this first to fail fast."""
        if version in self.versions():
            raise FileExistsError(
                f"Version {version!r} is already published under {self.root.path}"
            )

    def publish(
        self,
        df: DataFrame,
        version: str,
        clustered: bool = False,
        **side_tables: DataFrame,
    ) -> None:
        """Publish ``df`` as a new version. A published version is never overwritten.

        Set ``clustered`` if each Spark partition already spans few country files, as after :meth:`read`, to skip
        the shuffle that prevents small files. ``side_tables``, such as a change log, are stored inside the
        version and committed atomically with it, so they are always consistent with it.
        """
        self.require_unpublished(version)
        with self._staged(
            df.withColumn("version", lit(version)), clustered
        ) as staged_versions:
            if not staged_versions:
                raise ValueError(f"Version {version!r} has no rows to publish")
            for name, folder in staged_versions.items():
                for table_name, table in side_tables.items():
                    table.write.parquet((folder / _SIDE_TABLES_DIR / table_name).path)
                folder.move_to(self.root / name)

    def publish_missing(self, df: DataFrame, clustered: bool = False) -> None:
        """Publish every ``version`` in ``df`` that is not yet in the store, in a single pass."""
        with self._staged(
            df.filter(~col("version").isin(self.versions())), clustered
        ) as staged_versions:
            for name, folder in staged_versions.items():
                # Another run may have published the version in the meantime.
                with suppress(FileExistsError):
                    folder.move_to(self.root / name)

    @contextmanager
    def _staged(self, df: DataFrame, clustered: bool) -> Iterator[dict[str, Folder]]:
        """Write the versions to a staging folder and yield their folders, keyed by target folder name."""
        require_columns(
            df, {"version": "string", **STORED_COLUMNS}, "the rows to publish"
        )
        if not clustered:
            # Unlike a repartition, a rebalance handles skew by splitting a large country across multiple tasks.
            df = df.hint("rebalance", *_PARTITION_COLUMNS)
        with self.root.staging() as staging_dir:
            df.sortWithinPartitions(*_PARTITION_COLUMNS, "row_id").write.partitionBy(
                *_PARTITION_COLUMNS
            ).parquet(staging_dir.path)
            folders = {
                name.removeprefix("version="): staging_dir / name
                for name in staging_dir.children()
            }
            if any(name.startswith(("_", ".")) for name in folders):
                raise ValueError("A version must not be empty or start with '_' or '.'")
            yield folders
