"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import posixpath
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Prevents jobs in the same application from racing between the existence check and the rename.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A path accessible from every node in the cluster. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path)

    @property
    def parent(self) -> Folder:
        """The parent folder."""
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the path."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that start with ``_`` or ``.``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_count(self) -> int:
        """Return the number of non-hidden entries in the folder, or 0 for a regular file."""
        return len(self._fs.globStatus((self / "[^_.]*")._path) or ())

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the URI, size and modification time to detect added, removed or rewritten files."""
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return hashlib.sha256(
            f"{self.uri} {self.size_in_bytes()} {modified_at}".encode()
        ).hexdigest()[:24]

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a new file at the path. Intended for small files."""
        with self.parent.staging() as staging_file:
            with closing(self._fs.create(staging_file._path, False)) as stream:
                stream.write(bytearray(content))
            staging_file.move_to(self)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. No-op if it already exists."""
        if not self.exists() and self._fs.mkdirs(self._path):
            self._fs.deleteOnExit(self._path)

    def move_to(self, target: Folder) -> None:
        """Atomically rename the folder, or raise ``FileExistsError`` if ``target`` already exists."""
        with _RENAME_LOCK:
            if target.exists():
                raise FileExistsError(target.path)
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"Could not rename {self.path} to {target.path}")
        # If another application created the target after the check above, Hadoop moves the folder *into* it.
        nested_folder = target / self.name
        if nested_folder.exists():
            self._fs.rename(nested_folder._path, self._path)
            raise FileExistsError(target.path)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden subfolder for staging output. Anything left in it is deleted on exit."""
        staging_dir = OwnedFolder(self, "_staging-")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class OwnedFolder(Folder):
    """A subfolder with a unique random name. Only its creator writes to it, so it is safe to delete."""

    def __init__(self, parent: Folder, prefix: str = ""):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._path, True)


def write_table(df: DataFrame, target: Folder) -> DataFrame:
    """Atomically write a new Parquet table and return a DataFrame that reads from it."""
    if target.exists():
        raise FileExistsError(target.path)
    with target.parent.staging() as staging_dir:
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(target)
    return target.spark.read.schema(df.schema).parquet(target.path)
