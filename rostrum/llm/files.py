"""Direct file I/O from tasks, on any file system that Arrow supports: mounted, HDFS, S3 or GCS."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from rostrum.sources.locations import resolve_filesystem


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file, and move the file to ``uri`` once the write succeeds.

    A failed task leaves at most a hidden temporary file, and a retry fully overwrites the previous attempt's output.
    """
    filesystem, path = resolve_filesystem(uri)
    directory, filename = posixpath.split(path)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on mounted file systems and range reads elsewhere."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, stop: int
) -> np.ndarray:
    """Read elements ``[start, stop)`` of a flat numeric file. Returns a zero-copy view if it is memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    if stop <= start:
        return np.zeros(0, dtype)
    file.seek(start * itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * itemsize), dtype, stop - start
    )
