"""Binary file I/O for Spark tasks, on any shared file system that Arrow supports.

Arrow treats a path without a scheme as local to the executor. Every path is therefore resolved
through Hadoop, as Spark's own paths are, before it is passed to a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from dialtally.files import HadoopPath


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a resolved path, and the path within that file system."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = locate(path)
    return filesystem.open_input_file(fs_path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create and resolve an output folder. A non-empty folder is rejected, never cleared."""
    if HadoopPath(spark, f"{folder}/*").matches(last=1):
        raise FileExistsError(f"{folder} is not empty")
    location = HadoopPath(spark, folder)
    location.ensure_folder()
    return location.resolved()


def task_file_name(suffix: str) -> str:
    """Return a file name that is unique to the current partition and stable across retries."""
    return f"part-{TaskContext.get().partitionId():06d}{suffix}"


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``name`` on success.

    A failed task leaves no partial file visible to readers, and a retried task leaves one file.
    """
    filesystem, fs_path = locate(folder)
    temp_path = f"{fs_path}/.{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{fs_path}/{name}")
