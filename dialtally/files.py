"""Small-file I/O through the Hadoop FileSystem API, for any storage that Spark can access."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def resolved(self) -> str:
        """Return the fully qualified URI of an existing path on its underlying file system.

        Use this for code that is unaware of Spark's default file system and mount points.
        """
        return self._system.resolvePath(self._path).toString()

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None if the path is not a file."""
        is_file = self._system.isFile(self._path)
        return self._system.getFileStatus(self._path).getLen() if is_file else None

    def total_size(self) -> int:
        """Return the total size in bytes of all files under an existing path."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self, last: int | None = None) -> list[str]:
        """Return the sorted names matching this glob, limited to the final ``last`` if given."""
        statuses = self._system.globStatus(self._path) or []
        start = 0 if last is None else max(len(statuses) - last, 0)
        return [
            statuses[index].getPath().getName() for index in range(start, len(statuses))
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Return the first line of an optionally compressed text file, or None if it is empty."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            decompressed = codec.createInputStream(stream) if codec else stream
            reader = self._java("java.io.InputStreamReader")(decompressed, "UTF-8")
            return self._java("java.io.BufferedReader")(reader).readLine()
        finally:
            stream.close()

    def create(self, content: bytes, *, overwrite: bool = False) -> None:
        """Create the file atomically so that readers never see a partial write."""
        temp_file = HadoopPath(
            self._spark, f"{self._path.toString()}.{uuid4().hex}.draft"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self, overwrite=overwrite)

    def move_to(self, target: HadoopPath, *, overwrite: bool = False) -> None:
        """Rename atomically. Only files can be overwritten, not directories."""
        if overwrite and target.file_size() is not None:
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_cls = self._java("org.apache.hadoop.fs.FileContext")
            context = context_cls.getFileContext(self._system.getUri(), self._settings)
            context.rename(self._path, target._path, options)
            return
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target._path.toString())

    def ensure_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._create_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """Yield a new hidden subdirectory with a random name and delete it on context exit."""
        path = f"{self._path.toString()}/.draft-{uuid4().hex}"
        temp_dir = HadoopPath(self._spark, path)
        temp_dir._create_folder()
        try:
            yield path
        finally:
            self._system.delete(temp_dir._path, True)

    def _create_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)
