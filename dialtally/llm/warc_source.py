"""A Spark data source for WARC archives.

The schema determines what is read. ``payload`` and ``http_head`` come from a record's block,
``fields`` is a map of all its header fields, and ``file`` is the archive's path. Any other column
maps to the header field of that name, with or without the WARC- prefix: ``target_uri`` is
WARC-Target-URI, and ``content_type`` is Content-Type. ``record_type`` is WARC-Type.

Filters on header columns are evaluated before a block is read. A block is decompressed only if its
record passes them and the schema includes a block column. Use this source via ``warc.read_warc``.
"""

from __future__ import annotations

import operator
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from gzip import BadGzipFile
from io import BufferedReader
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from dialtally.llm.storage import locate, open_file
from dialtally.llm.warc_records import Record, read_records

COLUMNS = """
    record_type STRING, record_id STRING, date STRING, target_uri STRING, content_type STRING,
    payload_digest STRING, refers_to STRING, fields MAP<STRING, STRING>, http_head BINARY,
    payload BINARY, file STRING"""

# Suffix of an optional sidecar file listing record offsets at which an archive can be split.
SPLITS_SUFFIX = ".splits"

_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_BLOCK_COLUMNS = ("http_head", "payload")
_NON_HEADER_COLUMNS = (*_BLOCK_COLUMNS, "fields", "file")
_BATCH_BYTES, _RECORD_BYTES = 2**22, 2**10

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """Reads the archive at ``path``, or all ``.warc`` and ``.warc.gz`` files under that folder.

    The ``partitionBytes`` option sets the target partition size. A corrupt archive fails the read
    unless ``ignoreCorruptFiles`` is true, in which case records before the corruption are returned.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        lenient = self.options.get("ignoreCorruptFiles", "false").lower() == "true"
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        return WarcReader(self.options["path"], schema, partition_bytes, lenient)


class FileRange(NamedTuple):
    path: str
    start: int
    stop: int


@dataclass
class WarcPartition(api.InputPartition):
    ranges: list[FileRange]


class WarcReader(api.DataSourceReader):
    def __init__(
        self, path: str, schema: StructType, partition_bytes: int, lenient: bool = False
    ):
        self._path = path.rstrip("/")
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._lenient = lenient
        self._filters: list[api.Filter] = []
        self._headers = {}
        for column in schema:
            if column.name not in _NON_HEADER_COLUMNS:
                if column.dataType != StringType():
                    raise TypeError(f"the header column {column.name} must be a string")
                name = (
                    "type"
                    if column.name == "record_type"
                    else column.name.replace("_", "-")
                )
                self._headers[column.name] = f"warc-{name.lower()}", name.lower()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down supported header filters and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if self._understands(predicate)
        ]
        return [predicate for predicate in filters if not self._understands(predicate)]

    def partitions(self) -> list[WarcPartition]:
        """Plan partitions by splitting large archives where possible and bin-packing small ones."""
        partitions, size = [WarcPartition([])], 0
        for file_range in self._ranges():
            if (
                size
                and size + file_range.stop - file_range.start > self._partition_bytes
            ):
                partitions.append(WarcPartition([]))
                size = 0
            partitions[-1].ranges.append(file_range)
            size += file_range.stop - file_range.start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        size = 0
        for file_range in partition.ranges:
            for row in self._rows(file_range):
                rows.append(row)
                size += _RECORD_BYTES + len(row.get("payload", b""))
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _ranges(self) -> Iterator[FileRange]:
        filesystem, root = locate(self._path)
        archives = [filesystem.get_file_info(root)]
        if not archives[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            archives = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_ARCHIVE_SUFFIXES)
            ]
        for file in sorted(archives, key=lambda file: file.path):
            split_offsets, splits_path = [], file.path + SPLITS_SUFFIX
            if (
                file.size > self._partition_bytes
                and filesystem.get_file_info(splits_path).is_file
            ):
                with filesystem.open_input_file(splits_path) as source:
                    split_offsets = [int(offset) for offset in source.read().split()]
            path = self._path + file.path.removeprefix(root)
            yield from (
                FileRange(path, *span)
                for span in pairwise([0, *split_offsets, file.size])
            )

    def _rows(self, file_range: FileRange) -> Iterator[dict]:
        needs_block = any(name in self._schema.names for name in _BLOCK_COLUMNS)
        with BufferedReader(open_file(file_range.path), 2**16) as source:
            try:
                for record in read_records(source, file_range.start, file_range.stop):
                    if all(
                        self._holds(predicate, record) for predicate in self._filters
                    ):
                        row = {
                            name: self._header(name, record) for name in self._headers
                        }
                        if needs_block:
                            row.update(
                                zip(_BLOCK_COLUMNS, record.read_parts(), strict=True)
                            )
                        yield {**row, "fields": record.fields, "file": file_range.path}
            except (ValueError, EOFError, BadGzipFile, zlib.error) as error:
                if not self._lenient:
                    raise ValueError(
                        f"damaged archive {file_range.path}: {error}"
                    ) from error

    def _header(self, column: str, record: Record) -> str | None:
        prefixed, unprefixed = self._headers[column]
        return record.fields.get(prefixed, record.fields.get(unprefixed))

    def _understands(self, predicate: api.Filter) -> bool:
        if isinstance(predicate, api.Not):
            return self._understands(predicate.child)
        if len(predicate.attribute) != 1 or predicate.attribute[0] not in self._headers:
            return False
        if isinstance(predicate, api.IsNull | api.IsNotNull):
            return True
        values = predicate.value if isinstance(predicate, api.In) else [predicate.value]
        return type(predicate) in _COMPARISONS and all(
            isinstance(value, str) for value in values
        )

    def _holds(self, predicate: api.Filter, record: Record) -> bool | None:
        """Evaluate a filter with SQL three-valued logic: comparing a missing field gives null."""
        if isinstance(predicate, api.Not):
            child_result = self._holds(predicate.child, record)
            return None if child_result is None else not child_result
        value = self._header(predicate.attribute[0], record)
        if isinstance(predicate, api.IsNull | api.IsNotNull):
            return (value is None) == isinstance(predicate, api.IsNull)
        return (
            None
            if value is None
            else _COMPARISONS[type(predicate)](value, predicate.value)
        )
