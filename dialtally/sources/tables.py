"""Batch and streaming readers for the jobs' input tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from dialtally.files import HadoopPath
from dialtally.operators.pruning import NO_PRUNING, Pruning
from dialtally.operators.scaling import any_of
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.session import materialize, create_empty_df
from dialtally.sources.archive import LAYOUTS, ArchivedTable
from dialtally.sources.ledger_json import parse_ledgers
from dialtally.vocabulary import Vocabulary

FAILURES_SCHEMA = "tenant STRING, error STRING"
FILES_PER_BATCH = 10_000

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class FetchResult(NamedTuple):
    """The rows fetched from a source, and (tenant, error) rows for tenants that failed to load."""

    rows: DataFrame
    failures: DataFrame
    # Strategy for skipping more rows at read time.
    pruning: Pruning = NO_PRUNING

    @property
    def archived(self) -> ArchivedTable | None:
        """The archived source table, if any, restricted to the loads that the rows cover."""
        return self.pruning if isinstance(self.pruning, ArchivedTable) else None


class Tables:
    """A folder with one file or subfolder per table, named like ``call_sessions.parquet``.

    Tables are opened on demand with their declared schemas. The format may be any that holds
    nested data, such as ``parquet``, ``orc`` or ``json``. DataFrames in ``given`` take the place of
    the files of the same name, which lets a table come from a catalog or anywhere else. So do the
    tables of the ``archive``, by default the subfolder of that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
        given: Mapping[str, DataFrame] | None = None,
        archive: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.given = dict(given or {})
        self.archive = archive or (folder and f"{folder}/archive")

    def __contains__(self, name: str) -> bool:
        return (
            name in self.given
            or self.has_files(name)
            or self.archived(name) is not None
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if archived := self.archived(name):
            return archived.rows().select(StructType.fromDDL(TABLE_SCHEMAS[name]).names)
        return self.spark.read.load(
            self._path(name), self.file_format, TABLE_SCHEMAS[name]
        )

    def has_files(self, name: str) -> bool:
        """Return whether the table exists in the input folder itself."""
        return (
            self.folder is not None
            and HadoopPath(self.spark, self._path(name)).exists()
        )

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it does not exist."""
        return (
            self[name]
            if name in self
            else create_empty_df(self.spark, TABLE_SCHEMAS[name])
        )

    def fetch(self, name: str, filters: Sequence[Column] = ()) -> FetchResult:
        """Fetch the rows that match any of the filters, or all rows if there are no filters.

        Reading a shared table succeeds or fails as a whole, so there are no per-tenant failures.
        """
        archived = self.archived(name)
        failures = create_empty_df(self.spark, FAILURES_SCHEMA)
        df = archived.rows() if archived else self[name]
        return FetchResult(df.where(any_of(filters)), failures, archived or NO_PRUNING)

    def is_repeatable(self, name: str) -> bool:
        """Return whether a :meth:`fetch` result yields the same rows each time it is evaluated.

        Files are listed only once, but a DataFrame in ``given`` may be backed by a live source.
        """
        return name not in self.given

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table's files as a stream, oldest first."""
        return self._watch(name, self.file_format, TABLE_SCHEMAS[name], files_per_batch)

    def new_files(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the ``path`` of each of a table's files without opening the files."""
        return self._watch(
            name, "binaryFile", _BINARY_FILE_SCHEMA, files_per_batch
        ).select("path")

    def with_all_fields(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read the given files, including undeclared fields, so they can be copied in full."""
        if not files:
            return create_empty_df(self.spark, TABLE_SCHEMAS[name])
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        base_path = self.folder if self._is_one_file(name) else self._path(name)
        read = partial(
            self.spark.read.load, escaped_paths, self.file_format, basePath=base_path
        )
        df = read(mergeSchema=True)
        if self.file_format != "json":
            return df
        # JSON carries no schema, so declared types take precedence over inferred ones.
        return read(
            schema=_merge_schemas(StructType.fromDDL(TABLE_SCHEMAS[name]), df.schema)
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The cleaning rules from the ``vocabulary`` table, or the defaults if it is missing."""
        return (
            Vocabulary.from_table(self["vocabulary"])
            if "vocabulary" in self
            else Vocabulary()
        )

    @cached_property
    def imported_ledger(self) -> DataFrame:
        """Daily rows from the ``stored_ledger`` JSON, materialized so it is parsed only once."""
        return materialize(parse_ledgers(self["stored_ledger"]))

    def archived(self, name: str) -> ArchivedTable | None:
        """Return the archived table, or None if this table is not read from the archive."""
        if self.archive is None or name not in LAYOUTS or name in self.given:
            return None
        table = ArchivedTable.open(self.spark, self.archive, name)
        return table if table.loads else None

    def _watch(
        self, name: str, file_format: str, schema: str, files_per_batch: int
    ) -> DataFrame:
        # Spark can stream a single file only if its path is a glob pattern.
        return self.spark.readStream.load(
            self._path(f"{{{name}}}" if self._is_one_file(name) else name),
            file_format,
            schema,
            maxFilesPerTrigger=files_per_batch,
            # By default Spark skips a file that is a week older than the newest one seen.
            maxFileAge="36500d",
        )

    def _is_one_file(self, name: str) -> bool:
        return HadoopPath(self.spark, self._path(name)).file_size() is not None

    def _path(self, name: str) -> str:
        if self.folder is None:
            raise LookupError(
                f"table {name!r} was not given, and there is no folder to read"
            )
        return f"{self.folder}/{name}.{self.file_format}"


def _merge_schemas(declared: StructType, inferred: StructType) -> StructType:
    """Recursively add the inferred fields that are missing from the declared schema."""
    types = {field.name: field.dataType for field in declared}
    for field in inferred:
        field_type = types.setdefault(field.name, field.dataType)
        if isinstance(field_type, StructType) and isinstance(
            field.dataType, StructType
        ):
            types[field.name] = _merge_schemas(field_type, field.dataType)
    return StructType([StructField(*entry) for entry in types.items()])
