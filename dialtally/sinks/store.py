"""A file-based table store with atomic multi-table commits.

Counters are additive, so a job that saved its counters but not its checkpoint would double-count
calls. Each job therefore writes every table to a new folder and then commits one small manifest
that references them all. Output from an interrupted job is never referenced, and nothing is
overwritten or deleted::

    commits/0000000007.json    the latest manifest is the current state
    tables/rollup-3f9c.../     plain Parquet, CSV or JSON
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from dialtally.files import HadoopPath
from dialtally.parallel import run_concurrently

COMPACTION_THRESHOLD = 12

_PARTITION_COLUMN = "part_key"

MergeFunction = Callable[[DataFrame], DataFrame]
SnapshotTransform = Callable[["Snapshot"], "Snapshot"]


@dataclass(frozen=True)
class StoredTable:
    """A table's file locations, schema, format and read options."""

    # Maps each folder to its compaction level (how many times its rows have been compacted).
    folders: Mapping[str, int]
    schema: Mapping[str, Any]
    file_format: str
    options: Mapping[str, str]


@dataclass(frozen=True)
class Snapshot:
    """The tables of a store at one version, plus any uncommitted changes."""

    store: Store
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders."""
        return [self.store.table_path(folder) for folder in self.tables[name].folders]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions, without merging its increments."""
        if name not in self:
            raise LookupError(f"{self.store.folder} holds no table named {name!r}")
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        paths = [
            path
            for path in self.paths(name)
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        return self.store.spark.read.load(
            paths, table.file_format, schema, **table.options
        )

    def read_merged(self, name: str, merge: MergeFunction) -> DataFrame:
        """Read a table, applying ``merge`` if it has more than one increment."""
        rows = self.read(name)
        return merge(rows) if len(self.tables[name].folders) > 1 else rows

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options: str
    ) -> Snapshot:
        """Replace the table's contents with ``rows``."""
        folder = f"{name}-{uuid4().hex}"
        self._writer(rows, file_format).save(self.store.table_path(folder), **options)
        table = StoredTable({folder: 0}, rows.schema.jsonValue(), file_format, options)
        return replace(self, tables={**self.tables, name: table})

    def add(
        self, name: str, rows: DataFrame, merge: MergeFunction | None = None
    ) -> Snapshot:
        """Append ``rows`` as an increment, at a cost independent of the table's size.

        Compaction is tiered: once a level reaches ``fold_at`` increments (12 by default), they are
        combined with ``merge`` into one increment at the next level. This keeps both the number of
        folders to read and write amplification low.
        """
        retained = dict(self.tables[name].folders) if name in self else {}
        to_compact, level = {}, 0
        while list(retained.values()).count(level) + 1 >= self.store.fold_at:
            to_compact |= {
                folder: retained.pop(folder)
                for folder in list(retained)
                if retained[folder] == level
            }
            level += 1
        if to_compact:
            rows = self._with_folders(name, to_compact).read(name).unionByName(rows)
            rows = merge(rows) if merge else rows
        snapshot = self.write(name, rows)
        [folder] = snapshot.tables[name].folders
        return snapshot._with_folders(name, {**retained, folder: level})

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        overwrite_partitions: Collection[str] | None = None,
        file_format: str = "parquet",
    ) -> Snapshot:
        """Write ``rows`` partitioned by ``partition_expr``.

        Replaces the whole table, or only ``overwrite_partitions`` if given.
        """
        folder = f"{name}-{uuid4().hex}"
        path = self.store.table_path(folder)
        self._writer(
            rows.withColumn(_PARTITION_COLUMN, partition_expr), file_format
        ).save(path, partitionBy=_PARTITION_COLUMN)
        partitions = HadoopPath(
            self.store.spark, f"{path}/{_PARTITION_COLUMN}=*"
        ).matches()
        folders = [f"{folder}/{partition}" for partition in partitions]
        if overwrite_partitions is not None:
            folders += [
                existing
                for existing in self.tables[name].folders
                if _parse_partition_value(existing) not in overwrite_partitions
            ]
        table = StoredTable(
            dict.fromkeys(folders, 0), rows.schema.jsonValue(), file_format, {}
        )
        return replace(self, tables={**self.tables, name: table})

    def lies_in_parts(self, name: str) -> bool:
        """Return whether the table exists and was partitioned by :meth:`write_parts`."""
        return name in self and all(
            f"/{_PARTITION_COLUMN}=" in folder for folder in self.tables[name].folders
        )

    def together(self, *transforms: SnapshotTransform) -> Snapshot:
        """Run transforms that write different tables concurrently, then merge their changes.

        At most one transform may commit, and its commit excludes the other transforms' writes.
        """
        results = run_concurrently(
            self.store.spark, *[partial(transform, self) for transform in transforms]
        )
        tables = _merge_version_changes(
            self.tables, [result.tables for result in results]
        )
        notes = _merge_version_changes(self.notes, [result.notes for result in results])
        version = max(result.version for result in (self, *results))
        return replace(self, version=version, tables=tables, notes=notes)

    def noting(self, **notes: Any) -> Snapshot:
        """Add metadata to persist with the next commit."""
        return replace(self, notes={**self.notes, **notes})

    def commit(self, **notes: Any) -> Snapshot:
        """Commit pending changes. Fails if another job has committed since this one started."""
        committed = replace(self.noting(**notes), version=self.version + 1)
        self.store.record(committed)
        return committed

    def _writer(self, rows: DataFrame, file_format: str) -> DataFrameWriter:
        writer = rows.write.format(file_format)
        use_gzip = self.store.gzip_documents and file_format == "json"
        return writer.option("compression", "gzip") if use_gzip else writer

    def _with_folders(self, name: str, folders: Mapping[str, int]) -> Snapshot:
        table = replace(self.tables[name], folders=folders)
        return replace(self, tables={**self.tables, name: table})


@dataclass(frozen=True)
class Store:
    """The state or output folder of one job."""

    spark: SparkSession
    folder: str
    fold_at: int = COMPACTION_THRESHOLD
    # Gzip JSON output. For stores whose delivery step decompresses it before consumers read it.
    gzip_documents: bool = field(default=False, kw_only=True)

    def __post_init__(self) -> None:
        if self.fold_at < 2:
            raise ValueError("it takes at least two increments to fold")

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one for a new store."""
        latest_commits = self._location("commits/*.json").matches(last=1)
        if not latest_commits:
            return Snapshot(self)
        manifest = json.loads(
            self._location(f"commits/{latest_commits[0]}").read_text()
        )
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, manifest["version"], tables, manifest["notes"])

    def record(self, snapshot: Snapshot) -> None:
        """Write a snapshot's manifest. Creating this file is the atomic commit point."""
        manifest = {
            "version": snapshot.version,
            "notes": snapshot.notes,
            "tables": {name: asdict(table) for name, table in snapshot.tables.items()},
        }
        manifest_path = self._location(f"commits/{snapshot.version:010d}.json")
        manifest_path.create(json.dumps(manifest).encode())

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table, commit, and return the table as written."""
        return self.current().write(name, rows).commit().read(name)

    def unused_paths(self) -> list[str]:
        """List unreferenced folders from old versions and incomplete runs, for retention cleanup."""
        referenced = {
            folder
            for table in self.current().tables.values()
            for folder in table.folders
        }
        partition_roots = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        existing = [
            name
            for name in self._location("tables/*").matches()
            if name not in partition_roots
        ]
        for folder in sorted(partition_roots):
            partitions = self._location(
                f"tables/{folder}/{_PARTITION_COLUMN}=*"
            ).matches()
            existing += [f"{folder}/{partition}" for partition in partitions]
        return [
            self.table_path(folder) for folder in existing if folder not in referenced
        ]

    def table_path(self, folder: str) -> str:
        return f"{self.folder}/tables/{folder}"

    def _location(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/{relative_path}")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _merge_version_changes(
    base: Mapping[str, Any], versions: list[Mapping[str, Any]]
) -> dict[str, Any]:
    """Return a copy of ``base`` with the entries that each version added or changed."""
    entries = (entry for version in versions for entry in version.items())
    return {
        **base,
        **{name: value for name, value in entries if value != base.get(name)},
    }
