"""Exactly-once ingestion of new files into the :mod:`archive <dialtally.sources.archive>`.

Spark's file source tracks processed files, so detecting new data does not depend on column values:
future-dated, undated and backdated rows are archived like any others. A load's rows and index
entries are committed atomically with the source batch ID. An interrupted load is therefore
completed by the next run, and readers never see calls that are missing from the index.

Hourly loads produce many small files, which :func:`merge_loads` compacts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.files import HadoopPath
from dialtally.functions.clock import as_utc
from dialtally.operators.increments import is_stored_by
from dialtally.operators.rollup import sum_counters
from dialtally.parallel import run_concurrently
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.session import create_empty_df
from dialtally.sinks.store import Snapshot
from dialtally.sources.archive import (
    HELD_BACK,
    LAYOUTS,
    TENANT_SLOT,
    ArchivedTable,
    slot_to_bucket,
)
from dialtally.sources.tables import Tables
from dialtally.streaming.batches import commit_batches

# Small row groups contain few tenants each, so tenant filters can skip most of them.
ROW_GROUP_BYTES = 2**24


class Folders(NamedTuple):
    """A table's partition granularity, fixed by its first load.

    Finer partitions improve pruning, while coarser ones avoid many tiny files for small tables.
    """

    by_period: bool = True
    buckets: int = 32

    @classmethod
    def of(cls, table: ArchivedTable) -> Folders:
        return cls(*map(table.saved.notes.get, cls._fields))


BY_PERIOD_AND_TENANT = Folders()
BY_PERIOD = Folders(buckets=1)
BY_TENANT = Folders(by_period=False, buckets=64)


def load_archive(
    source: Tables,
    archive: str,
    table_names: Sequence[str] = (),
    up_to: datetime | None = None,
    folders: Folders = BY_PERIOD_AND_TENANT,
) -> list[ArchivedTable]:
    """Run :func:`load_table` for the given tables, defaulting to all archivable source tables."""
    table_names = table_names or [name for name in LAYOUTS if source.has_files(name)]
    load_actions = [
        partial(load_table, source, archive, name, up_to, folders)
        for name in table_names
    ]
    return run_concurrently(source.spark, *load_actions)


def load_table(
    source: Tables,
    archive: str,
    name: str,
    up_to: datetime | None = None,
    folders: Folders = BY_PERIOD_AND_TENANT,
) -> ArchivedTable:
    """Archive the rows of unprocessed source files, preserving all fields.

    Source files stay in place and are never reread. Calls stored after ``up_to`` are deferred until
    a load's watermark covers them. This is a no-op if no file is new and ``up_to`` is unchanged.
    """

    def process_batch(snapshot: Snapshot, files: DataFrame) -> Snapshot:
        # Safe to collect: the source limits the number of files per batch.
        batch_df = source.with_all_fields(name, [row.path for row in files.collect()])
        return _write_load(ArchivedTable(name, snapshot), batch_df, up_to, folders)

    store = ArchivedTable.open(source.spark, archive, name).saved.store
    commit_batches(source.new_files(name), store, process_batch).awaitTermination()
    table = ArchivedTable(name, store.current())
    if table.loads and table.saved.notes.get("up_to") == _format_watermark(up_to):
        return table
    empty_df = create_empty_df(source.spark, TABLE_SCHEMAS[name])
    return ArchivedTable(name, _write_load(table, empty_df, up_to, folders).commit())


def merge_loads(table: ArchivedTable) -> ArchivedTable:
    """Compact small loads into one directory, preserving every row and its ``load_number``.

    Indexes reference periods rather than files, so they need no update. Old directories are
    retained for active readers. An interrupted compaction leaves the table unchanged.
    """
    store = table.saved.store
    load_dirs = list(table.loads)
    sizes = [
        HadoopPath(store.spark, table.load_path(name)).total_size()
        for name in load_dirs
    ]
    retained = {
        name: table.loads[name] for name in load_dirs[: count_folders_to_keep(sizes)]
    }
    if len(retained) == len(load_dirs):
        return table
    last_retained = sum(retained.values())
    df = table.rows(all_fields=True, after_load=last_retained)
    loads = {
        **retained,
        _write_folder(table, df, Folders.of(table)): table.last_load - last_retained,
    }
    return ArchivedTable(
        table.name, table.saved.commit(loads=list(loads), merged=loads)
    )


def count_folders_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest directories that are each larger than all newer ones combined.

    Compacting the rest keeps both the directory count and the rewrites per row logarithmic. In
    particular, an initial full-history load is not rewritten until the table has doubled in size.
    """
    remaining_size = sum(sizes)
    for index, size in enumerate(sizes[:-1]):
        remaining_size -= size
        if size <= remaining_size:
            return index
    return len(sizes)


def _write_load(
    table: ArchivedTable, batch_df: DataFrame, up_to: datetime | None, folders: Folders
) -> Snapshot:
    layout = table.layout
    snapshot = table.saved if table.loads else table.saved.noting(identity=uuid4().hex)
    deferred_df = (
        snapshot.read(HELD_BACK)
        if table.loads
        else create_empty_df(snapshot.store.spark, TABLE_SCHEMAS[table.name])
    )
    pending_df = batch_df.unionByName(deferred_df, allowMissingColumns=True)
    is_eligible = (
        is_stored_by(up_to) if up_to and table.name == "call_sessions" else F.lit(True)
    )
    folders = Folders.of(table) if table.loads else folders
    metadata_cols = {
        layout.period: layout.period_of_row(),
        "tenant_bucket": slot_to_bucket(F.expr(TENANT_SLOT), folders.buckets),
        "tenant_slot": F.expr(TENANT_SLOT),
        "load_number": F.lit(table.last_load + 1),
    }
    if conflicts := {"load", *metadata_cols} & {
        name.lower() for name in pending_df.columns
    }:
        raise ValueError(
            f"the archive needs these column names for itself: {sorted(conflicts)}"
        )
    load_df = pending_df.where(is_eligible).withColumns(metadata_cols)

    def write_rows(base: Snapshot) -> Snapshot:
        load_dir = _write_folder(table, load_df, folders)
        return base.noting(
            loads=[*table.loads, load_dir],
            up_to=_format_watermark(up_to),
            **folders._asdict(),
        )

    def append_to_index(name: str, base: Snapshot) -> Snapshot:
        def aggregate_entries(df: DataFrame) -> DataFrame:
            return sum_counters(
                df, *layout.indexes[name], layout.period, counters=["records"]
            )

        return base.add(
            name,
            aggregate_entries(load_df.withColumn("records", F.lit(1))),
            aggregate_entries,
        )

    return snapshot.together(
        write_rows,
        lambda base: base.write(HELD_BACK, pending_df.where(~is_eligible)),
        *(partial(append_to_index, name) for name in layout.indexes),
    )


def _write_folder(table: ArchivedTable, df: DataFrame, folders: Folders) -> str:
    """Write rows with period, bucket and slot columns to a new directory and return its name."""
    layout = table.layout
    load_dir = f"load={uuid4().hex}"
    partition_cols = (
        [layout.period, "tenant_bucket"] if folders.by_period else ["tenant_bucket"]
    )
    # Range partitioning keeps few slots per file and splits even the largest tenant across files.
    sort_cols = dict.fromkeys(
        [*partition_cols, layout.period, "tenant_slot", "tenant", layout.record_id]
    )
    writer = df.orderBy(*sort_cols).write.option("parquet.block.size", ROW_GROUP_BYTES)
    for column in ("tenant", "tenant_slot"):
        writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.option(f"parquet.bloom.filter.expected.ndv#{column}", 4096)
    writer.parquet(table.load_path(load_dir), partitionBy=partition_cols)
    return load_dir


def _format_watermark(up_to: datetime | None) -> str | None:
    return up_to and as_utc(up_to).isoformat()
