"""An archive of raw calls and charges, partitioned and indexed so jobs read only what they need.

Each table is a separate store, whose commits list the completed loads::

    call_sessions/loads/load=3f9c.../arrival_date=2024-05-22/tenant_bucket=7/part-...
    call_billing/loads/load=b41e.../bill_month=2024-05-01/tenant_bucket=7/part-...

A tenant hashes to one of 65,536 *slots*, and a *bucket* is a range of slots. Within a period, rows
are sorted by slot and tenant, and both columns have Bloom filters. Two indexes, stored as regular
tables, map each tenant and execution to the periods that contain its rows. An index lookup yields
a partition filter for those folders and a slot filter that lets Parquet skip row groups.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtally.files import HadoopPath
from dialtally.functions.calendar import try_make_date
from dialtally.functions.clock import utc_date
from dialtally.operators.checkpoints import EXECUTION_KEYS
from dialtally.operators.pruning import Pruning
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.sinks.store import Snapshot, Store

TENANT_SLOTS = 2**16
TENANT_SLOT = f"int(pmod(xxhash64(tenant), {TENANT_SLOTS}))"

TENANT_INDEX = "tenant_index"
EXECUTION_INDEX = "execution_index"
# Rows that a load read from the source files but deferred to a later load.
HELD_BACK = "held_back"


@dataclass(frozen=True)
class TableLayout:
    """An archived table's date partition column (``period``) and index keys."""

    record_id: str
    period: str
    # Expressions for a row's period (null if it has no valid date) and the period containing a date.
    period_of_row: Callable[[], Column]
    period_of_day: Callable[[Column], Column]
    indexes: Mapping[str, list[str]]


_BILLING_LAYOUT = TableLayout(
    "doc_id",
    "bill_month",
    lambda: try_make_date(F.col("year"), F.col("month"), F.lit(1)),
    lambda day: F.trunc(day, "month"),
    {TENANT_INDEX: ["tenant"]},
)
LAYOUTS = {
    "call_sessions": TableLayout(
        "session_id",
        "arrival_date",
        lambda: utc_date(F.col("created_at")),
        lambda day: day,
        {TENANT_INDEX: ["tenant"], EXECUTION_INDEX: EXECUTION_KEYS},
    ),
    "call_billing": _BILLING_LAYOUT,
    "sms_billing": _BILLING_LAYOUT,
}


def slot_to_bucket(slot: Column, num_buckets: int) -> Column:
    """Map a tenant hash slot to its bucket."""
    return F.floor(slot / TENANT_SLOTS * num_buckets).cast("INT")


@dataclass(frozen=True)
class ArchivedTable(Pruning):
    """An archived table, limited to the loads that were complete when it was opened."""

    name: str
    saved: Snapshot

    @classmethod
    def open(cls, spark: SparkSession, archive_path: str, name: str) -> ArchivedTable:
        return cls(name, Store(spark, f"{archive_path}/{name}").current())

    @property
    def layout(self) -> TableLayout:
        return LAYOUTS[self.name]

    @property
    def loads(self) -> dict[str, int]:
        """The load count per folder, oldest first. The count is 1 unless loads were compacted."""
        load_counts = self.saved.notes.get("merged", {})
        return {
            folder: load_counts.get(folder, 1)
            for folder in self.saved.notes.get("loads", [])
        }

    @property
    def last_load(self) -> int:
        """The latest load number. Numbering starts at 1."""
        return sum(self.loads.values())

    @property
    def identity(self) -> str | None:
        """The ID that distinguishes this table from a rebuilt one, whose load numbers restart."""
        return self.saved.notes.get("identity")

    @property
    def fields(self) -> StructType:
        """The merged schema of all loads."""
        return self.saved.read(HELD_BACK).schema

    def load_path(self, folder: str = "") -> str:
        return f"{self.saved.store.folder}/loads/{folder}"

    def rows(self, *, all_fields: bool = False, after_load: int = 0) -> DataFrame:
        """Read the declared (or all) columns, plus the period, bucket, slot and ``load_number``."""
        data_ddl = self.fields.toDDL() if all_fields else TABLE_SCHEMAS[self.name]
        metadata_ddl = f"load_number INT, tenant_slot INT, {self.layout.period} DATE, tenant_bucket INT"
        last_loads = zip(self.loads, accumulate(self.loads.values()), strict=True)
        paths = [
            self.load_path(folder)
            for folder, last_load in last_loads
            if last_load > after_load
        ]
        reader = self.saved.store.spark.read.option("basePath", self.load_path())
        df = reader.load(paths, "parquet", f"{data_ddl}, {metadata_ddl}").drop("load")
        return df.where(F.col("load_number") > after_load) if after_load else df

    def unused_paths(self) -> list[str]:
        """List folders of aborted or compacted loads and old indexes, for retention cleanup."""
        store, referenced = self.saved.store, self.loads
        existing = HadoopPath(store.spark, self.load_path("load=*")).matches()
        return [
            self.load_path(name) for name in existing if name not in referenced
        ] + store.unused_paths()

    def since(self, df: DataFrame, start_date: Column) -> DataFrame:
        return df.where(self._not_before(start_date))

    def having_rows(self, tenants: DataFrame) -> DataFrame:
        index = self.saved.read(TENANT_INDEX)
        return tenants.join(index, self._asks_for(tenants, index), "left_semi")

    def of_tenants(self, df: DataFrame, tenants: DataFrame) -> DataFrame:
        index = self.saved.read(TENANT_INDEX)
        index_entries = index.join(tenants, self._asks_for(tenants, index), "left_semi")
        return self._listed_in(index_entries, df)

    def of_executions(self, df: DataFrame, executions: DataFrame) -> DataFrame:
        return self._listed_in(self.execution_entries(executions), df)

    def execution_entries(self, executions: DataFrame) -> DataFrame:
        """Return the executions' index entries: a ``records`` count per load and arrival date."""
        return self.saved.read(EXECUTION_INDEX).join(
            executions, EXECUTION_KEYS, "left_semi"
        )

    def _asks_for(self, tenants: DataFrame, index: DataFrame) -> Column:
        in_date_range = tenants["since"].isNull() | self._not_before(tenants["since"])
        return (tenants["tenant"] == index["tenant"]) & in_date_range

    def _not_before(self, start_date: Column) -> Column:
        period = F.col(self.layout.period)
        return period.isNull() | (period >= self.layout.period_of_day(start_date))

    def _listed_in(self, index_entries: DataFrame, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the partitions and slots referenced by the index entries.

        The collected lists are bounded by the archive's partition and slot counts. Literal filters
        always prune, whereas Spark skips dynamic partition pruning if it cannot reuse a broadcast.
        """

        def build_partition_key(bucket: Column) -> Column:
            return F.concat_ws("/", self.layout.period, bucket)

        slot = F.expr(TENANT_SLOT)
        bucket = slot_to_bucket(slot, self.saved.notes["buckets"])
        pruning_columns = {
            "tenant_slot": slot,
            "tenant_bucket": bucket,
            "_folder": build_partition_key(bucket),
        }
        distinct_values = index_entries.agg(
            *map(F.collect_set, pruning_columns.values())
        ).first()
        df = df.withColumn("_folder", build_partition_key(F.col("tenant_bucket")))
        for column, values in zip(pruning_columns, distinct_values, strict=True):
            df = df.where(
                f"{column} IN ({', '.join(map(repr, sorted(values))) or 'NULL'})"
            )
        return df.drop("_folder")
