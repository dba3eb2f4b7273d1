"""Ingest call files from a landing folder into the archive and the hourly rollup, exactly once.

The archive tracks which files it has ingested, and the rollup store tracks how many archive loads
it has aggregated. If a run stops between the two steps, the next run completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.rollup import hourly_rollup
from dialtally.operators.scaling import spread_join
from dialtally.operators.sessions import CALL_KEYS, clean_calls
from dialtally.plans.archive_load import BY_PERIOD_AND_TENANT, Folders, load_table
from dialtally.session import materialize
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.archive import ArchivedTable
from dialtally.sources.tables import Tables
from dialtally.streaming.calls import HOURLY_ROLLUP

# Per-tenant ingestion stats: the latest creation time seen so far and the last batch's counts.
RECEIPTS = "receipts"


def ingest_landing_files(
    landing: Tables,
    archive_path: str,
    store: Store,
    partition_spec: Folders = BY_PERIOD_AND_TENANT,
) -> Snapshot:
    """Archive new ``call_sessions`` files and add all unprocessed loads to the hourly rollup."""
    calls = load_table(landing, archive_path, "call_sessions", folders=partition_spec)
    snapshot = store.current()
    loads_counted = snapshot.notes.get("loads_counted", 0)
    if loads_counted == calls.last_load:
        return snapshot
    batch = calls.rows(after_load=loads_counted)
    batch_rollup = hourly_rollup(clean_calls(batch, landing.vocabulary))
    return snapshot.together(
        lambda base: base.add(HOURLY_ROLLUP, batch_rollup, hourly_rollup),
        lambda base: base.write(RECEIPTS, _build_receipts(batch, base)),
    ).commit(loads_counted=calls.last_load)


def build_intake_report(archive_path: str, snapshot: Snapshot) -> DataFrame:
    """Report each tenant's counts for the last batch, with its archive and rollup totals.

    ``backdated`` counts the ``added`` calls that were created before a call in an earlier batch.
    Archived calls are recounted so that any data loss is visible.
    """
    calls = ArchivedTable.open(
        snapshot.store.spark, archive_path, "call_sessions"
    ).rows()
    archive_counts = calls.groupBy("tenant").agg(F.expr("count(*) AS archived"))
    rollup_by_tenant = snapshot.read(HOURLY_ROLLUP).groupBy("tenant")
    rollup_totals = rollup_by_tenant.agg(
        F.expr("sum(total) AS stored_total"),
        F.expr("sum(positive) AS stored_positive"),
        F.expr("sum(duration_sec) AS stored_seconds"),
    )
    receipts = snapshot.read(RECEIPTS).drop("newest")
    return (
        receipts.join(archive_counts, "tenant", "full")
        .join(rollup_totals, "tenant", "full")
        .fillna(0)
    )


def _build_receipts(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    if RECEIPTS in snapshot:
        high_watermarks = snapshot.read(RECEIPTS).select("tenant", "newest")
    else:
        high_watermarks = materialize(
            batch.selectExpr("tenant", "created_at AS newest").limit(0)
        )
    calls = spread_join(batch, high_watermarks, ["tenant"], "left", spread_by=CALL_KEYS)
    return (
        calls.select("tenant", "newest", "created_at", "load_number")
        .unionByName(high_watermarks, allowMissingColumns=True)
        .groupBy("tenant")
        .agg(
            F.expr("count(load_number) AS added"),
            F.expr("count(load_number) - count(created_at) AS undated"),
            F.expr("count_if(created_at < newest) AS backdated"),
            F.expr("max(greatest(created_at, newest)) AS newest"),
        )
    )
