"""Migrate from a running single-machine installation by importing its checkpoint files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from dialtally.files import HadoopPath
from dialtally.plans.billing_refresh import BILLING_CHECKPOINTS, LEDGER_RESTATED_MARKER
from dialtally.plans.call_refresh import OUTCOMES
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.session import create_empty_df
from dialtally.sinks.checkpoint_store import CHECKPOINTS, read_checkpoints
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources import state_files

log = logging.getLogger(__name__)


def import_checkpoint_files(
    call_path: str, billing_path: str, call_store: Store, billing_store: Store
) -> tuple[Snapshot, Snapshot]:
    """Seed both stores with the checkpoints that their refreshes will resume from.

    Each path is a JSON file, or a folder of them split by tenant. A missing path is treated as
    empty, as is a corrupt billing file, since billing checkpoints are only informational. A corrupt
    call file fails the job before anything is written, because tenants without a checkpoint would
    be double-counted. Raises ``ValueError`` if a refresh has already run in either store.
    """
    spark = call_store.spark
    call_snapshot = call_store.current()
    billing_snapshot = billing_store.current()
    if OUTCOMES in call_snapshot or LEDGER_RESTATED_MARKER.last(billing_snapshot):
        raise ValueError(
            "a refresh has run here already; importing would set its progress back"
        )
    call_checkpoints = create_empty_df(spark, TABLE_SCHEMAS["call_checkpoints"])
    billing_checkpoints = create_empty_df(spark, TABLE_SCHEMAS["billing_checkpoints"])
    if HadoopPath(spark, call_path).exists():
        call_checkpoints = state_files.read_call_checkpoints(spark, call_path)
    if HadoopPath(spark, billing_path).exists():
        try:
            billing_checkpoints = state_files.read_billing_checkpoints(
                spark, billing_path
            )
        except state_files.CorruptStateFileError as error:
            log.warning("%s; it counts as empty", error)
    call_snapshot = call_snapshot.write(CHECKPOINTS, call_checkpoints)
    billing_snapshot = billing_snapshot.write(BILLING_CHECKPOINTS, billing_checkpoints)
    return call_snapshot.commit(), billing_snapshot.commit()


def build_checkpoint_report(
    call_snapshot: Snapshot, billing_snapshot: Snapshot
) -> DataFrame:
    """Return one row per tenant with either checkpoint, to reconcile with the imported files."""
    call_checkpoints = read_checkpoints(call_snapshot).selectExpr(
        "tenant",
        "if(done_ids IS NULL, 'older', 'current') AS call_format",
        "last_time",
        "bigint(array_size(array_distinct(array_compact(done_ids)))) AS done_count",
        "array_max(done_ids) AS max_done_id",
    )
    joined = call_checkpoints.join(
        billing_snapshot.read(BILLING_CHECKPOINTS), "tenant", "full"
    )
    return joined.fillna({"call_format": "none", "done_count": 0})
