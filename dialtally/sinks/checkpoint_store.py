"""Storage for call checkpoints, with timestamps and processed ID lists in separate tables.

Timestamps advance every hour and are fully rewritten, at one small row per tenant. An ID list is
written only when it changes, as a new version (``edition``) that supersedes the earlier ones.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.checkpoints import join_id_lists
from dialtally.operators.increments import Increment
from dialtally.sinks.store import Snapshot

CHECKPOINTS = "checkpoints"
DONE_IDS = "done_ids"


def read_checkpoints(saved: Snapshot) -> DataFrame:
    """Read each tenant's ``last_time``, ``done_ids`` and count of IDs dropped by the last run."""
    checkpoints = saved.read(CHECKPOINTS)
    if "done_ids" in checkpoints.columns:
        # The checkpoints are still in the imported format, which includes the ID lists.
        return checkpoints
    dropped_last_run = F.expr(
        f"if(edition = {saved.notes['edition']}, dropped_count, 0)"
    )
    id_lists = _get_latest_per_tenant(saved.read(DONE_IDS)).withColumn(
        "dropped_count", dropped_last_run
    )
    return join_id_lists(checkpoints, id_lists)


def write_checkpoints(
    increment: Increment, outcomes: DataFrame, kept_ids: int, saved: Snapshot
) -> Snapshot:
    """Write all checkpoint timestamps and the ID lists that have new IDs.

    All ID lists are written if the store is new or the ``kept_ids`` retention limit has changed.
    """
    next_version = saved.version + 1

    def write_id_lists(snapshot: Snapshot) -> Snapshot:
        id_lists = increment.lists
        write_fn = snapshot.write
        if snapshot.notes.get("kept_ids") == kept_ids and "edition" in id_lists.columns:
            tenants_with_new_ids = increment.gained(outcomes).select("tenant")
            if tenants_with_new_ids.isEmpty():
                return snapshot
            id_lists = id_lists.join(tenants_with_new_ids, "tenant", "left_semi")
            write_fn = partial(snapshot.add, merge=_get_latest_per_tenant)
        latest_lists = (
            _get_latest_per_tenant(id_lists)
            if "edition" in id_lists.columns
            else id_lists
        )
        updated_lists = increment.extended(latest_lists, outcomes, kept_ids)
        return write_fn(
            DONE_IDS, updated_lists.withColumn("edition", F.lit(next_version))
        )

    updated_snapshot = saved.together(
        lambda snapshot: snapshot.write(CHECKPOINTS, increment.times_after(outcomes)),
        write_id_lists,
    )
    return updated_snapshot.noting(kept_ids=kept_ids, edition=next_version)


def _get_latest_per_tenant(editions: DataFrame) -> DataFrame:
    latest_row = F.max_by(F.struct(*editions.drop("tenant").columns), "edition")
    return (
        editions.groupBy("tenant")
        .agg(latest_row.alias("newest"))
        .select("tenant", "newest.*")
    )
