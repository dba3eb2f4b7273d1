"""Persist the hourly rollup, its dashboard marginal totals and its correction change log.

Both new calls and corrections are appended as increments, so unchanged rows are not rewritten.
Every change also marks the affected company pages for re-rendering.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators import dashboard
from dialtally.operators.corrections import compute_changes
from dialtally.operators.rollup import (
    consolidate,
    consolidate_repeats,
    with_line_counts,
)
from dialtally.session import materialize
from dialtally.sinks.company_pages import invalidate_all_pages, mark_due
from dialtally.sinks.store import Snapshot

ROLLUP = "rollup"
MARGINS = "margins"
ROLLUP_CHANGES = "rollup_changes"


def read_rollup(saved: Snapshot) -> DataFrame:
    """Read the stored rollup with one row per key, excluding keys deleted by a correction."""
    return saved.read_merged(ROLLUP, consolidate_repeats).drop("lines")


def read_changes(saved: Snapshot, after_correction: int = 0) -> DataFrame:
    """Read the signed deltas logged after ``after_correction``, for syncing a rollup replica."""
    return saved.read(ROLLUP_CHANGES).where(F.col("correction") > after_correction)


def take_over_rollup(rollup: DataFrame, saved: Snapshot) -> Snapshot:
    """Initialize the store from ``rollup``, unless its rollup already supports signed increments."""
    if ROLLUP in saved and "lines" in saved.read(ROLLUP).columns:
        return saved
    return replace_rollup(consolidate_repeats(rollup), saved)


def replace_rollup(rollup: DataFrame, saved: Snapshot) -> Snapshot:
    """Replace the stored rollup with a consolidated one."""
    saved = invalidate_all_pages(saved.write(ROLLUP, with_line_counts(rollup)))
    return saved.write(MARGINS, dashboard.aggregate_grouping_sets(saved.read(ROLLUP)))


def add_to_rollup(added: DataFrame, saved: Snapshot) -> Snapshot:
    """Append a materialized DataFrame to the rollup as per-key increments."""
    if added.isEmpty():
        return saved
    added = with_line_counts(added)
    return saved.together(
        lambda snapshot: snapshot.add(ROLLUP, added, consolidate),
        lambda snapshot: snapshot.add(
            MARGINS, dashboard.aggregate_grouping_sets(added), dashboard.merge_margins
        ),
        partial(mark_due, added),
    )


def apply_rollup_correction(
    stored_df: DataFrame, recomputed_df: DataFrame, saved: Snapshot
) -> Snapshot:
    """Replace the ``stored_df`` increments with ``recomputed_df`` and log a new correction."""
    changes = materialize(compute_changes(stored_df, recomputed_df))
    correction_number = saved.notes.get("corrections", 0) + 1
    change_log = changes.selectExpr(
        f"{correction_number} AS correction", "* EXCEPT (lines)"
    )
    return saved.noting(corrections=correction_number).together(
        partial(add_to_rollup, changes.drop("change")),
        lambda snapshot: snapshot.add(ROLLUP_CHANGES, change_log),
    )
