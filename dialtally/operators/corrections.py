"""Rollup corrections as signed deltas, which are applied like any other increment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.rollup import (
    COUNTERS,
    STORED_KEYS,
    sum_deltas,
    with_line_counts,
)
from dialtally.operators.scaling import sum_columns

_ANY_COUNTER_CHANGED = " OR ".join(f"{name} <> 0" for name in COUNTERS)


def compute_changes(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the deltas from ``stored`` increments to ``recomputed`` rows, one per changed key.

    ``change`` is ``insert``, ``update`` or ``delete``. A delete retracts all of the key's
    ``lines``, so the key is removed even if its counters were 0.
    """
    retractions = stored.selectExpr(
        *STORED_KEYS,
        *(f"-{name} AS {name}" for name in COUNTERS),
        "lines AS old",
        "0 AS new",
    )
    combined = retractions.union(
        recomputed.selectExpr(*STORED_KEYS, *COUNTERS, "0", "1")
    )
    changes = combined.groupBy(*STORED_KEYS).agg(*sum_columns(*COUNTERS, "old", "new"))
    return changes.where(
        f"(old > 0) <> (new > 0) OR {_ANY_COUNTER_CHANGED}"
    ).selectExpr(
        *STORED_KEYS,
        "CASE WHEN old = 0 THEN 'insert' WHEN new = 0 THEN 'delete' ELSE 'update' END AS change",
        *COUNTERS,
        "CASE WHEN old = 0 THEN 1 WHEN new = 0 THEN -old ELSE 0 END AS lines",
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply subsequent changes to a rollup snapshot that has one row per key."""
    line_delta = F.expr(
        "CASE change WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END AS lines"
    )
    combined = with_line_counts(snapshot).unionByName(
        changes.select(*STORED_KEYS, *COUNTERS, line_delta)
    )
    return sum_deltas(combined, *STORED_KEYS).drop("lines")


def round_to_microseconds(changes: DataFrame) -> DataFrame:
    """Round ``duration_sec`` half-even to six decimal places and drop resulting no-op updates."""
    rounded = changes.withColumn("duration_sec", F.bround("duration_sec", 6))
    return rounded.where(f"change <> 'update' OR {_ANY_COUNTER_CHANGED}")
