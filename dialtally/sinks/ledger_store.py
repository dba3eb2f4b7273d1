"""Storage for the daily ledger and its monthly summary, both partitioned by month.

The two tables are always written together, so they are consistent in every commit.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.ledger import LEDGER_MONTH
from dialtally.operators.ledger_months import condense_ledger, summarize_by_month
from dialtally.operators.scaling import gathered_by
from dialtally.sinks.store import Snapshot

LEDGER = "ledger"
LEDGER_SUMMARY = "ledger_summary"

_SUMMARY_MONTH_EXPR = "left(string(month_start), 7)"


def read_summary(snapshot: Snapshot) -> DataFrame | None:
    """Return the monthly summary, or None if the ledger was not written by :func:`write_ledger`."""
    is_in_sync = LEDGER_SUMMARY in snapshot and snapshot.lies_in_parts(LEDGER)
    return snapshot.read(LEDGER_SUMMARY) if is_in_sync else None


def read_condensed_ledger(
    snapshot: Snapshot, detail_months: Collection[date] = ()
) -> DataFrame:
    """Apply :func:`condense_ledger`, reading daily rows only from ``detail_months`` partitions."""
    daily_ledger = snapshot.read(
        LEDGER, [month_key(month_start) for month_start in detail_months]
    )
    return condense_ledger(daily_ledger, snapshot.read(LEDGER_SUMMARY), detail_months)


def month_key(day: date) -> str:
    """Return the ``yyyy-MM`` partition key for a date."""
    return day.isoformat()[:7]


def write_ledger(
    snapshot: Snapshot, daily_ledger: DataFrame, months: Collection[str] | None = None
) -> Snapshot:
    """Overwrite the ledger and its summary, either in full or for the given ``yyyy-MM`` months."""
    if months is not None:
        daily_ledger = daily_ledger.where(F.expr(LEDGER_MONTH).isin(*months))
    month_col = F.expr(LEDGER_MONTH)
    snapshot = snapshot.write_parts(
        LEDGER, gathered_by(daily_ledger, month_col), month_col, months
    )
    summary = summarize_by_month(snapshot.read(LEDGER, months))
    return snapshot.write_parts(
        LEDGER_SUMMARY, summary, F.expr(_SUMMARY_MONTH_EXPR), months
    )
