"""Monthly ledger summary per account, which serves most queries without reading daily rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.ledger import (
    ACCOUNT_KEYS,
    IS_ACTIVE_DAY,
    LEDGER_KEYS,
    MEASURES,
)
from dialtally.operators.scaling import any_of, sum_columns

MONTH_KEYS = [*ACCOUNT_KEYS, "month_start"]
MONTH_METRICS = ("days", *MEASURES, "last_active_date")

# A month's ``tail`` copies its daily rows after last_active_date - TAIL_DAYS, or all rows if no day
# is active. These are the rows a restatement can replace, and are used to detect its changes.
TAIL_DAYS = 7


def summarize_by_month(ledger: DataFrame) -> DataFrame:
    """Compute the ``days`` count, totals, last active date and ``tail`` per account and month.

    Rows are range-partitioned by month and tenant, so writing by month needs no further shuffle.
    """
    daily_rows = ledger.withColumn("month_start", F.trunc("bill_date", "month"))
    grouped = daily_rows.repartitionByRange("month_start", "tenant").groupBy(
        *MONTH_KEYS
    )
    summary = grouped.agg(
        F.expr("count(*) AS days"),
        *sum_columns(*MEASURES),
        F.expr(f"max(if({IS_ACTIVE_DAY}, bill_date, NULL)) AS last_active_date"),
        F.collect_list(F.struct("bill_date", *MEASURES)).alias("tail"),
    )
    in_tail = f"(day.bill_date > last_active_date - {TAIL_DAYS}) IS NOT FALSE"
    return summary.withColumn(
        "tail", F.expr(f"sort_array(filter(tail, day -> {in_tail}))")
    )


def condense_ledger(
    ledger: DataFrame,
    summary: DataFrame | None = None,
    daily_grain_months: Collection[date] = (),
) -> DataFrame:
    """Return the ledger at the coarsest usable grain, with ``days`` and ``last_active_date``.

    If ``summary`` is given, each month is one row dated its first day. Only months whose start
    dates are in ``daily_grain_months`` keep their daily rows, and no other daily rows are read.
    """
    daily_rows = ledger.selectExpr(
        *LEDGER_KEYS,
        "1L AS days",
        *MEASURES,
        f"if({IS_ACTIVE_DAY}, bill_date, NULL) AS last_active_date",
    )
    if summary is None:
        return daily_rows
    monthly_rows = summary.selectExpr(
        *ACCOUNT_KEYS, "month_start AS bill_date", *MONTH_METRICS
    )
    if not daily_grain_months:
        return monthly_rows
    bill_date = F.col("bill_date")
    is_daily_grain = any_of(
        [
            bill_date.between(start, F.last_day(F.lit(start)))
            for start in daily_grain_months
        ]
    )
    return monthly_rows.where(~is_daily_grain).union(daily_rows.where(is_daily_grain))


def diff_monthly_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two summaries, returning each month's new metrics, ``cost_before`` and ``change`` type."""
    old = before.select(*MONTH_KEYS, F.struct(*MONTH_METRICS).alias("old"))
    new = after.select(*MONTH_KEYS, F.struct(*MONTH_METRICS).alias("new"))
    return old.join(new, MONTH_KEYS, "full").selectExpr(
        *MONTH_KEYS,
        *(f"ifnull(new.{name}, 0) AS {name}" for name in ("days", *MEASURES)),
        "new.last_active_date",
        "ifnull(old.cost, 0) AS cost_before",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                WHEN old <=> new THEN 'same'
                ELSE 'changed' END AS change""",
    )


def count_day_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the days added, removed and changed for each account present in ``incoming``."""
    old = stored.select(*LEDGER_KEYS, F.struct(*MEASURES).alias("old"))
    new = incoming.select(*LEDGER_KEYS, F.struct(*MEASURES).alias("new"))
    grouped = old.join(new, list(LEDGER_KEYS), "full").groupBy(*ACCOUNT_KEYS)
    change_counts = grouped.agg(
        F.expr("count(new) AS fresh_days"),
        F.expr("count_if(old IS NULL) AS days_added"),
        F.expr("count_if(new IS NULL) AS days_removed"),
        F.expr("count_if(old <> new) AS days_changed"),
    )
    return change_counts.where("fresh_days > 0").drop("fresh_days")
