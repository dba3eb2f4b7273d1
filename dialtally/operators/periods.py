"""Aggregation of daily rows over overlapping reporting periods.

The periods are a small constant array, so each row can be exploded without a join.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions import calendar
from dialtally.functions.constants import typed_literal
from dialtally.operators.scaling import sum_columns


def explode_by_period(df: DataFrame, date_column: str, periods: Column) -> DataFrame:
    """Explode each row into one row per period that contains its ``date_column`` value."""
    return df.select("*", F.inline(periods)).where(
        f"{date_column} BETWEEN period_start AND period_end"
    )


def sum_by_tenant_period(
    tenants: DataFrame,
    daily_rows: DataFrame,
    date_column: str,
    measures: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Sum ``measures`` per tenant for each of the ten periods, filling empty periods with zeros."""
    periods = calendar.periods(F.lit(as_of))
    totals = (
        explode_by_period(daily_rows, date_column, periods)
        .groupBy("tenant", "period_name")
        .agg(*sum_columns(*measures))
    )
    tenant_periods = tenants.select("*", F.inline(periods))
    return tenant_periods.join(totals, ["tenant", "period_name"], "left").selectExpr(
        *tenant_periods.columns, *[f"ifnull({name}, 0) AS {name}" for name in measures]
    )


def build_period_calendar(df: DataFrame, date_column: str) -> DataFrame:
    """Build the ten reporting periods as of each distinct date.

    Dates before year 3 are skipped to keep the previous fiscal year within the valid date range.
    """
    dates = df.selectExpr(f"{date_column} AS reference_date").distinct()
    return dates.where("year(reference_date) >= 3").select(
        "reference_date", F.inline(calendar.periods(F.col("reference_date")))
    )


def build_date_segments(
    spark: SparkSession, date_column: str, reference_dates: Sequence[date]
) -> tuple[Column, Column]:
    """Return the segment start for ``date_column`` and the periods for a few reference dates.

    Period boundaries split the calendar into segments whose dates all belong to the same periods.
    Pre-aggregating by segment avoids exploding every input row once per period.
    """
    dates = spark.tvf.explode(typed_literal(list(reference_dates), "ARRAY<DATE>"))
    period_calendar = build_period_calendar(dates, "col")
    period_rows = [row.asDict() for row in period_calendar.collect()]
    boundaries = {row["period_start"] for row in period_rows}
    boundaries |= {row["period_end"] + timedelta(days=1) for row in period_rows}
    min_date = min(boundaries, default=date.min)
    starts_by_offset = [
        start
        for start, end in pairwise(sorted(boundaries))
        for _ in range((end - start).days)
    ]
    segment_start = F.get(
        typed_literal(starts_by_offset, "ARRAY<DATE>"),
        F.datediff(date_column, F.lit(min_date)),
    )
    return segment_start, typed_literal(
        period_rows, f"ARRAY<{period_calendar.schema.simpleString()}>"
    )


def get_reported_dates(billing_checkpoints: DataFrame, as_of: date) -> DataFrame:
    """Return the business day, week and fiscal year reported by each tenant's last run."""
    reference_date = F.col("reference_date")
    last_runs = billing_checkpoints.select(
        "tenant", calendar.business_day(F.col("last_run")).alias("reference_date")
    )
    return last_runs.withColumns(
        {
            "week_start": calendar.week_start(reference_date),
            "week_end": F.date_add(calendar.week_start(reference_date), 6),
            "fiscal_start": calendar.fiscal_start(reference_date),
            "fiscal_end": F.date_sub(calendar.fiscal_start(reference_date, 1), 1),
            "this_year_label": calendar.fiscal_label(reference_date),
            "last_year_label": calendar.fiscal_label(reference_date, -1),
            "days_behind": F.datediff(F.lit(as_of), reference_date),
        }
    )
