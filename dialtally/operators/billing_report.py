"""Reports over the daily ledger. Amounts stay decimal and are rounded once, after aggregation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions import calendar
from dialtally.functions.ratios import round_to_cents
from dialtally.operators.ledger import (
    IS_ACTIVE_DAY,
    CHANNEL_MEASURES,
    LEDGER_KEYS,
    MEASURES,
)
from dialtally.operators.periods import (
    explode_by_period,
    build_date_segments,
    sum_by_tenant_period,
)
from dialtally.operators.scaling import sum_columns

PERIOD_MEASURES = (
    "calls",
    "call_cost",
    "duration_sec",
    "sms_count",
    "sms_units",
    "sms_cost",
)
TOTALS = ("call_calls", "call_cost", "sms_count", "sms_cost")


def compute_tenant_period_charges(
    tenants: DataFrame, ledger: DataFrame, floors: DataFrame, as_of: date
) -> DataFrame:
    """Compute each billed tenant's charges for the ten reporting periods.

    A floor raises a period's call count, call cost and duration to agreed minimums, independently.
    Floors are joined on period name, so they still apply when a period rolls over.
    """
    period_totals = sum_by_tenant_period(
        tenants, _with_channel_costs(ledger), "bill_date", PERIOD_MEASURES, as_of
    )
    return _join_floors(period_totals, floors).select(
        "tenant",
        "period_name",
        "display_name",
        "period_start",
        "period_end",
        F.expr("greatest(calls, floor_calls) AS calls"),
        F.greatest(round_to_cents("call_cost"), "floor_cost").alias("call_cost"),
        F.expr("greatest(duration_sec, floor_sec) AS duration_sec"),
        "sms_count",
        "sms_units",
        round_to_cents("sms_cost").alias("sms_cost"),
    )


def compute_grand_totals(period_charges: DataFrame, as_of: date) -> DataFrame:
    """Sum :func:`compute_tenant_period_charges` for all ten periods, after rounding and floors."""
    renamed = period_charges.withColumnRenamed("calls", "call_calls")
    totals = renamed.groupBy("period_name").agg(*sum_columns(*TOTALS))
    periods = period_charges.sparkSession.tvf.inline(calendar.periods(F.lit(as_of)))
    return periods.join(totals, "period_name", "left").selectExpr(
        *periods.columns, *[f"ifnull({name}, 0) AS {name}" for name in TOTALS]
    )


def filter_recent_days(ledger: DataFrame, as_of: date) -> DataFrame:
    """Keep ledger rows from the start of the previous fiscal year on, including future dates."""
    return ledger.where(F.col("bill_date") >= calendar.fiscal_start(F.lit(as_of), -1))


def build_daily_detail(tenants: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """Return the :func:`filter_recent_days` rows for the given tenants, with display names."""
    enriched = filter_recent_days(ledger, as_of).join(tenants, "tenant")
    return enriched.selectExpr(*LEDGER_KEYS, *MEASURES, "display_name")


def audit_billing_floors(
    call_ledger: DataFrame, floors: DataFrame, as_of: date
) -> DataFrame:
    """Return the billed amounts and how much each floor adds, ignoring unknown periods."""
    floor_tenants = floors.select("tenant").distinct()
    daily_charges = call_ledger.join(floor_tenants, "tenant", "left_semi")
    billed = sum_by_tenant_period(
        floor_tenants, daily_charges, "bill_date", CHANNEL_MEASURES["call"], as_of
    )
    return (
        _join_floors(billed, floors, "inner")
        .withColumn("cost", round_to_cents("cost"))
        .selectExpr(
            "tenant",
            "period_name",
            "calls",
            "cost",
            "duration_sec",
            "greatest(floor_calls - calls, 0) AS calls_added",
            "greatest(floor_cost - cost, 0) AS cost_added",
            "greatest(floor_sec - duration_sec, 0) AS duration_added",
        )
        .selectExpr(
            "*", "calls_added > 0 OR cost_added > 0 OR duration_added > 0 AS binds"
        )
    )


def backfill_periods(ledger: DataFrame, reference_dates: Sequence[date]) -> DataFrame:
    """Total each tenant's non-empty periods as of each reference date, in one ledger scan."""
    sum_exprs = sum_columns("calls", "call_cost", "sms_count", "sms_cost")
    segment, periods = build_date_segments(
        ledger.sparkSession, "bill_date", reference_dates
    )
    segment_totals = (
        _with_channel_costs(ledger)
        .groupBy("tenant", segment.alias("stretch"))
        .agg(*sum_exprs)
    )
    return (
        explode_by_period(segment_totals, "stretch", periods)
        .groupBy("tenant", "reference_date", "period_name")
        .agg(*sum_exprs)
        .withColumns({name: round_to_cents(name) for name in ("call_cost", "sms_cost")})
    )


def compute_fiscal_trend(ledger: DataFrame) -> DataFrame:
    """Compute monthly, previous-month and fiscal year-to-date cost per tenant and channel."""
    monthly_totals = (
        ledger.groupBy(
            "tenant", "channel", F.trunc("bill_date", "month").alias("month_start")
        )
        .agg(*sum_columns("cost"), F.expr(f"count_if({IS_ACTIVE_DAY}) AS active_days"))
        .withColumn("fiscal_year", calendar.fiscal_year(F.col("month_start")))
    )
    account_window = Window.partitionBy("tenant", "channel").orderBy("month_start")
    ytd_window = Window.partitionBy("tenant", "channel", "fiscal_year").orderBy(
        "month_start"
    )
    is_consecutive = F.lag("month_start").over(account_window) == F.add_months(
        "month_start", -1
    )
    previous_cost = F.when(
        is_consecutive, F.lag("cost").over(account_window)
    ).otherwise(0)
    return monthly_totals.select(
        "tenant",
        "channel",
        "month_start",
        "fiscal_year",
        round_to_cents("cost").alias("cost"),
        round_to_cents(previous_cost).alias("previous_cost"),
        round_to_cents(F.sum("cost").over(ytd_window)).alias("fiscal_ytd_cost"),
        "active_days",
    )


def _with_channel_costs(ledger: DataFrame) -> DataFrame:
    cost_exprs = [
        f"if(channel = '{name}', cost, 0) AS {name}_cost" for name in CHANNEL_MEASURES
    ]
    return ledger.selectExpr("*", *cost_exprs)


def _join_floors(
    period_totals: DataFrame, floors: DataFrame, how: str = "left"
) -> DataFrame:
    minimums = floors.withColumn("cost", round_to_cents("cost")).withColumnsRenamed(
        {"calls": "floor_calls", "cost": "floor_cost", "duration_sec": "floor_sec"}
    )
    return period_totals.join(minimums, ["tenant", "period_name"], how)
