"""Campaign and capacity planning reports. Each one pre-aggregates calls before further processing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.clock import ntz_epoch_seconds
from dialtally.functions.ratios import percent
from dialtally.operators.periods import sum_by_tenant_period
from dialtally.operators.rollup import COUNTERS, sum_counters
from dialtally.operators.scaling import (
    aggregate_in_bounded_partitions,
    salted_join,
    sum_columns,
)
from dialtally.operators.sessions import filter_valid_start_times
from dialtally.session import materialize

RESULT_COUNTERS = ("total", "connected", "positive")
DRILLDOWN_FILTERS = ("call_month", "region", "use_case", "language")
ANY_VALUE = "All"

_SECONDS_PER_DAY = 86_400


def compute_period_kpis(tenants: DataFrame, calls: DataFrame, as_of: date) -> DataFrame:
    """Compute call KPIs for the given tenants over the same ten periods used for billing."""
    counters = (*RESULT_COUNTERS, "duration_sec")
    daily_totals = sum_counters(calls, "tenant", "call_date", counters=counters)
    daily_totals = daily_totals.withColumn("active_days", F.lit(1))
    measures = (*counters, "active_days")
    period_totals = sum_by_tenant_period(
        tenants.select("tenant"), daily_totals, "call_date", measures, as_of
    )
    return period_totals.drop("period_start", "period_end").withColumn(
        "conn_pct", percent("connected", "total", places=None)
    )


def build_drilldown_cube(calls: DataFrame) -> DataFrame:
    """Sum each tenant's counters for every filter combination, with ``All`` meaning unfiltered.

    The 16x expansion is applied to the finest-grain aggregates rather than to raw calls, and only
    after repartitioning them across enough tasks to hold the result.
    """

    def expand_cube(cube: DataFrame) -> DataFrame:
        for name in DRILLDOWN_FILTERS:
            cube = cube.withColumn(
                name, F.expr(f"explode(array({name}, '{ANY_VALUE}'))")
            )
        return sum_counters(cube, "tenant", *DRILLDOWN_FILTERS)

    base_totals = _aggregate_by_month(calls, *DRILLDOWN_FILTERS[1:], counters=COUNTERS)
    return aggregate_in_bounded_partitions(
        base_totals, "tenant", expand_cube, groups_per_row=2 ** len(DRILLDOWN_FILTERS)
    )


def top_campaigns(calls: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top named campaigns per tenant and month, by most positives, then fewest calls."""
    rank_window = Window.partitionBy("tenant", "call_month").orderBy(
        F.desc("positive"), "total", "campaign"
    )
    return (
        _aggregate_by_month(
            calls.where("campaign <> 'UNKNOWN'"), "campaign", counters=RESULT_COUNTERS
        )
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= limit)
        .select("tenant", "call_month", "position", "campaign", *RESULT_COUNTERS)
    )


def rank_calling_hours(calls: DataFrame, min_calls: int = 20) -> DataFrame:
    """Rank local calling hours by connect rate within each state and use case."""
    # 25 decimal places are enough to distinguish any two ratios of counts below a trillion.
    exact_rate = F.expr(
        "CAST(connected AS DECIMAL(13,0)) / CAST(total AS DECIMAL(24,0))"
    )
    rank_window = Window.partitionBy("state", "use_case").orderBy(
        exact_rate.desc(), F.desc("total"), "call_hour"
    )
    return (
        sum_counters(
            filter_valid_start_times(calls),
            "state",
            "use_case",
            "call_hour",
            counters=RESULT_COUNTERS,
        )
        .where(F.col("total") >= min_calls)
        .withColumn("conn_pct", percent("connected", "total", places=None))
        .withColumn("position", F.row_number().over(rank_window))
    )


def detect_connect_rate_drops(
    calls: DataFrame, baseline_days: int = 28, min_calls: int = 20
) -> DataFrame:
    """Return daily tenant totals, with ``alert`` set if the connect rate is below half its baseline."""
    tenant_window = Window.partitionBy("tenant").orderBy(F.unix_date("call_date"))
    baseline_columns = {
        f"baseline_{name}": F.ifnull(
            F.sum(name).over(tenant_window.rangeBetween(-baseline_days, -1)), F.lit(0)
        )
        for name in ("total", "connected")
    }
    daily_totals = sum_counters(
        calls, "tenant", "call_date", counters=("total", "connected")
    )
    return daily_totals.withColumns(baseline_columns).selectExpr(
        "*",
        f"""least(total, baseline_total) >= {min_calls}
            AND CAST(2 * connected AS DECIMAL(19,0)) * baseline_total
                < CAST(baseline_connected AS DECIMAL(19,0)) * total AS alert""",
    )


def compute_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute peak concurrent connected calls per tenant and day, measured at call start times.

    Each call emits +1 at its start and -1 at its end, and these deltas are summed per second. A
    running sum within each day is then offset by the calls carried over from earlier days. This
    limits window partitions to one day's seconds or one tenant's days, regardless of data skew.
    """
    deltas = (
        filter_valid_start_times(calls.where("connected = 1 AND duration_sec > 0"))
        .withColumn("began", ntz_epoch_seconds(F.col("started_at")))
        .selectExpr(
            "tenant", "stack(2, began, 1, began + duration_sec, -1) AS (moment, change)"
        )
        .groupBy("tenant", "moment")
        .agg(F.expr("sum(change) AS net"), F.expr("count_if(change > 0) AS starts"))
        .selectExpr("*", f"pmod(moment, {_SECONDS_PER_DAY}) AS second")
        .selectExpr(
            "*",
            f"date_from_unix_date(int((moment - second) DIV {_SECONDS_PER_DAY})) AS day",
        )
    )
    intraday_window = Window.partitionBy("tenant", "day").orderBy("second")
    daily_peaks = (
        deltas.withColumn("level", F.sum("net").over(intraday_window))
        .groupBy("tenant", "day")
        .agg(
            *sum_columns("net", "starts"),
            F.expr(
                "max(if(starts > 0, struct(level, -second AS earliness), NULL)) AS peak"
            ),
        )
    )
    carryover = F.sum("net").over(Window.partitionBy("tenant").orderBy("day")) - F.col(
        "net"
    )
    return (
        daily_peaks.withColumns(
            {"carried": carryover, "second": F.expr("-peak.earliness")}
        )
        .where("starts > 0")
        .selectExpr(
            "tenant",
            "day AS call_date",
            "starts AS calls",
            "carried + peak.level AS peak_calls",
            """format_string('%02d:%02d:%02d', second DIV 3600, second DIV 60 % 60, second % 60)
               AS peak_time""",
        )
    )


def disposition_mix(calls: DataFrame) -> DataFrame:
    """Compute the distribution of disposition codes and outcomes per use case.

    Codes are free text with unbounded cardinality, so totals use a join instead of a window.
    """
    group_keys = ("use_case", "code", "outcome")
    code_counts = materialize(
        calls.where("disposition_code <> ''")
        .withColumn("code", F.upper("disposition_code"))
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr("count_if(connected = 0) AS unconnected"),
            F.expr("count(DISTINCT tenant) AS tenants"),
        )
    )
    totals = code_counts.groupBy("use_case").agg(F.expr("sum(sessions) AS of_use_case"))
    return salted_join(
        code_counts, totals, ["use_case"], spread_by=["code"]
    ).selectExpr(*code_counts.columns, "sessions / of_use_case AS share")


def allocate_campaign_costs(calls: DataFrame, call_ledger: DataFrame) -> DataFrame:
    """Allocate each day's call charges evenly across its calls and sum the costs by campaign."""
    day_keys = ["tenant", "call_date"]
    counters = ("total", "positive")
    campaign_days = materialize(
        sum_counters(calls, *day_keys, "campaign", counters=counters)
    )
    daily_charges = call_ledger.withColumnRenamed("bill_date", "call_date")
    unit_costs = (
        sum_counters(campaign_days, *day_keys, counters=["total"])
        .join(daily_charges, day_keys)
        .selectExpr(*day_keys, "double(cost) / total AS unit_cost")
    )
    return (
        salted_join(campaign_days, unit_costs, day_keys, "left", spread_by=["campaign"])
        .groupBy("tenant", "campaign")
        .agg(
            *sum_columns(*counters),
            F.expr("sum(total * ifnull(unit_cost, 0D)) AS allocated_cost"),
        )
        .withColumn("cost_per_positive", F.try_divide("allocated_cost", "positive"))
    )


def _aggregate_by_month(
    calls: DataFrame, *group_keys: str, counters: tuple[str, ...]
) -> DataFrame:
    """Sum counters by tenant, month and ``group_keys``, formatting the month after aggregation."""
    with_month = calls.withColumn("call_month", F.trunc("call_date", "month"))
    monthly_totals = sum_counters(
        with_month, "tenant", "call_month", *group_keys, counters=counters
    )
    return monthly_totals.withColumn(
        "call_month", F.date_format("call_month", "yyyy-MM")
    )
