"""Short-term forecast of daily cost per tenant."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.session import materialize

HISTORY_WEEKS = 4
HORIZON_DAYS = 14


def forecast_costs(
    ledger: DataFrame, cutoff_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual daily costs after ``cutoff_date`` for one channel's ledger.

    Trains on the last four weeks only and covers tenants with an entry in that window. The
    forecast is the tenant's level times a weekday factor. Four weeks is too little data to estimate
    weekday factors per tenant, so they are pooled with equal weight per tenant. The level averages
    the mean and the seasonally adjusted median, which dampens outages and spikes.
    """
    history_days = 7 * HISTORY_WEEKS
    history_start = F.lit(cutoff_date - timedelta(days=history_days - 1))
    daily_costs = ledger.select(
        "tenant",
        F.datediff("bill_date", history_start).alias("offset"),
        F.expr("double(cost) AS cost"),
    )
    daily_costs_sql = ", ".join(
        f"greatest(known[{offset}], 0D)" for offset in range(history_days)
    )
    histories = materialize(
        daily_costs.where(f"offset BETWEEN 0 AND {history_days - 1}")
        .groupBy("tenant")
        .agg(F.expr("map_from_entries(collect_list(struct(offset, cost))) AS known"))
        .selectExpr("tenant", f"array({daily_costs_sql}) AS costs")
        .selectExpr(
            "*", "aggregate(costs, 0D, (sum, cost) -> sum + cost) / size(costs) AS mean"
        )
    )
    levels = (
        histories.withColumn("factors", F.lit(_weekday_factors(histories)))
        .selectExpr(
            "*",
            """array_sort(array_compact(
                   transform(costs, (cost, offset) -> try_divide(cost, factors[offset % 7]))
               )) AS adjusted""",
        )
        .selectExpr(
            "tenant", "factors", "(mean + adjusted[size(adjusted) DIV 2]) / 2 AS level"
        )
    )
    horizon_sql = f"explode(sequence({history_days}, {history_days + horizon_days - 1})) AS offset"
    return (
        levels.selectExpr("*", horizon_sql)
        .join(daily_costs, ["tenant", "offset"], "left")
        .withColumn("bill_date", F.date_add(history_start, F.col("offset")))
        .selectExpr(
            "tenant",
            "bill_date",
            "ifnull(cost, 0D) AS actual_cost",
            "level * factors[offset % 7] AS forecast_cost",
        )
    )


def _weekday_factors(histories: DataFrame) -> list[float]:
    """Return each weekday's cost relative to the daily mean, in order from the history's start."""
    daily_costs = histories.where("mean > 0").selectExpr(
        "mean", "posexplode(costs) AS (offset, cost)"
    )
    factors = dict(
        daily_costs.groupBy(F.expr("offset % 7"))
        .agg(F.expr("avg(cost / mean)"))
        .collect()
    )
    return [factors.get(weekday, 1.0) for weekday in range(7)]
