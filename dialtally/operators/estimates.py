"""Memory-bounded aggregations over large call datasets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.periods import explode_by_period, build_date_segments
from dialtally.operators.scaling import sum_columns

DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}

# Hashed keys for the distinct counts per period and region. Calls with a null key are not counted.
_DISTINCT_COUNT_KEYS = {
    "tenants": "xxhash64(tenant)",
    "executions": "if(execution_id <> '', xxhash64(tenant, execution_id), NULL)",
    "campaigns": "xxhash64(tenant, campaign)",
}


def estimate_duration_quantiles(
    calls: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of connected calls per tenant and use case.

    Each task keeps a small quantile sketch per group, so no group requires a full sort.
    """
    estimates = F.percentile_approx(
        "duration_sec", list(DURATION_QUANTILES.values()), int(1 / rank_error)
    )
    quantile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(DURATION_QUANTILES)
    ]
    return (
        calls.where("connected = 1")
        .groupBy("tenant", "use_case")
        .agg(F.expr("count(*) AS calls"), estimates.alias("estimates"))
        .selectExpr("tenant", "use_case", "calls", *quantile_exprs)
    )


def estimate_period_reach(
    calls: DataFrame, as_of: date, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct tenants, executions and campaigns per period and region (about 1% error).

    HyperLogLog sketches are built once per region and date segment, then merged for each period.
    """
    segment_start, periods = build_date_segments(
        calls.sparkSession, "call_date", [as_of]
    )
    sketches = (
        calls.selectExpr(
            "*",
            *[
                f"{key_expr} AS {name}"
                for name, key_expr in _DISTINCT_COUNT_KEYS.items()
            ],
        )
        .groupBy(segment_start.alias("stretch"), "region")
        .agg(
            F.expr("count(*) AS sessions"),
            *[
                F.expr(f"hll_sketch_agg({name}, {sketch_bits}) AS {name}")
                for name in _DISTINCT_COUNT_KEYS
            ],
        )
    )
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
        for name in _DISTINCT_COUNT_KEYS
    ]
    return (
        explode_by_period(sketches, "stretch", periods)
        .groupBy("period_name", "region")
        .agg(*sum_columns("sessions"), *estimates)
    )


def find_heavy_hitter_campaigns(
    calls: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the campaigns that account for at least ``min_share`` of all calls.

    Map-side partial aggregation keeps the shuffle small enough that exact counts cost no more
    than a sketch would.
    """
    total_calls = calls.selectExpr("count(*)").scalar()
    counts = calls.groupBy("tenant", "campaign").agg(F.expr("count(*) AS sessions"))
    return counts.where(F.col("sessions") >= total_calls * min_share)
