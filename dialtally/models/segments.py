"""Clustering of tenants by hourly call distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.operators.sessions import filter_valid_start_times
from dialtally.session import materialize

# Start hours of the second, third and fourth day parts.
DAY_PARTS = (12, 15, 18)
MAX_PASSES = 20
# Stop once an iteration reduces the sum of squared errors (SSE) by no more than this fraction.
MIN_IMPROVEMENT = 0.002

_HOURS = range(24)

Centroids = dict[int, list[float]]


def calling_segments(calls: DataFrame, min_calls: int = 20) -> DataFrame:
    """Cluster tenants into at most four segments by their share of calls per local hour.

    Runs k-means, initialized by the day part of each tenant's busiest hour. Iterations cannot
    worsen that assignment, and unlike random initialization the result is deterministic.
    """
    profiles = materialize(_build_hourly_profiles(calls, min_calls))
    day_part_sql = " + ".join(f"int(busiest_hour >= {hour})" for hour in DAY_PARTS)
    assignments = profiles.withColumn("segment", F.expr(day_part_sql))
    centroids, sse = _compute_centroids(assignments)
    for _ in range(MAX_PASSES if centroids else 0):
        previous_sse = sse
        assignments = _with_distances(profiles, centroids).selectExpr(
            *profiles.columns, "array_min(distances).segment AS segment"
        )
        centroids, sse = _compute_centroids(assignments)
        if previous_sse - sse <= MIN_IMPROVEMENT * previous_sse:
            break
    return _with_distances(assignments, centroids).selectExpr(
        "tenant",
        "sessions",
        "busiest_hour",
        "segment",
        "filter(distances, centre -> centre.segment = segment)[0].distance AS distance",
    )


def _build_hourly_profiles(calls: DataFrame, min_calls: int) -> DataFrame:
    hourly_counts_sql = ", ".join(f"count_if(call_hour = {hour})" for hour in _HOURS)
    return (
        filter_valid_start_times(calls)
        .groupBy("tenant")
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(f"array({hourly_counts_sql}) AS counts"),
        )
        .where(F.col("sessions") >= min_calls)
        .selectExpr(
            "tenant",
            "sessions",
            "int(array_position(counts, array_max(counts)) - 1) AS busiest_hour",
            "transform(counts, count -> count / sessions) AS profile",
        )
    )


def _compute_centroids(assignments: DataFrame) -> tuple[Centroids, float]:
    """Return each segment's centroid and the total SSE. Segments are few enough to collect."""
    hourly_stats = (
        assignments.selectExpr("segment", "posexplode(profile) AS (hour, share)")
        .groupBy("segment", "hour")
        .agg(
            F.expr("avg(share) AS mean"), F.expr("var_pop(share) * count(*) AS spread")
        )
        .collect()
    )
    centroids: Centroids = {}
    for row in sorted(hourly_stats):
        centroids.setdefault(row.segment, []).append(row.mean)
    return centroids, sum(row.spread for row in hourly_stats)


def _with_distances(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    centroid_map = typed_literal(centroids, "MAP<STRING, ARRAY<DOUBLE>>")
    return profiles.withColumn("centres", F.map_entries(centroid_map)).selectExpr(
        "*",
        """transform(centres, centre -> struct(
               sqrt(aggregate(zip_with(profile, centre.value, (a, b) -> (a - b) * (a - b)),
                              0D, (sum, term) -> sum + term)) AS distance,
               int(centre.key) AS segment)) AS distances""",
    )
