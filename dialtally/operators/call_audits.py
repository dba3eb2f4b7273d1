"""Data quality checks for call records and refresh results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.clock import IST_OFFSET, ntz_epoch_seconds
from dialtally.operators.checkpoints import EXECUTION_KEYS
from dialtally.operators.increments import Increment
from dialtally.operators.rollup import campaign_rollup
from dialtally.operators.scaling import (
    aggregate_in_bounded_partitions,
    find_duplicate_hashes,
    spread_join,
    sum_columns,
)
from dialtally.operators.sessions import (
    TEXT_FIELDS,
    clean_calls,
    flatten,
    with_outcome,
    with_usage,
)
from dialtally.vocabulary import Vocabulary

# Lateness buckets and their exclusive upper bounds in seconds.
LATENESS_BUCKETS = {
    "negative": 0,
    "within_1h": 3_600,
    "within_24h": 86_400,
    "within_72h": 259_200,
}

# Predicates on a cleaned call that detect quality issues masked by cleaning.
QUALITY_CHECKS = {
    "bad_start_time": "time_source <> 'start_time'",
    "no_created_at": "created_at IS NULL",
    "bad_duration": "duration <> '' AND (stated_sec IS NULL OR stated_sec < 0)",
    "outcome_unconnected": "disposed = 1 AND connected = 0",
    "connected_no_language": "connected = 1 AND language = 'unknown'",
    "unknown_state": "state = 'UNKNOWN'",
    "unknown_region": "region = 'UNKNOWN'",
    "unknown_use_case": "use_case = 'UNKNOWN'",
}

# Predicates on a stored rollup row that never hold for a row aggregated from calls.
CONSISTENCY_CHECKS = {
    "negative_count": "least(total, connected, disposed, positive, negative, other, listen) < 0",
    "above_total": "greatest(connected, disposed) > total",
    "outcomes_disagree": "disposed <> positive + negative + other",
    "listen_disagrees": "listen <> positive + negative",
    "unreadable_date": "call_date IS NULL",
    "unreadable_hour": "call_hour IS NULL",
}

# Expressions compared between strict and lenient parsing of a call.
_PARSING_COMPARISONS = {
    "hour_changed": "struct(call_date, call_hour)",
    "duration_changed": "duration_sec",
    "connected_changed": "connected",
    "outcome_changed": "struct(positive, negative, other)",
}


def profile_call_quality(calls: DataFrame) -> DataFrame:
    """Count the cleaned calls that fail each of the :data:`QUALITY_CHECKS`, per tenant."""
    return _count_matches_per_tenant(calls, {"sessions": "true", **QUALITY_CHECKS})


def count_rollup_inconsistencies(rollup: DataFrame) -> DataFrame:
    """Count the stored rollup rows that fail each of the :data:`CONSISTENCY_CHECKS`, per tenant."""
    return _count_matches_per_tenant(rollup, {"lines": "true", **CONSISTENCY_CHECKS})


def count_parsing_differences(sessions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the calls that lenient parsing drops or changes versus strict parsing, per tenant."""
    flattened = flatten(sessions)
    strict_calls = with_outcome(with_usage(flattened), vocabulary).selectExpr(
        *flattened.columns,
        *[f"{expr} AS strict_{name}" for name, expr in _PARSING_COMPARISONS.items()],
    )
    comparison = with_outcome(with_usage(strict_calls, lenient=True), vocabulary)
    change_conditions = {
        name: f"created_at IS NOT NULL AND {expr} <> strict_{name}"
        for name, expr in _PARSING_COMPARISONS.items()
    }
    base_conditions = {"sessions": "true", "dropped": "created_at IS NULL"}
    return _count_matches_per_tenant(comparison, base_conditions | change_conditions)


def find_duplicate_calls(sessions: DataFrame) -> DataFrame:
    """Return one row per group of records that differ only in their ID.

    Only hashes are shuffled for the full dataset. Records that share a hash are then compared
    field by field, so hash collisions cannot cause false positives.
    """
    output_columns = (*EXECUTION_KEYS, "created_at")
    match_columns = (*output_columns, *TEXT_FIELDS)

    def group_duplicates(df: DataFrame) -> DataFrame:
        groups = df.groupBy("digest", *match_columns).agg(
            F.expr("min(session_id) AS first_session_id"),
            F.expr("max(session_id) AS last_session_id"),
            F.expr("count(*) AS copies"),
        )
        return groups.where("copies > 1")

    calls = flatten(sessions.where("created_at IS NOT NULL"))
    calls = calls.select(
        "session_id", *match_columns, F.xxhash64(*match_columns).alias("digest")
    )
    duplicate_hashes = find_duplicate_hashes(calls, match_columns)
    candidates = spread_join(
        calls, duplicate_hashes, ["digest"], "left_semi", spread_by=["session_id"]
    )
    duplicates = aggregate_in_bounded_partitions(candidates, "digest", group_duplicates)
    return duplicates.select(
        "first_session_id", "last_session_id", *output_columns, "copies"
    )


def profile_arrival_lateness(calls: DataFrame) -> DataFrame:
    """Bucket each tenant's calls by the lag between call start and record creation."""
    start_epoch_sec = ntz_epoch_seconds(F.col("started_at")) - IST_OFFSET.seconds
    cases = [
        f"WHEN lag_sec < {bound} THEN '{name}'"
        for name, bound in LATENESS_BUCKETS.items()
    ]
    bucket_sql = f"CASE WHEN lag_sec IS NULL THEN 'unknown' {' '.join(cases)} ELSE 'beyond_72h' END"
    tenant_total = F.sum("sessions").over(Window.partitionBy("tenant"))
    return (
        calls.withColumn("lag_sec", F.unix_seconds("created_at") - start_epoch_sec)
        .groupBy("tenant", F.expr(f"{bucket_sql} AS bucket"))
        .agg(F.expr("count(*) AS sessions"), F.expr("max(lag_sec) AS max_lag_sec"))
        .withColumn("share", F.col("sessions") / tenant_total)
    )


def execution_summary(executions: DataFrame, calls: DataFrame) -> DataFrame:
    """Summarize each execution as ``matched``, ``empty`` or ``orphan`` (found only in calls)."""
    counters = ("total", "connected", "positive", "duration_sec")
    poll_stats = executions.groupBy(*EXECUTION_KEYS).agg(
        F.expr("min(created_at) AS created_at"), F.expr("count(*) AS polls")
    )
    call_stats = (
        calls.fillna({"execution_id": ""})
        .groupBy(*EXECUTION_KEYS)
        .agg(*sum_columns(*counters), F.expr("max(created_at) AS last_session_at"))
    )
    return poll_stats.join(call_stats, EXECUTION_KEYS, "full").selectExpr(
        *EXECUTION_KEYS,
        """CASE WHEN total IS NULL THEN 'empty'
                WHEN polls IS NULL THEN 'orphan'
                ELSE 'matched' END AS status""",
        "created_at",
        *[f"ifnull({name}, 0) AS {name}" for name in counters],
        "last_session_at",
    )


def summarize_ingest(
    increment: Increment, selected_sessions: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Count the executions and calls a refresh reads and the rows it outputs, per selected tenant."""
    counts = (
        campaign_rollup(clean_calls(selected_sessions, vocabulary))
        .groupBy("tenant")
        .agg(F.expr("sum(total) AS sessions"), F.expr("count(*) AS campaign_rows"))
    )
    new_executions = increment.new_executions(increment.modes)
    return (
        increment.modes.select("tenant", "mode")
        .join(
            new_executions.groupBy("tenant").agg(F.expr("count(*) AS executions")),
            "tenant",
            "left",
        )
        .join(counts, "tenant", "left")
        .fillna(0)
    )


def find_refresh_gaps(
    increment: Increment, new_or_selected_calls: DataFrame
) -> DataFrame:
    """Compare selected calls with those created after the watermark, per checkpointed tenant.

    ``missed`` calls may be skipped permanently, and ``picked_older`` calls may be double-counted.
    """
    conditions = {
        "fresh": "created_at > last_time",
        "picked": "picked",
        "missed": "created_at > last_time AND NOT picked",
        "picked_older": "(created_at > last_time) IS NOT TRUE AND picked",
    }
    counts = _count_matches_per_tenant(new_or_selected_calls, conditions)
    checkpointed_tenants = increment.modes.where("mode <> 'first_run'").select(
        "tenant", "mode"
    )
    return checkpointed_tenants.join(counts, "tenant", "left").fillna(0)


def _count_matches_per_tenant(
    df: DataFrame, conditions: Mapping[str, str]
) -> DataFrame:
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return df.groupBy("tenant").agg(*count_exprs)
