"""Call checkpoints that track each tenant's last successful run and latest processed executions."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import timestamp_literal
from dialtally.operators.scaling import top_n_per_group, spread_join
from dialtally.session import materialize

MAX_RETAINED_EXECUTION_IDS = 5_000
EXECUTION_KEYS = ["tenant", "execution_id"]


def explode_execution_ids(checkpoints: DataFrame) -> DataFrame:
    """Return one row per checkpointed execution ID. Legacy checkpoints have no IDs."""
    ids = checkpoints.selectExpr("tenant", "explode(done_ids) AS execution_id")
    return ids.where("execution_id IS NOT NULL")


def get_processed_executions(
    checkpoints: DataFrame, new_executions: DataFrame
) -> DataFrame:
    """Return the distinct executions processed in this run or earlier ones."""
    return (
        explode_execution_ids(checkpoints)
        .union(new_executions.select(*EXECUTION_KEYS))
        .distinct()
    )


def deduplicate_executions(executions: DataFrame) -> DataFrame:
    """Return one row per execution, with the latest creation time across all polls."""
    return executions.groupBy(*EXECUTION_KEYS).agg(
        F.expr("max(created_at) AS created_at")
    )


def of_tenants(executions: DataFrame, tenants: DataFrame) -> DataFrame:
    """Filter polled execution records to the given tenants."""
    tenant_keys = tenants.select("tenant")
    return spread_join(
        executions, tenant_keys, ["tenant"], "left_semi", spread_by=executions.columns
    )


def get_latest_executions(
    processed: DataFrame, executions: DataFrame, limit: int = MAX_RETAINED_EXECUTION_IDS
) -> DataFrame:
    """Return each tenant's latest processed executions. Null creation times rank as oldest."""
    return _get_latest_per_tenant(
        processed.join(deduplicate_executions(executions), EXECUTION_KEYS, "left"),
        limit,
    )


def get_watermarks(checkpoints: DataFrame) -> DataFrame:
    """Return each tenant's ``last_time``, plus ``last_load`` if the source was an archive."""
    return checkpoints.select(
        "tenant", "last_time", *{"last_load"} & set(checkpoints.columns)
    )


def advance_watermarks(
    checkpoints: DataFrame,
    completed_tenants: DataFrame,
    run_time: datetime,
    last_load: int | None = None,
) -> DataFrame:
    """Return all watermarks, with completed tenants' set to this run and flagged ``advanced``."""
    advanced = completed_tenants.select(
        "tenant",
        timestamp_literal(run_time).alias("last_time"),
        F.expr("true AS advanced"),
        F.lit(last_load).alias("last_load"),
    )
    existing = get_watermarks(checkpoints).withColumn("advanced", F.lit(False))
    watermarks = advanced.unionByName(
        existing.join(completed_tenants, "tenant", "left_anti"),
        allowMissingColumns=True,
    )
    return watermarks.drop("last_load") if last_load is None else watermarks


def join_id_lists(watermarks: DataFrame, id_lists: DataFrame) -> DataFrame:
    """Build full checkpoints from :func:`advance_watermarks` and :func:`extend_id_lists` output."""
    return watermarks.join(id_lists, "tenant", "left").selectExpr(
        "tenant",
        "last_time",
        "ifnull(done_ids, array()) AS done_ids",
        "done_times",
        "advanced",
        "ifnull(dropped_count, 0) AS dropped_count",
    )


def extend_id_lists(
    id_lists: DataFrame,
    new_executions: DataFrame,
    executions: DataFrame,
    limit: int = MAX_RETAINED_EXECUTION_IDS,
) -> DataFrame:
    """Add ``new_executions`` to each tenant's ``done_ids``, creating lists where needed.

    ``dropped_count`` is the number of IDs evicted to stay within ``limit``. Only lists over the
    limit are ranked. They store their IDs' creation times in ``done_times``, so the ``executions``
    table is read for a tenant only the first time it exceeds the limit.
    """
    times_sql = "done_times" if "done_times" in id_lists.columns else "NULL"
    existing = id_lists.selectExpr(
        "tenant",
        "array_distinct(array_compact(ifnull(done_ids, array()))) AS ids",
        f"CAST({times_sql} AS ARRAY<TIMESTAMP>) AS times",
    ).withColumn("undated", F.expr("size(ids) <> size(ifnull(times, array()))"))
    sizes = existing.selectExpr("tenant", "size(ids) AS size", "undated")
    over_limit = materialize(
        sizes.union(new_executions.selectExpr("tenant", "1", "false"))
        .groupBy("tenant")
        .agg(
            F.expr(f"sum(size) - {limit} AS dropped_count"),
            F.expr("any(undated) AS undated"),
        )
        .where("dropped_count > 0")
    )
    parts = [over_limit.select("tenant", "dropped_count")]
    if not over_limit.isEmpty():
        candidates = _with_creation_times(
            existing.join(over_limit, "tenant", "left_semi"), executions
        )
        # There is at most one over-limit tenant per ``limit`` IDs, few enough to broadcast.
        candidates = candidates.unionByName(
            new_executions.join(over_limit, "tenant", "left_semi")
        )
        parts.append(_collect_id_lists(_get_latest_per_tenant(candidates, limit)))
        existing, new_executions = (
            df.join(over_limit, "tenant", "left_anti")
            for df in (existing, new_executions)
        )
    parts.append(existing.select("tenant", "ids", "times"))
    parts.append(new_executions.selectExpr("tenant", "array(execution_id) AS ids"))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
        .groupBy("tenant")
        .agg(
            F.expr("sort_array(flatten(collect_list(ids))) AS done_ids"),
            F.expr("any_value(times, true) AS done_times"),
            F.expr("ifnull(max(dropped_count), 0) AS dropped_count"),
        )
    )


def _with_creation_times(id_lists: DataFrame, executions: DataFrame) -> DataFrame:
    """Explode ID lists with their creation times, looking up any times that are not stored."""
    with_times = id_lists.where("NOT undated").selectExpr(
        "tenant", "inline(arrays_zip(ids, times)) AS (execution_id, created_at)"
    )
    missing_times = id_lists.where("undated")
    if missing_times.isEmpty():
        return with_times
    creation_times = deduplicate_executions(of_tenants(executions, missing_times))
    ids = missing_times.selectExpr("tenant", "explode(ids) AS execution_id")
    return with_times.unionByName(ids.join(creation_times, EXECUTION_KEYS, "left"))


def _get_latest_per_tenant(executions: DataFrame, limit: int) -> DataFrame:
    newest_first = [F.desc_nulls_last("created_at"), F.desc("execution_id")]
    return top_n_per_group(
        executions, ["tenant"], newest_first, limit, spread_by="execution_id"
    )


def _collect_id_lists(executions: DataFrame) -> DataFrame:
    pairs = F.expr(
        "sort_array(collect_list(struct(execution_id, created_at))) AS pairs"
    )
    id_lists = executions.groupBy("tenant").agg(pairs)
    return id_lists.selectExpr(
        "tenant", "pairs.execution_id AS ids", "pairs.created_at AS times"
    )
