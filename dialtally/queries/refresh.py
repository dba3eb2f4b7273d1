"""Queries for the hourly call refresh, both end to end and for individual steps."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import call_audits, checkpoints, tenants
from dialtally.operators.corrections import round_to_microseconds
from dialtally.operators.increments import Increment
from dialtally.operators.rollup import CALL_HOUR_KEYS, LABELS, join_tenants
from dialtally.parallel import run_concurrently
from dialtally.plans import call_refresh
from dialtally.plans.backfill import BACKFILLED_TENANTS, backfill_days
from dialtally.plans.billing_refresh import refresh_billing
from dialtally.plans.delivery import export_published_files, build_delivery_report
from dialtally.plans.service_refresh import open_service_stores
from dialtally.queries.common import SNAPSHOT_TIME, open_store, cast_decimals_to_double
from dialtally.session import materialize, create_work_folder
from dialtally.sinks.company_pages import read_page_points
from dialtally.sinks.dashboard_document import read_dashboard_numbers
from dialtally.sinks.rollup_store import read_changes, read_rollup
from dialtally.sources.rollup_csv import parse_rollup_rows
from dialtally.sources.tables import Tables

BACKFILL_DATE_RANGE = (date(2024, 5, 1), date(2024, 5, 15))


def call_rollup_full_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build the rollup, checkpoints and dashboard from all calls, and return the stored rollup."""
    snapshot = call_refresh.build_calls(
        Tables(spark, folder), open_store(spark, output), run_time
    )
    rollup = read_rollup(snapshot).drop(*LABELS)
    return rollup.withColumn("duration_sec", rollup["duration_sec"].cast("BIGINT"))


def call_hourly_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run one hourly refresh on top of the folder's stored state, and return the new rollup."""
    snapshot = call_refresh.refresh_calls(
        Tables(spark, folder), open_store(spark, output), run_time
    )
    return cast_decimals_to_double(read_rollup(snapshot).drop(*CALL_HOUR_KEYS))


def call_gapless_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the hourly refresh by arrival time, so that no call is skipped or double-counted."""
    tables = Tables(spark, folder)
    rules = call_refresh.CallRules(gapless=True)
    snapshot = call_refresh.refresh_calls(
        tables, open_store(spark, output), run_time, rules
    )
    return cast_decimals_to_double(read_rollup(snapshot).drop(*CALL_HOUR_KEYS))


def rollup_tenant_reset(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Rebuild tenants with no checkpoint; return the rollup with their rows flagged ``rebuilt``."""
    tables = Tables(spark, folder)
    snapshot = call_refresh.reset_tenants(tables, open_store(spark, output), run_time)
    rebuilt_tenants = _get_tenants_without_checkpoint(tables).withColumn(
        "rebuilt", F.lit(True)
    )
    rollup = cast_decimals_to_double(read_rollup(snapshot).drop(*CALL_HOUR_KEYS))
    return join_tenants(rollup, rebuilt_tenants, "left").fillna({"rebuilt": False})


def dashboard_reset_republish(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Compare KPIs and company metrics before and after resetting tenants with no checkpoint."""
    tables = Tables(spark, folder)
    store = open_store(spark, output)
    stored_rollup = parse_rollup_rows(tables["stored_rollup"])
    previous_run_time = run_time - timedelta(hours=1)
    snapshots = {
        "value_before": call_refresh.rebuild_dashboard(
            stored_rollup, tables.vocabulary, store, previous_run_time
        ),
        "value_after": call_refresh.reset_tenants(tables, store, run_time),
    }
    join_keys = ["section", "label", "metric"]
    before, after = (
        read_dashboard_numbers(snapshot)
        .where("section IN ('kpis', 'company')")
        .select(*join_keys, F.col("value").alias(name))
        for name, snapshot in snapshots.items()
    )
    join_condition = F.expr("section = 'company' AND label = tenant")
    joined = before.join(after, join_keys, "full")
    comparison = joined.join(
        _get_tenants_without_checkpoint(tables), join_condition, "left"
    )
    return comparison.selectExpr(*join_keys, *snapshots, "tenant IS NOT NULL AS reset")


def rollup_date_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    days: tuple[date, date] = BACKFILL_DATE_RANGE,
) -> DataFrame:
    """Backfill a date range and return the rollup with the new rows flagged ``recounted``."""
    snapshot = backfill_days(
        Tables(spark, folder), open_store(spark, output), *days, run_time
    )
    rollup = join_tenants(
        read_rollup(snapshot), snapshot.read(BACKFILLED_TENANTS), "left"
    )
    is_backfilled = F.isnotnull("last_time") & F.col("call_date").between(*days)
    flagged = rollup.withColumn("recounted", F.ifnull(is_backfilled, F.lit(False)))
    return cast_decimals_to_double(flagged.drop("last_time", *CALL_HOUR_KEYS))


def published_files_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Export the state to ``output`` before and after a refresh; return the delivery report."""
    tables = Tables(spark, folder)
    output = output or create_work_folder(spark)
    call_store, billing_store = open_service_stores(
        spark, create_work_folder(spark), gzip_documents=True
    )
    republish_jobs = call_refresh.republish, partial(refresh_billing, offline=True)
    for call_job, billing_job in (
        republish_jobs,
        (call_refresh.refresh_calls, refresh_billing),
    ):
        snapshots = run_concurrently(
            spark,
            partial(call_job, tables, call_store, run_time),
            partial(billing_job, tables, billing_store, run_time),
        )
        export_published_files(*snapshots, output)
    return build_delivery_report(spark, output)


def company_page_publishing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish all company pages, refresh an hour later, and return points with render times."""
    tables = Tables(spark, folder)
    store = open_store(spark, output)
    call_refresh.republish(tables, store, run_time - timedelta(hours=1))
    return read_page_points(call_refresh.refresh_calls(tables, store, run_time))


def rollup_change_feed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
    days: tuple[date, date] = BACKFILL_DATE_RANGE,
) -> DataFrame:
    """Run a reset and a backfill twice from the input checkpoints, and return the change feed."""
    tables = Tables(spark, folder)
    store = open_store(spark, output)
    input_checkpoints = tables["call_checkpoints"]
    for _ in range(2):
        call_refresh.reset_tenants(
            tables, store, run_time, checkpoints=input_checkpoints
        )
        backfill_days(tables, store, *days, run_time, tenants=input_checkpoints)
    return cast_decimals_to_double(
        round_to_microseconds(read_changes(store.current())).drop(*CALL_HOUR_KEYS)
    )


def tenant_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which tenants a call run would discover and which it would read."""
    return tenants.with_selection_flags(Tables(spark, folder)["tenants"])


def new_executions(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the executions that a refresh has to process."""
    increment = _find_increment(Tables(spark, folder), run_time)
    return increment.new_executions(increment.modes).drop("created_at")


def incremental_sessions(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the calls that a refresh reads, each with its tenant's mode."""
    tables = Tables(spark, folder)
    return _select_incremental_calls(tables, _find_increment(tables, run_time)).select(
        "session_id", "tenant", "mode"
    )


def ingest_summary(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Summarize the input and output of a refresh for each selected tenant."""
    tables = Tables(spark, folder)
    increment = _find_increment(tables, run_time)
    return call_audits.summarize_ingest(
        increment, _select_incremental_calls(tables, increment), tables.vocabulary
    )


def refresh_gap_audit(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report, per tenant, the calls that a refresh would skip or might double-count."""
    tables = Tables(spark, folder)
    increment, (sessions, _, pruning) = _find_increment(tables, run_time), tables.fetch(
        "call_sessions"
    )
    return call_audits.find_refresh_gaps(
        increment, increment.fresh_or_picked(sessions, pruning)
    )


def processed_id_retention(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the processed executions retained in each tenant's checkpoint after a refresh."""
    tables = Tables(spark, folder)
    pending_executions = new_executions(spark, folder, run_time)
    processed = checkpoints.get_processed_executions(
        tables["call_checkpoints"], pending_executions
    )
    return checkpoints.get_latest_executions(processed, tables["executions"]).drop(
        "group_size"
    )


def call_checkpoint_update(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Write the checkpoints that a refresh would produce, and return a summary of each."""
    tables = Tables(spark, folder)
    increment = _find_increment(tables, run_time)
    sessions = tables.fetch("call_sessions", increment.source_filters())
    incremental_calls = increment.pick(sessions.rows, sessions.pruning, repeatable=True)
    call_counts = incremental_calls.selectExpr("tenant", "1 AS total")
    outcomes = materialize(increment.outcomes(call_counts, sessions.failures))
    next_checkpoints = open_store(spark, output).publish(
        "next_checkpoints", increment.advance(outcomes)
    )
    return next_checkpoints.selectExpr(
        "tenant",
        "advanced",
        "last_time",
        "bigint(size(done_ids)) AS done_count",
        "dropped_count",
    )


def _get_tenants_without_checkpoint(tables: Tables) -> DataFrame:
    selected_tenants = tenants.get_selected_tenants(tables["tenants"])
    return selected_tenants.join(tables["call_checkpoints"], "tenant", "left_anti")


def _select_incremental_calls(tables: Tables, increment: Increment) -> DataFrame:
    sessions = tables.fetch("call_sessions")
    is_repeatable = tables.is_repeatable("call_sessions")
    return increment.pick(sessions.rows, sessions.pruning, repeatable=is_repeatable)


def _find_increment(tables: Tables, run_time: datetime) -> Increment:
    return Increment.find(
        tables["tenants"], tables["call_checkpoints"], tables["executions"], run_time
    )
