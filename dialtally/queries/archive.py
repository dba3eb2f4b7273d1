"""Queries that load the raw record archive and read small subsets of it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.clock import timestamp_literal
from dialtally.operators.increments import LOOKBACK
from dialtally.operators.sessions import parse_timed_calls
from dialtally.operators.tenants import get_selected_tenants
from dialtally.plans.archive_extracts import extract_tenants, fetch_calls, list_records
from dialtally.plans.archive_load import BY_PERIOD, BY_TENANT, load_archive, load_table
from dialtally.queries.common import SNAPSHOT_TIME, cast_decimals_to_double
from dialtally.queries.refresh import new_executions
from dialtally.session import create_work_folder
from dialtally.sources.archive import ArchivedTable
from dialtally.sources.tables import Tables


def session_archive_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Archive calls in three incremental loads, rerunning the second, and return all of them."""
    calls = _load_by_day(
        Tables(spark, folder), output or create_work_folder(spark), run_time
    )
    return calls.rows(all_fields=True).selectExpr(
        "session_id",
        "load_number",
        "arrival_date",
        "tenant",
        "execution_id",
        "created_at",
        "call_info.StartTime AS start_time",
        "user_info.row.CAMPAIGN_NAME AS campaign_name",
        "length(transcript) AS transcript_length",
    )


def execution_call_fetch(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Archive all calls, then use the index to fetch those of resumed tenants' new executions."""
    archive = output or create_work_folder(spark)
    _load_by_day(Tables(spark, folder), archive, run_time)
    executions = new_executions(spark, folder, run_time).where("NOT first_run")
    return parse_timed_calls(fetch_calls(archive, executions)).select(
        "session_id",
        "tenant",
        "execution_id",
        "arrival_date",
        "execution_days",
        "call_date",
        "call_hour",
        "duration_sec",
        "connected",
    )


def tenant_history_extract(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Archive all calls and charges, then extract tenants with a missing or stale checkpoint."""
    tables = Tables(spark, folder)
    archive = create_work_folder(spark)
    load_archive(tables, archive, folders=BY_TENANT)
    recent_checkpoints = tables["call_checkpoints"].where(
        F.col("last_time") >= timestamp_literal(run_time - LOOKBACK)
    )
    target_tenants = get_selected_tenants(tables["tenants"]).join(
        recent_checkpoints, "tenant", "left_anti"
    )
    extract = extract_tenants(
        archive, target_tenants, output or create_work_folder(spark)
    )
    return cast_decimals_to_double(list_records(extract))


def _load_by_day(tables: Tables, archive: str, run_time: datetime) -> ArchivedTable:
    """Archive calls in three loads, partitioned by day.

    Loads up to the day before ``run_time``, then up to ``run_time`` (twice), then the remainder.
    """
    for cutoff in (run_time - timedelta(days=1), run_time, run_time, None):
        calls = load_table(tables, archive, "call_sessions", cutoff, BY_PERIOD)
    return calls
