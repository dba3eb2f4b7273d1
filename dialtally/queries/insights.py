"""Audits, planning reports, estimates and models over the call history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dialtally.functions.calendar import reference_date
from dialtally.models import forecast, propensity, segments
from dialtally.operators import billing_audits, call_audits, estimates, insights
from dialtally.operators.ledger import build_daily_ledger, parse_sms_charges
from dialtally.operators.sessions import flatten, parse_measured_calls, with_campaign
from dialtally.operators.tenants import get_billed_tenants
from dialtally.queries.common import (
    SNAPSHOT_TIME,
    read_call_ledger,
    read_clean_calls,
    read_measured_calls,
    read_timed_calls,
    cast_decimals_to_double,
)
from dialtally.sources.tables import Tables


def session_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values replaced with defaults during cleaning, per tenant."""
    return call_audits.profile_call_quality(read_clean_calls(spark, folder))


def strict_lenient_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the calls for which strict and lenient parsing differ, per tenant."""
    tables = Tables(spark, folder)
    return call_audits.count_parsing_differences(
        tables["call_sessions"], tables.vocabulary
    )


def duplicate_call_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate call records, which inflate every count."""
    return call_audits.find_duplicate_calls(Tables(spark, folder)["call_sessions"])


def arrival_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each tenant's call arrival delay, to help tune the schedule and lookback window."""
    return call_audits.profile_arrival_lateness(read_timed_calls(spark, folder))


def execution_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize results per execution, including empty executions and orphaned calls."""
    executions = Tables(spark, folder)["executions"]
    return call_audits.execution_summary(executions, read_measured_calls(spark, folder))


def usage_billing_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile recorded calls with billed calls, per tenant and day."""
    calls = read_timed_calls(spark, folder)
    ledger = read_call_ledger(spark, folder)
    return cast_decimals_to_double(billing_audits.reconcile_usage(calls, ledger))


def campaign_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate call charges to campaigns and compute the cost per positive outcome."""
    calls = with_campaign(read_measured_calls(spark, folder))
    return insights.allocate_campaign_costs(calls, read_call_ledger(spark, folder))


def call_period_kpis(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each billed tenant's call KPIs for the ten billing periods."""
    tenants = get_billed_tenants(Tables(spark, folder)["tenants"])
    calls = read_measured_calls(spark, folder)
    return insights.compute_period_kpis(tenants, calls, reference_date(run_time))


def call_drilldown_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of each tenant's call metrics over month, region, use case and language."""
    return insights.build_drilldown_cube(read_clean_calls(spark, folder))


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three campaigns per tenant and month."""
    return insights.top_campaigns(with_campaign(read_measured_calls(spark, folder)))


def best_calling_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank calling hours by connect rate, per state and use case."""
    return insights.rank_calling_hours(read_clean_calls(spark, folder))


def connect_rate_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the days on which a tenant's connect rate fell below half its recent baseline."""
    return insights.detect_connect_rate_drops(read_timed_calls(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent calls per tenant and day."""
    return insights.compute_peak_concurrency(read_timed_calls(spark, folder))


def disposition_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each use case by disposition code, including codes not in the vocabulary."""
    return insights.disposition_mix(read_clean_calls(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail durations of connected calls per tenant and use case."""
    return estimates.estimate_duration_quantiles(read_clean_calls(spark, folder))


def approx_period_reach(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate the number of active tenants, executions and campaigns per period and region."""
    return estimates.estimate_period_reach(
        read_clean_calls(spark, folder), reference_date(run_time)
    )


def approx_heavy_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter campaigns, which account for a large share of all calls."""
    return estimates.find_heavy_hitter_campaigns(
        with_campaign(flatten(Tables(spark, folder)["call_sessions"]))
    )


def connect_propensity_model(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict the connect probability of this month's calls, training on earlier months."""
    tables = Tables(spark, folder)
    month_start = reference_date(run_time).replace(day=1)
    calls = parse_measured_calls(tables["call_sessions"], tables.vocabulary)
    return propensity.connect_scores(calls, tables.vocabulary, month_start)


def positive_outcome_model(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict the probability of a positive outcome for this month's connected calls.

    The model is trained on earlier months.
    """
    tables = Tables(spark, folder)
    month_start = reference_date(run_time).replace(day=1)
    calls = parse_measured_calls(tables["call_sessions"], tables.vocabulary)
    return propensity.outcome_scores(calls, tables.vocabulary, month_start)


def sms_cost_forecast(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest the daily SMS cost forecast against billed costs for the last two weeks."""
    ledger = build_daily_ledger(parse_sms_charges(Tables(spark, folder)["sms_billing"]))
    training_cutoff = reference_date(run_time) - timedelta(days=forecast.HORIZON_DAYS)
    return forecast.forecast_costs(ledger, training_cutoff)


def tenant_calling_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tenants into four segments by their calling hours."""
    return segments.calling_segments(read_timed_calls(spark, folder))
