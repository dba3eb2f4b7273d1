"""Queries for the billing ledger, the period report and their audits."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from dialtally.functions.calendar import reference_date
from dialtally.operators import billing_audits, billing_report, periods
from dialtally.operators.ledger import build_daily_ledger, with_ledger_coverage
from dialtally.operators.ledger_months import condense_ledger, diff_monthly_summaries
from dialtally.operators.restatement import Restatement
from dialtally.operators.tenants import get_billed_tenants
from dialtally.plans import billing_refresh
from dialtally.plans.billing_refresh import (
    BILLING_CHECKPOINTS,
    PERIODS,
    refresh_billing,
)
from dialtally.plans.month_close import close_month, build_close_report
from dialtally.queries.common import (
    SNAPSHOT_TIME,
    read_call_ledger,
    read_charges,
    open_store,
    cast_decimals_to_double,
)
from dialtally.session import materialize
from dialtally.sinks.billing_document import read_billing_scalars
from dialtally.sinks.ledger_json import publish_ledger_json, read_ledger_json
from dialtally.sinks.ledger_store import LEDGER, LEDGER_SUMMARY
from dialtally.sources.ledger_json import parse_ledgers
from dialtally.sources.tables import Tables


def billing_nightly_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the nightly job on the folder's stored state, and return each tenant's ten periods."""
    snapshot = refresh_billing(
        Tables(spark, folder), open_store(spark, output), run_time
    )
    return cast_decimals_to_double(snapshot.read(PERIODS))


def billing_first_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build the ledger and report from all charges, and return each tenant's ten periods."""
    snapshot = billing_refresh.build_billing(
        Tables(spark, folder), open_store(spark, output), run_time
    )
    return cast_decimals_to_double(snapshot.read(PERIODS))


def billing_offline_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish the report from the stored ledger alone, and return each tenant's ten periods."""
    snapshot = refresh_billing(
        Tables(spark, folder), open_store(spark, output), run_time, offline=True
    )
    return cast_decimals_to_double(snapshot.read(PERIODS))


def billing_report_document(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish the report from the stored ledger alone, and return every scalar in its JSON."""
    snapshot = refresh_billing(
        Tables(spark, folder), open_store(spark, output), run_time, offline=True
    )
    return read_billing_scalars(snapshot)


def billing_daily_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and write the daily ledger from all tenants' billing documents."""
    ledger = build_daily_ledger(read_charges(spark, folder))
    return cast_decimals_to_double(open_store(spark, output).publish(LEDGER, ledger))


def ledger_json_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the tenants' nested JSON ledgers as one typed table."""
    return cast_decimals_to_double(
        open_store(spark, output).publish(LEDGER, _read_stored_ledger(spark, folder))
    )


def ledger_json_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the daily ledger as nested JSON per tenant, and read the daily rows back."""
    ledger = build_daily_ledger(read_charges(spark, folder))
    return cast_decimals_to_double(
        read_ledger_json(publish_ledger_json(ledger, open_store(spark, output)))
    )


def billing_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next nightly run's cutoff and planned action per billed tenant and channel."""
    return _read_restatement(spark, folder).outline()


def billing_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the stored ledger with its most recent days restated from the billing documents."""
    ledger = _read_restatement(spark, folder).ledger()
    return cast_decimals_to_double(open_store(spark, output).publish(LEDGER, ledger))


def billing_guarded_restatement(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Restate the stored ledger under the guarded rules.

    Future-dated rows cannot mask current ones, and days without activity are never double-counted.
    """
    snapshot = open_store(spark, output).current()
    rules = billing_refresh.BillingRules(guarded=True)
    snapshot = billing_refresh.restate_ledger(
        Tables(spark, folder), snapshot, run_time, rules
    )
    return cast_decimals_to_double(snapshot.read(LEDGER))


def billing_progress_update(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Restate the ledger, and return the billing checkpoints that are written with it."""
    snapshot = open_store(spark, output).current()
    snapshot = billing_refresh.restate_ledger(Tables(spark, folder), snapshot, run_time)
    return snapshot.read(BILLING_CHECKPOINTS)


def ledger_monthly_summary(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Run the nightly job, and compare the ledger's monthly summaries before and after it."""
    tables = Tables(spark, folder)
    store = open_store(spark, output)
    before = billing_refresh.bootstrap_ledger(tables, store.current()).commit()
    after = refresh_billing(tables, store, run_time)
    return cast_decimals_to_double(
        diff_monthly_summaries(before.read(LEDGER_SUMMARY), after.read(LEDGER_SUMMARY))
    )


def billing_month_close(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Close last month from all its charges, and return each billed account's adjustment."""
    [last_month] = _get_previous_month_ends(reference_date(run_time), 1)
    snapshot = close_month(
        Tables(spark, folder), open_store(spark, output), last_month, run_time
    )
    return cast_decimals_to_double(build_close_report(snapshot))


def billing_grand_totals(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Sum the stored ledger's charges across all billed tenants, per period."""
    tables = Tables(spark, folder)
    as_of = reference_date(run_time)
    tenant_charges = billing_report.compute_tenant_period_charges(
        get_billed_tenants(tables["tenants"]),
        _read_stored_ledger(spark, folder),
        tables.optional("billing_floors"),
        as_of,
    )
    return cast_decimals_to_double(
        billing_report.compute_grand_totals(tenant_charges, as_of)
    )


def billing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date coverage and day count of each billed tenant's stored ledger."""
    tenants = get_billed_tenants(Tables(spark, folder)["tenants"]).select("tenant")
    return with_ledger_coverage(
        tenants, condense_ledger(_read_stored_ledger(spark, folder))
    )


def billing_daily_detail(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return billed tenants' stored daily rows since the start of the previous fiscal year."""
    tenants = get_billed_tenants(Tables(spark, folder)["tenants"])
    ledger = _read_stored_ledger(spark, folder)
    return cast_decimals_to_double(
        billing_report.build_daily_detail(tenants, ledger, reference_date(run_time))
    )


def billing_floor_audit(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report where contractual minimums raise the reported call metrics, and by how much."""
    ledger = read_call_ledger(spark, folder)
    floors = Tables(spark, folder)["billing_floors"]
    return cast_decimals_to_double(
        billing_report.audit_billing_floors(ledger, floors, reference_date(run_time))
    )


def billing_rejected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billing documents rejected for an invalid date, with their amounts."""
    return cast_decimals_to_double(
        billing_audits.find_rejected_documents(read_charges(spark, folder))
    )


def billing_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find billing documents duplicated under new IDs, with the cost the duplicates add."""
    return cast_decimals_to_double(
        billing_audits.find_duplicate_documents(read_charges(spark, folder))
    )


def billing_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no billing documents, per tenant and channel."""
    return billing_audits.find_missing_days(
        build_daily_ledger(read_charges(spark, folder))
    )


def billing_period_backfill(
    spark: SparkSession,
    folder: str,
    run_time: datetime = SNAPSHOT_TIME,
    months: int = 16,
) -> DataFrame:
    """Backfill every tenant's periods as of each of the last ``months`` month ends."""
    month_ends = _get_previous_month_ends(reference_date(run_time), months)
    return cast_decimals_to_double(
        billing_report.backfill_periods(read_charges(spark, folder), month_ends)
    )


def billing_fiscal_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly, prior-month and fiscal year-to-date cost per tenant and channel."""
    return cast_decimals_to_double(
        billing_report.compute_fiscal_trend(
            build_daily_ledger(read_charges(spark, folder))
        )
    )


def ledger_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which the stored ledger differs from the billing documents."""
    source_ledger = build_daily_ledger(read_charges(spark, folder))
    return cast_decimals_to_double(
        billing_audits.find_ledger_drift(
            _read_stored_ledger(spark, folder), source_ledger
        )
    )


def period_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten reporting periods as of every billing date."""
    return periods.build_period_calendar(read_charges(spark, folder), "bill_date")


def billing_reference_dates(
    spark: SparkSession, folder: str, run_time: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each tenant's last reported day, week and fiscal year, and its backlog."""
    checkpoints = Tables(spark, folder)["billing_checkpoints"]
    return periods.get_reported_dates(checkpoints, reference_date(run_time))


def _read_stored_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ledgers(Tables(spark, folder)["stored_ledger"])


def _read_restatement(spark: SparkSession, folder: str) -> Restatement:
    stored_ledger = materialize(_read_stored_ledger(spark, folder))
    return billing_refresh.read_restatement(Tables(spark, folder), stored_ledger)


def _get_previous_month_ends(day: date, count: int) -> list[date]:
    month_ends = []
    for _ in range(count):
        day = day.replace(day=1) - timedelta(days=1)
        month_ends.append(day)
    return month_ends
