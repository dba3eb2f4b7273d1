"""The nightly billing job.

Its store holds the daily ``ledger`` and its ``ledger_summary``, the ``billing_checkpoints``,
the last run's ``billing_outcomes``, the tenants' ``periods``, the ``billing_document``, and the
``published_totals`` of every reference date reported so far.

Each run rewrites only the months that changed. Cutoffs, day counts and full-month totals come from
the summary, so daily rows for other months are read only for the document's daily detail and for
the three months that the reporting periods partially cover.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.calendar import partial_months, reference_date
from dialtally.operators.billing_report import (
    compute_grand_totals,
    compute_tenant_period_charges,
)
from dialtally.operators.ledger import (
    ACCOUNT_KEYS,
    LEDGER_SCHEMA,
    union_charges,
    unpivot_channels,
)
from dialtally.operators.ledger_months import condense_ledger
from dialtally.operators.restatement import (
    RESTATEMENT_WINDOW_DAYS,
    Restatement,
    Scan,
    find_cutoffs,
    plan_scans,
)
from dialtally.operators.tenants import get_billed_tenants
from dialtally.parallel import run_concurrently
from dialtally.plans.runs import RunMarker
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.session import materialize, create_empty_df
from dialtally.sinks.billing_document import (
    BILLING_DOCUMENT,
    build_billing_pages,
    list_billed_companies,
    published_costs,
)
from dialtally.sinks.ledger_store import (
    LEDGER,
    read_condensed_ledger,
    read_summary,
    write_ledger,
)
from dialtally.sinks.pages import TENANTS_PER_PAGE
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.tables import FetchResult, Tables

BILLING_CHECKPOINTS = "billing_checkpoints"
BILLING_OUTCOMES = "billing_outcomes"
PERIODS = "periods"
PUBLISHED_TOTALS = "published_totals"
LEDGER_RESTATED_MARKER = RunMarker("ledger_restated_at")


@dataclass(frozen=True)
class BillingRules:
    """Configuration for restating and publishing the ledger.

    ``guarded`` handles three edge cases that the default rules do not: future-dated rows cannot
    push the cutoff past the current date, a read containing only invalid dates deletes no ledger
    rows, and a ledger containing only inactive days is replaced rather than added to.
    """

    guarded: bool = False
    restated_days: int = RESTATEMENT_WINDOW_DAYS
    page_size: int = TENANTS_PER_PAGE


STANDARD_RULES = BillingRules()


def refresh_billing(
    source: Tables,
    state: Store,
    run_time: datetime,
    rules: BillingRules = STANDARD_RULES,
    *,
    offline: bool = False,
) -> Snapshot:
    """Restate the ledger from the billing documents, then publish the report.

    The two steps commit separately. If a run is interrupted between them, the retry skips the
    committed restatement and only publishes. An ``offline`` run also only publishes: it reads no
    source billing documents and leaves the ledger unchanged.
    """
    saved = state.current()
    if not offline and not LEDGER_RESTATED_MARKER.reached(saved, run_time):
        saved = restate_ledger(source, saved, run_time, rules)
    return write_report(source, run_time, rules, saved).commit()


def build_billing(
    source: Tables,
    output: Store,
    run_time: datetime,
    rules: BillingRules = STANDARD_RULES,
) -> Snapshot:
    """Rebuild the ledger from the full charge history, ignoring any stored ledger, and publish."""
    restatement = read_restatement(source, create_empty_df(source.spark, LEDGER_SCHEMA))
    # With no existing rows to merge, guarded mode gives the same result and avoids a shuffle.
    saved = write_ledger(output.current(), restatement.ledger(guarded=True))
    checkpoints = create_empty_df(source.spark, TABLE_SCHEMAS["billing_checkpoints"])
    return saved.together(
        partial(_commit_ledger, restatement, checkpoints, run_time),
        partial(write_report, source, run_time, rules),
    ).commit()


def bootstrap_ledger(source: Tables, saved: Snapshot) -> Snapshot:
    """Seed the month-partitioned ledger and summary from :func:`read_stored_ledger` if missing."""
    if read_summary(saved) is None:
        return write_ledger(saved, stored_ledger(source, saved))
    return saved


def restate_ledger(
    source: Tables,
    saved: Snapshot,
    run_time: datetime,
    rules: BillingRules = STANDARD_RULES,
) -> Snapshot:
    """Commit the restated ledger and its checkpoints atomically.

    A tenant whose read fails keeps its existing rows and is recorded in ``billing_outcomes``.
    """
    if BILLING_CHECKPOINTS in saved:
        checkpoints = saved.read(BILLING_CHECKPOINTS)
    else:
        checkpoints = source.optional("billing_checkpoints")
    ledger = stored_ledger(source, saved)
    summary = read_summary(saved)
    max_date = reference_date(run_time) if rules.guarded else None
    restatement = read_restatement(
        source, ledger, summary, rules.restated_days, max_date
    )
    if summary is None:
        # As in a full build, an initial run with no existing rows can skip re-aggregation.
        saved = write_ledger(
            saved, restatement.ledger(guarded=rules.guarded or ledger.isEmpty())
        )
    elif months := restatement.changed_months(summary, guarded=rules.guarded):
        scoped_restatement = replace(restatement, stored=saved.read(LEDGER, months))
        saved = write_ledger(
            saved, scoped_restatement.ledger(guarded=rules.guarded), months
        )
    return _commit_ledger(restatement, checkpoints, run_time, saved)


def read_restatement(
    source: Tables,
    ledger: DataFrame,
    summary: DataFrame | None = None,
    restated_days: int = RESTATEMENT_WINDOW_DAYS,
    max_date: date | None = None,
) -> Restatement:
    """Read billed tenants' documents after cutoffs derived from ledger rows up to ``max_date``."""
    condensed_ledger = condense_ledger(
        ledger, summary, [max_date.replace(day=1)] if max_date else []
    )
    if max_date:
        condensed_ledger = condensed_ledger.where(F.col("bill_date") <= max_date)
    cutoffs = materialize(
        find_cutoffs(
            get_billed_tenants(source["tenants"]), condensed_ledger, restated_days
        )
    )
    scans = plan_scans(cutoffs)
    calls, sms = run_concurrently(
        source.spark,
        partial(_fetch_channel, source, scans, "call"),
        partial(_fetch_channel, source, scans, "sms"),
    )
    results_by_channel = {"call": calls, "sms": sms}

    def read_charges(scan_group: Sequence[Scan]) -> DataFrame:
        documents = {
            channel: result.rows for channel, result in results_by_channel.items()
        }
        for scan in scan_group:
            rows, _, pruning = results_by_channel[scan.channel]
            documents[scan.channel] = scan.narrow(rows, cutoffs, pruning)
        return union_charges(documents["call"], documents["sms"])

    failures = calls.failures.unionByName(sms.failures)
    return Restatement.read(ledger, cutoffs, scans, read_charges, failures)


def compute_reported_periods(source: Tables, saved: Snapshot, as_of: date) -> DataFrame:
    """Compute each billed tenant's ten reporting periods from the stored ledger and summary."""
    return _compute_periods(
        source, read_condensed_ledger(saved, partial_months(as_of)), as_of
    )


def write_report(
    source: Tables, run_time: datetime, rules: BillingRules, saved: Snapshot
) -> Snapshot:
    """Write the periods, their totals and the billing document, without committing."""
    as_of = reference_date(run_time)
    tenants = get_billed_tenants(source["tenants"])
    ledger = stored_ledger(source, saved)
    summary = read_summary(saved)
    report_ledger = (
        ledger
        if summary is None
        else read_condensed_ledger(saved, partial_months(as_of))
    )
    updated_snapshot, companies = run_concurrently(
        source.spark,
        lambda: _write_periods(
            _compute_periods(source, report_ledger, as_of), as_of, saved
        ),
        lambda: list_billed_companies(tenants, condense_ledger(ledger, summary)),
    )
    periods = updated_snapshot.read(PERIODS)
    totals = updated_snapshot.read(PUBLISHED_TOTALS).where(
        F.col("reference_date") == as_of
    )
    pages = build_billing_pages(
        companies, ledger, periods, totals, run_time, rules.page_size
    )
    return updated_snapshot.write(
        BILLING_DOCUMENT, pages, "json", ignoreNullFields="false"
    )


def build_account_report(saved: Snapshot) -> DataFrame:
    """Report the last run's outcome and stored and published totals per billed tenant and channel.

    ``documents`` is null if the read failed, and 0 if it returned no rows.
    """
    grouped_summary = read_summary(saved).groupBy(*ACCOUNT_KEYS)
    ledger_totals = grouped_summary.agg(
        F.expr("sum(days) AS days_cached"), F.expr("sum(cost) AS ledger_cost")
    )
    month_costs = published_costs(
        saved.store.spark, saved.paths(BILLING_DOCUMENT), "current_month"
    )
    progress = unpivot_channels(
        saved.read(BILLING_CHECKPOINTS), "last_date", "last_date", "last_run"
    )
    return (
        saved.read(BILLING_OUTCOMES)
        .selectExpr(
            *ACCOUNT_KEYS, "outcome", "if(error IS NULL, documents, NULL) AS documents"
        )
        .join(ledger_totals, ACCOUNT_KEYS, "left")
        .fillna(0, ["days_cached", "ledger_cost"])
        .join(unpivot_channels(month_costs, "cost", "month_cost"), ACCOUNT_KEYS, "left")
        .join(progress, ACCOUNT_KEYS, "left")
    )


def stored_ledger(source: Tables, saved: Snapshot) -> DataFrame:
    """Read the stored ledger. A new store falls back to the source's JSON ledgers, if any."""
    if LEDGER in saved:
        return saved.read(LEDGER)
    if "stored_ledger" in source:
        return source.imported_ledger
    return create_empty_df(source.spark, LEDGER_SCHEMA)


def _fetch_channel(source: Tables, scans: Sequence[Scan], channel: str) -> FetchResult:
    filters = [scan.documents for scan in scans if scan.channel == channel]
    result = source.fetch(f"{channel}_billing", filters or [F.lit(False)])
    return result._replace(
        failures=result.failures.withColumn("channel", F.lit(channel))
    )


def _commit_ledger(
    restatement: Restatement,
    checkpoints: DataFrame,
    run_time: datetime,
    saved: Snapshot,
) -> Snapshot:
    progress = restatement.progress(checkpoints, read_condensed_ledger(saved), run_time)
    updated_snapshot = saved.together(
        lambda base: base.write(BILLING_CHECKPOINTS, progress),
        lambda base: base.write(BILLING_OUTCOMES, restatement.outcomes()),
    )
    return LEDGER_RESTATED_MARKER.commit(updated_snapshot, run_time)


def _compute_periods(source: Tables, ledger: DataFrame, as_of: date) -> DataFrame:
    floors = source.optional("billing_floors")
    return compute_tenant_period_charges(
        get_billed_tenants(source["tenants"]), ledger, floors, as_of
    )


def _write_periods(periods: DataFrame, as_of: date, saved: Snapshot) -> Snapshot:
    """Write the tenants' periods and upsert their totals by reference date."""
    saved = saved.write(PERIODS, periods)
    totals = compute_grand_totals(saved.read(PERIODS), as_of).withColumn(
        "reference_date", F.lit(as_of)
    )
    if PUBLISHED_TOTALS in saved:
        retained_totals = saved.read(PUBLISHED_TOTALS).where(
            F.col("reference_date") != as_of
        )
        totals = totals.unionByName(retained_totals)
    return saved.write(PUBLISHED_TOTALS, totals.hint("rebalance"))
