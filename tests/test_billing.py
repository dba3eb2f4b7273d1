"""Tests for ledger restatement, the period report and the nightly job, using hand-computed cases."""

import json
from datetime import date
from decimal import Decimal

from dialtally import Tables
from dialtally.operators.billing_report import (
    compute_grand_totals,
    compute_tenant_period_charges,
)
from dialtally.operators.ledger import parse_call_charges, build_daily_ledger
from dialtally.plans import billing_refresh
from dialtally.plans.billing_refresh import PUBLISHED_TOTALS, refresh_billing
from dialtally.session import materialize
from dialtally.sinks.ledger_store import LEDGER
from dialtally.sources.databases import TenantDatabases
from dialtally.sources.ledger_json import parse_ledgers
from tests.faults import stop_at_first_commit
from tests.rows import (
    call_bill,
    make_df,
    sms_bill,
    make_source,
    tenant,
    sorted_tuples,
    utc,
)

AS_OF = date(2024, 5, 22)
EVENING = utc("2024-05-22 16:30")


def get_today_period(spark, bills, floors=()):
    tenants_df = make_df(spark, "tenants", [tenant("a"), tenant("b")])
    ledger_df = build_daily_ledger(
        parse_call_charges(make_df(spark, "call_billing", bills))
    )
    periods_df = compute_tenant_period_charges(
        tenants_df, ledger_df, make_df(spark, "billing_floors", floors), AS_OF
    )
    return periods_df.where("period_name = 'today'")


def test_restatement_replaces_days_after_cutoff(spark):
    stored = {6: 10, 7: 10, 8: 10, 9: 10, 10: 10, 11: 0}
    cases = {
        "corrected": (
            [(7, 99), (8, 11), (10, 12), (12, 5)],
            {6: 10, 7: 10, 8: 11, 10: 12, 12: 5},
        ),
        "repeated": ([(8, 3), (8, 4)], {6: 10, 7: 10, 8: 7}),
        "silent": ([(7, 99)], stored),
        "impossible": ([(32, 1)], {6: 10, 7: 10}),
    }
    ledger_json = json.dumps(
        {"call": {f"2024-01-{day:02}": {"calls": n} for day, n in stored.items()}}
    )
    bills = [
        call_bill(name, (2024, 1, day), n)
        for name in cases
        for day, n in cases[name][0]
    ]
    tables = make_source(
        spark, tenants=list(map(tenant, cases)), call_billing=bills, sms_billing=[]
    )
    ledger_df = parse_ledgers(
        make_df(spark, "stored_ledger", [(name, ledger_json) for name in cases])
    )
    restated_df = billing_refresh.read_restatement(
        tables, materialize(ledger_df)
    ).ledger()
    expected = {(name, *day) for name in cases for day in cases[name][1].items()}
    assert sorted_tuples(restated_df, "tenant", "day(bill_date)", "calls") == sorted(
        expected, key=repr
    )


def test_call_history_is_not_refetched_for_tenant_without_sms(spark, monkeypatch):
    bills = [call_bill("a", day, calls=1) for day in ("2023-01-01", "2024-05-22")]
    tables = make_source(
        spark, tenants=[tenant("a")], call_billing=bills, sms_billing=[]
    )
    original_fetch, fetched = tables.fetch, {}

    def spy_fetch(name, filters):
        fetched[name] = original_fetch(name, filters)
        return fetched[name]

    monkeypatch.setattr(tables, "fetch", spy_fetch)
    billing_refresh.read_restatement(
        tables, build_daily_ledger(parse_call_charges(tables["call_billing"]))
    )
    assert sorted_tuples(fetched["call_billing"].rows, "year") == [(2024,)]


def test_guarded_rules_handle_future_dates_inactive_days_and_invalid_dates(
    spark, store
):
    ledgers = {
        "ahead": {"2024-05-20": {"calls": 1}, "2024-12-31": {"calls": 1}},
        "idle": {"2024-05-20": {"duration_sec": 5}},
        "impossible": {"2024-05-20": {"calls": 1}},
    }
    tables = make_source(
        spark,
        tenants=list(map(tenant, ledgers)),
        stored_ledger=[
            (name, json.dumps({"call": days})) for name, days in ledgers.items()
        ],
        call_billing=[
            call_bill("ahead", "2024-05-22", calls=2),
            call_bill("idle", "2024-05-20", seconds=5),
            call_bill("impossible", (2024, 5, 32)),
        ],
        sms_billing=[],
    )
    rules = billing_refresh.BillingRules(guarded=True)
    snapshot = billing_refresh.restate_ledger(tables, store.current(), EVENING, rules)
    assert sorted_tuples(
        snapshot.read(LEDGER), "tenant", "day(bill_date)", "calls", "duration_sec"
    ) == [
        ("ahead", 22, 2, 0),
        ("idle", 20, 0, 5),
        ("impossible", 20, 1, 0),
    ]


def test_grand_totals_sum_costs_rounded_per_tenant(spark):
    periods_df = get_today_period(
        spark, [call_bill(name, "2024-05-22", cost="1.004") for name in "ab"]
    )
    totals_df = compute_grand_totals(periods_df, AS_OF).where("period_name = 'today'")
    assert sorted_tuples(totals_df, "call_cost") == [(Decimal("2.00"),)]


def test_floors_apply_independently_per_metric(spark):
    bills = [call_bill("a", "2024-05-22", calls=5, cost="1.005", seconds=-9)]
    floors = [
        ("a", "today", 9, Decimal("0.5"), None),
        ("b", "today", None, Decimal("0.015"), 7),
    ]
    assert sorted_tuples(
        get_today_period(spark, bills, floors),
        "tenant",
        "calls",
        "call_cost",
        "duration_sec",
    ) == [
        ("a", 9, Decimal("1.00"), -9),
        ("b", 0, Decimal("0.02"), 7),
    ]


def test_nightly_run_continues_from_initial_load(spark, store):
    def make_tables(*bills):
        return make_source(
            spark, tenants=[tenant("a")], call_billing=bills, sms_billing=[]
        )

    old_bill = call_bill("a", "2024-01-01", cost="0.25")
    invalid_date_bill = call_bill("a", (2024, 2, 30))
    initial_tables = make_tables(
        old_bill, old_bill, invalid_date_bill, call_bill("a", "2024-05-21", cost="1")
    )
    initial_snapshot = billing_refresh.build_billing(
        initial_tables, store, utc("2024-05-21 16:30")
    )
    corrected_tables = make_tables(call_bill("a", "2024-05-21", cost="2"))
    ledger_df = billing_refresh.restate_ledger(
        corrected_tables, initial_snapshot, EVENING
    ).read(LEDGER)
    assert ledger_df.schema == initial_snapshot.read(LEDGER).schema
    assert sorted_tuples(ledger_df, "month(bill_date)", "cost") == [(1, 0.5), (5, 2)]


def test_nightly_run_rewrites_only_affected_month_partitions(spark, store):
    def run_nightly(snapshot, run_time, *bills):
        tables = make_source(
            spark, tenants=[tenant("a")], call_billing=bills, sms_billing=[]
        )
        return billing_refresh.restate_ledger(tables, snapshot, utc(run_time))

    def get_paths_by_month(snapshot):
        return {path[-7:]: path for path in snapshot.paths(LEDGER)}

    days = ("2024-01-31", "2024-04-28", "2024-04-29", "2024-05-01")
    first_snapshot = run_nightly(
        store.current(), "2024-05-01 16:30", *(call_bill("a", day, 1) for day in days)
    )
    # The cutoff is 28 April, so 29 April is deleted even though no April documents arrive.
    second_snapshot = run_nightly(
        first_snapshot, "2024-06-01 16:30", call_bill("a", "2024-06-01", 2)
    )
    assert sorted_tuples(
        store.current().read(LEDGER), "string(bill_date)", "calls"
    ) == [
        ("2024-01-31", 1),
        ("2024-04-28", 1),
        ("2024-06-01", 2),
    ]
    paths_before = get_paths_by_month(first_snapshot)
    paths_after = get_paths_by_month(second_snapshot)
    assert sorted(paths_after) == ["2024-01", "2024-04", "2024-06"]
    assert paths_after["2024-01"] == paths_before["2024-01"]
    unused_paths = [path for path in store.unused_paths() if "/ledger-" in path]
    assert unused_paths == [paths_before["2024-04"], paths_before["2024-05"]]
    assert (
        get_paths_by_month(run_nightly(second_snapshot, "2024-06-02 16:30"))
        == paths_after
    )


def test_restart_across_fiscal_year_end_is_idempotent(spark, store):
    """A channel with no active day accumulates on every run, exposing any duplicate restatement."""
    tables = make_source(
        spark,
        tenants=[tenant("a")],
        call_billing=[call_bill("a", "2024-03-31", calls=5)],
        sms_billing=[sms_bill("a", "2024-03-31", units=1)],
    )
    refresh_billing(tables, store, utc("2024-03-31 16:30"))
    with stop_at_first_commit(after=True):
        refresh_billing(tables, store, utc("2024-04-01 16:30"))
    snapshot = refresh_billing(tables, store, utc("2024-04-01 16:30"))
    assert sorted_tuples(snapshot.read(LEDGER), "calls", "sms_units") == [
        (0, 2),
        (5, 0),
    ]

    config_tables = make_source(spark, tenants=[tenant("a")])
    offline_snapshot = refresh_billing(
        config_tables, store, utc("2024-04-01 17:30"), offline=True
    )
    assert offline_snapshot.paths(LEDGER) == snapshot.paths(LEDGER)
    yearly_totals_df = offline_snapshot.read(PUBLISHED_TOTALS).where(
        "period_name LIKE '%year'"
    )
    assert sorted_tuples(
        yearly_totals_df, "month(reference_date)", "period_name", "call_calls"
    ) == [
        (3, "last_year", 0),
        (3, "this_year", 5),
        (4, "last_year", 5),
        (4, "this_year", 0),
    ]


def test_account_report_distinguishes_failed_empty_and_successful_reads(
    spark, store, tmp_path
):
    ledger_json = json.dumps(
        {"call": {"2024-04-30": {"cost": 7}, "2024-05-20": {"cost": 1}}}
    )
    shared_tables = make_source(
        spark,
        tenants=[tenant("good"), tenant("lost"), tenant("quiet")],
        stored_ledger=[(name, ledger_json) for name in ("good", "lost", "quiet")],
        call_billing=[
            call_bill(name, "2024-05-21", cost="2.5") for name in ("good", "lost")
        ]
        * 2,
        sms_billing=[],
    )
    missing_tables = Tables(spark, str(tmp_path))
    tables = TenantDatabases(
        shared_tables, ["lost"], lambda database, name: missing_tables[name]
    )
    report_df = billing_refresh.build_account_report(
        refresh_billing(tables, store, EVENING)
    )
    assert sorted_tuples(report_df.drop("last_run")) == [
        ("good", "call", "replace", 2, 2, 12, 5, date(2024, 5, 21)),
        ("good", "sms", "full", 0, 0, 0, 0, None),
        ("lost", "call", "failed", None, 2, 8, 1, None),
        ("lost", "sms", "failed", None, 0, 0, 0, None),
        ("quiet", "call", "keep", 0, 2, 8, 1, None),
        ("quiet", "sms", "full", 0, 0, 0, 0, None),
    ]
