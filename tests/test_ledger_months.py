"""Tests for month close and for using the monthly summary in place of the daily ledger."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from dialtally.functions.calendar import partial_months
from dialtally.operators.billing_report import compute_tenant_period_charges
from dialtally.operators.ledger import parse_call_charges, build_daily_ledger
from dialtally.operators.ledger_months import condense_ledger, summarize_by_month
from dialtally.plans.billing_refresh import (
    BILLING_CHECKPOINTS,
    read_restatement,
    compute_reported_periods,
    restate_ledger,
)
from dialtally.plans.month_close import close_month, build_close_report
from dialtally.session import materialize
from dialtally.sinks.ledger_store import LEDGER, read_summary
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

NIGHT_BEFORE = utc("2024-05-21 16:30")
EVENING = utc("2024-05-22 16:30")


def make_billing_source(spark, call_billing, sms_billing=(), **extra_tables):
    names = sorted({bill["tenant"] for bill in call_billing})
    tables = {"call_billing": call_billing, "sms_billing": sms_billing, **extra_tables}
    return make_source(spark, tenants=list(map(tenant, names)), **tables)


def build_ledger(spark, bills):
    return materialize(
        build_daily_ledger(parse_call_charges(make_df(spark, "call_billing", bills)))
    )


def assert_summary_matches_ledger(snapshot):
    assert sorted_tuples(read_summary(snapshot)) == sorted_tuples(
        summarize_by_month(snapshot.read(LEDGER))
    )


def test_period_charges_from_summary_match_daily_ledger(spark):
    days = [date(2022, 3, 1) + timedelta(days=offset) for offset in range(1100)]
    ledger = build_ledger(
        spark, [call_bill("a", str(day), day.toordinal() ** 2) for day in days]
    )
    summary = materialize(summarize_by_month(ledger))
    tenants = make_df(spark, "tenants", [tenant("a")])
    floors = make_df(spark, "billing_floors", [])
    for as_of in (
        date(2024, 1, 3),
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2024, 4, 1),
    ):
        condensed_df = condense_ledger(ledger, summary, partial_months(as_of))
        expected = sorted_tuples(
            compute_tenant_period_charges(tenants, ledger, floors, as_of)
        )
        assert (
            sorted_tuples(
                compute_tenant_period_charges(tenants, condensed_df, floors, as_of)
            )
            == expected
        )


def test_nightly_refresh_skips_unchanged_month_partitions(spark, store):
    days = ("07-01", "07-31", "08-01", "08-02")
    bills = [call_bill("dormant", f"2023-{day}", 1) for day in days]
    bills += [call_bill("idle", "2023-09-09"), call_bill("busy", "2024-05-21", 5)]
    snapshot = restate_ledger(
        make_billing_source(spark, bills), store.current(), NIGHT_BEFORE
    )
    old_partitions = [
        Path(folder) for folder in snapshot.paths(LEDGER) if "=2023-" in folder
    ]
    assert len(old_partitions) == 3
    for file in (file for folder in old_partitions for file in folder.glob("part-*")):
        # Corrupt the files so that any read of these partitions fails.
        file.write_bytes(b"spoilt")

    tables = make_billing_source(spark, [*bills, call_bill("busy", "2024-05-22", 7)])
    snapshot = restate_ledger(tables, snapshot, EVENING)
    counts = sorted_tuples(
        snapshot.read(BILLING_CHECKPOINTS), "tenant", "call_days_cached"
    )
    assert counts == [("busy", 2), ("dormant", 4), ("idle", 1)]
    periods = compute_reported_periods(tables, snapshot, EVENING.date()).where(
        "period_name = 'rolling_12m'"
    )
    assert sorted_tuples(periods, "tenant", "calls") == [
        ("busy", 12),
        ("dormant", 4),
        ("idle", 0),
    ]


@pytest.mark.parametrize(
    ("guarded", "restated_days"), [(False, 3), (True, 3), (False, 20)]
)
def test_detects_all_changed_months_from_summary(spark, guarded, restated_days):
    # One month per case: (stored rows, source rows), where each row is (day, calls, seconds).
    cases = [
        ([(1, 1, 0), (20, 1, 0)], [(20, 1, 0)]),
        ([(19, 1, 0), (20, 2, 0)], [(19, 2, 0), (20, 1, 0)]),
        ([(20, 1, 0), (28, 0, 0)], [(20, 1, 0)]),
        ([(20, 1, 0)], [(20, 1, 0), (21, 0, 0)]),
        ([(20, 1, 0)], [(32, 1, 0)]),
        ([(20, 0, 0), (21, 0, 4)], [(20, 0, 0)]),
        ([(20, 0, 9)], [(20, 0, 9)]),
        ([], [(20, 0, 0)]),
    ]
    stored_bills, source_bills = (
        [
            call_bill(f"t{month}", (2023, month, day), calls, seconds=seconds)
            for month, case in enumerate(cases, start=1)
            for day, calls, seconds in case[side]
        ]
        for side in (0, 1)
    )
    ledger = build_ledger(spark, stored_bills)
    summary = summarize_by_month(ledger)
    restatement = read_restatement(
        make_billing_source(spark, source_bills), ledger, summary, restated_days
    )
    changed_rows = set(sorted_tuples(restatement.ledger(guarded=guarded))) ^ set(
        sorted_tuples(ledger)
    )
    expected_months = sorted(
        {str(bill_date)[:7] for _, _, bill_date, *_ in changed_rows}
    )
    assert restatement.changed_months(summary, guarded=guarded) == expected_months
    assert 4 < len(expected_months) < len(cases)


@pytest.mark.parametrize("after", [False, True])
def test_ledger_and_summary_stay_consistent_after_interruption(spark, store, after):
    bills = [
        call_bill("a", day, 1) for day in ("2024-04-28", "2024-04-29", "2024-05-01")
    ]
    initial_snapshot = restate_ledger(
        make_billing_source(spark, bills), store.current(), NIGHT_BEFORE
    )
    with stop_at_first_commit(after=after):
        restate_ledger(make_billing_source(spark, bills[:2]), initial_snapshot, EVENING)
    assert_summary_matches_ledger(store.current())
    assert read_summary(store.current()).count() == (1 if after else 2)


def test_close_month_restates_only_target_month_and_is_idempotent(spark, store):
    costs = {"03-31": "1", "04-01": "2", "04-02": "3", "04-03": "4", "05-22": "5"}
    call_bills = [
        call_bill("a", f"2024-{day}", cost=cost) for day, cost in costs.items()
    ]
    sms_bills = [sms_bill("a", "2024-04-09", cost="6")]
    before_close = restate_ledger(
        make_billing_source(spark, call_bills, sms_bills), store.current(), EVENING
    )

    costs = {
        "03-31": "99",
        "04-01": "2",
        "04-02": "30.004",
        "04-30": "0",
        "05-22": "99",
    }
    tables = make_billing_source(
        spark,
        [call_bill("a", f"2024-{day}", cost=cost) for day, cost in costs.items()],
        [sms_bill("a", (2024, 4, 31), cost="99")],
        billing_floors=[("a", "last_month_total", None, Decimal(10), None)],
    )
    after_close = close_month(tables, store, date(2024, 4, 15), EVENING)
    assert sorted_tuples(build_close_report(after_close)) == [
        ("a", "call", "replace", 1, 1, 1, 10, 32, 22, 37),
        ("a", "sms", "keep", 0, 0, 0, 6, 6, 0, 6),
    ]
    assert len(set(after_close.paths(LEDGER)) & set(before_close.paths(LEDGER))) == 2
    assert_summary_matches_ledger(after_close)
    rerun_report = build_close_report(
        close_month(tables, store, date(2024, 4, 1), EVENING)
    )
    assert (
        sorted_tuples(
            rerun_report, "days_added + days_removed + days_changed", "adjustment"
        )
        == [(0, 0)] * 2
    )
