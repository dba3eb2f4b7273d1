"""Tests for audit and trend reports, using hand-computed boundary cases."""

import json
from datetime import date
from decimal import Decimal

import pytest

from dialtally.cli import REPORTS
from tests.rows import (
    answered,
    append,
    call,
    call_bill,
    poll,
    sms_bill,
    tenant,
    sorted_tuples,
    utc,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        append(tmp_path, **{"call_billing": [], "sms_billing": [], **tables})
        return REPORTS[name](spark, str(tmp_path))

    return run_report


def call_on_day(day, **fields):
    return call(start=f"2024-05-{day:02} 10:00:00", **fields)


def make_message(message_id, **call_info):
    return (
        message_id,
        "acme",
        json.dumps({"created_at": "2024-05-01", "call_info": call_info}),
    )


def test_drift_is_outside_restatement_window_at_exactly_three_days(report):
    stored = {f"2024-05-{day:02}": {"cost": 1} for day in (7, 8, 10)} | {
        "2024-05-20": {}
    }
    costs = {7: "1.000001", 8: "2", 9: "0", 10: "1"}
    bills = [call_bill("a", (2024, 5, day), cost=cost) for day, cost in costs.items()]
    result_df = report(
        "ledger_drift_audit",
        stored_ledger=[("a", json.dumps({"call": stored}))],
        call_billing=bills,
    )
    assert sorted(
        sorted_tuples(result_df, "day(bill_date)", *result_df.columns[3:])
    ) == [
        (7, "changed", 1, 1.000001, True),
        (8, "changed", 1, 2, False),
        (9, "not_stored", None, 0, False),
        (20, "not_in_source", 0, None, False),
    ]


def test_reconciliation_assigns_first_matching_status(report):
    billed_calls = {1: 1, 3: 2, 4: 0, 5: 2}
    result_df = report(
        "usage_billing_reconciliation",
        call_sessions=[call_on_day(day, duration="7") for day in (1, 2, 5)],
        call_billing=[
            call_bill("acme", (2024, 5, day), n, "0.125")
            for day, n in billed_calls.items()
        ],
    )
    assert sorted_tuples(
        result_df, "day(report_date)", "session_seconds", "billed_cost", "status"
    ) == [
        (1, 7, 0.125, "match"),
        (2, 7, 0, "unbilled"),
        (3, 0, 0.125, "no_sessions"),
        (4, 0, 0.125, "match"),
        (5, 7, 0.125, "mismatch"),
    ]


def test_allocates_costs_and_refunds_only_for_days_with_calls(report):
    calls = [
        call_on_day(1, campaign="x", code="PTP"),
        call_on_day(1, campaign="x", code="PTP"),
        call_on_day(1, campaign="y"),
    ]
    calls += [call_on_day(2, campaign="y"), call_on_day(4, campaign="y")]
    bills = [
        call_bill("acme", (2024, 5, day), cost=c)
        for day, c in {1: "9", 2: "-1", 3: "50"}.items()
    ]
    result_df = report(
        "campaign_cost_allocation", call_sessions=calls, call_billing=bills
    )
    assert sorted_tuples(result_df) == [
        ("acme", "x", 2, 2, 6, 3),
        ("acme", "y", 3, 0, 2, None),
    ]


def test_fiscal_trend_resets_in_april_and_handles_missing_months(report):
    costs = {
        "2024-03-31": "1.005",
        "2024-04-01": "2.015",
        "2024-06-01": "0.01",
        "2024-06-02": "0",
    }
    result_df = report(
        "billing_fiscal_trend",
        call_billing=[call_bill("a", d, cost=c) for d, c in costs.items()],
    )
    assert sorted_tuples(result_df, "month(month_start)", *result_df.columns[3:]) == [
        (3, 2023, 1.0, 0, 1.0, 1),
        (4, 2024, 2.02, 1.0, 2.02, 1),
        (6, 2024, 0.01, 0, 2.02, 1),
    ]


def test_backfills_leap_day_into_every_containing_period(report):
    result_df = report(
        "billing_period_backfill",
        call_billing=[call_bill("a", "2024-02-29", 3, "0.125")],
    )
    periods = {
        2: ["today", "this_week", "current_month", "rolling_12m", "this_year"],
        3: [
            "last_month_same_date",
            "last_month_total",
            "last_month_same_day",
            "rolling_12m",
            "this_year",
        ],
        4: ["rolling_12m", "last_year"],
    }
    expected = [
        (month, name, 3, 0.12, 0, 0)
        for month, names in periods.items()
        for name in names
    ]
    assert sorted_tuples(
        result_df, "month(reference_date)", *result_df.columns[2:]
    ) == sorted(expected)


def test_floor_applies_only_when_above_rounded_value(report):
    floors = [
        ("a", "today", 5, Decimal("1.004"), None),
        ("a", "this_week", 4, Decimal("1.015"), 9),
    ]
    result_df = report(
        "billing_floor_audit",
        call_billing=[call_bill("a", "2024-05-22", 5, "0.995", 8)],
        billing_floors=[
            *floors,
            ("a", "Today", 99, None, None),
            ("b", "today", 1, None, None),
        ],
    )
    assert sorted_tuples(result_df) == [
        ("a", "this_week", 5, 1.0, 8, 0, 0.02, 1, True),
        ("a", "today", 5, 1.0, 8, 0, 0, 0, False),
        ("b", "today", 0, 0, 0, 1, 0, 0, True),
    ]


def test_rejected_document_gets_first_matching_reason(report):
    days = [
        (0, None, 1),
        (10_000, 13, 1),
        (9999, 13, 0),
        (2023, 2, 29),
        (2024, 2, 29),
        (1, 1, 1),
    ]
    bills = [
        sms_bill("a", day, n, None, production_cost="0.5") for n, day in enumerate(days)
    ]
    assert sorted_tuples(
        report("billing_rejected_documents", sms_billing=bills),
        "quantity",
        "reason",
        "cost",
    ) == [
        (0, "missing_field", 0.5),
        (1, "bad_year", 0.5),
        (2, "bad_month", 0.5),
        (3, "bad_day", 0.5),
    ]


def test_only_identical_charges_on_active_day_are_duplicates(report):
    bills = [
        call_bill("a", "2024-05-01", cost=c)
        for c in ("1.5", "1.5", "1.5", "1.500001", "0", "0")
    ]
    assert sorted_tuples(report("billing_duplicate_audit", call_billing=bills)) == [
        ("a", "call", date(2024, 5, 1), bills[0]["doc_id"], 3, 3.0)
    ]


def test_gap_audit_detects_missing_leap_day(report):
    bills = [call_bill("a", day) for day in ("2024-02-27", "2024-02-28", "2024-03-01")]
    result_df = report(
        "billing_gap_audit",
        call_billing=bills,
        sms_billing=[sms_bill("a", "2024-02-29")],
    )
    assert sorted_tuples(result_df) == [
        ("a", "call", date(2024, 2, 29), date(2024, 2, 29), 1)
    ]


def test_duplicate_audit_matches_null_struct_to_null_fields_but_not_empty_strings(
    report,
):
    calls = [
        call(),
        {**call(), "call_info": None},
        call(code=""),
        call(stored=None),
        call(stored=None),
    ]
    result_df = report("duplicate_call_audit", call_sessions=calls)
    ids = calls[0]["session_id"], calls[1]["session_id"]
    assert sorted_tuples(
        result_df, "first_session_id", "last_session_id", "copies"
    ) == [(*ids, 2)]


def test_execution_summary_deduplicates_polls_and_joins_within_tenant(report):
    polls = [poll("a", "e1", day) for day in ("2024-05-02", "2024-05-01", None)]
    polls.append(poll("a", "e2", None))
    calls = [
        answered("a", "e1", duration="5", code="PTP"),
        call("b", "e1"),
        call("a"),
        call("a", ""),
    ]
    result_df = report("execution_summary", executions=polls, call_sessions=calls)
    assert sorted_tuples(
        result_df,
        *result_df.columns[:3],
        "unix_seconds(created_at)",
        *result_df.columns[4:8],
    ) == [
        ("a", "", "orphan", None, 2, 0, 0, 0),
        ("a", "e1", "matched", utc("2024-05-01").timestamp(), 1, 1, 1, 5),
        ("a", "e2", "empty", None, 0, 0, 0, 0),
        ("b", "e1", "orphan", None, 1, 0, 0, 0),
    ]


def test_call_stored_exactly_at_checkpoint_is_not_new(report):
    checkpoint_time = "2024-05-22 00:00"
    after_checkpoint = "2024-05-22 00:00:00.000001"
    calls = [
        call(name, execution_id, time)
        for name in "ab"
        for execution_id in ("new", "old")
        for time in (checkpoint_time, after_checkpoint)
    ]
    result_df = report(
        "refresh_gap_audit",
        tenants=list(map(tenant, "abc")),
        call_checkpoints=[(name, utc(checkpoint_time), None) for name in "ab"],
        executions=[
            poll("a", "new", "2024-05-19 16:30:00.000001"),
            poll("b", "new", "2024-05-19 16:30"),
        ],
        call_sessions=calls,
    )
    assert sorted_tuples(result_df) == [
        ("a", "new_executions", 2, 2, 1, 1),
        ("b", "late_sessions", 2, 2, 0, 0),
    ]


def test_quality_issues_are_counted_after_language_fallback(report):
    valid_fields = {"start": "2024-05-01 10:00:00", "language": "tamil", "flag": "pdm"}
    calls = [
        answered(duration=text, **valid_fields) for text in ("0", "", None, "-1", "1.5")
    ]
    calls += [call(code="PTP", **valid_fields), answered(stored=None)]
    assert sorted_tuples(report("session_quality_profile", call_sessions=calls)) == [
        ("acme", 7, 1, 1, 2, 1, 1, 1, 1, 1)
    ]


def test_strict_lenient_diff_counts_only_differing_results(report):
    calls = [
        call(start="2024-01-05T04:59:59"),
        call(start="2024-1-5 5:0:0"),
        call(stored=None, duration=" 1"),
    ]
    calls += [call(duration=str(2**31 - 1)), call(duration=str(2**31))]
    calls += [
        call(answer="x", status="completed\t"),
        call(code=" PTP"),
        call(code=" unheard of"),
    ]
    assert sorted_tuples(report("strict_lenient_diff", call_sessions=calls)) == [
        ("acme", 8, 1, 1, 1, 1, 1)
    ]


def test_cube_counts_each_call_in_sixteen_grouping_sets(report):
    result_df = report(
        "call_drilldown_cube",
        call_sessions=[call_on_day(1, flag="All"), call(start="2024-04-30 23:59:59")],
    )
    assert sorted_tuples(result_df, "count(*)", "sum(total)") == [(28, 32)]
    by_use_case_df = result_df.where(
        "call_month = 'All' AND region = 'All' AND language = 'All'"
    )
    assert sorted_tuples(by_use_case_df, "use_case", "total") == [
        ("ALL", 1),
        ("All", 2),
        ("UNKNOWN", 1),
    ]


def test_disposition_mix_groups_padded_codes_separately(report):
    calls = [
        answered("a", code="ptp"),
        call("b", code="PTP"),
        call(code="PTP "),
        call(code="NC"),
        call(code=""),
    ]
    assert sorted_tuples(report("disposition_mix", call_sessions=calls)) == [
        ("UNKNOWN", "NC", "negative", 1, 1, 1, 0.25),
        ("UNKNOWN", "PTP ", "other", 1, 1, 1, 0.25),
        ("UNKNOWN", "PTP", "positive", 2, 1, 2, 0.5),
    ]


def test_each_source_uses_its_own_parsing_rules(report):
    feed = [
        make_message(1, Duration=" 5"),
        make_message(1, Duration=" 5"),
        (2, "acme", "{}"),
    ]
    result_df = report(
        "mixed_source_daily_calls",
        call_sessions=[call_on_day(1, duration=" 5")],
        session_feed=feed,
    )
    assert sorted_tuples(result_df, "total", "duration_sec", "from_feed") == [(2, 5, 1)]


@pytest.mark.parametrize("name", ["call_rollup_lenient", "mixed_source_daily_calls"])
def test_duration_sum_returns_null_on_int64_overflow(report, name):
    feed = [make_message(1, Duration=str(2**63 - 1)), make_message(2, Duration=1)]
    result_df = report(name, call_sessions=[], session_feed=feed)
    assert sorted_tuples(result_df, "total", "duration_sec") == [(2, None)]


def test_repair_normalizes_date_labels_but_not_hour_labels(report):
    labels = [
        ("hi", "2024-1-5", "12:00:00 AM"),
        ("Hindi", " 05-01-2024", "12:00:00 AM"),
    ]
    labels += [
        ("hindi", "5-1-2024", "12:00:00 pm"),
        ("hindi", "30-02-2024", "13:00:00 PM"),
    ]
    columns = ("language", "date_label", "hour_label")
    records = [
        dict(zip(columns, row, strict=True), tenant="a", total="1") for row in labels
    ]
    assert sorted_tuples(
        report("rollup_repair", stored_rollup=records), *columns, "call_hour", "total"
    ) == [
        ("hindi", "05-01-2024", "12:00:00 AM", 0, 2),
        ("hindi", "05-01-2024", "12:00:00 pm", 12, 1),
        ("hindi", "30-02-2024", "13:00:00 PM", None, 1),
    ]


def test_counters_may_equal_but_not_exceed_total(report):
    valid_row = dict.fromkeys(
        ["total", "connected", "disposed", "positive", "listen"], "2"
    )
    valid_row |= {"tenant": "a", "date_label": "29-02-2024", "hour_label": "1:00:00 AM"}
    overrides = [
        {},
        {"connected": "3"},
        {"other": "-1"},
        {"listen": "1"},
        {"date_label": "29-02-2023"},
    ]
    result_df = report(
        "rollup_consistency_audit",
        stored_rollup=[valid_row | override for override in overrides],
    )
    assert sorted_tuples(result_df) == [("a", 5, 1, 1, 1, 1, 1, 0)]
