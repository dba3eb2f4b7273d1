"""Tests for the hourly job across runs, including interruptions, failures and lost checkpoints."""

from unittest.mock import patch

import pytest

from dialtally import Store, Vocabulary
from dialtally.operators.increments import Increment
from dialtally.operators.tenants import get_selected_tenants
from dialtally.plans import call_refresh
from dialtally.plans.arrival_refresh import read_tenant_hours, refresh_by_arrival
from dialtally.plans.call_refresh import count_new_calls, build_run_report
from dialtally.sinks.checkpoint_store import read_checkpoints
from dialtally.sinks.dashboard_document import DASHBOARD, read_dashboard_numbers
from dialtally.sinks.rollup_csv import format_csv_rows
from dialtally.sinks.rollup_store import read_rollup
from tests.faults import stop_at_first_commit
from tests.rows import call, make_df, poll, make_source, tenant, sorted_tuples, utc

NOON, ONE, TWO = (utc(f"2024-05-22 {hour}:00") for hour in (12, 13, 14))
YESTERDAY = utc("2024-05-21 12:00")


def totals(snapshot):
    return dict(sorted_tuples(read_rollup(snapshot).groupBy("tenant").sum("total")))


def make_existing_rollup_rows(*tenants):
    return [{"tenant": name, "total": "100"} for name in tenants]


def test_exclusions_apply_only_without_include_list(spark):
    unlisted = [tenant(name, False) for name in ("acme", "admin", "Admin")]
    unlisted.append(tenant("left", False, excluded=True))
    assert sorted_tuples(get_selected_tenants(make_df(spark, "tenants", unlisted))) == [
        ("Admin",),
        ("acme",),
    ]
    listed = [*unlisted, tenant("local", excluded=True)]
    assert sorted_tuples(get_selected_tenants(make_df(spark, "tenants", listed))) == [
        ("local",)
    ]


def test_incremental_runs_count_calls_exactly_once_despite_interruptions(
    spark, tmp_path
):
    state_store = Store(spark, str(tmp_path / "state"), fold_at=3)
    polls = [poll("acme", "e1", "2024-05-22 11:00")]
    calls = [call("acme", "e1", "2024-05-22 11:05", start="2024-05-22 16:30:00")]

    def refresh(run_time, job=count_new_calls):
        tables = make_source(
            spark, tenants=[tenant("acme")], executions=polls, call_sessions=calls
        )
        return job(tables, state_store, run_time)

    assert totals(refresh(NOON)) == {"acme": 1}

    polls.append(poll("acme", "e2", "2024-05-22 12:30"))
    calls.append(call("acme", "e2", "2024-05-01 00:00", start="2024-05-22 16:45:00"))
    with stop_at_first_commit(after=False):
        refresh(ONE)
    assert totals(state_store.current()) == {"acme": 1}
    with stop_at_first_commit(after=True):
        refresh(ONE)
    assert sorted_tuples(read_rollup(refresh(ONE)), "hour_label", "total") == [
        ("04:00:00 PM", 2)
    ]

    calls.append(call("acme", "e1", "2024-05-22 13:30", start="2024-02-01 09:00:00"))
    with stop_at_first_commit(after=True):
        refresh(TWO, call_refresh.refresh_calls)
    assert DASHBOARD not in state_store.current()
    snapshot = refresh(TWO, call_refresh.refresh_calls)
    assert totals(snapshot) == {"acme": 3}
    assert sorted_tuples(read_checkpoints(snapshot), "done_ids") == [(["e1", "e2"],)]
    rebuild_store = Store(spark, str(tmp_path / "rebuilt"))
    rebuilt_snapshot = call_refresh.rebuild_dashboard(
        read_rollup(snapshot), Vocabulary(), rebuild_store, TWO
    )
    assert sorted_tuples(read_dashboard_numbers(snapshot)) == sorted_tuples(
        read_dashboard_numbers(rebuilt_snapshot)
    )


def test_call_counts_stay_committed_when_dashboard_write_fails(spark, store):
    tables = make_source(
        spark, tenants=[tenant("acme")], executions=[], call_sessions=[call("acme")]
    )
    failing_write = patch.object(
        call_refresh, "write_dashboard", side_effect=OSError("disk full")
    )
    with failing_write, pytest.raises(OSError, match="disk full"):
        call_refresh.refresh_calls(tables, store, NOON)
    assert totals(store.current()) == {"acme": 1}
    assert DASHBOARD not in store.current()


def test_gapless_run_followed_by_standard_run_counts_all_calls(spark, store):
    arrival_times = {
        "old": "2024-05-22 11:00",
        "new": "2024-05-22 11:30",
        None: "2024-05-22 12:30",
    }
    tables = make_source(
        spark,
        tenants=[tenant("acme")],
        executions=[poll("acme", "new", "2024-05-22 11:00")],
        call_sessions=[
            call("acme", execution_id, time)
            for execution_id, time in arrival_times.items()
        ],
        call_checkpoints=[("acme", YESTERDAY, ["old"])],
    )
    gapless_rules = call_refresh.CallRules(gapless=True)
    assert totals(count_new_calls(tables, store, NOON, gapless_rules)) == {"acme": 2}
    assert totals(count_new_calls(tables, store, ONE)) == {"acme": 3}


def test_stored_rows_are_discarded_when_no_selected_tenant_has_a_checkpoint(
    spark, store
):
    tables = make_source(
        spark,
        tenants=[tenant("acme"), tenant("quiet"), tenant("left", False)],
        executions=[],
        call_sessions=[call("acme"), call("left")],
        stored_rollup=make_existing_rollup_rows("acme", "left"),
        call_checkpoints=[("left", YESTERDAY, None)],
    )
    snapshot = count_new_calls(tables, store, NOON)
    assert totals(snapshot) == {"acme": 1}
    assert sorted_tuples(build_run_report(snapshot), "tenant", "outcome") == [
        ("acme", "done"),
        ("quiet", "retry"),
    ]
    assert sorted_tuples(read_checkpoints(snapshot), "tenant", "done_ids") == [
        ("acme", []),
        ("left", []),
    ]


def test_reset_prevents_double_counting_on_next_refresh(spark, store):
    tables = make_source(
        spark,
        tenants=[tenant("acme"), tenant("lost"), tenant("gone")],
        executions=[poll("lost", "e1", "2024-05-22 11:00")],
        call_sessions=[call("acme"), call("lost", "e1")],
        stored_rollup=make_existing_rollup_rows("acme", "lost", "gone"),
        call_checkpoints=[("acme", YESTERDAY, [])],
    )
    for _ in range(2):
        assert totals(call_refresh.reset_tenants(tables, store, NOON)) == {
            "acme": 100,
            "lost": 1,
        }
    snapshot = count_new_calls(tables, store, ONE)
    assert totals(snapshot) == {"acme": 100, "lost": 1}
    assert sorted_tuples(build_run_report(snapshot), "stored_total") == [
        (0,),
        (1,),
        (100,),
    ]


def test_reset_retains_processed_executions_beyond_id_limit(spark, store):
    tables = make_source(
        spark,
        tenants=[tenant("acme")],
        executions=[poll("acme", name, "2024-05-22 11:00") for name in ("e1", "e2")],
        call_sessions=[call("acme", "e1"), call("acme", "e2")],
    )
    rules = call_refresh.CallRules(kept_ids=1)
    count_new_calls(tables, store, NOON, rules)
    call_refresh.reset_tenants(tables, store, NOON, rules)
    assert totals(count_new_calls(tables, store, ONE, rules)) == {"acme": 2}


def test_lenient_run_sums_int64_durations_without_overflow(spark, store):
    durations = {"acme": [10**12, 5], "wide": [7, *[2**63 - 1] * 20]}
    calls = [
        call(name, duration=str(duration))
        for name, seconds in durations.items()
        for duration in seconds
    ]
    tables = make_source(
        spark, tenants=list(map(tenant, durations)), executions=[], call_sessions=calls
    )
    snapshot = call_refresh.refresh_calls(
        tables, store, NOON, call_refresh.CallRules(lenient=True)
    )
    expected = [(name, sum(seconds)) for name, seconds in durations.items()]
    assert sorted_tuples(read_rollup(snapshot), "tenant", "duration_sec") == expected
    exported = sorted_tuples(
        format_csv_rows(read_rollup(snapshot)),
        "`Company name`",
        "Total_duration_seconds",
    )
    assert exported == [(name, str(seconds)) for name, seconds in expected]


def test_checkpoints_retain_latest_execution_ids(spark):
    polls = [poll("acme", "z-old", "2024-01-01"), poll("acme", "a-new", "2024-05-22")]
    increment = Increment.find(
        make_df(spark, "tenants", [tenant("acme")]),
        make_df(
            spark,
            "call_checkpoints",
            [("acme", YESTERDAY, ["x", "y", "y", None, "z-old"])],
        ),
        make_df(spark, "executions", polls),
        NOON,
    )
    outcomes_df = increment.modes.selectExpr("*", "'done' AS outcome")
    checkpoints_df = increment.advance(outcomes_df, kept_ids=3)
    assert sorted_tuples(checkpoints_df, "done_ids", "dropped_count") == [
        (["a-new", "y", "z-old"], 1)
    ]


@pytest.mark.parametrize("after", [False, True])
def test_arrival_windows_have_no_gaps_or_overlaps(spark, store, after):
    arrival_times = [
        None,
        "2024-05-22 12:00",
        "2024-05-22 12:00:00.000001",
        "2024-05-22 13:00:01",
    ]
    calls = [call(stored=time, start="2024-05-22 10:00:00") for time in arrival_times]
    tables = make_source(spark, call_sessions=calls)
    refresh_by_arrival(tables, store, NOON)
    with stop_at_first_commit(after=after):
        refresh_by_arrival(tables, store, ONE)
    for run_time in (ONE, ONE, NOON):
        snapshot = refresh_by_arrival(tables, store, run_time)
    assert sorted_tuples(read_tenant_hours(snapshot), "total", "runs") == [(3, 2)]
