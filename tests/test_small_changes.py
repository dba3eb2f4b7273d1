"""Incremental updates do little work and produce the same dashboard and rollup as a full rebuild."""

from datetime import date, timedelta

import pytest

from dialtally import Store, Tables, Vocabulary
from dialtally.operators.corrections import apply_changes, round_to_microseconds
from dialtally.plans.backfill import backfill_days
from dialtally.plans.call_refresh import (
    count_new_calls,
    rebuild_dashboard,
    refresh_calls,
    republish,
    reset_tenants,
)
from dialtally.session import create_work_folder
from dialtally.sinks.checkpoint_store import DONE_IDS, read_checkpoints
from dialtally.sinks.company_pages import COMPANY_PAGES, read_page_points
from dialtally.sinks.dashboard_document import read_dashboard_numbers
from dialtally.sinks.rollup_store import ROLLUP, read_changes, read_rollup
from tests.faults import stop_at_first_commit
from tests.rows import append, call, poll, make_source, tenant, sorted_tuples, utc
from tests.work import measuring

YESTERDAY = utc("2024-05-21 12:00")
NOON, ONE, TWO = (utc(f"2024-05-22 {hour}:00") for hour in (12, 13, 14))
MAY = date(2024, 5, 1), date(2024, 5, 31)
TENANTS, DAYS = [f"t{i}" for i in range(150)], 200


def line(name, day="01-05-2024", **cells):
    return {"tenant": name, "date_label": day, "total": "100", **cells}


def assert_matches_rebuild(snapshot):
    temp_store = Store(snapshot.store.spark, create_work_folder(snapshot.store.spark))
    rebuilt = rebuild_dashboard(read_rollup(snapshot), Vocabulary(), temp_store, NOON)
    actual, expected = (
        read_dashboard_numbers(s).toArrow() for s in (snapshot, rebuilt)
    )
    sort_keys = [(name, "ascending") for name in actual.column_names]
    assert actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys))


def get_render_hours(snapshot, tenants=None):
    points_df = read_page_points(snapshot, tenants)
    return dict(
        sorted_tuples(points_df, "tenant", "unix_seconds(drawn_at) DIV 3600 % 24")
    )


def test_single_tenant_refresh_and_reset_do_not_rewrite_other_tenants(
    spark, store, tmp_path
):
    days = [str(date(2023, 1, 1) + timedelta(days=offset)) for offset in range(DAYS)]
    append(
        tmp_path,
        tenants=list(map(tenant, TENANTS)),
        stored_rollup=[line(name, day) for name in TENANTS for day in days],
        call_checkpoints=[(name, YESTERDAY, days) for name in TENANTS],
        executions=[],
        call_sessions=[],
    )
    tables = Tables(spark, str(tmp_path))
    row_count = len(TENANTS) * DAYS
    baseline = refresh_calls(tables, store, NOON)
    append(
        tmp_path,
        executions=[poll("t7", "e", "2024-05-22")],
        call_sessions=[call("t7", "e")],
    )
    with measuring(spark) as refresh_metrics:
        snapshot = refresh_calls(tables, store, ONE)
    assert refresh_metrics.shuffled < row_count / 10
    assert (
        len(set(snapshot.paths(COMPANY_PAGES)) - set(baseline.paths(COMPANY_PAGES)))
        == 1
    )
    assert get_render_hours(snapshot, ["t7", "t8"]) == {"t7": 13, "t8": 12}
    [new_ids_path] = set(snapshot.paths(DONE_IDS)) - set(baseline.paths(DONE_IDS))
    assert sorted_tuples(
        spark.read.parquet(new_ids_path), "tenant", "size(done_ids)"
    ) == [("t7", DAYS + 1)]
    assert sorted_tuples(read_checkpoints(snapshot), "sum(size(done_ids))") == [
        (row_count + 1,)
    ]

    with measuring(spark) as reset_metrics:
        snapshot = reset_tenants(tables, store, TWO, also=["t7"])
    assert max(reset_metrics.shuffled, reset_metrics.written) < row_count / 5
    assert set(baseline.paths(ROLLUP)) < set(snapshot.paths(ROLLUP))
    assert (
        sorted_tuples(read_changes(snapshot), "tenant", "change")
        == [("t7", "delete")] * DAYS
    )
    assert_matches_rebuild(snapshot)


def test_pages_stay_pending_across_interrupted_runs_until_published(spark, store):
    calls = []

    def make_tables():
        return make_source(
            spark,
            tenants=list(map(tenant, "abc")),
            stored_rollup=list(map(line, "abc")),
            call_checkpoints=[(name, YESTERDAY, []) for name in "abc"],
            executions=[],
            call_sessions=calls,
        )

    republish(make_tables(), store, utc("2024-05-22 11:00"))
    calls.append(call("a", stored="2024-05-22 11:30"))
    count_new_calls(make_tables(), store, NOON)
    calls.append(call("b", stored="2024-05-22 12:30"))
    with stop_at_first_commit(after=True):
        refresh_calls(make_tables(), store, ONE)
    assert get_render_hours(store.current()) == {"a": 11, "b": 11, "c": 11}
    snapshot = refresh_calls(make_tables(), store, ONE)
    assert get_render_hours(snapshot) == {"a": 13, "b": 13, "c": 11}
    assert_matches_rebuild(snapshot)


@pytest.mark.parametrize("fold_at", [2, 12])
def test_corrections_are_logged_once_and_can_be_applied_to_a_replica(
    spark, tmp_path, fold_at
):
    keys = {
        "state": "UNKNOWN",
        "use_case": "UNKNOWN",
        "region": "UNKNOWN",
        "language": "unknown",
    }
    keys |= {"hour_label": "12:00:00 AM"}
    tables = make_source(
        spark,
        tenants=[tenant("acme"), tenant("gone")],
        executions=[],
        call_checkpoints=[("acme", YESTERDAY, [])],
        stored_rollup=[
            line("gone", region="EAST"),
            line("acme", "01-05-2024", **keys),
            line("acme", "02-05-2024", **keys, total="1"),
            line("acme", "03-05-2024", **keys, total="1", duration_sec="0.0000005"),
            line("acme", "04-05-2024", **keys, total="0"),
        ],
        call_sessions=[call(stored=f"2024-05-0{day}") for day in (1, 2, 3, 5)],
    )
    store = Store(spark, str(tmp_path), fold_at)
    replica_df = read_rollup(republish(tables, store, NOON))
    reset_tenants(tables, store, NOON)
    with stop_at_first_commit(after=False):
        backfill_days(tables, store, *MAY, NOON)
    backfill_days(tables, store, *MAY, NOON)
    snapshot = backfill_days(tables, store, *MAY, NOON)

    changes_df = read_changes(snapshot)
    assert sorted_tuples(
        round_to_microseconds(changes_df),
        "correction",
        "day(call_date)",
        "change",
        "total",
    ) == [
        (1, 1, "delete", -100),
        (2, 1, "update", -99),
        (2, 4, "delete", 0),
        (2, 5, "insert", 1),
    ]
    assert read_changes(snapshot, after_correction=2).isEmpty()
    rollup_df = read_rollup(snapshot)
    assert sorted_tuples(rollup_df, "day(call_date)", "duration_sec") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 0),
    ]
    assert sorted_tuples(apply_changes(replica_df, changes_df)) == sorted_tuples(
        rollup_df
    )
    assert get_render_hours(snapshot) == {"acme": 12}
    assert_matches_rebuild(snapshot)
