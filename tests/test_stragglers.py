"""Late-arriving calls, archived after the run covering their timestamp, are counted exactly once."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from dialtally import Tables
from dialtally.plans.archive_load import load_table, merge_loads
from dialtally.plans.arrival_refresh import read_tenant_hours, refresh_by_arrival
from dialtally.plans.backfill import backfill_days
from dialtally.plans.call_refresh import STANDARD_RULES, count_new_calls, reset_tenants
from dialtally.sinks.rollup_store import read_rollup
from tests.rows import append, call, make_df, poll, tenant, sorted_tuples, utc

GAPLESS = replace(STANDARD_RULES, gapless=True)
DAY = date(2024, 5, 22)


def at(time_of_day):
    return utc(f"{DAY} {time_of_day}")


def stored(tenant_name, time_of_day, seconds, execution_id=None):
    """Build a call record stored at the given time on ``DAY``.

    Tests use distinct powers of ten as durations, so each digit of a summed duration shows how
    many times the corresponding call was counted.
    """
    return call(
        tenant_name,
        execution_id,
        time_of_day and f"{DAY} {time_of_day}",
        duration=str(seconds),
    )


def get_duration_by_tenant(rollup_df):
    return dict(sorted_tuples(rollup_df.groupBy("tenant").sum("duration_sec")))


def load(tables, *calls):
    append(Path(tables.folder), call_sessions=calls)
    return load_table(tables, tables.archive, "call_sessions")


@pytest.fixture
def tables(spark, tmp_path):
    append(
        tmp_path,
        tenants=[tenant("a"), tenant("b")],
        executions=[poll("a", "old", str(DAY))],
    )
    tables = Tables(spark, str(tmp_path))
    load(tables, stored("a", "09:00", 1, "old"), stored("b", "09:00", 1))
    return tables


def test_calls_stored_between_load_and_refresh_are_counted_in_both_modes(
    tables, store, tmp_path
):
    count_new_calls(tables, store, at("10:00"))
    append(tmp_path, executions=[poll("a", "new", f"{DAY} 09:57")])
    load(
        tables,
        stored("a", "09:58", 10, "old"),
        stored("a", "09:58", 100, "new"),
        stored("a", "09:58", 1000),
        stored("b", "10:00", 10),
        stored("b", None, 100),
        stored("b", "10:30", 1000),
    )
    for run_time in ("11:00", "12:00"):
        snapshot = count_new_calls(tables, store, at(run_time))
        assert get_duration_by_tenant(read_rollup(snapshot)) == {"a": 1111, "b": 1111}


def test_paused_tenant_catches_up_across_merged_loads(spark, tables, store):
    count_new_calls(tables, store, at("10:00"), GAPLESS)
    late_calls = (
        stored("a", "09:58", 10),
        stored("b", "09:58", 10),
        stored("a", "11:30", 100),
    )
    assert (
        len(merge_loads(load(tables, *late_calls, stored("b", None, 100))).loads) == 1
    )
    tables_without_b = Tables(
        spark,
        tables.folder,
        given={"tenants": make_df(spark, "tenants", [tenant("a")])},
    )
    snapshot = count_new_calls(tables_without_b, store, at("11:00"), GAPLESS)
    assert get_duration_by_tenant(read_rollup(snapshot)) == {"a": 11, "b": 1}
    snapshot = count_new_calls(tables, store, at("12:00"), GAPLESS)
    assert get_duration_by_tenant(read_rollup(snapshot)) == {"a": 111, "b": 111}


def test_backfill_or_reset_before_refresh_does_not_double_count(tables, store):
    count_new_calls(tables, store, at("10:00"))
    load(tables, stored("a", "09:58", 10), stored("b", "09:58", 10))
    backfill_days(tables, store, DAY, DAY, at("10:10"))
    reset_tenants(tables, store, at("10:20"), also=["b"])
    snapshot = count_new_calls(tables, store, at("11:00"))
    assert get_duration_by_tenant(read_rollup(snapshot)) == {"a": 11, "b": 11}


def test_load_numbers_from_another_archive_are_ignored(spark, tables, store, tmp_path):
    count_new_calls(tables, store, at("10:00"))
    rebuilt_tables = Tables(spark, tables.folder, archive=str(tmp_path / "rebuilt"))
    for cutoff in (at("08:00"), None):
        load_table(rebuilt_tables, rebuilt_tables.archive, "call_sessions", cutoff)
    snapshot = count_new_calls(rebuilt_tables, store, at("11:00"))
    assert get_duration_by_tenant(read_rollup(snapshot)) == {"a": 1, "b": 1}


def test_refresh_by_arrival_counts_late_calls_once(tables, store):
    refresh_by_arrival(tables, store, at("10:00"))
    load(
        tables,
        stored("a", "09:58", 10),
        stored("a", None, 100),
        stored("a", "11:30", 1000),
    )
    for run_time, expected_seconds in (
        ("11:00", 111),
        ("12:00", 1111),
        ("13:00", 1111),
    ):
        snapshot = refresh_by_arrival(tables, store, at(run_time))
        assert get_duration_by_tenant(read_tenant_hours(snapshot)) == {
            "a": expected_seconds,
            "b": 1,
        }
