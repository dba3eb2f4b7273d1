"""Test that incremental refreshes miss no records and scale with new data, not idle tenants."""

import json

import pytest

from dialtally import Store, Tables
from dialtally.plans.archive_load import load_archive
from dialtally.plans.billing_refresh import BILLING_OUTCOMES, restate_ledger
from dialtally.plans.call_refresh import (
    OUTCOMES,
    CallRules,
    count_new_calls,
    refresh_calls,
)
from dialtally.sinks.checkpoint_store import read_checkpoints
from dialtally.sinks.dashboard_document import DASHBOARD
from dialtally.sinks.rollup_store import read_rollup
from dialtally.sources.ledger_json import parse_ledgers
from tests.rows import (
    append,
    call,
    call_bill,
    poll,
    sms_bill,
    tenant,
    sorted_tuples,
    utc,
)
from tests.work import measuring

NOON, ONE, TWO = (utc(f"2024-05-22 {hour}:00") for hour in (12, 13, 14))
HISTORY_SIZE = 60_000


def archived(spark, folder):
    """Load the folder's new files into its archive and return its tables."""
    tables = Tables(spark, str(folder))
    load_archive(tables, tables.archive)
    return tables


def test_executions_beyond_id_limit_are_counted_once(spark, store, tmp_path):
    execution_ids = [f"e{i:04}" for i in range(5100)]
    append(
        tmp_path,
        tenants=[tenant("acme")],
        executions=[
            poll("acme", execution_id, "2024-05-22 11:00")
            for execution_id in execution_ids
        ],
        call_sessions=[
            call("acme", execution_id, "2024-05-22 11:00")
            for execution_id in execution_ids
        ],
    )

    def refresh(run_time):
        snapshot = count_new_calls(Tables(spark, str(tmp_path)), store, run_time)
        [checkpoint_stats] = sorted_tuples(
            read_checkpoints(snapshot), "size(done_ids)", "done_ids[0]", "dropped_count"
        )
        return *sorted_tuples(read_rollup(snapshot), "sum(total)")[0], *checkpoint_stats

    assert refresh(NOON) == (5100, 5000, "e0100", 100)
    append(tmp_path, call_sessions=[call("acme", "e5000", "2024-05-22 12:30")])
    assert refresh(ONE) == (5101, 5000, "e0100", 0)
    append(
        tmp_path,
        executions=[poll("acme", "a", "2024-05-22 13:30")],
        call_sessions=[call("acme", "a")],
    )
    assert refresh(TWO) == (5102, 5000, "a", 1)


def test_tenants_without_calls_do_not_trigger_history_rescan(spark, store, tmp_path):
    append(
        tmp_path,
        tenants=[tenant(f"t{i}") for i in range(1200)],
        executions=[poll("t5", f"e{i}", "2024-01-01") for i in range(HISTORY_SIZE)],
        call_sessions=[call("t5")] * HISTORY_SIZE,
    )
    tables = archived(spark, tmp_path)
    first = refresh_calls(tables, store, NOON)
    with measuring(spark) as metrics:
        second = refresh_calls(tables, store, ONE)
    assert max(metrics.read, metrics.shuffled) < HISTORY_SIZE / 3
    assert metrics.jobs < 30
    before, after = (
        sorted_tuples(spark.read.text(snapshot.paths(DASHBOARD)))
        for snapshot in (first, second)
    )
    assert (
        before
        != after
        == [
            (document.replace("17:30:00 IST", "18:30:00 IST"),)
            for (document,) in before
        ]
    )

    append(
        tmp_path,
        call_sessions=[call("t77", stored="2020-01-01"), call("t77", stored=None)],
    )
    snapshot = count_new_calls(archived(spark, tmp_path), store, TWO)
    completed_df = snapshot.read(OUTCOMES).where("outcome = 'done'")
    assert sorted_tuples(completed_df, "tenant", "sessions_added") == [
        ("t5", 0),
        ("t77", 2),
    ]


def test_first_call_deferred_by_gapless_run_is_processed_on_next_run(
    spark, store, tmp_path
):
    calls = [call(stored="2024-05-22 12:30")]
    append(tmp_path, tenants=[tenant("acme")], executions=[], call_sessions=calls)
    for run_time, expected_outcome in ((NOON, "retry"), (ONE, "done")):
        snapshot = count_new_calls(
            Tables(spark, str(tmp_path)), store, run_time, CallRules(gapless=True)
        )
        assert sorted_tuples(snapshot.read(OUTCOMES), "outcome") == [
            (expected_outcome,)
        ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_nightly_refresh_reads_and_shuffles_only_recent_charges(
    spark, tmp_path, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    active_ledger = json.dumps(
        {channel: {"2024-05-20": {"cost": 1}} for channel in ("call", "sms")}
    )
    calls_only_ledger, dormant_ledger = (
        json.dumps({"call": {day: {"cost": 1}}}) for day in ("2024-05-20", "1001-01-10")
    )
    ledgers = {f"t{i:03}": calls_only_ledger for i in range(500)}
    ledgers |= {"t250": active_ledger, "z": dormant_ledger}
    # Use distinct date fields so partial aggregation cannot collapse the rows before a shuffle.
    old_days = [(2023, 1 + i % 3, i // 3) for i in range(HISTORY_SIZE)]
    append(
        tmp_path,
        tenants=list(map(tenant, ledgers)),
        stored_ledger=list(ledgers.items()),
        call_billing=[call_bill("t250", day) for day in old_days],
        sms_billing=[sms_bill("t250", day) for day in old_days],
    )
    append(
        tmp_path,
        call_billing=[call_bill("t250", (2024, 5, 32)), call_bill("z", "1001-02-01")],
    )
    tables = archived(session, tmp_path)
    store = Store(session, str(tmp_path / "store"))
    snapshot = restate_ledger(tables, store.current(), utc("2024-05-21 16:30"))
    with_documents_df = snapshot.read(BILLING_OUTCOMES).where("documents > 0")
    assert sorted_tuples(with_documents_df, "tenant", "outcome") == [
        ("t250", "replace"),
        ("z", "replace"),
    ]

    snapshot = snapshot.write("ledger", parse_ledgers(tables["stored_ledger"]))
    append(tmp_path, sms_billing=[sms_bill("t007", "1999-01-01", messages=1)])
    archived(session, tmp_path)
    with measuring(session) as metrics:
        snapshot = restate_ledger(tables, snapshot, utc("2024-05-22 16:30"))
    assert max(metrics.read, metrics.shuffled) < HISTORY_SIZE / 2
    assert ("t007", "full", 1) in sorted_tuples(
        snapshot.read(BILLING_OUTCOMES), "tenant", "outcome", "documents"
    )
