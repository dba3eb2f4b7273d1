"""Streaming jobs match the batch results regardless of arrival order or point of interruption."""

from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialtally import Store, Tables, Vocabulary
from dialtally.streaming import billing, calls, catalog, executions
from dialtally.streaming.execution_rate import (
    EXECUTION_RATE,
    SEEN_IDS,
    read_execution_rate,
)
from tests.faults import stop_at_first_commit
from tests.rows import (
    answered,
    make_arrow_table,
    call,
    call_bill,
    make_df,
    poll,
    sms_bill,
    sorted_tuples,
    utc,
)
from tests.work import max_task_shuffle_read_rows


@pytest.fixture
def inbox(spark, tmp_path):
    return Tables(spark, str(tmp_path / "inbox"))


@pytest.fixture
def deliver(spark, inbox, tmp_path):
    """Return a helper that adds one file per table, restarts the job and waits for it to finish."""
    store = Store(spark, str(tmp_path / "store"), fold_at=3)
    file_ids = count()

    def write_and_run(job, **tables):
        for name, records in tables.items():
            folder = tmp_path / "inbox" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, records), folder / f"{next(file_ids)}.parquet"
            )
        job(inbox, store).awaitTermination()
        return store.current()

    return write_and_run


@pytest.mark.parametrize("after", [False, True])
def test_late_calls_update_their_event_hour_and_replay_is_idempotent(deliver, after):
    old_call = call(start="2024-01-05 15:00:00")
    new_call = call(start="2024-05-22 09:00:00")
    deliver(catalog.hourly_rollup, call_sessions=[old_call, new_call])
    with stop_at_first_commit(after=after):
        deliver(catalog.hourly_rollup, call_sessions=[old_call])
    snapshot = deliver(
        catalog.hourly_rollup, call_sessions=[old_call, call(stored=None)]
    )
    rollup_df = calls.read_hourly_rollup(snapshot)
    assert sorted_tuples(rollup_df, "call_hour", "total") == [(0, 1), (15, 3), (9, 1)]


@pytest.mark.parametrize("after", [False, True])
def test_duplicate_and_malformed_messages_are_not_counted(deliver, after):
    # Synthetic payloads; one is deliberately truncated.
    first, second = (
        (message_id, "acme", '{"created_at": "2024-05-22"}') for message_id in (1, 2)
    )
    deliver(catalog.feed_rollup, session_feed=[first, first, (3, "acme", '{"created_')])
    with stop_at_first_commit(after=after):
        deliver(catalog.feed_rollup, session_feed=[first, second])
    snapshot = deliver(catalog.feed_rollup, session_feed=[second, first])
    assert sorted_tuples(calls.read_feed_hours(snapshot), "total") == [(2,)]


def test_messages_are_deduplicated_across_vocabulary_changes(inbox, deliver):
    payload = '{"created_at": "2024-05-22", "model_data": {"disposition_code": "PTP"}}'
    deliver(catalog.feed_rollup, session_feed=[(1, "acme", payload)])
    inbox.vocabulary = Vocabulary({})
    snapshot = deliver(
        catalog.feed_rollup, session_feed=[(1, "acme", payload), (2, "acme", payload)]
    )
    assert sorted_tuples(
        calls.read_feed_hours(snapshot), "total", "positive", "other"
    ) == [(2, 1, 1)]


def test_duration_overflow_does_not_fail_the_stream(deliver):
    payload = (
        '{"created_at": "2024-05-22", "call_info": {"Duration": 9000000000000000000}}'
    )
    snapshot = deliver(
        catalog.feed_rollup, session_feed=[(1, "acme", payload), (2, "acme", payload)]
    )
    assert sorted_tuples(calls.read_feed_hours(snapshot), "total", "duration_sec") == [
        (2, None)
    ]


def test_scorecard_is_republished_after_each_batch(spark, inbox, deliver):
    inbox.given["stored_rollup"] = make_df(
        spark, "stored_rollup", [{"tenant": "acme", "total": "3"}]
    )
    inbox.given["call_checkpoints"] = make_df(
        spark, "call_checkpoints", [("acme", utc("2024-05-21"), None)]
    )
    batch = [
        answered(stored=timestamp) for timestamp in (None, "2024-05-21", "2024-05-22")
    ]
    snapshot = deliver(catalog.company_scorecard, call_sessions=batch)
    assert sorted_tuples(snapshot.read(calls.SCORECARD), "total", "conn_pct") == [
        (4, 25)
    ]
    snapshot = deliver(
        catalog.company_scorecard, call_sessions=[call("new", stored=None)]
    )
    assert sorted_tuples(snapshot.read(calls.SCORECARD), "tenant", "total") == [
        ("acme", 4),
        ("new", 1),
    ]


def test_call_and_sms_billing_documents_are_aggregated_by_day(deliver):
    call_bills = [
        call_bill("acme", "2023-01-01", cost="0.25"),
        call_bill("acme", (2024, 2, 30)),
    ]
    deliver(catalog.billing_ledger, call_billing=call_bills, sms_billing=[])
    sms_bills = [
        sms_bill("acme", "2023-01-01", cost=cost, production_cost="2")
        for cost in (None, "0")
    ]
    snapshot = deliver(
        catalog.billing_ledger, call_billing=call_bills, sms_billing=sms_bills
    )
    ledger_df = billing.read_ledger(snapshot)
    assert sorted_tuples(ledger_df, "channel", "cost", "documents") == [
        ("call", 0.5, 2),
        ("sms", 2, 2),
    ]


def test_future_dated_execution_is_emitted_once_when_polled_months_apart(deliver):
    initial_polls = [
        poll("acme", "future", "2024-12-01", polled="2024-01-01"),
        poll("acme", "too-late", "2024-01-01", polled="2024-01-04"),
        poll("acme", "undated", None, polled="2024-01-04"),
    ]
    deliver(catalog.new_executions, executions=initial_polls)
    deliver(catalog.new_executions, executions=[poll("other", "future", "2024-05-22")])
    snapshot = deliver(
        catalog.new_executions, executions=[poll("acme", "future", "2024-12-01")]
    )
    emitted_df = snapshot.read(executions.NEW_EXECUTIONS)
    assert sorted_tuples(emitted_df) == [("acme", "future"), ("other", "future")]


@pytest.mark.parametrize(
    ("remember", "emissions"), [("1 day", 1), ("1 millisecond", 2)]
)
def test_execution_deduplication_state_expires_only_after_ttl(
    deliver, remember, emissions
):
    job = partial(catalog.new_executions, remember=remember)
    for execution_id in ("repeated", "other", "repeated"):
        snapshot = deliver(
            job, executions=[poll("acme", execution_id, "2024-05-22")] * 2
        )
    emission_counts = Counter(
        sorted_tuples(snapshot.read(executions.NEW_EXECUTIONS), "execution_id")
    )
    assert emission_counts == {("repeated",): emissions, ("other",): 1}


def test_progress_matches_brute_force_join_regardless_of_arrival_order(deliver):
    rng = Random(3)

    def make_random_row(factory):
        timestamp = f"2024-05-{rng.randint(1, 20):02} {rng.choice(['00', '12'])}:00"
        return factory(rng.choice("ab"), rng.choice(["e1", "e2", "e3"]), timestamp)

    polls = [make_random_row(poll) for _ in range(20)]
    sessions = [make_random_row(call) for _ in range(300)]
    for batch_index in range(5):
        snapshot = deliver(
            catalog.execution_progress,
            executions=polls[: 5 * batch_index],
            call_sessions=sessions[75 * batch_index : 75 * batch_index + 75],
        )

    def matches(session, poll_row):
        age = session["created_at"] - poll_row["created_at"]
        keys_match = all(
            session[key] == poll_row[key] for key in ("tenant", "execution_id")
        )
        return keys_match and timedelta(0) <= age < timedelta(hours=72)

    matched = [s for s in sessions if any(matches(s, poll_row) for poll_row in polls)]
    expected = Counter(
        (session["tenant"], session["execution_id"]) for session in matched
    )
    progress = sorted_tuples(
        executions.read_progress(snapshot), "tenant", "execution_id", "total"
    )
    assert {row[:2]: row[2] for row in progress} == expected


def test_rate_state_evicts_closed_hours_but_retains_future_dated_executions(deliver):
    queries, state_row_counts = [], []

    def start_query(inbox, store):
        queries.append(catalog.execution_rate(inbox, store))
        return queries[-1]

    for day in (1, 5, 9):
        now = f"2024-05-0{day} 10:30"
        polls = [poll("acme", f"e{day}-{i}", now, now) for i in range(50)] * 2
        polls += [
            poll("acme", "ahead", "2030-01-01", now),
            poll("acme", "late", "2024-01-01", now),
        ]
        snapshot = deliver(start_query, executions=polls)
        state_row_counts.append(queries[-1].lastProgress.stateOperators[0].numRowsTotal)
    # State holds the 50 executions from the latest poll plus the future-dated one.
    assert state_row_counts == [51] * 3
    assert max(sorted_tuples(snapshot.read(SEEN_IDS)))[1] == 51
    rate_df = read_execution_rate(snapshot)
    assert sorted_tuples(rate_df, "executions", "closed") == [
        (1, False),
        (50, False),
        (50, True),
        (50, True),
    ]


@pytest.mark.parametrize(
    ("last_poll", "closed"), [("10:59:59.999999", False), ("11:00", True)]
)
def test_hourly_window_closes_exactly_at_window_end_plus_lookback(
    deliver, last_poll, closed
):
    first_batch = [poll("acme", "e1", "2024-05-01 10:00", "2024-05-01 10:00")]
    with stop_at_first_commit(after=closed):
        deliver(catalog.execution_rate, executions=first_batch)
    last_batch = [poll("acme", "e2", None, f"2024-05-04 {last_poll}")]
    rate_df = read_execution_rate(
        deliver(catalog.execution_rate, executions=last_batch)
    )
    window_start = utc("2024-05-01 10:00").timestamp()
    assert sorted_tuples(
        rate_df, "unix_seconds(hour_start)", "executions", "closed"
    ) == [(window_start, 1, closed)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (catalog.execution_rate, EXECUTION_RATE),
        (partial(catalog.new_executions, remember="1 day"), executions.NEW_EXECUTIONS),
    ],
)
def test_heavily_duplicated_execution_does_not_cause_shuffle_skew(
    spark, inbox, store, job, table
):
    poll_df = make_df(spark, "executions", [poll("acme", "e1", "2024-05-22")])
    duplicates_df = poll_df.withColumn(
        "copy", F.expr("explode(sequence(1, 1000000))")
    ).drop("copy")
    duplicates_df.write.parquet(f"{inbox.folder}/executions.parquet")
    query = job(inbox, store)
    query.awaitTermination()
    assert store.current().read(table).count() == 1
    assert 0 < max_task_shuffle_read_rows(spark, str(query.runId)) < 400_000
