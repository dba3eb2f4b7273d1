"""Registry of streaming jobs, each connected to its source tables."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from dialtally.sinks.store import Store
from dialtally.sources.rollup_csv import parse_rollup_rows
from dialtally.sources.tables import Tables
from dialtally.streaming import billing, calls, executions
from dialtally.streaming.execution_rate import start_execution_rate


def hourly_rollup(
    source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the hourly rollup of ``call_sessions``."""
    sessions = source.stream("call_sessions")
    return calls.start_hourly_rollup(sessions, source.vocabulary, store, every)


def feed_rollup(
    source: Tables, store: Store, every: str | None = None, remember: str | None = None
) -> StreamingQuery:
    """Aggregate ``session_feed`` into counters by tenant and hour."""
    feed = source.stream("session_feed")
    return calls.start_feed_hours(feed, source.vocabulary, store, every, remember)


def company_scorecard(
    source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain per-tenant metrics from ``stored_rollup`` and calls after ``call_checkpoints``."""
    history = parse_rollup_rows(source.optional("stored_rollup"))
    sessions = source.stream("call_sessions")
    checkpoints = source.optional("call_checkpoints")
    return calls.start_scorecard(
        sessions, source.vocabulary, history, checkpoints, store, every
    )


def billing_ledger(
    source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily ledger from ``call_billing`` and ``sms_billing``."""
    call_billing = source.stream("call_billing")
    sms_billing = source.stream("sms_billing")
    return billing.start_ledger(call_billing, sms_billing, store, every)


def new_executions(
    source: Tables, store: Store, every: str | None = None, remember: str | None = None
) -> StreamingQuery:
    """Record the distinct ``executions`` polled within the lookback window."""
    polls = source.stream("executions")
    return executions.start_new_executions(polls, store, every, remember=remember)


def execution_progress(
    source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count the ``call_sessions`` in the first three days of each of the ``executions``."""
    polls = source.stream("executions")
    sessions = source.stream("call_sessions")
    return executions.start_progress(polls, sessions, source.vocabulary, store, every)


def execution_rate(
    source: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count new ``executions`` per tenant and hour."""
    return start_execution_rate(source.stream("executions"), store, every)


STREAMS = {
    "hourly_rollup": hourly_rollup,
    "feed_rollup": feed_rollup,
    "company_scorecard": company_scorecard,
    "billing_ledger": billing_ledger,
    "new_executions": new_executions,
    "execution_progress": execution_progress,
    "execution_rate": execution_rate,
}

# Streams that deduplicate their input and accept ``remember`` as the state retention interval.
DEDUPLICATED_STREAMS = ("feed_rollup", "new_executions")
