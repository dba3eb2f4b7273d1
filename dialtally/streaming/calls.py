"""Streaming aggregation of call counters.

Calls may arrive weeks late and none may be dropped, so there is no watermark. Instead of holding
every hour in streaming state, each batch adds its partial aggregates to the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators.dashboard import build_scorecard
from dialtally.operators.rollup import (
    CALL_HOUR_KEYS,
    COUNTERS,
    STORED_SECONDS_TYPE,
    hourly_rollup,
    sum_counters,
    with_integer_seconds,
    with_decimal_seconds,
)
from dialtally.operators.scaling import spread_join
from dialtally.operators.sessions import (
    CALL_KEYS,
    clean_calls,
    flatten,
    parse_measured_calls,
    with_outcome,
    with_usage,
)
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.session_feed import select_valid_sessions, parse_messages
from dialtally.streaming.batches import commit_batches, deduplicate_stream
from dialtally.vocabulary import Vocabulary

HOURLY_ROLLUP = "hourly_rollup"
FEED_HOURS = "feed_hours"
TENANT_COUNTERS = "tenant_counters"
SCORECARD = "scorecard"


def start_hourly_rollup(
    sessions: DataFrame, vocabulary: Vocabulary, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the hourly rollup of a stream of sessions; see :func:`read_hourly_rollup`."""

    def write_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        batch_rollup = hourly_rollup(clean_calls(batch_df, vocabulary))
        return snapshot.add(HOURLY_ROLLUP, batch_rollup, hourly_rollup)

    return commit_batches(sessions, store, write_batch, every)


def read_hourly_rollup(snapshot: Snapshot) -> DataFrame:
    """Read the streamed rollup, merged to one row per key."""
    return snapshot.read_merged(HOURLY_ROLLUP, hourly_rollup)


def start_feed_hours(
    feed: DataFrame,
    vocabulary: Vocabulary,
    store: Store,
    every: str | None = None,
    remember: str | None = None,
) -> StreamingQuery:
    """Deduplicate raw JSON messages and aggregate them by tenant and hour, skipping invalid ones.

    Outcomes are classified after deduplication, so a vocabulary change cannot make a redelivered
    message look new. See :func:`deduplicate_stream` for ``remember``.
    """
    calls = with_usage(
        flatten(select_valid_sessions(parse_messages(feed))), lenient=True
    )
    value_columns = ("total", "connected", "duration_sec", "disposition_code")
    unique_calls = deduplicate_stream(
        calls.select("session_id", "tenant", *CALL_HOUR_KEYS, *value_columns), remember
    )

    def write_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        # Summing extreme durations could overflow 64 bits, and no payload may fail the stream.
        decimal_df = with_decimal_seconds(batch_df)
        return snapshot.add(
            FEED_HOURS,
            _aggregate_by_tenant_hour(with_outcome(decimal_df, vocabulary)),
            _aggregate_by_tenant_hour,
        )

    return commit_batches(unique_calls, store, write_batch, every)


def read_feed_hours(snapshot: Snapshot) -> DataFrame:
    """Read the feed's counters by tenant and hour. Durations that overflow 64 bits become null."""
    return with_integer_seconds(
        snapshot.read_merged(FEED_HOURS, _aggregate_by_tenant_hour)
    )


def start_scorecard(
    sessions: DataFrame,
    vocabulary: Vocabulary,
    stored_rollup: DataFrame,
    checkpoints: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Republish the ``scorecard`` table after each batch, starting from a stored rollup.

    That rollup already holds a tenant's calls up to its checkpoint, so only later ones are added.
    """
    checkpoint_times = checkpoints.select("tenant", "last_time")

    def write_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        new_calls = spread_join(
            batch_df, checkpoint_times, ["tenant"], "left", spread_by=CALL_KEYS
        ).where("last_time IS NULL OR created_at > last_time")
        batch_totals = sum_counters(new_calls, "tenant").withColumn(
            "duration_sec", F.expr(f"CAST(duration_sec AS {STORED_SECONDS_TYPE})")
        )
        return _write_scorecard(
            snapshot, snapshot.read(TENANT_COUNTERS).unionByName(batch_totals)
        )

    snapshot = store.current()
    if TENANT_COUNTERS not in snapshot:
        _write_scorecard(snapshot, stored_rollup).commit()
    calls = parse_measured_calls(sessions, vocabulary).select(
        "tenant", *CALL_KEYS, *COUNTERS
    )
    return commit_batches(calls, store, write_batch, every)


def _aggregate_by_tenant_hour(rows: DataFrame) -> DataFrame:
    return sum_counters(rows, "tenant", *CALL_HOUR_KEYS)


def _write_scorecard(snapshot: Snapshot, rows: DataFrame) -> Snapshot:
    snapshot = snapshot.write(TENANT_COUNTERS, sum_counters(rows, "tenant"))
    return snapshot.write(SCORECARD, build_scorecard(snapshot.read(TENANT_COUNTERS)))
