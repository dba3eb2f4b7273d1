"""Hourly counts of each tenant's new executions, with bounded streaming state.

An execution stays in state, keyed by its creation hour, until no poll can report that hour any
more. Creation times cannot drive the watermark, since a future timestamp would close every hour.
Instead, poll times form a second, heartbeat stream that marks which hours are closed, and Spark
uses the minimum of the two watermarks. Duplicates are combined map-side, which avoids hot keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators.checkpoints import EXECUTION_KEYS
from dialtally.operators.increments import LOOKBACK
from dialtally.operators.rollup import sum_counters
from dialtally.sinks.store import Snapshot, Store
from dialtally.streaming.batches import commit_batches, deduplicate_stream

EXECUTION_RATE = "execution_rate"
# Table that records the number of IDs still in streaming state after each batch.
SEEN_IDS = "remembered_ids"

_MICROSECOND = timedelta(microseconds=1)
_HOUR_MICROS = timedelta(hours=1) // _MICROSECOND
# Spark's watermark starts in 1970, so timestamps in the stream are shifted forward by 2,000 years.
_EPOCH_OFFSET_MICROS = 2_000 * 366 * 24 * _HOUR_MICROS


def start_execution_rate(
    polls: DataFrame,
    store: Store,
    every: str | None = None,
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Count the executions polled within the lookback window; see :func:`read_execution_rate`.

    Polls must arrive in order across batches. Events for a closed hour are dropped.
    """
    polls = polls.selectExpr(
        *EXECUTION_KEYS,
        "unix_micros(created_at) AS created",
        f"unix_micros(polled_at) - {lookback // _MICROSECOND} AS horizon",
    )
    heartbeats = polls.selectExpr(f"{_hour_start_expr('horizon')} AS hour_end")
    # An event outside the lookback becomes a heartbeat, so this side's watermark never lags.
    events = polls.selectExpr(
        *(f"if(created > horizon, {name}, NULL) AS {name}" for name in EXECUTION_KEYS),
        f"{_hour_start_expr(f'if(created > horizon, created + {_HOUR_MICROS}, horizon)')} AS hour_end",
    )
    events, heartbeats = (
        df.withWatermark("hour_end", "0 seconds") for df in (events, heartbeats)
    )
    combined_df = events.unionByName(heartbeats, allowMissingColumns=True)
    return commit_batches(deduplicate_stream(combined_df), store, _write_counts, every)


def read_execution_rate(saved: Snapshot) -> DataFrame:
    """Read the count of distinct ``executions`` per tenant and UTC hour, with a ``closed`` flag."""
    return saved.read_merged(EXECUTION_RATE, _aggregate_by_hour).selectExpr(
        "tenant",
        f"timestamp_micros(hour_end - {_HOUR_MICROS}) AS hour_start",
        "executions",
        f"hour_end <= {_get_watermark(saved)} AS closed",
    )


def _write_counts(saved: Snapshot, new: DataFrame) -> Snapshot:
    rows = new.selectExpr(
        "tenant", f"unix_micros(hour_end) - {_EPOCH_OFFSET_MICROS} AS hour_end"
    )
    counts = _aggregate_by_hour(rows.withColumn("executions", F.lit(1))).persist()
    try:
        previous_watermark = _get_watermark(saved)
        heartbeats = counts.where("tenant IS NULL")
        [watermark] = heartbeats.selectExpr(
            f"greatest(max(hour_end), {previous_watermark})"
        ).first()
        saved = saved.add(
            EXECUTION_RATE, counts.where("tenant IS NOT NULL"), _aggregate_by_hour
        )
    finally:
        counts.unpersist()
    # Spark evicts an hour's state one batch after the hour closes.
    retained_counts = saved.read(EXECUTION_RATE).where(
        F.col("hour_end") > previous_watermark
    )
    state_metrics = retained_counts.selectExpr(
        f"{saved.version} AS batch", "ifnull(sum(executions), 0) AS ids"
    )
    return saved.add(SEEN_IDS, state_metrics).noting(closed_until=watermark)


def _get_watermark(saved: Snapshot) -> int:
    """Return the watermark in epoch microseconds. Hours ending at or before it are closed."""
    return saved.notes.get("closed_until", -(2**62))


def _hour_start_expr(micros_expr: str) -> str:
    return f"timestamp_micros({micros_expr} - pmod({micros_expr}, {_HOUR_MICROS}) + {_EPOCH_OFFSET_MICROS})"


def _aggregate_by_hour(rows: DataFrame) -> DataFrame:
    hourly_counts = sum_counters(rows, "tenant", "hour_end", counters=["executions"])
    return hourly_counts.sortWithinPartitions("hour_end")
