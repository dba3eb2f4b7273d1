"""Following executions, the batches in which calls are placed, as polls report them."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators.checkpoints import EXECUTION_KEYS
from dialtally.operators.increments import LOOKBACK
from dialtally.operators.scaling import find_hot_keys, salted_join, sum_columns
from dialtally.operators.sessions import parse_measured_calls
from dialtally.sinks.store import Snapshot, Store
from dialtally.streaming.batches import commit_batches, deduplicate_stream
from dialtally.vocabulary import Vocabulary

NEW_EXECUTIONS = "new_executions"
PROGRESS = "progress"
WINDOWS = "windows"
PENDING_CALLS = "waiting"

TRACKING_WINDOW = timedelta(hours=72)

_COUNTER_COLUMNS = ("total", "connected", "positive")
_SLOT_KEYS = (*EXECUTION_KEYS, "slot")


def start_new_executions(
    polls: DataFrame,
    store: Store,
    every: str | None = None,
    lookback: timedelta = LOOKBACK,
    remember: str | None = None,
) -> StreamingQuery:
    """Append an execution to ``new_executions`` when a poll first sees it within the lookback.

    Sightings may disagree about the creation time, so the lookback does not tell when an id can be
    forgotten. See :func:`first_sightings` for ``remember``.
    """
    age = F.unix_micros("polled_at") - F.unix_micros("created_at")
    timely = polls.where(age < _to_micros(lookback)).select(*EXECUTION_KEYS)

    def write(saved: Snapshot, batch: DataFrame) -> Snapshot:
        return saved.add(NEW_EXECUTIONS, batch)

    return commit_batches(deduplicate_stream(timely, remember), store, write, every)


def start_progress(
    polls: DataFrame,
    sessions: DataFrame,
    vocabulary: Vocabulary,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Count the calls stored in each execution's first 72 hours; see :func:`read_progress`.

    Either side may come first by any margin, so a stream-stream join would keep every call in state
    for ever, all calls of an execution under one key. Here only calls that match nothing yet are
    kept, in the ``waiting`` table, and each is counted in the batch that brings its first match.
    """
    dated = "execution_id IS NOT NULL AND created_at IS NOT NULL"
    windows = polls.where(dated).selectExpr(
        *EXECUTION_KEYS, "unix_micros(created_at) AS opens"
    )
    calls = parse_measured_calls(sessions.where(dated), vocabulary).selectExpr(
        *EXECUTION_KEYS, "unix_micros(created_at) AS stored", *_COUNTER_COLUMNS
    )
    moment = "ifnull(opens, stored)"
    length = _to_micros(TRACKING_WINDOW)
    both = windows.unionByName(calls, allowMissingColumns=True).selectExpr(
        "*", f"({moment} - pmod({moment}, {length})) DIV {length} AS slot"
    )
    return commit_batches(both, store, _write_progress, every)


def read_progress(saved: Snapshot) -> DataFrame:
    """One row per execution with matching calls."""
    return saved.read_merged(PROGRESS, _aggregate_by_execution).selectExpr(
        *EXECUTION_KEYS,
        *_COUNTER_COLUMNS,
        "timestamp_micros(stored) AS last_session_at",
    )


def _write_progress(saved: Snapshot, arrivals: DataFrame) -> Snapshot:
    batch = (
        arrivals.groupBy(*EXECUTION_KEYS, "slot", "opens", "stored")
        .agg(*sum_columns(*_COUNTER_COLUMNS))
        .persist()
    )
    try:
        calls = batch.where("stored IS NOT NULL").drop("opens")
        opened = _build_window_slots(batch.where("opens IS NOT NULL"))
        # There are 122 slots to a year. Stored rows of the others are skipped by file statistics.
        slots = batch.selectExpr("collect_set(slot)").first()[0]
        touched = F.col("slot").isin(sorted({*slots, *(slot + 1 for slot in slots)}))
        match = partial(_join_calls_to_windows, hot=find_hot_keys(calls, _SLOT_KEYS))

        changed = saved.add(WINDOWS, opened, _merge_slots)
        windows = changed.read(WINDOWS)
        counted = match(calls, windows.where(touched))
        if PENDING_CALLS in saved:
            # A waiting call that lies in an earlier window was counted when that window came.
            waiting = saved.read(PENDING_CALLS).where(touched)
            rematch = partial(
                _join_calls_to_windows, hot=find_hot_keys(waiting, _SLOT_KEYS)
            )
            earlier = saved.read(WINDOWS).where(touched)
            counted = counted.unionByName(
                rematch(rematch(waiting, opened), earlier, "left_anti")
            )
        unmatched = match(calls, windows.where(touched), "left_anti")

        def still_waiting(folded: DataFrame) -> DataFrame:
            return _join_calls_to_windows(
                folded, windows, "left_anti"
            ).sortWithinPartitions("slot")

        return changed.together(
            lambda before: before.add(
                PROGRESS, _aggregate_by_execution(counted), _aggregate_by_execution
            ),
            lambda before: before.add(PENDING_CALLS, unmatched, still_waiting),
        )
    finally:
        batch.unpersist()


def _build_window_slots(sightings: DataFrame) -> DataFrame:
    """The windows that sightings open, as one row per execution and slot of a window's length.

    A window covers the end of one slot and the start of the next. So two times describe a slot,
    however many different creation times the polls report.
    """
    pieces = sightings.selectExpr(
        *EXECUTION_KEYS,
        f"""stack(2, slot, opens, NULL, slot + 1, NULL, opens + {_to_micros(TRACKING_WINDOW)})
            AS (slot, open_from, open_until)""",
    )
    return _merge_slots(pieces)


def _merge_slots(pieces: DataFrame) -> DataFrame:
    merged = pieces.groupBy(*_SLOT_KEYS).agg(
        F.expr("min(open_from) AS open_from"), F.expr("max(open_until) AS open_until")
    )
    return merged.sortWithinPartitions("slot")


def _join_calls_to_windows(
    calls: DataFrame,
    windows: DataFrame,
    how: str = "left_semi",
    hot: dict[int, float] | None = None,
) -> DataFrame:
    inside = "stored >= open_from OR stored < open_until"
    return salted_join(
        calls, windows, _SLOT_KEYS, how, spread_by=["stored"], condition=inside, hot=hot
    )


def _aggregate_by_execution(calls: DataFrame) -> DataFrame:
    return calls.groupBy(*EXECUTION_KEYS).agg(
        *sum_columns(*_COUNTER_COLUMNS), F.expr("max(stored) AS stored")
    )


def _to_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)
