"""Incremental refresh of an hourly rollup based only on arrival time.

Each run processes calls stored after the previous run and up to its own run time. These windows
are contiguous and non-overlapping, so unlike an execution-based refresh it cannot skip or
double-count a call. When reading an archive, a run also processes late-arriving calls that belong
to earlier windows but were loaded since the previous run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import timestamp_literal, utc_date
from dialtally.operators.increments import is_stored_by
from dialtally.operators.rollup import CALL_HOUR_KEYS, COUNTERS, sum_counters
from dialtally.operators.sessions import parse_measured_calls
from dialtally.plans.runs import RunMarker
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.archive import ArchivedTable
from dialtally.sources.tables import Tables

TENANT_HOURS = "tenant_hours"
ARRIVALS_COUNTED_MARKER = RunMarker("arrivals_counted_at")


def refresh_by_arrival(source: Tables, state: Store, run_time: datetime) -> Snapshot:
    """Add all tenants' new calls to the rollup. The first run includes calls with no timestamp.

    Counters and progress are committed atomically, and rerunning a committed run is a no-op.
    """
    snapshot = state.current()
    if ARRIVALS_COUNTED_MARKER.reached(snapshot, run_time):
        return snapshot
    archived = source.archived("call_sessions")
    sessions = archived.rows() if archived else source["call_sessions"]
    if watermark := ARRIVALS_COUNTED_MARKER.last(snapshot):
        sessions = sessions.where(F.col("created_at") > timestamp_literal(watermark))
        if archived:
            sessions = archived.since(sessions, utc_date(timestamp_literal(watermark)))
            sessions = sessions.unionByName(
                _read_unprocessed_calls(archived, snapshot).where(
                    is_stored_by(watermark)
                )
            )
    calls = parse_measured_calls(
        sessions.where(is_stored_by(run_time)), source.vocabulary
    )
    hourly_counts = sum_counters(calls, "tenant", *CALL_HOUR_KEYS).withColumn(
        "runs", F.lit(1)
    )
    offset = archived and {"archive": archived.identity, "load": archived.last_load}
    snapshot = snapshot.noting(arrivals_seen=offset)
    return ARRIVALS_COUNTED_MARKER.commit(
        snapshot.add(TENANT_HOURS, hourly_counts, _merge), run_time
    )


def read_tenant_hours(snapshot: Snapshot) -> DataFrame:
    """Read counters by tenant and hour, with the number of ``runs`` contributing to each row."""
    return snapshot.read_merged(TENANT_HOURS, _merge)


def _read_unprocessed_calls(archived: ArchivedTable, snapshot: Snapshot) -> DataFrame:
    """Read calls loaded since the previous run, or no rows if that run did not use this archive."""
    offset = snapshot.notes.get("arrivals_seen")
    is_same_archive = offset and offset["archive"] == archived.identity
    return archived.rows(
        after_load=offset["load"] if is_same_archive else archived.last_load
    )


def _merge(increments: DataFrame) -> DataFrame:
    merged = sum_counters(
        increments, "tenant", *CALL_HOUR_KEYS, counters=(*COUNTERS, "runs")
    )
    return merged.withColumn("runs", F.expr("int(runs)"))
