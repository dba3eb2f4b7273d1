"""Detect reruns of steps that have already completed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from dialtally.functions.clock import as_utc
from dialtally.sinks.store import Snapshot


@dataclass(frozen=True)
class RunMarker:
    """The time of the last run that completed a step, stored in the step's commit metadata."""

    note: str

    def last(self, snapshot: Snapshot) -> datetime | None:
        """Return the last completed run's time, or ``None`` if the step has never completed."""
        return (
            datetime.fromisoformat(snapshot.notes[self.note])
            if self.note in snapshot.notes
            else None
        )

    def reached(self, snapshot: Snapshot, run_time: datetime) -> bool:
        """Return whether this run, or a later one, has completed the step."""
        last_run_time = self.last(snapshot)
        return last_run_time is not None and last_run_time >= as_utc(run_time)

    def commit(self, snapshot: Snapshot, run_time: datetime) -> Snapshot:
        """Commit the step's tables together with the run marker."""
        return snapshot.commit(**{self.note: as_utc(run_time).isoformat()})
