"""Validate raw JSON call documents and store them as typed sessions."""

from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.session_feed import parse_messages
from dialtally.sources.tables import Tables

SESSIONS = "sessions"
REJECTED = "rejected"


def ingest_feed(source: Tables, store: Store) -> Snapshot:
    """Deduplicate messages, writing valid ones to ``sessions`` and the rest to ``rejected``.

    The sessions have every column of ``call_sessions``, so any job can use them as input.
    """
    messages = parse_messages(source["session_feed"]).distinct().persist()
    try:
        sessions = messages.where("status = 'ok'").withColumnRenamed(
            "message_id", "session_id"
        )
        rejected = messages.where("status <> 'ok'")
        return (
            store.current().write(SESSIONS, sessions).write(REJECTED, rejected).commit()
        )
    finally:
        messages.unpersist()
