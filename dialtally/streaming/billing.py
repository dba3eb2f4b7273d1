"""Incremental updates to the daily ledger from streams of call and SMS billing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators.ledger import union_charges, build_daily_ledger
from dialtally.sinks.store import Snapshot, Store
from dialtally.streaming.batches import commit_batches

STREAMED_LEDGER = "streamed_ledger"


def start_ledger(
    call_billing: DataFrame,
    sms_billing: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate documents with a valid date by day, however late; see :func:`read_ledger`."""

    def write_batch(snapshot: Snapshot, charges: DataFrame) -> Snapshot:
        return snapshot.add(
            STREAMED_LEDGER, _aggregate_by_day(charges), _aggregate_by_day
        )

    return commit_batches(
        union_charges(call_billing, sms_billing), store, write_batch, every
    )


def read_ledger(snapshot: Snapshot) -> DataFrame:
    """Read the streamed ledger, including each day's ``documents`` count."""
    return snapshot.read_merged(STREAMED_LEDGER, _aggregate_by_day)


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    return build_daily_ledger(rows, "documents")
