"""Exactly-once micro-batch commits and stream deduplication."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dialtally.operators.scaling import get_salt_count
from dialtally.sinks.store import Snapshot, Store

BatchWriter = Callable[[Snapshot, DataFrame], Snapshot]

# The first foreachBatch call starts the Py4J callback server, and two threads could race to do so.
_FIRST_CALLBACK_LOCK = Lock()


def commit_batches(
    stream: DataFrame, store: Store, write_batch: BatchWriter, every: str | None = None
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and commits the result.

    Each commit records the batch ID, so replaying a batch after a restart is idempotent. The
    streaming checkpoint is kept in the store's folder, so a store supports only one stream. With
    ``every`` set to a trigger interval such as ``"5 minutes"`` the query keeps running; otherwise
    it stops after processing all available input.
    """
    snapshot = store.current()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        if batch_id > snapshot.notes.get("batch_id", -1):
            snapshot = write_batch(snapshot, batch_df).commit(batch_id=batch_id)
        else:
            # Stateful operators save their state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _FIRST_CALLBACK_LOCK:
        writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.trigger(**trigger).start(checkpointLocation=f"{store.folder}/stream")


def deduplicate_stream(stream: DataFrame, remember: str | None = None) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    By default state never expires, so duplicates may arrive arbitrarily late. Streaming
    ``dropDuplicates`` would send every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. The aggregation emits every row that a batch updated; the new
    ones are those whose minimum and maximum batch times are equal.

    If duplicates only occur within a known interval, such as ``"30 days"``, pass it as
    ``remember``. Each row's state then expires that long after arrival, which bounds the state
    size. To limit skew, this mode deduplicates in two stages: first with a salt, then without.
    """
    timestamped_df = stream.withColumn("batch_time", F.current_timestamp())
    if remember:
        salted_df = timestamped_df.withColumn(
            "salt", F.floor(F.rand(seed=0) * get_salt_count(stream))
        )
        return (
            salted_df.withWatermark("batch_time", remember)
            .dropDuplicatesWithinWatermark([*stream.columns, "salt"])
            .dropDuplicatesWithinWatermark(stream.columns)
            .select(stream.columns)
        )
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
