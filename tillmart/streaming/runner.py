"""Start streaming queries that apply each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillmart.session import preferred_settings
from tillmart.sources.store import TableStore

# Per-order state outgrows the heap, so keep it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_checkpointed_writer(
    stream: DataFrame, target: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``target`` and resumes from that checkpoint.

    If ``every`` is a trigger interval, such as "1 minute", the query runs until stopped. Otherwise
    it processes the available data and terminates, which suits scheduled runs.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{target.rstrip('/')}/_progress"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch_stream(
    stream: DataFrame,
    target: str,
    start: Callable[[TableStore], object],
    apply_batch: Callable[[TableStore, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to the tables at ``target`` and commit them atomically.

    ``start`` creates the tables for a new target. After a restart, Spark replays any batch not yet
    committed to its checkpoint. The batch id is published with the tables, so a batch that was
    already applied is detected and skipped.
    """
    spark = stream.sparkSession
    initial_store = TableStore(spark, target)
    if not initial_store.version:
        start(initial_store)
        initial_store.publish()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, target)
        batch_key = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if store.notes.get("last_batch") == batch_key:
            # The batch must still be evaluated for Spark's state store to advance.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(store, batch)
        store.publish(last_batch=batch_key)

    with preferred_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        return (
            create_checkpointed_writer(stream, target, every)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def start_upsert_stream(
    stream: DataFrame,
    target: str,
    table: str,
    key: Sequence[str],
    every: str | None = None,
    remove_if: Column | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest row per key into ``table``.

    Within a batch, rows that share a key must be exact duplicates.
    """
    return start_foreach_batch_stream(
        stream,
        target,
        start=lambda store: store.create(table, stream.schema),
        apply_batch=lambda store, batch: store.upsert(
            table, batch.distinct(), key, remove_if
        ),
        every=every,
    )
