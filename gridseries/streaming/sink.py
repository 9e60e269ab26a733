"""Exactly-once streaming sink backed by a store."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from gridseries.storage.store import Store, Table
from gridseries.storage.workspace import scratch_scope


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    transform_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    interval: str | None = None,
) -> None:
    """Commit each micro-batch to the store, using ``transform_batch`` to produce the rows for each table.

    Without ``interval``, process all available input and return. With a trigger interval such as ``"1 minute"``, run
    until stopped. The checkpoint is kept in the store's directory so that the two always stay paired.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if store.has(label):
            # The query stopped between the store's commit and Spark's. Rerun the batch to advance the streaming state.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope(store.spark):
                store.commit(label, **transform_batch(batch))

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{store.folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(commit_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate: DataFrame, keys: Sequence[str], folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert a streaming aggregate into a store by key and return the stored rows."""
    store = Store(
        aggregate.sparkSession,
        folder,
        {"rows": Table(aggregate.schema.toNullable().toDDL(), tuple(keys))},
    )
    write_stream_to_store(aggregate, store, lambda batch: {"rows": batch}, interval)
    return store.read("rows")
