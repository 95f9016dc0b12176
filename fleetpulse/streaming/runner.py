"""Run streaming queries that write to a store, with one transaction per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.jobs.upkeep import compact
from fleetpulse.sources.manifest import Load
from fleetpulse.sources.store import Store, Transaction

# Callback that processes one micro-batch within a transaction.
Step = Callable[[Transaction, DataFrame], object]

# Each micro-batch adds a directory to every table it appends to, so streams compact those tables periodically.
BATCHES_PER_COMPACTION = 60


def start_stream(
    rows: DataFrame, store: Store, name: str, step: Step, poll_seconds: float | None
) -> StreamingQuery:
    """Apply `step` to each micro-batch exactly once. The store skips committed batches replayed after a failure."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs are only unique within a checkpoint, so qualify them with the query ID, which has the same scope.
        source = f"{name}:{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        store.commit(lambda txn: step(txn, batch), Load(source, batch_id))
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            _compact_own_tables(store, source)

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = rows.writeStream.foreachBatch(commit_batch)
    return (
        writer.option("checkpointLocation", store.checkpoint_path(name))
        .trigger(**trigger)
        .start()
    )


def start_polling(
    store: Store,
    name: str,
    poll: Callable[[Transaction], object],
    poll_seconds: float | None,
) -> StreamingQuery:
    """Call `poll`, which tracks its own offsets, on every trigger.

    With `poll_seconds` set, the query never runs out of input and must be stopped explicitly.
    """
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_stream(ticks, store, name, lambda txn, _: poll(txn), poll_seconds)


def drain_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to process all available data, then stop them. Query failures are propagated."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def _compact_own_tables(store: Store, source: str) -> None:
    snapshot = store.snapshot()
    tables = map(snapshot.table, snapshot.table_names())
    if owned_tables := [
        table for table in tables if snapshot.last_writer(table) == source
    ]:
        compact(store, *owned_tables, only_new=True)
