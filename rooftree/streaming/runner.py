"""Helpers for writing a stream to a stored table."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.sources.stored import StoredTable

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate the stream on ``key``, no matter how late or how often duplicates arrive."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    # Streaming dropDuplicates only runs after the shuffle, so a hot key would skew one task.
    # Deduplicating each Arrow batch first removes most duplicates on the map side.
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_stream(
    stream: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> None:
    """Run the stream, calling ``write_batch`` on each micro-batch of new or updated rows.

    Without ``every``, process all available data and return. With a trigger interval such as
    ``"10 seconds"``, run until stopped. The checkpoint is stored under the path of ``table``.
    On restart, Spark replays the unfinished batch with the same ID, so ``write_batch`` must be
    idempotent.
    """
    conf = stream.sparkSession.conf
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{table.path}/_progress")
        .trigger(**trigger)
    )
    # Rows can arrive arbitrarily late, so state never expires. Unless the session configures a
    # state store, use RocksDB, which keeps state on disk and is not limited by heap size.
    default_to_rocksdb = conf.get(_STATE_STORE, None) is None
    if default_to_rocksdb:
        conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = writer.start()
    finally:
        if default_to_rocksdb:
            conf.unset(_STATE_STORE)
    query.awaitTermination()


def append_stream(
    stream: DataFrame,
    table: StoredTable,
    transform: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> DataFrame:
    """Transform each micro-batch, append it exactly once, and return the table's contents."""

    def append(batch_df: DataFrame, batch_id: int) -> None:
        table.append_batch(transform(batch_df), batch_id)

    run_stream(stream, table, append, every)
    return table.read() if table.exists() else transform(_create_empty_batch(stream))


def upsert_stream(
    aggregates: DataFrame, table: StoredTable, every: str | None
) -> DataFrame:
    """Upsert a streaming aggregate, keyed by its first column, and return the table's contents."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, batch_df.columns, version=F.lit(batch_id).cast("bigint"))

    run_stream(aggregates, table, upsert, every)
    return table.read() if table.exists() else _create_empty_batch(aggregates)


def _create_empty_batch(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)
