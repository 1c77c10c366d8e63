"""Shared streaming utilities: checkpointing and exactly-once writes.

Spark may replay a micro-batch after a restart. To keep writes idempotent, each one is labelled with
the stream name and batch ID, and a table skips labels it has already committed. Checkpoints are
stored in the warehouse alongside the tables, and the two must be kept or dropped together.

No stream sets a watermark, because exports arrive months late and must still be processed. State
therefore never expires. It is kept off-heap in RocksDB unless the session sets another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lastro.operators import kernels
from lastro.session import intermediates, saved, session_settings
from lastro.sources.warehouse import Warehouse

_DEFAULT_STREAMING_CONF = {
    # A micro-batch lists its files with one task per file, up to this limit.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class MicroBatch(NamedTuple):
    """A micro-batch with its target warehouse and the idempotency label for its writes."""

    rows: DataFrame
    warehouse: Warehouse
    label: str


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    In a streaming query, Spark shuffles every duplicate of a row to the task that holds its state,
    so rows are partially deduplicated map-side before the shuffle.
    """
    return df.mapInArrow(kernels.drop_copies, df.schema.toNullable()).dropDuplicates()


def start_stream(
    df: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_fn: Callable[[MicroBatch], None],
    interval: str | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to `write_fn`.

    The query resumes from its checkpoint, processes the available data and stops. Given a trigger
    `interval`, such as '1 minute', it keeps running. Spark commits a `stateful` stream's state as a
    side effect of computing the batch, so the batch is materialized up front, exactly once, however
    often `write_fn` reads it, if at all. Intermediate tables are removed after each batch.
    """
    root = warehouse.root

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with intermediates(spark):
            output_df = saved(batch_df) if stateful else batch_df
            # Spark disables AQE for stateful streams, but the batch's joins need it to handle skew.
            with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
                write_fn(
                    MicroBatch(output_df, Warehouse(spark, root), f"{name}_{batch_id}")
                )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    get_conf = df.sparkSession.conf.get
    settings = {
        key: get_conf(key, default) for key, default in _DEFAULT_STREAMING_CONF.items()
    }
    # A streaming query copies the session config when it starts.
    with session_settings(df.sparkSession, settings):
        return writer.option("checkpointLocation", warehouse.checkpoint(name)).start()


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
