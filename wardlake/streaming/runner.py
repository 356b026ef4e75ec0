"""Helpers for starting streaming queries with ``foreachBatch`` handlers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlake.sources.store import MicroBatch

DEFAULT_INTERVAL_SECONDS = 60

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, so state can exceed the heap size.

    Existing session settings take precedence.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint_path: str,
    interval_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes a micro-batch to ``batch_handler`` every ``interval_seconds``.

    If ``interval_seconds`` is None, process all available data and then stop. After a restart, the last batch may
    be replayed with the same ``MicroBatch``, so handlers must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. A new checkpoint gets a new query ID and restarts batch IDs at 0.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, MicroBatch(query_id, batch_id))

    trigger = (
        {"availableNow": True}
        if interval_seconds is None
        else {"processingTime": f"{interval_seconds} seconds"}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
