"""Helpers for reading the feed as a stream and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.schema import FEED_SCHEMA
from tillroll.sources.filesystem import file_stream_options

# Per-transaction state outgrows the heap. RocksDB stores it on the executors' disks, and
# changelog checkpointing persists only the changes from each micro-batch.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the feed's Parquet files from `path`, oldest first, with no file age limit."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    return reader.options(**file_stream_options(files_per_batch)).parquet(path)


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`, or with an `availableNow` trigger if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_stateful_update_query(
    updates: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a large-state query that passes each batch's updated rows and ID to `write_batch`.

    Existing session state store settings take precedence. Defaults apply to this query only.
    """
    conf = updates.sparkSession.conf
    unset_keys = [key for key in _LARGE_STATE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _LARGE_STATE_CONFIG[key])
        writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
        return start(writer, checkpoint, every)
    finally:
        for key in unset_keys:
            conf.unset(key)
