"""Helpers to start streaming jobs, replay tables as streams and write micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from citemill.session import use_default_settings
from citemill.sinks.parquet import KeyedTable
from citemill.workspace import new_folder

REPLAY_BATCHES = 3

# By default, a file stream ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

# State grows without bound when there is no watermark, so keep it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def merge_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch from a stateful stream into ``table`` unless it is already committed."""
    if batch_id > table.version():
        table.merge(batch, batch_id)
    else:
        # The batch must still be evaluated for the state store to advance.
        batch.write.format("noop").mode("append").save()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query, triggering every ``interval`` if set or using ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Use one partition per core: state is never repartitioned, and each costs a commit per batch.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with use_default_settings(spark, {**_STATE_DEFAULTS, **shuffle_settings}):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str | None = None
) -> None:
    """Run a query until all available data is processed. Pass ``checkpoint`` to resume it."""
    start(spark, writer, checkpoint or new_folder(spark, "stream")).awaitTermination()


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader that does not skip old files."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table as a stream of approximately ``n_batches`` micro-batches.

    A table with enough files is streamed in place. Otherwise, it is first copied to smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < n_batches:
        path = new_folder(spark, "feed")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(math.ceil(len(df.inputFiles()) / n_batches), 1)
    return build_file_stream_reader(spark, schema, files_per_batch).parquet(path)
