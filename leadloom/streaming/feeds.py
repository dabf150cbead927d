"""Read directories as file streams and commit each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from leadloom.runtime import stage, temporary_staging
from leadloom.sources.store import PendingVersion, TableStore

# Number of times a batch is retried after a commit conflict before the stream fails.
MAX_RETRIES = 5

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger and rate limit for a streaming query.

    Without an ``interval`` such as ``'1 minute'``, the query processes all available data and then stops.
    ``partitions`` overrides the session's shuffle partition count, which is fixed for stateful queries at first start.
    """

    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """The ``rows`` of one micro-batch, with a ``name`` that is stable across replays."""

    rows: DataFrame
    name: str


def read_feed(
    spark: SparkSession, location: str, schema: StructType, config: StreamConfig
) -> DataFrame:
    """Recursively stream the Parquet files under ``location``, including late-arriving files."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.max_files_per_batch)
    return reader.parquet(str(location))


def publish_batches(
    stream_df: DataFrame,
    store: TableStore,
    batch_fn: Callable[[PendingVersion, MicroBatch], None],
    config: StreamConfig,
) -> StreamingQuery:
    """Start a streaming query that commits one version of ``store`` per micro-batch.

    Streaming aggregations emit only the groups that changed. The batch id is recorded with the
    version, so a batch that Spark replays after a restart is a no-op.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_staging():
            # Staging consumes the full batch once, which is also what makes Spark commit the streaming state.
            batch = MicroBatch(
                stage(batch_df, store.root.spark), f"{query_id}-{batch_id:06d}"
            )
            store.update(
                lambda version: batch_fn(version, batch),
                f"stream {query_id}",
                batch_id,
                MAX_RETRIES,
            )

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", str(config.checkpoint)
    )
    with _override_shuffle_partitions(stream_df.sparkSession, config.partitions):
        return writer.trigger(**trigger).foreachBatch(commit_batch).start()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, num_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    A streaming query copies the session config on start, so the original value can be restored immediately.
    """
    with _STREAM_START_LOCK:
        original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, num_partitions or original_value)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)
