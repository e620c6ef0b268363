"""Helpers for reading streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shelfcast.operators.demand import clean_lines
from shelfcast.sources.tables import table_schema
from shelfcast.sources.workspace import cached

# Use RocksDB because state never expires and would outgrow the JVM heap. With changelog
# checkpointing, each commit uploads only that micro-batch's changes.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings. Each query needs its own checkpoint on shared storage.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    processes all available data and exits, which suits scheduled jobs. ``state_partitions`` applies
    only on the first start and defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.option("checkpointLocation", str(self.checkpoint)).trigger(
            **trigger
        )


def create_file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes every new file regardless of age.

    By default, Spark skips files over a week older than the newest, which can drop late deliveries.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_line_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream cleaned transaction lines from a Parquet folder using the named table's schema."""
    reader = create_file_reader(spark, files_per_batch).schema(table_schema(table_name))
    return clean_lines(reader.parquet(str(folder), recursiveFileLookup=True))


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys``, emitting each row in the micro-batch where it first appears.

    Rows with equal keys are assumed to be identical. Unlike batch deduplication, the streaming
    operator does no partial aggregation before its shuffle. Deduplicating within each Arrow batch
    first prevents a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def start_aggregation_query(
    totals: DataFrame,
    sink: Callable[[DataFrame], None],
    config: Progress,
    mode: str = "update",
) -> StreamingQuery:
    """Start a streaming aggregation and pass each non-empty output micro-batch to ``sink``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consuming the batch commits the state, so read it once in full regardless of how much
        # ``sink`` uses. This also gives Spark size statistics for planning joins.
        with cached(batch_df):
            if batch_df.count():
                sink(batch_df)

    writer = totals.writeStream.outputMode(mode).foreachBatch(process_batch)
    spark = totals.sparkSession
    with _QUERY_START_LOCK:
        settings = {
            k: v
            for k, v in _ROCKSDB_SETTINGS.items()
            if spark.conf.get(k, None) is None
        }
        if config.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
        with _override_settings(spark, settings):
            return config.applied_to(writer).start()


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
