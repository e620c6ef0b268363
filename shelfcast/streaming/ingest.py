"""Streaming ingestion of transaction CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.tables import table_schema
from shelfcast.sources.transaction_files import (
    FILE_PATTERN,
    file_filter_options,
    parse_transaction_text,
)
from shelfcast.streaming.runtime import Progress, create_file_reader


def ingest_files(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    config: Progress,
    pattern: str = FILE_PATTERN,
    *,
    recursive: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Parse each matching file and append its rows to a Parquet table exactly once.

    Files must arrive atomically: write them under a temporary name, then rename them.
    """
    reader = create_file_reader(spark, files_per_batch).options(
        **file_filter_options(pattern, recursive)
    )
    lines = parse_transaction_text(reader.text(str(landing_dir)))
    return config.applied_to(lines.writeStream.format("parquet")).start(str(target_dir))


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the committed rows of the table written by ``ingest_files``."""
    schema = f"shard_name string, {table_schema('transaction_lines')}"
    return spark.read.schema(schema).parquet(str(target_dir))
