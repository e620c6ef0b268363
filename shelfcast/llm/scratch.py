"""Temporary tables scoped to a single operator run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.files import join_path, resolve_hadoop_path
from shelfcast.sources.workspace import new_shared_path

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    This truncates lineage and survives executor loss. The tables are written to a new directory
    that is deleted on exit, so use ``materialize`` for results that must outlive the context.
    """
    scratch_dir = new_shared_path(spark, "scratch")
    table_ids = count()

    def save(df: DataFrame) -> DataFrame:
        path = join_path(scratch_dir, str(next(table_ids)))
        with _enable_shuffle_cleanup(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield save
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files right after a write instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
