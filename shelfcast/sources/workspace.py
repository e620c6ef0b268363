"""Working space in the folder that the whole cluster shares, named by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive any executor,
and Spark plans later joins from their true size.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from shelfcast.sources.files import join_path, resolve_hadoop_path
from shelfcast.sources.stages import save_table

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"shelfcast-{label}-{uuid.uuid4().hex}")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    path = new_shared_path(spark, "scratch")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output folder: ``out_dir`` if given, otherwise a new shared path."""
    folder = str(out_dir) if out_dir else new_shared_path(spark, "output")
    logger.info("Saving to %s", folder)
    return folder


def save_output(table: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Save a table as ``name`` in the job's output folder, overwriting any previous version."""
    return save_table(
        table, join_path(resolve_output_folder(table.sparkSession, out_dir), name)
    )


def materialize(
    table: DataFrame,
    partition_by: Sequence[str] = (),
    read_as: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Write a table to Parquet to truncate its lineage. Files are deleted on application exit."""
    spark = table.sparkSession
    path = new_shared_path(spark, "scratch")
    materialized_df = save_table(table, path, "errorifexists", partition_by, read_as)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a table within a ``with`` block. Lost partitions are recomputed from its lineage."""
    if table.is_cached:
        yield table
        return
    try:
        yield table.persist()
    finally:
        table.unpersist()
