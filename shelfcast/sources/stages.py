"""Checkpoint pipeline stages as Parquet so that an interrupted job can resume."""

from __future__ import annotations

import logging
import uuid
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from shelfcast.sources.files import (
    create_json,
    exists,
    join_path,
    list_names,
    read_json,
)

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "_STAGE.json"


def save_table(
    table: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    read_as: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Write Parquet with the given save mode and read back the full table at ``path``.

    Refuses to overwrite files that are not a Spark table, to guard against mistyped paths.
    ``read_as`` overrides column types on read; each must have the same physical Parquet type.
    """
    if mode.lower() == "overwrite" and _has_non_table_files(table.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not a table written by Spark"
        )
    table.write.parquet(str(path), mode=mode, partitionBy=list(partition_by))
    overrides = {
        name: StructField(name, dtype) for name, dtype in (read_as or {}).items()
    }
    schema = StructType([overrides.get(field.name, field) for field in table.schema])
    return (
        table.sparkSession.read.schema(schema).parquet(str(path)).select(*table.columns)
    )


def _has_non_table_files(spark: SparkSession, path: str) -> bool:
    if exists(spark, join_path(path, "_SUCCESS")):
        return False
    return not all(
        name.startswith("part-") or "=" in name for name in list_names(spark, path)
    )


class MissingSourceWarning(UserWarning):
    """A stage built from a different source path was reused because the new path is missing."""


@dataclass(frozen=True)
class Source:
    """An input path and any options that affect what is read from it."""

    path: str
    options: str = ""


@dataclass(frozen=True)
class Stage:
    """A completed stage. ``build_id`` changes on every rebuild."""

    name: str
    table: DataFrame
    build_id: str
    reused: bool


class StageFolder:
    """A folder with one Parquet table per stage.

    A manifest written after the data marks a stage as complete and records its parent's build ID,
    its settings and its sources. With ``resume``, a stage is reused only if these still match, so
    it is rebuilt if it is incomplete or stale, or if its configuration or inputs have changed.
    Sources are compared by path and options only; their contents are not read.
    Without ``resume``, the job starts a new run, which immediately invalidates all earlier stages.
    """

    def __init__(self, spark: SparkSession, folder: str, resume: bool = False) -> None:
        self._spark = spark
        self._folder = folder
        self._resume = resume

    def path(self, name: str) -> str:
        return join_path(self._folder, name)

    @cached_property
    def _start(self) -> str:
        """The ID of the new or resumed run, used as the parent ID of root stages."""
        runs_path = join_path(self._folder, "_starts")
        previous_runs = list_names(self._spark, runs_path)
        if self._resume and previous_runs:
            return previous_runs[-1]
        run_id = f"{len(previous_runs):010d}-{uuid.uuid4().hex}"
        create_json(self._spark, join_path(runs_path, run_id), {})
        return run_id

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        parent: Stage | None = None,
        settings: str = "",
        sources: Sequence[Source] = (),
    ) -> Stage:
        """Return the stage ``name``, calling ``build`` only if it cannot be reused."""
        manifest_path = join_path(self.path(name), _MANIFEST_FILE)
        origin = {
            "parent": parent.build_id if parent else self._start,
            "settings": settings,
        }
        if self._resume and exists(self._spark, manifest_path):
            manifest = read_json(self._spark, manifest_path)
            if manifest["origin"] == origin and self._made_from(
                sources, manifest, name
            ):
                logger.info("Reusing stage %s", name)
                reader = self._spark.read.schema(
                    StructType.fromJson(manifest["schema"])
                )
                return Stage(
                    name, reader.parquet(self.path(name)), manifest["build_id"], True
                )

        logger.info("Building stage %s", name)
        table = save_table(build(), self.path(name))
        build_id = uuid.uuid4().hex
        manifest = {
            "build_id": build_id,
            "origin": origin,
            "schema": table.schema.jsonValue(),
        }
        create_json(
            self._spark,
            manifest_path,
            manifest | {"sources": list(map(astuple, sources))},
        )
        return Stage(name, table, build_id, False)

    def _made_from(self, sources: Sequence[Source], manifest: dict, name: str) -> bool:
        """Check whether ``sources`` match those recorded in the manifest.

        A missing input is treated as archived, since the stage could not be rebuilt from it.
        """
        recorded = [Source(*source) for source in manifest.get("sources", [])]
        if len(recorded) != len(sources):
            return False
        changed = [(old, new) for old, new in zip(recorded, sources) if old != new]
        if any(
            exists(self._spark, new.path) or old.options != new.options
            for old, new in changed
        ):
            return False
        for old, new in changed:
            message = (
                f"{new.path} does not exist; reusing stage {name}, made from {old.path}"
            )
            warnings.warn(message, MissingSourceWarning, stacklevel=3)
        return True
