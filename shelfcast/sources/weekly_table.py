"""A merge-on-read Parquet table of dated rows, where an update writes only the changed rows.

An update writes its rows to a new *delta* folder, then commits a small numbered manifest listing
the active folders. Changes are invisible until that manifest exists, so a job can fail at any point
and be rerun safely, and concurrent readers are unaffected. Reads return the latest rows for each
key. ``compact`` merges the deltas into the base data, which is partitioned by calendar period.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error, trunc
from pyspark.sql.types import StructType

from shelfcast.functions.grouping import join_null_safe
from shelfcast.sources.files import (
    create_json,
    exists,
    join_path,
    list_names,
    read_json,
)
from shelfcast.sources.small_tables import create_small_table
from shelfcast.sources.stages import save_table
from shelfcast.sources.workspace import materialize

_PERIOD, _REVISION = "period", "_revision"


@dataclass(frozen=True)
class Revision:
    """A committed snapshot of the table.

    Records the base data folder for each period, the uncompacted deltas, their upsert keys, and
    the labels attached to updates.
    """

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    deltas: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    labels: list[str] = field(default_factory=list)


class WeeklyTable:
    """A single-writer table stored in ``folder``. Every row must have a non-null ``date``.

    ``period`` (week, month, quarter or year) is the unit of compaction and is fixed at creation.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, period: str = "month"
    ) -> None:
        if period not in ("week", "month", "quarter", "year"):
            raise ValueError(f"Unknown period {period!r}")
        self.spark = spark
        self.folder = str(folder)
        self._schema = schema
        self._period = period
        self._last_seen = 0

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> WeeklyTable:
        """Open an existing table using its stored schema and period."""
        manifest_files = list_names(spark, join_path(folder, "revisions"))
        if not manifest_files:
            raise FileNotFoundError(f"{folder} holds no updatable table")
        manifest = read_json(spark, join_path(folder, "revisions", manifest_files[-1]))
        return cls(spark, folder, manifest["schema"], manifest[_PERIOD])

    def revision(self) -> Revision:
        """Return the latest revision, or revision 0 if the table has never been written."""
        if not self._last_seen:
            manifest_files = list_names(self.spark, join_path(self.folder, "revisions"))
            if not manifest_files:
                return Revision()
            self._last_seen = int(manifest_files[-1].removesuffix(".json"))
        while exists(self.spark, self._revision_path(self._last_seen + 1)):
            self._last_seen += 1
        manifest = read_json(self.spark, self._revision_path(self._last_seen))
        manifest.pop("schema", None)
        if manifest.pop(_PERIOD) != self._period:
            raise ValueError(
                f"The table in {self.folder} is not partitioned by {self._period}"
            )
        return Revision(**manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later updates are not visible in the returned DataFrame."""
        return self._read(self.revision())

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Replace all rows. Without ``rebalance``, each task writes one file per period."""
        current = self.revision()
        self._publish(
            replace(current, folders=self._settle(current, df, rebalance), deltas=[])
        )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes``, replacing all existing rows with the same keys (null-safe).

        ``keys`` must include ``date``. Existing rows are neither read nor rewritten.
        """
        self._add_delta(self.revision(), changes, keys)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Match existing rows to ``changes`` on ``keys``; upsert ``combine(matches, changes)``."""
        current = self.revision()
        changes = materialize(changes)
        if periods := self._periods_of(changes):
            existing_df = self._read(current, periods)
            matches = join_null_safe(
                existing_df, changes.select(*keys), keys, "left_semi"
            )
            self._add_delta(current, combine(matches, changes), keys, label)

    def compact(self, relabel: Callable[[list[str]], list[str]] = list) -> None:
        """Rewrite the partitions that have deltas, speeding up reads without changing any rows."""
        current = self.revision()
        if current.deltas:
            periods = self._periods_of(self._deltas(current))
            folders = current.folders | self._settle(
                current, self._read(current, periods)
            )
            labels = relabel(current.labels)
            self._publish(replace(current, folders=folders, deltas=[], labels=labels))

    def superseded_paths(self) -> list[str]:
        """List folders the latest revision no longer references, for a retention job to expire."""
        current = self.revision()

        def list_up_to_current(subfolder: str) -> list[str]:
            names = list_names(self.spark, join_path(self.folder, subfolder))
            return [
                name for name in names if int(name.partition("-")[0]) <= current.number
            ]

        stale_partitions = [
            self._period_path(name, period)
            for name in list_up_to_current("data")
            for period in self._periods_in(name)
            if current.folders.get(period) != name
        ]
        stale_deltas = (
            name for name in list_up_to_current("deltas") if name not in current.deltas
        )
        return stale_partitions + [
            join_path(self.folder, "deltas", name) for name in stale_deltas
        ]

    def _revision_path(self, number: int) -> str:
        return join_path(self.folder, "revisions", f"{number:010d}.json")

    def _period_path(self, name: str, period: str) -> str:
        return join_path(self.folder, "data", name, f"{_PERIOD}={period}")

    def _period_of(self) -> Column:
        return self._period_start().cast("string")

    def _period_start(self) -> Column:
        return trunc(_require_date(), self._period)

    def _periods_of(self, df: DataFrame) -> list[str]:
        return [
            period for (period,) in df.select(self._period_of()).distinct().collect()
        ]

    def _periods_in(self, name: str) -> list[str]:
        partitions = list_names(self.spark, join_path(self.folder, "data", name))
        return [partition.removeprefix(f"{_PERIOD}=") for partition in partitions]

    def _deltas(self, revision: Revision) -> DataFrame:
        paths = (join_path(self.folder, "deltas", name) for name in revision.deltas)
        return self.spark.read.schema(f"{self._schema}, {_REVISION} int").parquet(
            *paths
        )

    def _read(
        self, revision: Revision, periods: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            self._period_path(name, period)
            for period, name in revision.folders.items()
            if periods is None or period in periods
        ]
        reader = self.spark.read.schema(self._schema)
        base_df = (
            reader.parquet(*paths)
            if paths
            else create_small_table(self.spark, [], self._schema)
        )
        if not revision.deltas:
            return base_df
        delta_df = self._deltas(revision)
        keys = revision.keys
        if periods is not None:
            delta_df = delta_df.filter(self._period_of().isin(periods))
        unchanged_df = join_null_safe(
            base_df, delta_df.select(*keys), keys, "left_anti"
        )
        is_latest = col(_REVISION) == F.max(_REVISION).over(Window.partitionBy(*keys))
        latest_df = (
            delta_df.withColumn(_REVISION, is_latest).filter(_REVISION).drop(_REVISION)
        )
        return unchanged_df.unionByName(latest_df)

    def _settle(
        self, base: Revision, df: DataFrame, rebalance: bool = True
    ) -> dict[str, str]:
        name = _new_revision_name(base)
        output_df = df.to(StructType.fromDDL(self._schema)).withColumn(
            _PERIOD, self._period_start()
        )
        # Rebalancing avoids small files while still splitting a skewed period across tasks.
        output_df = output_df.hint("rebalance", _PERIOD) if rebalance else output_df
        output_df.write.parquet(
            join_path(self.folder, "data", name), partitionBy=_PERIOD
        )
        return dict.fromkeys(self._periods_in(name), name)

    def _add_delta(
        self,
        base: Revision,
        df: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
    ) -> None:
        if "date" not in keys or (base.deltas and set(keys) != set(base.keys)):
            raise ValueError(
                f"Keys include date, and stay the same until a compaction: {keys}"
            )
        name = _new_revision_name(base)
        versioned_df = df.to(StructType.fromDDL(self._schema)).withColumns(
            {"date": _require_date(), _REVISION: lit(base.number + 1)}
        )
        delta_df = save_table(
            versioned_df, join_path(self.folder, "deltas", name), "errorifexists"
        )
        if not delta_df.isEmpty():
            labels = [*base.labels, label] if label else base.labels
            self._publish(
                replace(base, deltas=[*base.deltas, name], keys=[*keys], labels=labels)
            )

    def _publish(self, pending: Revision) -> None:
        revision = replace(pending, number=pending.number + 1)
        manifest = {"schema": self._schema, _PERIOD: self._period, **asdict(revision)}
        create_json(self.spark, self._revision_path(revision.number), manifest)


def _new_revision_name(base: Revision) -> str:
    return f"{base.number + 1:010d}-{uuid.uuid4().hex}"


def _require_date() -> Column:
    return coalesce("date", raise_error("A row of a weekly table has no date"))
