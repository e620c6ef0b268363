"""Streaming jobs. Master data and history come from ``data_dir``, new lines from ``inbox``."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.config import STANDARD_FEATURES, STANDARD_MODEL
from shelfcast.features import FeatureSet
from shelfcast.models.runs import RunStore
from shelfcast.models.tuning import track
from shelfcast.operators.incremental import DEMAND_SCHEMA
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.files import create_json, exists, join_path, read_json
from shelfcast.sources.weekly_table import WeeklyTable
from shelfcast.sources.workspace import resolve_output_folder
from shelfcast.streaming import demand, monitors
from shelfcast.streaming.runtime import Progress, read_line_stream


class StreamJob:
    """A streaming job that updates ``table`` from Parquet files with the ``source`` table's schema.

    The table and checkpoint are both stored in ``folder``, so a restart resumes where it stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        maintain: Callable[..., StreamingQuery],
        source: str = "transaction_feed",
        period: str = "month",
    ) -> None:
        self.source = source
        self.table = WeeklyTable(spark, join_path(folder, "table"), schema, period)
        self._checkpoint = join_path(folder, "progress")
        self._maintain = maintain

    def start(
        self,
        inbox: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query. See ``Progress`` for the options."""
        lines = read_line_stream(self.table.spark, inbox, self.source, files_per_batch)
        stream_config = Progress(self._checkpoint, interval, state_partitions)
        return self._maintain(lines, self.table, stream_config)


def live_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> StreamJob:
    """Build a stream of weekly demand per SKU and store, handling late and duplicate lines."""
    maintain = partial(
        demand.maintain_demand, calendar=RetailData.at(spark, data_dir).calendar
    )
    return StreamJob(
        spark, _folder(spark, out_dir, "live_demand"), DEMAND_SCHEMA, maintain
    )


def promoted_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> StreamJob:
    """Build a stream of promoted unit, SKU and store counts per subclass and week from raw lines."""
    data = RetailData.at(spark, data_dir)
    folder = _folder(spark, out_dir, "promoted_counts")
    maintain = partial(
        monitors.maintain_promoted_counts,
        calendar=data.calendar,
        products=data.products,
    )
    return StreamJob(
        spark, folder, monitors.PROMOTED_SCHEMA, maintain, "transaction_lines", "year"
    )


def late_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> StreamJob:
    """Build a stream of arrival delays per week, to show when a week is complete enough to use."""
    data = RetailData.at(spark, data_dir)
    folder = _folder(spark, out_dir, "late_arrivals")
    maintain = partial(monitors.maintain_lateness, calendar=data.calendar)
    return StreamJob(spark, folder, monitors.LATENESS_SCHEMA, maintain, period="year")


def demand_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> StreamJob:
    """Build a stream that flags new weeks where a series sells several times its past-year baseline.

    The baselines and the cutoff week for alerts are computed from history once, on the first start.
    """
    data = RetailData.at(spark, data_dir)
    folder = _folder(spark, out_dir, "demand_alerts")

    def fit_and_save(path: str) -> dict[str, str]:
        baseline = demand.BaselineDemand.of(data.sales())
        baseline.levels.write.parquet(path)
        return {"until": baseline.until.isoformat()}

    path, metadata = _learn_or_load(spark, folder, fit_and_save)
    baseline = demand.BaselineDemand(
        spark.read.parquet(path), date.fromisoformat(metadata["until"])
    )
    maintain = partial(demand.maintain_alerts, calendar=data.calendar, usual=baseline)
    return StreamJob(spark, folder, demand.ALERT_SCHEMA, maintain)


def live_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> StreamJob:
    """Build a stream of actual and predicted units for incoming weeks, using a run in ``out_dir``.

    If ``run_id`` is omitted, the standard model is trained and tracked first. Restarts reuse the
    same model and the feature statistics computed from history on the first start.
    """
    data = RetailData.at(spark, data_dir)
    root = resolve_output_folder(spark, out_dir)
    store = RunStore(spark, root)
    folder = join_path(root, "live_scores")

    def fit_and_save(path: str) -> dict[str, str]:
        featured = data.featured()
        model_run_id = (
            run_id
            or track(store, featured.split(STANDARD_MODEL), STANDARD_MODEL).run_id
        )
        featured.features.write_statistics(path)
        return {
            "run_id": model_run_id,
            "model_folder": store.model_folder(model_run_id),
        }

    path, metadata = _learn_or_load(spark, folder, fit_and_save)
    if run_id not in (None, metadata["run_id"]):
        raise ValueError(
            f"The scores in {folder} come from run {metadata['run_id']}, not {run_id}"
        )
    features = FeatureSet.of(STANDARD_FEATURES).read_statistics(spark, path)
    model = store.load_model(metadata["run_id"])
    scorer = demand.WeekScorer(data.stores, data.products, features, model)
    maintain = partial(demand.maintain_scores, calendar=data.calendar, scorer=scorer)
    return StreamJob(spark, folder, demand.SCORE_SCHEMA, maintain)


def _learn_or_load(
    spark: SparkSession, folder: str, learn: Callable[[str], dict[str, str]]
) -> tuple[str, dict[str, str]]:
    """Run ``learn`` on the stream's first start only, and return its output path and metadata.

    The metadata is written last as a commit marker, so an interrupted first start is rerun.
    """
    metadata_path = join_path(folder, "learned.json")
    if not exists(spark, metadata_path):
        name = f"learned-{uuid.uuid4().hex}"
        create_json(
            spark, metadata_path, learn(join_path(folder, name)) | {"tables": name}
        )
    metadata = read_json(spark, metadata_path)
    return join_path(folder, metadata["tables"]), metadata


def _folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return join_path(resolve_output_folder(spark, out_dir), name)
