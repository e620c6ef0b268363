"""End-to-end forecast pipeline from raw CSV files to predictions, saving each stage's output."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from shelfcast.columns import SERIES_KEYS
from shelfcast.config import STANDARD_FEATURES, ModelConfig
from shelfcast.features.feature_set import FeatureConfig, FeatureSet
from shelfcast.models.runs import RunStore
from shelfcast.models.training import Forecast, parse_model_config, fit_and_score, score
from shelfcast.operators.dimensions import attach_hierarchies
from shelfcast.operators.gap_fill import fill_gaps
from shelfcast.operators.selection import Split, filter_skus_below, split_by_date
from shelfcast.operators.tasks import compute_grid_and_tasks
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.files import join_path
from shelfcast.sources.master_files import read_master_file
from shelfcast.sources.small_tables import measure_and_broadcast
from shelfcast.sources.stages import Source, Stage, StageFolder
from shelfcast.sources.tables import TABLE_COLUMNS
from shelfcast.sources.transaction_files import FILE_PATTERN, read_transaction_files

_MASTER_FIELDS = {
    "calendar_days": "calendar",
    "stores": "stores",
    "products": "products",
}


@dataclass(frozen=True)
class RawFiles:
    """Paths to the raw CSV inputs: a folder of transaction files and three master tables.

    ``splittable`` names the master tables (calendar, stores, products) with no multiline values.
    Their files can each be split across multiple read tasks.
    """

    transactions: str
    calendar: str
    stores: str
    products: str
    pattern: str = FILE_PATTERN
    recursive: bool = False
    splittable: Sequence[str] = ()

    def __post_init__(self) -> None:
        if unknown := set(self.splittable) - set(_MASTER_FIELDS.values()):
            raise ValueError(f"Unknown master lists in splittable: {sorted(unknown)}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a raw table. Master data skips schema inference, which would read ID ``07`` as ``7``."""
        path = self.source(table).path
        if table == "transaction_lines":
            return read_transaction_files(
                spark, path, self.pattern, recursive=self.recursive
            )
        multiline = _MASTER_FIELDS[table] not in self.splittable
        return read_master_file(spark, path, TABLE_COLUMNS[table], multiline=multiline)

    def source(self, table: str) -> Source:
        if table == "transaction_lines":
            return Source(
                str(self.transactions), f"{self.pattern}, recursive {self.recursive}"
            )
        name = _MASTER_FIELDS[table]
        return Source(str(getattr(self, name)), f"splittable {name in self.splittable}")


def run_data_stages(
    data: RetailData,
    features: FeatureSet,
    config: ModelConfig,
    folder: StageFolder,
    sku_limit: int | None = None,
) -> Iterator[Stage]:
    """Run and yield the demand, filled, panel, features, train and inference stages in order.

    Each stage reads the saved output of its upstream stage. ``sku_limit`` filters only the last
    two, so the date range and the features still reflect all SKUs.
    """
    sales_sources = [data.source("transaction_lines"), data.source("calendar_days")]
    demand = folder.stage("demand", data.demand, sources=sales_sources)
    yield demand
    filled = folder.stage("filled", lambda: _fill_gaps_balanced(demand.table), demand)
    yield filled
    panel = folder.stage(
        "panel",
        lambda: attach_hierarchies(
            filled.table,
            measure_and_broadcast(data.stores),
            measure_and_broadcast(data.products),
        ),
        filled,
        sources=[data.source("stores"), data.source("products")],
    )
    yield panel
    featured = folder.stage(
        "features", lambda: features.apply(panel.table), panel, repr(features)
    )
    yield featured

    df = (
        featured.table
        if sku_limit is None
        else filter_skus_below(featured.table, sku_limit)
    )
    split = split_by_date(df, config, features.model_columns(config), carry=SERIES_KEYS)
    split_settings = f"{split.columns}, sku limit {sku_limit}"
    yield folder.stage(
        "train", lambda: split.train, featured, f"{config.train}, {split_settings}"
    )
    yield folder.stage(
        "inference",
        lambda: split.inference,
        featured,
        f"{config.inference}, {split_settings}",
    )


def _fill_gaps_balanced(demand: DataFrame) -> DataFrame:
    """Fill gaps in full task waves of even, bounded partitions, so later stages use all cores."""
    num_cores = demand.sparkSession.sparkContext.defaultParallelism
    grid, num_tasks = compute_grid_and_tasks(demand)
    return fill_gaps(demand, grid=grid, tasks=num_tasks or num_cores)


def split_from_files(
    spark: SparkSession,
    files: RawFiles,
    out_dir: str,
    feature_config: FeatureSet | FeatureConfig = STANDARD_FEATURES,
    model_config: ModelConfig | Mapping[str, Any] = ModelConfig(),
    *,
    sku_limit: int | None = None,
    resume: bool = False,
) -> Split:
    """Save all data stages in ``out_dir``, and return the train and inference sets.

    Both configurations are validated before any file is read. With ``resume``, stages completed
    by a previous run on the same files are reused; otherwise all stages are overwritten.
    """
    features = FeatureSet.of(feature_config)
    config = parse_model_config(model_config)
    columns = features.model_columns(config)
    data = RetailData(partial(files.read, spark), files.source)
    folder = StageFolder(spark, out_dir, resume)
    *_, train, inference = run_data_stages(data, features, config, folder, sku_limit)
    return Split(train.table, inference.table, columns)


def forecast_from_files(
    spark: SparkSession,
    files: RawFiles,
    out_dir: str,
    feature_config: FeatureSet | FeatureConfig = STANDARD_FEATURES,
    model_config: ModelConfig | Mapping[str, Any] = ModelConfig(),
    *,
    sku_limit: int | None = None,
    resume: bool = False,
    run_id: str | None = None,
    keep: Sequence[str] | None = None,
) -> Forecast:
    """Run ``split_from_files``, fit the configured model, and save its predictions.

    If ``run_id`` names a run tracked in ``out_dir``, its model is loaded and training is skipped.
    Predictions are saved with the target and the ``keep`` columns (all columns by default).
    """
    saved_model = RunStore(spark, out_dir).load_model(run_id) if run_id else None
    split = split_from_files(
        spark,
        files,
        out_dir,
        feature_config,
        model_config,
        sku_limit=sku_limit,
        resume=resume,
    )
    path = join_path(out_dir, "predictions")
    if saved_model:
        return score(
            saved_model, split.inference, split.columns.target, path, keep=keep
        )
    return fit_and_score(split, ModelConfig.of(model_config), path, keep=keep)


def describe_stages(stages: Sequence[Stage]) -> DataFrame:
    """Return one row per stage with its reuse flag, row count, total units and date range."""
    summaries = (
        stage.table.agg(
            lit(stage.name).alias("stage"),
            lit(stage.reused).alias("reused"),
            count("*").alias("row_count"),
            coalesce(F.sum("units"), lit(0)).alias("total_units"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        for stage in stages
    )
    return reduce(DataFrame.unionByName, summaries)
