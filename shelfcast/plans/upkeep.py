"""Jobs that update stored tables. Rerunning with the same ``out_dir`` resumes from saved state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import STANDARD_FEATURES, STANDARD_MODEL
from shelfcast.features import FeatureSet
from shelfcast.forecasting.baselines import forecast_moving_average
from shelfcast.operators import incremental
from shelfcast.operators.demand import deduplicate_lines, weekly_demand
from shelfcast.plans.dataset import RetailData
from shelfcast.plans.staged import run_data_stages, describe_stages
from shelfcast.sources.files import join_path
from shelfcast.sources.stages import StageFolder, save_table
from shelfcast.sources.weekly_table import WeeklyTable
from shelfcast.sources.workspace import materialize, resolve_output_folder

# Load the feed, overwrite it with a rebuild from history, then append the feed again.
DEFAULT_SAVE_STEPS = (
    ("feed", "overwrite"),
    ("history", "overwrite"),
    ("feed", "append"),
)

# Forecast origins (weeks before the latest) in arrival order, with one late run and one duplicate.
PUBLISHED_ORIGINS = (2, 0, 1, 0)


def finish_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the six stages from demand to the train and inference sets, reusing completed ones."""
    folder = StageFolder(spark, resolve_output_folder(spark, out_dir), resume=True)
    data = RetailData.at(spark, data_dir)
    features = FeatureSet.of(STANDARD_FEATURES)
    return describe_stages(
        list(run_data_stages(data, features, STANDARD_MODEL, folder))
    )


def stage_overwrite_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    saves: Sequence[tuple[str, str]] = DEFAULT_SAVE_STEPS,
) -> DataFrame:
    """Write history or feed demand to a single stage table, once per (source, save mode) pair."""
    if not saves:
        raise ValueError("There is nothing to save")
    data = RetailData.at(spark, data_dir)
    batches = {
        "history": data.demand(),
        "feed": weekly_demand(deduplicate_lines(data.feed), data.calendar),
    }
    path = join_path(resolve_output_folder(spark, out_dir), "demand")
    for source, mode in saves:
        stage_df = save_table(batches[source], path, mode)
    return stage_df


def late_lines_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new feed lines into the weekly demand table, initializing it from history if needed."""
    data = RetailData.at(spark, data_dir)
    demand = _get_or_create_demand_table(
        spark, data, resolve_output_folder(spark, out_dir)
    )
    incremental.merge_delivery(demand, data.feed, data.calendar)
    return demand.read()


def gap_fill_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the zero-filled table from the feed, and return the changed rows."""
    data = RetailData.at(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    demand = _get_or_create_demand_table(spark, data, folder)
    filled = WeeklyTable(
        spark, join_path(folder, "current_filled"), incremental.DEMAND_SCHEMA
    )
    if not filled.revision().number:
        incremental.overwrite_filled(filled, demand.read())
    incremental.merge_delivery(demand, data.feed, data.calendar)
    return incremental.refresh_filled(filled, demand.read())


def forecast_table_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weeks_back: Sequence[int] = PUBLISHED_ORIGINS,
) -> DataFrame:
    """Upsert moving-average forecasts, keeping the one with the latest origin for each week."""
    sales = RetailData.at(spark, data_dir).sales()
    origins = [sales.grid.last_week - offset for offset in weeks_back]
    runs_df = materialize(forecast_moving_average(sales, origins))
    folder = join_path(resolve_output_folder(spark, out_dir), "current_forecast")
    forecast_table = WeeklyTable(
        spark, folder, incremental.FORECAST_SCHEMA, period="week"
    )
    for origin in origins:
        run_df = runs_df.filter(col("origin_date") == sales.grid.date_of(origin))
        incremental.publish_forecast(forecast_table, run_df)
    return forecast_table.read()


def _get_or_create_demand_table(
    spark: SparkSession, data: RetailData, folder: str
) -> WeeklyTable:
    demand = WeeklyTable(
        spark, join_path(folder, "current_demand"), incremental.DEMAND_SCHEMA
    )
    if not demand.revision().number:
        demand.overwrite(data.demand())
    return demand
