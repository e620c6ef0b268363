"""Feature engineering jobs that turn the weekly series into model inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.columns import WEEK_KEYS
from shelfcast.config import STANDARD_MODEL
from shelfcast.features.builtin import PromotedCount
from shelfcast.features.feature_set import FeatureConfig, FeatureSet
from shelfcast.features.holidays import HolidayDays
from shelfcast.features.recent_demand import RECENT_DEMAND_FEATURES
from shelfcast.models.one_hot import (
    OneHotLayout,
    describe_vector,
    build_one_hot_vocabulary,
)
from shelfcast.operators.selection import Split, filter_skus_below
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.files import join_path
from shelfcast.sources.workspace import materialize, resolve_output_folder, save_output


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the panel with the standard price, cannibalisation, season and promotion features."""
    return save_output(
        RetailData.at(spark, data_dir).featured().table, out_dir, "features"
    )


def filter_sku_range(spark: SparkSession, data_dir: str, limit: int = 400) -> DataFrame:
    """Compute features over all SKUs, then keep the rows for SKUs numbered below ``limit``."""
    return filter_skus_below(RetailData.at(spark, data_dir).featured().table, limit)


def feature_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the log price ratio to the zero-filled series."""
    return _build_series_with_features(
        RetailData.at(spark, data_dir), {"elasticity": {}}
    )


def feature_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add categorical month-of-year and week-of-year features to the zero-filled series."""
    config = {"month_of_year": {}, "week_of_year": {}}
    return _build_series_with_features(RetailData.at(spark, data_dir), config).drop(
        "discount"
    )


def custom_feature_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each SKU's weekly holiday count to the zero-filled series."""
    data = RetailData.at(spark, data_dir)
    return _build_series_with_features(
        data, {"holidays": HolidayDays(data.raw("item_holidays"))}
    ).drop("discount")


def custom_feature_recent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one-week and one-year lags and a trailing mean of units to the zero-filled series."""
    return _build_series_with_features(
        RetailData.at(spark, data_dir), RECENT_DEMAND_FEATURES
    ).drop("discount")


def promoted_stores_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each region's count of stores with promotions to the panel. Drop regions with none."""
    return _build_panel_with_feature(
        RetailData.at(spark, data_dir), PromotedCount("store_id", "region_id")
    )


def promoted_count_to_cutoff(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = str(STANDARD_MODEL.train.last),
) -> DataFrame:
    """Add the subclass's count of SKUs promoted by the training cutoff to every panel row."""
    feature = PromotedCount("sku", "subclass", cutoff, keep_unpromoted=True)
    return _build_panel_with_feature(RetailData.at(spark, data_dir), feature)


def train_inference_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the model's columns for the train and inference date ranges as separate tables."""
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    folder = resolve_output_folder(spark, out_dir)
    train = save_output(split.train, folder, "train")
    inference = save_output(split.inference, folder, "inference")
    return Split(train, inference, split.columns).labelled()


def encoder_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vocabulary with the number of training rows that use each index."""
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    return build_one_hot_vocabulary(split.train, split.columns)


def design_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each train and inference row's sparse one-hot vector, and describe its contents."""
    split = RetailData.at(spark, data_dir).featured().split(STANDARD_MODEL)
    keys = ("split", *WEEK_KEYS, split.columns.target)
    path = join_path(resolve_output_folder(spark, out_dir), "design_matrix")
    layout = OneHotLayout.fit(split.train, split.columns)
    matrix = layout.encode(split.labelled(), keep=keys, path=path)
    return matrix.select(
        *keys, *describe_vector(col("features"), len(split.columns.predictors))
    )


def _build_series_with_features(data: RetailData, config: FeatureConfig) -> DataFrame:
    return FeatureSet.of(config).apply(data.series(categories=False).dense())


def _build_panel_with_feature(data: RetailData, feature: PromotedCount) -> DataFrame:
    panel = data.panel(categories=False).transform(materialize)
    dense_panel = panel.dense().select(*WEEK_KEYS, feature.group, "units")
    return feature.learn(panel.observed()).build(dense_panel)
