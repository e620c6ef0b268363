"""Tests for feature values, feature configuration and model column selection."""

import math
import warnings
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from shelfcast.config import STANDARD_FEATURES, DateRange, ModelColumns, ModelConfig
from shelfcast.features import CATEGORICAL, FeatureSet, RowFeature
from shelfcast.features.builtin import PromotedCount
from shelfcast.features.holidays import HolidayDays
from shelfcast.features.recent_demand import (
    RECENT_DEMAND_FEATURES,
    LaggedUnits,
    TrailingMean,
)
from shelfcast.operators.selection import OverlappingRangesWarning, split_by_date
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.workspace import materialize
from tests.comparison import row_multiset


class PriceBand(RowFeature):
    output_column = "_price_band"
    output_type = CATEGORICAL

    def expression(self):
        return when(col("base_price") < 3, "low").otherwise("high")


@pytest.fixture(scope="module")
def panel(spark, corner_shop_dir):
    return materialize(RetailData.at(spark, corner_shop_dir).panel().dense())


def collect_first_sku_values(df, column):
    return [row[column] for row in df.filter("sku = '1'").orderBy("date").collect()]


def test_builtin_features_match_expected_values(panel):
    config = {**STANDARD_FEATURES, "Month_Of_Year": {}, "ELASTICITY": None}
    df = FeatureSet.of(config).apply(panel)

    assert collect_first_sku_values(df, "_week_of_year") == ["51", "52", "52", "1"]
    assert collect_first_sku_values(df, "_month_of_year") == [12, 12, 12, 1]
    assert collect_first_sku_values(df, "_discount_rate") == [1, 1, 0.5, 1]
    assert collect_first_sku_values(df, "_log_discount_rate") == [
        0,
        0,
        math.log(0.5),
        0,
    ]
    assert collect_first_sku_values(df, "_promo_category") == [None, None, "0", None]
    assert row_multiset(df, "subclass", "_promoted_sku_subclass") == {("1", 1): 8}


@pytest.mark.parametrize(("cutoff", "count"), [("2020-12-28", 1), ("2020-12-27", 0)])
def test_promoted_count_respects_cutoff_and_keep_unpromoted(panel, cutoff, count):
    df = PromotedCount("sku", "subclass", cutoff, keep_unpromoted=True).build(panel)
    assert row_multiset(df, "subclass", "_promoted_sku_subclass") == {
        ("1", count): 8,
        ("2", 0): 4,
    }


def test_fitted_features_apply_training_statistics_to_new_rows(panel):
    fitted_features = FeatureSet.of(STANDARD_FEATURES).learn(panel)
    unpromoted_df = panel.filter("discount IS NULL")
    assert row_multiset(
        fitted_features.apply(unpromoted_df), "_promoted_sku_subclass"
    ) == {(1,): 7}


def test_features_apply_in_order_and_can_use_earlier_outputs(panel):
    per_band_params = {"promoted_hierarchy": "sku", "group_key": "_price_band"}
    df = FeatureSet.of(
        {"band": PriceBand(), "promoted_percent": per_band_params}
    ).apply(panel)
    assert df.columns == [*panel.columns, "_price_band", "_promoted_sku__price_band"]
    assert row_multiset(df, "_price_band") == {("low",): 4}


def test_empty_feature_config_is_noop(panel):
    assert FeatureSet.of({}).apply(panel) is panel


@pytest.mark.parametrize(
    ("config", "message"),
    [
        ({"weather": {}}, "Unknown feature"),
        ({"week_of_year": {}, "WEEK_OF_YEAR": {}}, "More than one feature"),
        ({"promoted_percent": {"group_key": "dept"}}, "Wrong parameters"),
    ],
)
def test_rejects_invalid_feature_config(config, message):
    with pytest.raises(ValueError, match=message):
        FeatureSet.of(config)


def test_feature_output_types_determine_model_columns(spark, corner_shop_dir):
    holidays = HolidayDays(RetailData.at(spark, corner_shop_dir).raw("item_holidays"))
    features = FeatureSet.of(
        {"days": holidays, "band": PriceBand(), **RECENT_DEMAND_FEATURES}
    )
    assert features.model_columns(
        ModelConfig(hierarchy_columns=("dept",))
    ) == ModelColumns(
        ("dept", "_price_band"),
        ("_holiday_days", "_units_lag_1", "_units_lag_52", "_units_mean_4"),
        "units",
    )


def test_holiday_days_match_expected_values(spark, panel, corner_shop_dir):
    holidays = HolidayDays(RetailData.at(spark, corner_shop_dir).raw("item_holidays"))
    assert collect_first_sku_values(holidays.build(panel), "_holiday_days") == [
        0,
        2,
        1,
        0,
    ]


def test_recent_demand_features_are_unaffected_by_duplicate_rows(panel):
    features = FeatureSet((LaggedUnits(1), TrailingMean(2)))
    df = features.apply(panel.union(panel)).distinct()
    assert collect_first_sku_values(df, "_units_lag_1") == [None, 2, 0, 1]
    assert collect_first_sku_values(df, "_units_mean_2") == [None, None, 1.0, 0.5]


def test_rejects_zero_lag():
    with pytest.raises(ValueError, match="at least one week"):
        LaggedUnits(0)


def test_date_split_is_inclusive_and_warns_on_overlap(panel):
    config = ModelConfig.of(
        {
            "train_startDate": "2020-12-14",
            "train_endDate": "2020-12-21",
            "inference_startDate": "2020-12-21",
            "inference_endDate": "2020-12-28",
        }
    )
    columns = ModelColumns(("sku",), (), "units")
    with pytest.warns(OverlappingRangesWarning):
        split = split_by_date(panel, config, columns)
    assert split.train.columns == ["date", "sku", "units"]
    assert (split.train.count(), split.inference.count()) == (6, 6)

    with warnings.catch_warnings():
        warnings.simplefilter("error", OverlappingRangesWarning)
        holdout_df = split_by_date(panel, config.held_out(), columns).inference
    assert row_multiset(holdout_df, "date") == {(date(2020, 12, 28),): 3}


def test_rejects_invalid_model_config():
    with pytest.raises(ValueError, match="train_start"):
        ModelConfig.of({"train_start": "2020-01-01"})
    with pytest.raises(ValueError, match="ends before"):
        DateRange.parse("2020-01-02", "2020-01-01")
    with pytest.raises(ValueError, match="more than one role"):
        ModelColumns(("sku",), ("units",), "units")
