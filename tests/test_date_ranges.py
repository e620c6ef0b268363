"""Tests that a split zero-fills only its own date range, unless a feature needs other weeks."""

import pytest

from shelfcast.config import DateRange, ModelConfig
from shelfcast.features import FeatureSet
from shelfcast.features.builtin import PromotedCount, SeasonMonth
from shelfcast.features.recent_demand import LaggedUnits
from shelfcast.plans.dataset import FeaturedPanel, RetailData
from tests.comparison import row_multiset
from tests.test_merged_rows import with_read_counter

RANGES = [
    DateRange.parse("2018-01-08", "2018-03-05"),
    DateRange.parse("2018-01-09", "2018-03-04"),
    DateRange.parse("2010-01-01", "2030-01-01"),
    DateRange.parse("2018-01-09", "2018-01-10"),
    DateRange.parse("2010-01-01", "2011-01-01"),
]


@pytest.fixture(scope="module")
def featured(spark, messy_dir):
    return RetailData.at(spark, messy_dir).featured()


class ReadCountingMonth(SeasonMonth):
    def build(self, df):
        counted_df, self.reads = with_read_counter(super().build(df))
        return counted_df


def test_inference_split_generates_no_weeks_outside_its_range(featured):
    month_feature = ReadCountingMonth()
    split = FeaturedPanel(featured.panel, FeatureSet((month_feature,))).split(
        ModelConfig().held_out()
    )
    assert 0 < split.inference.count() == month_feature.reads.value


@pytest.mark.parametrize("dates", RANGES, ids=str)
def test_rows_in_range_match_filtered_full_table(featured, dates):
    assert row_multiset(featured.rows_in(dates)) == row_multiset(
        featured.table.filter(dates.holds())
    )


@pytest.mark.parametrize(
    "feature", [LaggedUnits(1), PromotedCount("sku", "subclass")], ids=repr
)
def test_cross_row_features_are_computed_over_all_weeks(featured, feature):
    panel = FeaturedPanel(featured.panel, FeatureSet((feature,)))
    week = DateRange.parse("2019-01-07", "2019-01-07")
    assert row_multiset(panel.rows_in(week)) == row_multiset(
        panel.table.filter(week.holds())
    )
