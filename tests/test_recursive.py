import numpy as np
import pytest

from shelfcast.features.recent_demand import RECENT_DEMAND_FEATURES, RowBasedFeature
from shelfcast.forecasting.recursive import forecast_recursively
from shelfcast.models import Regressor
from shelfcast.models.linear import LinearModel
from shelfcast.operators.gap_fill import build_sales_series
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset
from tests.samples import week


class StubRegressor(Regressor):
    """Stub that returns a fixed linear model and records the latest training week."""

    def fit(self, train_df, columns):
        self.latest = max(row.date for row in train_df.collect())
        return LinearModel(
            0.1, {"_units_lag_1": 0.5, "_units_lag_52": 0.2, "_units_mean_4": 0.3}
        )


@pytest.mark.parametrize("origin", [1, 49, 58])
def test_recursive_forecast_matches_reference_implementation(spark, origin):
    units = [1, *np.random.default_rng(0).poisson(1, 58).tolist(), 1]
    sales_rows = [
        ("1", "10", week(week_index), count)
        for week_index, count in enumerate(units)
        if count
    ]
    schema = "sku string, store_id string, date date, units bigint"
    sales = build_sales_series(create_small_table(spark, sales_rows, schema))
    regressor = StubRegressor()

    rows = (
        forecast_recursively(sales, regressor, origin, horizon=6)
        .orderBy("horizon")
        .collect()
    )

    expected = units[: origin + 1]
    for _ in range(6):
        lag_52 = expected[-52] if len(expected) >= 52 else 0
        mean_4 = np.mean(expected[-4:]) if len(expected) >= 4 else 0
        expected.append(0.1 + 0.5 * expected[-1] + 0.2 * lag_52 + 0.3 * mean_4)
    assert regressor.latest == week(origin)
    assert [row.prediction for row in rows] == pytest.approx(expected[origin + 1 :])
    assert [row.units for row in rows] == (units + [None] * 6)[origin + 1 : origin + 7]


@pytest.mark.parametrize("name", RECENT_DEMAND_FEATURES)
def test_row_based_lags_match_date_based_lags(spark, name):
    sales_rows = [
        (sku, "10", week(week_index), week_index + 1)
        for sku in "12"
        for week_index in (0, 2, 55 + int(sku))
    ]
    schema = "sku string, store_id string, date date, units bigint"
    filled_df = build_sales_series(
        create_small_table(spark, sales_rows, schema)
    ).dense()
    feature = RECENT_DEMAND_FEATURES[name]
    assert row_multiset(RowBasedFeature(feature).build(filled_df)) == row_multiset(
        feature.build(filled_df)
    )
