"""Forecasting jobs for demand planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import FORECAST_COLUMNS, SERIES_KEYS
from shelfcast.config import STANDARD_MODEL
from shelfcast.features.builtin import PromotionKind
from shelfcast.forecasting.baselines import forecast_seasonal_naive
from shelfcast.forecasting.factors import fit_demand_factors, estimate_rates
from shelfcast.forecasting.planning import compare_discounts, forecast_coming_weeks
from shelfcast.forecasting.reconciliation import smooth_and_reconcile
from shelfcast.forecasting.recursive import forecast_recursively
from shelfcast.forecasting.smoothing import fit_croston, fit_exponential_smoothing
from shelfcast.forecasting.stock import compute_replenishment_orders
from shelfcast.forecasting.top_down import forecast_top_down
from shelfcast.functions.dates import WEEKS_PER_QUARTER
from shelfcast.models.intervals import IntervalRegressor
from shelfcast.models.training import build_regressor
from shelfcast.operators.calendar import attach_week_start
from shelfcast.plans.dataset import RetailData
from shelfcast.sources.workspace import save_output

_STANDARD_REGRESSOR = build_regressor(STANDARD_MODEL)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next quarter by repeating the same weeks of the previous year."""
    return forecast_seasonal_naive(RetailData.at(spark, data_dir).sales())


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week by exponential smoothing, using the best smoothing factor per series."""
    return fit_exponential_smoothing(
        RetailData.at(spark, data_dir).series(categories=False)
    )


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' weekly rate by Croston's method: smoothed size / smoothed interval."""
    return fit_croston(RetailData.at(spark, data_dir).series(categories=False))


def top_down_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four weeks per subclass and region, and disaggregate to SKUs and stores."""
    data = RetailData.at(spark, data_dir)
    return forecast_top_down(data.sales(), data.stores, data.products)


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week per series and per subclass and region, then reconcile the two levels."""
    data = RetailData.at(spark, data_dir)
    return smooth_and_reconcile(
        data.series(categories=False), data.stores, data.products
    )


def stockout_adjusted_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the zero-filled series with expected demand in place of out-of-stock zeros."""
    return save_output(
        RetailData.at(spark, data_dir).adjusted_demand(), out_dir, "adjusted"
    )


def replenishment_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weeks_of_cover: float = 2,
    service_level: float = 0.95,
) -> DataFrame:
    """Save next week's order for every SKU and store, based on demand adjusted for stock-outs."""
    data = RetailData.at(spark, data_dir)
    last_quarter = data.adjusted_demand(first_week=data.grid.weeks - WEEKS_PER_QUARTER)
    orders = compute_replenishment_orders(
        last_quarter, data.grid, weeks_of_cover, service_level
    )
    return save_output(orders, out_dir, "orders")


def sku_store_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit SKU and store factors whose product estimates weekly units for any SKU-store pair."""
    return fit_demand_factors(RetailData.at(spark, data_dir).sales())


def new_listing_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cold-start weekly rates for SKU-store pairs in the feed that have no history."""
    data = RetailData.at(spark, data_dir)
    history = data.sales()
    new_pairs = (
        attach_week_start(data.feed, data.calendar)
        .dropna(subset=SERIES_KEYS)
        .groupBy(*SERIES_KEYS)
        .agg(F.min("date").alias("first_sale_date"))
        .join(
            history.rows.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "left_anti"
        )
    )
    return estimate_rates(new_pairs, fit_demand_factors(history))


def future_weeks_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit on all history and save each series' full-price forecast for the next quarter."""
    featured = RetailData.at(spark, data_dir).featured()
    model = _STANDARD_REGRESSOR.fit(
        featured.table, featured.features.model_columns(STANDARD_MODEL)
    )
    forecast = forecast_coming_weeks(featured.panel, featured.features, model)
    return save_output(forecast, out_dir, "future_forecast")


def discount_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next week at several discount levels.

    The model uses the price but not the promotion category.
    """
    featured = RetailData.at(spark, data_dir).featured()
    columns = featured.features.model_columns(STANDARD_MODEL).without(
        PromotionKind.output_column
    )
    return compare_discounts(
        featured.panel,
        featured.features,
        _STANDARD_REGRESSOR.fit(featured.table, columns),
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 4
) -> DataFrame:
    """Recursively forecast the last ``horizon`` weeks of history from the preceding demand."""
    sales = RetailData.at(spark, data_dir).series(categories=False)
    return forecast_recursively(
        sales, _STANDARD_REGRESSOR, sales.grid.last_week - horizon, horizon
    )


def forecast_intervals(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Forecast the weeks after training, with prediction intervals at the target ``coverage``."""
    featured = RetailData.at(spark, data_dir).featured()
    split = featured.split(STANDARD_MODEL.held_out())
    grid = featured.panel.grid.between(
        STANDARD_MODEL.train.first, STANDARD_MODEL.train.last
    )
    model = IntervalRegressor(_STANDARD_REGRESSOR, coverage, grid=grid).fit(
        split.train, split.columns
    )
    return model.predict(split.inference).select(
        *FORECAST_COLUMNS, "lower_bound", "upper_bound"
    )
