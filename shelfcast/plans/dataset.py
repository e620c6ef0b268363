"""Input tables shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from shelfcast.columns import SERIES_KEYS, WEEK_KEYS
from shelfcast.config import STANDARD_FEATURES, DateRange, ModelConfig
from shelfcast.features import FeatureSet
from shelfcast.forecasting.stock import ADJUSTED_UNITS, adjust_for_stockouts
from shelfcast.operators import dimensions
from shelfcast.operators.calendar import attach_week_start, weekly_calendar
from shelfcast.operators.demand import clean_lines, weekly_demand, weekly_sales
from shelfcast.operators.gap_fill import build_sales_series
from shelfcast.operators.grid import GridSales, WeekGrid
from shelfcast.operators.selection import Split, split_by_date
from shelfcast.operators.series import WeeklySeries
from shelfcast.operators.tasks import SeriesLoad, by_series
from shelfcast.sources.small_tables import measure_and_broadcast
from shelfcast.sources.stages import Source
from shelfcast.sources.tables import read_table, table_path
from shelfcast.sources.workspace import materialize


class RetailData:
    """Cleaned and derived views of the raw tables. Each table is loaded lazily on first use."""

    def __init__(
        self, raw: Callable[[str], DataFrame], source: Callable[[str], Source]
    ) -> None:
        self.raw = raw
        self.source = source

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> RetailData:
        read_raw = partial(read_table, spark, data_dir)
        return cls(read_raw, lambda name: Source(table_path(data_dir, name)))

    @cached_property
    def lines(self) -> DataFrame:
        return clean_lines(self.raw("transaction_lines"))

    @cached_property
    def feed(self) -> DataFrame:
        return clean_lines(self.raw("transaction_feed"))

    @cached_property
    def calendar(self) -> DataFrame:
        return weekly_calendar(self.raw("calendar_days"))

    @cached_property
    def stores(self) -> DataFrame:
        return dimensions.conform_stores(self.raw("stores"))

    @cached_property
    def products(self) -> DataFrame:
        return dimensions.conform_products(self.raw("products"))

    @cached_property
    def lookups(self) -> tuple[DataFrame, DataFrame]:
        """Store and product lookup tables, broadcast if their measured size is small enough."""
        return measure_and_broadcast(self.stores), measure_and_broadcast(self.products)

    @cached_property
    def customers(self) -> DataFrame:
        return dimensions.conform_customers(self.raw("customers"))

    @cached_property
    def grid(self) -> WeekGrid:
        """The week grid from the first sale to the last, computed from one column of the lines."""
        return WeekGrid.spanning(attach_week_start(self.lines, self.calendar))

    @cached_property
    def load(self) -> SeriesLoad:
        return SeriesLoad.of(self.lines.dropna(subset=SERIES_KEYS), self.grid)

    @property
    def tasks(self) -> int | None:
        """The number of tasks the zero-filled series are partitioned across."""
        return self.load.tasks

    def sales(self) -> GridSales:
        """Return unaggregated lines aligned to the grid, for jobs that only sum units."""
        return GridSales.of_lines(
            attach_week_start(self.lines, self.calendar), self.grid
        )

    def demand(self, categories: bool = True) -> DataFrame:
        """Return weekly demand. Omitting promotion ``categories`` saves a column and a sort."""
        return (weekly_demand if categories else weekly_sales)(
            self.lines, self.calendar
        )

    def series(self, categories: bool = True) -> WeeklySeries:
        """Return weekly demand as zero-filled series.

        Sparse lines gain little from map-side aggregation, so they are repartitioned directly by
        series in a single shuffle. Lines that would overload a task are aggregated first.
        """
        if categories:
            demand = weekly_demand(
                self.lines, self.calendar, self.tasks, sparse=self.load.is_even
            )
        else:
            lines = (
                by_series(self.lines, self.tasks) if self.load.is_even else self.lines
            )
            demand = by_series(weekly_sales(lines, self.calendar), self.tasks)
        return build_sales_series(demand, grid=self.grid)

    def panel(self, categories: bool = True) -> WeeklySeries:
        """Return the series with store and product attributes, joined before zero-filling."""
        return self.series(categories).transform(
            dimensions.attach_hierarchies, self.stores, self.products
        )

    def featured(self, partition_by: Sequence[str] = ()) -> FeaturedPanel:
        """Return the materialized panel with the standard features, for multi-pass jobs.

        Small lookups are broadcast because a shuffle join would lose the balanced partitioning by
        series, affecting every later pass too.
        """
        panel = self.series().transform(dimensions.attach_hierarchies, *self.lookups)
        panel = panel.transform(materialize, partition_by)
        # The standard features are fit only on promoted weeks, and zero rows are never promoted.
        return FeaturedPanel(
            panel, FeatureSet.of(STANDARD_FEATURES).learn(panel.observed())
        )

    def adjusted_demand(self, first_week: int = 0) -> DataFrame:
        """Return the zero-filled series with expected demand imputed for out-of-stock weeks."""
        stock = attach_week_start(self.raw("weekly_stock"), self.calendar)
        sales = self.demand(categories=False)
        return adjust_for_stockouts(sales, stock, self.grid, self.tasks, first_week)

    def split(self, config: ModelConfig, carry: Sequence[str] = ()) -> Split:
        """Build the model's split with standard features. The target may be ``adjusted_units``."""
        featured = self.featured()
        if config.target != ADJUSTED_UNITS:
            return featured.split(config, carry)
        imputed = (
            self.adjusted_demand()
            .filter("out_of_stock")
            .select(*WEEK_KEYS, ADJUSTED_UNITS)
        )
        df = featured.table.join(materialize(imputed), list(WEEK_KEYS), "left")
        df = df.withColumn(ADJUSTED_UNITS, coalesce(ADJUSTED_UNITS, "units"))
        return split_by_date(df, config, featured.features.model_columns(config), carry)


@dataclass(frozen=True)
class FeaturedPanel:
    """A panel materialized without its zero rows, and the features fitted on it.

    Each pass over ``table`` regenerates the zero rows, which is cheaper than reading them.
    """

    panel: WeeklySeries
    features: FeatureSet

    @cached_property
    def table(self) -> DataFrame:
        return self.features.apply(self.panel.dense())

    def rows_in(self, dates: DateRange) -> DataFrame:
        """Return ``table`` for a date range, generating other weeks only if features need them."""
        if any(feature.reads_other_rows for feature in self.features.features):
            return self.table.filter(dates.holds())
        return self.features.apply(self.panel.dense_between(dates.first, dates.last))

    def split(self, config: ModelConfig, carry: Sequence[str] = ()) -> Split:
        return split_by_date(
            self.rows_in, config, self.features.model_columns(config), carry
        )
