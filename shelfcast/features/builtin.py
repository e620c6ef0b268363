"""Built-in price, seasonality and promotion features that can be referenced by name in a config."""

from __future__ import annotations

import copy
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit, month

from shelfcast.features.base import CATEGORICAL, NUMERIC, Feature, RowFeature
from shelfcast.functions.dates import week_of_year
from shelfcast.functions.pricing import is_promoted, log_price_ratio, price_ratio
from shelfcast.sources.small_tables import broadcast_if_small, lookup_bytes
from shelfcast.sources.workspace import materialize


class PriceRatio(RowFeature):
    """Ratio of the paid price to the base price; 1 when there is no discount."""

    output_column = "_discount_rate"
    output_type = NUMERIC
    reads_other_rows = False

    def expression(self) -> Column:
        return price_ratio()


class LogPriceRatio(RowFeature):
    """Log of the price ratio. Its coefficient in a log-demand model is the price elasticity."""

    output_column = "_log_discount_rate"
    output_type = NUMERIC
    reads_other_rows = False

    def expression(self) -> Column:
        return log_price_ratio()


class SeasonWeek(RowFeature):
    """Week of the year (1 to 52) as a string."""

    output_column = "_week_of_year"
    output_type = CATEGORICAL
    reads_other_rows = False

    def expression(self) -> Column:
        return week_of_year(col("date")).cast("string")


class SeasonMonth(RowFeature):
    """Month of the week's start date."""

    output_column = "_month_of_year"
    output_type = CATEGORICAL
    reads_other_rows = False

    def expression(self) -> Column:
        return month("date")


class PromotionKind(RowFeature):
    """Promotion category for the week; null when there is none."""

    output_column = "_promo_category"
    output_type = CATEGORICAL
    reads_other_rows = False

    def expression(self) -> Column:
        return col("promo_cat")


class PromotedCount(Feature):
    """Distinct count of ever-promoted members in the row's group, a cannibalisation signal.

    ``promoted_hierarchy`` is the column to count and ``group_key`` the column to group by, such
    as SKUs per subclass or stores per region. Promotions after ``cutoff`` are excluded to avoid
    leakage from the scored weeks. Rows whose group is null or was never promoted are dropped,
    unless ``keep_unpromoted`` is set, in which case they get a count of 0.
    """

    output_type = NUMERIC

    def __init__(
        self,
        promoted_hierarchy: str,
        group_key: str,
        cutoff: date | str | None = None,
        keep_unpromoted: bool = False,
    ) -> None:
        self.member = promoted_hierarchy
        self.group = group_key
        self.cutoff = date.fromisoformat(str(cutoff)) if cutoff else None
        self.keep_unpromoted = keep_unpromoted
        self.output_column = f"_promoted_{self.member}_{self.group}"
        self._counts: DataFrame | None = None

    @property
    def reads_other_rows(self) -> bool:
        return self._counts is None

    def learn(self, history: DataFrame) -> PromotedCount:
        """Compute the per-group counts once, materialize them and estimate their size.

        With few groups the counts are broadcast; the panel is shuffled only if there are many.
        """
        promoted_df = history.filter(is_promoted())
        if self.cutoff:
            promoted_df = promoted_df.filter(col("date") <= self.cutoff)
        member_count = count_distinct(self.member).alias(self.output_column)
        return self._with_counts(
            materialize(promoted_df.groupBy(self.group).agg(member_count))
        )

    def write_statistics(self, folder: str) -> None:
        self._counts.write.parquet(folder)

    def read_statistics(self, spark: SparkSession, folder: str) -> PromotedCount:
        return self._with_counts(spark.read.parquet(folder))

    def _with_counts(self, counts_df: DataFrame) -> PromotedCount:
        (size_bytes,) = counts_df.agg(lookup_bytes(self.group)).first()
        fitted = copy.copy(self)
        fitted._counts = broadcast_if_small(counts_df, size_bytes or 0)
        return fitted

    def build(self, df: DataFrame) -> DataFrame:
        if self._counts is None:
            return self.learn(df).build(df)
        base_df = df.drop(self.output_column)
        joined_df = base_df.join(
            self._counts, self.group, "left" if self.keep_unpromoted else "inner"
        )
        count = coalesce(self.output_column, lit(0))
        return joined_df.select(*base_df.columns, count.alias(self.output_column))


# Registry of built-in features, keyed by config name.
BUILTIN_FEATURES = {
    "discount_rate": PriceRatio,
    "elasticity": LogPriceRatio,
    "month_of_year": SeasonMonth,
    "promo_category": PromotionKind,
    "promoted_percent": PromotedCount,
    "week_of_year": SeasonWeek,
}
