"""Streaming metrics on transaction lines: promotion counts and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import whole_weeks
from shelfcast.functions.grouping import explode_levels
from shelfcast.functions.pricing import is_promoted
from shelfcast.operators.calendar import attach_week_start
from shelfcast.operators.dimensions import get_memberships
from shelfcast.sources.weekly_table import WeeklyTable
from shelfcast.streaming.runtime import (
    Progress,
    deduplicate_stream,
    start_aggregation_query,
)

PROMOTED_SCHEMA = (
    "subclass string, date date, promoted_units bigint, promoted_skus bigint, "
    "promoted_stores bigint"
)
LATENESS_SCHEMA = (
    "date date, weeks_late int, units bigint, resent_rows bigint, complete_share double"
)


def maintain_promoted_counts(
    lines: DataFrame,
    counts: WeeklyTable,
    progress: Progress,
    *,
    calendar: DataFrame,
    products: DataFrame,
) -> StreamingQuery:
    """Maintain promoted units and exact counts of promoted SKUs and stores per subclass and week.

    Streaming does not support distinct aggregations, so values are deduplicated and then counted.
    Each value gets its own state row instead of an entry in a set that grows without bound.
    """
    keys = ["subclass", "date"]
    promoted = attach_week_start(lines.filter(is_promoted()), calendar).join(
        get_memberships(products, "sku", "subclass"), "sku"
    )
    members = promoted.select(
        *keys, explode_levels({"skus": "sku", "stores": "store_id"}, "kind", "member")
    ).dropna()
    events = (
        deduplicate_stream(members, members.columns)
        .drop("member")
        .unionByName(promoted.select(*keys, lit("units").alias("kind")))
    )
    totals = events.groupBy(*keys).agg(
        *(
            count_if(col("kind") == kind).alias(f"promoted_{kind}")
            for kind in ("units", "skus", "stores")
        )
    )
    return start_aggregation_query(
        totals, lambda batch_df: counts.upsert(batch_df, keys), progress
    )


def maintain_lateness(
    feed: DataFrame, lateness: WeeklyTable, progress: Progress, *, calendar: DataFrame
) -> StreamingQuery:
    """Maintain line counts and cumulative completeness by sales week and arrival delay.

    The aggregate has one row per sales week and delay regardless of input volume, so each
    micro-batch overwrites the whole table.
    """
    keys = ["date", "weeks_late"]
    delay = whole_weeks(datediff(col("sent_at").cast("date"), "date"))
    lines = attach_week_start(feed, calendar).select(
        "line_id", "date", delay.alias("weeks_late")
    )
    events = (
        deduplicate_stream(lines, ["line_id"])
        .withColumn("is_first", lit(True))
        .unionByName(lines.withColumn("is_first", lit(False)))
    )
    units = count_if("is_first")
    totals = events.groupBy(*keys).agg(
        units.alias("units"), (count_if(~col("is_first")) - units).alias("resent_rows")
    )

    def write_lateness(batch_df: DataFrame) -> None:
        window = Window.partitionBy("date")
        share = F.sum("units").over(window.orderBy("weeks_late")) / F.sum("units").over(
            window
        )
        lateness.overwrite(batch_df.withColumn("complete_share", share))

    return start_aggregation_query(totals, write_lateness, progress, mode="complete")
