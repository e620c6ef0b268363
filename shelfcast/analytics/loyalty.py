"""Share of each store's demand from customers who list it as their preferred store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from shelfcast.functions.grouping import sum_if


def compute_preferred_store_demand(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum each store's units overall, for known customers, and for those who prefer the store.

    Lines are pre-aggregated by customer and store before joining, so heavily used loyalty cards
    do not cause skew. Duplicate customer records do not cause join fan-out, and anonymous lines
    are excluded from the customer joins.
    """
    join_keys = ["customer_id", "store_id"]
    store_lines = lines.filter(col("store_id").isNotNull())
    preferences = customers.select(*join_keys, lit(True).alias("preferred")).distinct()
    known_customer_totals = (
        store_lines.groupBy(*join_keys)
        .agg(count("*").alias("units"))
        .join(preferences, join_keys, "left")
        .join(customers.select("customer_id").distinct(), "customer_id")
        .groupBy("store_id")
        .agg(
            F.sum("units").alias("known_units"),
            count("*").alias("known_customers"),
            sum_if(col("preferred"), "units").alias("preferred_units"),
        )
    )
    return (
        store_lines.groupBy("store_id")
        .agg(count("*").alias("units"))
        .join(known_customer_totals, "store_id", "left")
        .fillna(0)
        .withColumn("preferred_share", try_divide("preferred_units", "known_units"))
    )
