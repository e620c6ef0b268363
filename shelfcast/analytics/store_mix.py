"""Store clustering by sales mix, as a data-driven alternative to regions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from shelfcast.concurrency import map_concurrently
from shelfcast.sources.small_tables import collect_small
from shelfcast.sources.workspace import materialize

MAX_PROFILE_LENGTH = 10_000

_KMEANS_RUNS = 3
_MAX_KMEANS_ATTEMPTS = 4


def compute_sales_mix(sales: DataFrame, level: str = "dept") -> DataFrame:
    """Return total units and a ``profile`` of unit shares by ``level`` per store with sales."""
    totals = materialize(
        sales.filter(col(level).isNotNull() & (col("units") > 0))
        .groupBy("store_id", level)
        .agg(F.sum("units").alias("units"))
    )
    rows = collect_small(
        totals.select(level).distinct(), MAX_PROFILE_LENGTH, f"values of {level}"
    )
    level_values = lit(sorted(value for (value,) in rows)).cast("array<string>")
    stores = totals.groupBy("store_id").agg(
        F.sum("units").alias("units"),
        map_from_entries(collect_list(struct(level, "units"))).alias("sold"),
    )
    profile = transform(
        level_values,
        lambda value: coalesce(try_element_at("sold", value), lit(0)) / col("units"),
    )
    return stores.select("store_id", "units", profile.alias("profile"))


def cluster_stores(
    sales_mix: DataFrame, n_clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Assign stores to k-means clusters and compute each one's squared distance to its centroid.

    The number of clusters is capped at the number of distinct profiles.
    """
    stores = materialize(sales_mix)
    profiles = materialize(
        stores.groupBy("profile")
        .agg(count("*").alias("stores"))
        .sortWithinPartitions("profile")
        .select(array_to_vector("profile").alias("features"), "stores")
    )
    effective_k = min(n_clusters, profiles.count())
    if effective_k > 1:
        features_df = stores.withColumn("features", array_to_vector("profile"))
        assignments = _fit_best_kmeans(profiles, effective_k, seed).transform(
            features_df
        )
    else:
        assignments = stores.withColumn("cluster_id", lit(0))

    # Small enough to broadcast: at most ``n_clusters`` rows, each no longer than a profile.
    centroids = (
        assignments.select("cluster_id", posexplode("profile").alias("axis", "share"))
        .groupBy("cluster_id", "axis")
        .agg(avg("share").alias("mean"))
        .groupBy("cluster_id")
        .agg(sort_array(collect_list(struct("axis", "mean")))["mean"].alias("centre"))
    )
    sq_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    sq_distance = aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "store_id", "units", "cluster_id", sq_distance.alias("squared_distance")
    )


def _fit_best_kmeans(profiles: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost of several fits, to avoid poor local optima and empty clusters."""

    def fit(run_index: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            weightCol="stores",
            predictionCol="cluster_id",
            initSteps=2 + run_index,
            maxIter=100,
            tol=1e-6,
            seed=seed + run_index,
        ).fit(profiles)

    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        run_indices = range(attempt * _KMEANS_RUNS, (attempt + 1) * _KMEANS_RUNS)
        valid_models = [
            model
            for model in map_concurrently(profiles.sparkSession, fit, run_indices)
            if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters
        ]
        if valid_models:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"No start of k-means ended with {n_clusters} non-empty clusters"
    )
