"""Tests for sketch estimates against exact counts, and for store clustering."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfcast.analytics.estimates import find_frequent_skus
from shelfcast.analytics.store_mix import cluster_stores, compute_sales_mix
from shelfcast.plans import analysis
from shelfcast.plans.sql import build_standalone_sql
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset, run_sql


@pytest.fixture(params=["messy", "large"])
def data_dir(request, messy_dir, data_root):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, build_standalone_sql(name)).to_pandas()


def test_approx_reach_is_close_to_distinct_customer_count(spark, data_dir):
    subclasses = (
        run_reference_sql(data_dir, "conform_products")[["sku", "subclass"]]
        .dropna()
        .drop_duplicates()
    )
    lines = (
        run_reference_sql(data_dir, "clean_lines")
        .query("discount > 0")
        .dropna(subset="promo_cat")
    )
    lines = lines[lines.sku.isin(subclasses.sku)]
    groups = dict(list(lines.merge(subclasses).groupby(["promo_cat", "subclass"])))
    groups |= {(category, None): rows for category, rows in lines.groupby("promo_cat")}

    reach = analysis.approx_promotion_reach(spark, data_dir).collect()

    assert len(reach) == len(groups)
    for row in reach:
        group = groups[row.promo_cat, row.subclass]
        assert row.units == len(group)
        assert row.customer_estimate == pytest.approx(
            group.customer_id.nunique(), rel=0.03
        )


def test_heavy_hitter_counts_are_exact_for_small_catalogue(spark, data_dir):
    counts = run_reference_sql(data_dir, "clean_lines").sku.value_counts()
    heavy_hitters = counts[counts * 100 >= counts.sum()]
    expected = {(sku, units, counts.sum()) for sku, units in heavy_hitters.items()}
    assert set(row_multiset(analysis.approx_heavy_skus(spark, data_dir))) == expected


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    sku = (
        when(bucket < 333, "hot")
        .when(bucket < 343, "on the line")
        .when(bucket < 351, "just short")
        .otherwise(col("id").cast("string"))
    )
    heavy_hitters = find_frequent_skus(
        spark.range(0, 300_000, 1, 6).select(sku.alias("sku"))
    ).collect()
    assert {row.sku: row.units_estimate for row in heavy_hitters} == pytest.approx(
        {"hot": 99_900, "on the line": 3_000}, abs=150
    )


def test_estimates_handle_empty_input(spark, empty_dir):
    assert row_multiset(analysis.approx_panel_size(spark, empty_dir)) == {
        (0, 0, 0, 0): 1
    }
    jobs = (
        analysis.approx_promotion_reach,
        analysis.approx_heavy_skus,
        analysis.store_clusters,
    )
    for job in jobs:
        assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(("other_dept", "clusters"), [("tea", 1), ("jam", 2)])
def test_stores_with_same_sales_mix_share_cluster(spark, other_dept, clusters):
    sales = [("a", "tea", 1), ("b", "tea", 7), ("b", None, 3), ("d", "tea", 0)]
    sales.append(("c", other_dept, 2))
    sales_mix = compute_sales_mix(
        create_small_table(spark, sales, "store_id string, dept string, units bigint")
    )

    by_store = {row.store_id: row for row in cluster_stores(sales_mix).collect()}

    assert (
        by_store.keys() == {"a", "b", "c"}
        and by_store["a"].cluster_id == by_store["b"].cluster_id
    )
    assert {row.cluster_id for row in by_store.values()} == set(range(clusters))
    assert {row.squared_distance for row in by_store.values()} == {0}
