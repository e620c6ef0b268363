"""Tests that one-hot vocabulary counts are pre-aggregated by listing and by week, then by feature."""

from shelfcast.config import ModelColumns
from shelfcast.models import one_hot

COLUMNS = ModelColumns(("sku", "store_id", "season"), ("price",), "units")


def test_rows_are_preaggregated_before_per_feature_counts(spark):
    train_df = spark.range(600).selectExpr(
        "id % 2 AS sku",
        "nullif(id % 3, 0) AS store_id",
        "nullif(id div 300, 0) AS season",
        "id % 5 * id AS price",
    )
    vocabulary_df = one_hot.build_one_hot_vocabulary(train_df, COLUMNS)
    assert one_hot._count_combinations(train_df, COLUMNS).count() == 2 * 3 + 2 * 2
    assert dict(vocabulary_df.select("feature_name", "nonzero_rows").collect()) == {
        "sku_0": 300,
        "sku_1": 300,
        "store_id_1": 200,
        "store_id_2": 200,
        "season_1": 300,
        "price": 480,
    }
