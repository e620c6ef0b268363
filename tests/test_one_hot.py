import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import SparseVector

from shelfcast.config import ModelColumns
from shelfcast.models.one_hot import OneHotLayout
from shelfcast.sources import small_tables
from shelfcast.sources.small_tables import create_small_table

SCHEMA = "id int, sku string, month int, promo string, price double, units bigint"
COLUMNS = ModelColumns(("sku", "month", "promo"), ("price",), "units")
TRAIN_ROWS = [
    (1, "None", 12, None, 0.1, 1),
    (2, "9", 2, None, 0.0, 0),
    (3, "10", None, None, -2.5, 0),
]


@pytest.fixture(scope="module")
def layout(spark):
    return OneHotLayout.fit(create_small_table(spark, TRAIN_ROWS, SCHEMA), COLUMNS)


def vectors(spark, layout, rows, **options):
    encoded_df = layout.encode(create_small_table(spark, rows, SCHEMA), **options)
    return [row.features for row in encoded_df.orderBy("id").collect()]


def test_slots_are_sorted_lexicographically_and_skip_all_null_columns(layout):
    slots = layout.vocabulary.orderBy("slot").collect()
    assert [(row.slot, row.feature_name, row.nonzero_rows) for row in slots] == [
        (0, "sku_10", 1),
        (1, "sku_9", 1),
        (2, "sku_None", 1),
        (3, "month_12", 1),
        (4, "month_2", 1),
        (5, "price", 2),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, small_tables.BROADCAST_LIMIT_BYTES])
def test_vectors_are_sparse_without_explicit_zeros(
    spark, layout, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(small_tables, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    encoded = vectors(spark, layout, TRAIN_ROWS)
    assert all(
        isinstance(vector, SparseVector) and vector.size == 6 for vector in encoded
    )
    assert [dict(zip(vector.indices, vector.values)) for vector in encoded] == [
        {2: 1, 3: 1, 5: 0.1},
        {1: 1, 4: 1},
        {0: 1, 5: -2.5},
    ]


def test_vector_parts_are_built_without_json_or_python_udfs(spark, layout):
    plan = (
        layout.vector_parts(create_small_table(spark, TRAIN_ROWS, SCHEMA))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "json" not in plan.toString() and "Python" not in plan.toString()


def test_unseen_categories_encode_as_zeros(spark, layout):
    assert vectors(spark, layout, [(1, "new", 7, "5", 0.0, 0)]) == [SparseVector(6, {})]


def test_null_numeric_feature_requires_fill_value(spark, layout):
    rows = [(1, "9", 2, None, None, 0)]
    assert vectors(spark, layout, rows, missing_value=3)[0][5] == 3
    with pytest.raises(PySparkException, match="price has missing values"):
        vectors(spark, layout, rows)
