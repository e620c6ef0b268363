"""Tests that fitting reads training rows once, then processes the aggregated cells in blocks."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from shelfcast.config import ModelColumns
from shelfcast.models import cell_blocks, diagnostics, tree_inputs
from shelfcast.models.boosted_trees import BoostedTrees
from shelfcast.models.tree_inputs import TreeInputs
from shelfcast.operators.selection import Split
from tests.comparison import row_multiset

COLUMNS = ModelColumns(("store", "season"), ("price",), "units")
STUMP = BoostedTrees(max_depth=1, n_estimators=1)


def sales(spark, num_rows, num_stores):
    return spark.range(0, num_rows, 1, 3).selectExpr(
        f"id % {num_stores} AS store",
        "nullif(id % 3, 0) AS season",
        "id % 2 AS price",
        "id AS units",
    )


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_backtest_reads_train_and_test_rows_once(spark):
    train_df, train_rows_read = with_read_counter(sales(spark, 300, 7))
    test_df, test_rows_read = with_read_counter(sales(spark, 60, 7))
    split = Split(train_df, test_df, COLUMNS)

    metrics = diagnostics.backtest_rolling_origins(
        spark, STUMP, [date(2020, 1, 6)], lambda _: split
    ).first()

    assert train_rows_read.value == metrics.train_rows == 300
    assert test_rows_read.value == metrics.test_rows == 60
    assert metrics.baseline_mse == pytest.approx(((np.arange(60) - 149.5) ** 2).mean())


def test_block_encoding_matches_row_encoding_with_null_and_unseen_values(
    spark, monkeypatch
):
    monkeypatch.setattr(tree_inputs, "ROWS_PER_MERGE", 10)
    inputs, _ = TreeInputs.fit(sales(spark, 300, 7), COLUMNS, None)
    df = sales(spark, 66, 11)

    cells = inputs.cells(df)

    expected_df = inputs.encode(df).groupBy(*inputs.slots).agg(count("*"), avg("units"))
    assert sorted(cells.table.collect()) == sorted(expected_df.collect())
    assert cells.blocks.count() < cells.parts == 42


def test_cells_do_not_collide_when_combination_count_overflows_int64(spark):
    numeric_columns = {f"x{i}": col("id") % 256 for i in range(8)}
    df = spark.range(0, 512, 1, 1).withColumns({**numeric_columns, "units": col("id")})
    _, cells = TreeInputs.fit(
        df, ModelColumns((), ("id", *numeric_columns), "units"), None
    )
    assert row_multiset(cells.table, tree_inputs.LABEL) == row_multiset(df, "units")


def test_range_partitioner_splits_skewed_category_across_partitions():
    category_sizes = np.array([500, 0, 7000, 500])
    partition_ids = cell_blocks._make_range_partitioner(category_sizes, 4)(
        np.repeat(np.arange(4), category_sizes)
    )
    assert np.bincount(partition_ids) == pytest.approx([2000] * 4, rel=0.01)
