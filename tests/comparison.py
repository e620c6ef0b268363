"""Test helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.sources.tables import TABLE_COLUMNS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Float tolerance is 1e-9."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
