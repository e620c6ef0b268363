from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from shelfcast.llm import queries, sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        pytest.param(queries.exact_copies, sql.EXACT_DUPLICATES_SQL, id="exact"),
        pytest.param(
            queries.near_duplicate_classes, sql.NEAR_DUPLICATE_COMPONENTS_SQL, id="near"
        ),
    ],
)
def test_report_matches_reference_sql(spark, corpus_dir, report, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(report(spark, corpus_dir), expected)
