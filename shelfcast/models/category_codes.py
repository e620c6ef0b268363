"""Integer encoding of categorical columns for tree models.

The trees store a dense array of bins per row, so one-hot encoding would cost memory and time
proportional to the number of SKUs and stores. An integer code takes one value per column instead.
It is marked as unordered, so a node can split on any subset of categories, down to a single SKU.

The vocabulary stays in a distributed table because the number of stores is unbounded.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfcast.config import ModelColumns
from shelfcast.functions.grouping import join_null_safe
from shelfcast.models.base import NoTrainRowsError
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.files import join_path
from shelfcast.sources.small_tables import (
    broadcast_if_small,
    lookup_bytes,
    create_small_table,
)
from shelfcast.sources.workspace import materialize

_VOCABULARY_SCHEMA = "source_column string, category string, place bigint"


@dataclass(frozen=True)
class ColumnCode:
    """Metadata for a column whose ``count`` categories start at vocabulary index ``first_place``.

    Null and unseen categories map to ``fallback``: the code for null if the training data had
    nulls, otherwise that of the category with the median mean target. A code with no training rows
    would go to the higher side of every split, so every new SKU would be forecast as a top seller.
    """

    first_place: int
    count: int
    fallback: int
    lookup_bytes: int


@dataclass(frozen=True)
class CategoryCodes:
    """Category encodings fitted on one training set."""

    by_column: dict[str, ColumnCode]
    vocabulary: DataFrame

    @classmethod
    def fit(cls, blocks_df: DataFrame, columns: ModelColumns) -> CategoryCodes:
        """Index the categories in the aggregated training rows by mean target, not by name."""
        if not columns.categorical:
            return cls(
                {}, create_small_table(blocks_df.sparkSession, [], _VOCABULARY_SCHEMA)
            )
        means_df = (
            blocks_df.select(inline("categories"))
            .groupBy("source_column", "category")
            .agg((F.sum("total") / F.sum("rows")).alias("mean"))
        )
        vocabulary_df = add_row_numbers(
            means_df, ["source_column", "mean", "category"], "place"
        ).drop("mean")
        offset, count = F.min("place"), F.count("*")
        null_code = F.min(when(col("category").isNull(), col("place"))) - offset
        stats_df = vocabulary_df.groupBy("source_column").agg(
            offset,
            count,
            coalesce(null_code, floor((count - 1) / 2)),
            lookup_bytes("category"),
        )
        by_column = {
            name: ColumnCode(*stats) for name, *stats in sorted(stats_df.collect())
        }
        if not by_column:
            raise NoTrainRowsError()
        return cls(by_column, vocabulary_df)

    @property
    def most_categories(self) -> int:
        return max((encoding.count for encoding in self.by_column.values()), default=0)

    def listing(self, name: str) -> DataFrame:
        """Return the ``category`` to ``code`` lookup for a column's non-null training values."""
        categories_df = self.vocabulary.filter(col("source_column") == name).dropna()
        code = (col("place") - self.by_column[name].first_place).cast("int")
        return categories_df.select("category", code.alias("code"))

    def encode(
        self, rows: DataFrame, output_columns: Collection[str] | None = None
    ) -> DataFrame:
        """Add a ``code_column_name(name)`` column for each categorical column.

        If ``output_columns`` is given, add only the code columns it lists.
        """
        for name, encoding in self.by_column.items():
            if (
                output_columns is not None
                and code_column_name(name) not in output_columns
            ):
                continue
            lookup_df = self.listing(name).toDF("_category", "_code")
            join_condition = col(name).cast("string") == col("_category")
            rows = (
                rows.join(
                    broadcast_if_small(lookup_df, encoding.lookup_bytes),
                    join_condition,
                    "left",
                )
                .withColumn(
                    code_column_name(name), coalesce("_code", lit(encoding.fallback))
                )
                .drop("_category", "_code")
            )
        return rows

    def encode_blocks(self, blocks_df: DataFrame) -> DataFrame:
        """Replace ``categories`` with ``codes`` in each block of aggregated rows."""
        if not self.by_column:
            return blocks_df.drop("categories").withColumn(
                "codes", array().cast("array<int>")
            )
        code_exprs = (
            when(
                col("source_column") == name,
                coalesce(col("place") - encoding.first_place, lit(encoding.fallback)),
            )
            for name, encoding in self.by_column.items()
        )
        indexed_code = struct("pos", coalesce(*code_exprs).cast("int").alias("code"))
        exploded_df = blocks_df.select("block", posexplode("categories")).select(
            "block", "pos", "col.*"
        )
        codes_df = (
            join_null_safe(
                exploded_df, self.vocabulary, ("source_column", "category"), "left"
            )
            .groupBy("block")
            .agg(sort_array(collect_list(indexed_code))["code"].alias("codes"))
        )
        return materialize(
            blocks_df.drop("categories").join(codes_df.hint("merge"), "block")
        )

    def write_parts(self, folder: str) -> dict[str, Any]:
        self.vocabulary.write.parquet(join_path(folder, "vocabulary"))
        return {name: asdict(encoding) for name, encoding in self.by_column.items()}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, content: dict
    ) -> CategoryCodes:
        vocabulary_df = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            join_path(folder, "vocabulary")
        )
        return cls(
            {name: ColumnCode(**fields) for name, fields in content.items()},
            vocabulary_df,
        )


def code_column_name(name: str) -> str:
    return f"_code_{name}"
