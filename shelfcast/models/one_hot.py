"""Sparse one-hot encoding with a layout fitted on the training data only.

MLlib's ``StringIndexer`` and ``OneHotEncoder`` store every category in the model object and in the
schema. Here the vocabulary is a DataFrame that is indexed and joined in parallel, so it scales with
the number of stores.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    lit,
    struct,
    unwrap_udt,
    when,
)

from shelfcast.columns import LISTING_KEYS
from shelfcast.config import ModelColumns
from shelfcast.models.base import to_numeric_input
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.files import join_path
from shelfcast.sources.small_tables import (
    broadcast_if_small,
    lookup_bytes,
    create_small_table,
)
from shelfcast.sources.stages import save_table
from shelfcast.sources.workspace import materialize

_NO_SLOT = -1
# MLlib's type tag for a serialized sparse vector.
_SPARSE_VECTOR_TYPE = 0


def build_one_hot_vocabulary(train_df: DataFrame, columns: ModelColumns) -> DataFrame:
    """Return one row per vector slot, with its feature name and non-zero training row count.

    Each categorical column has a block of slots, one per non-null value in code-point order.
    Each numeric column follows with a single slot.
    """
    block_ids = {name: block_id for block_id, name in enumerate(columns.predictors)}

    def build_slot_usage(name: str) -> Column:
        if name in columns.categorical:
            category = col(name)
            is_active = col(name).isNotNull()
        else:
            category = lit(None)
            is_active = col(name) != 0
        return struct(
            lit(block_ids[name]).alias("block"),
            category.cast("string").alias("category"),
            is_active.alias("used"),
        )

    # A numeric column gets a slot even if all its values are zero.
    numeric_slots_df = create_small_table(
        train_df.sparkSession,
        [(block_ids[name], None, False, 0) for name in columns.numeric],
        "block int, category string, used boolean, _rows bigint",
    )
    counts_df = (
        _count_combinations(train_df, columns)
        .select(inline(array(*map(build_slot_usage, block_ids))), "_rows")
        .filter("used")
        .unionByName(numeric_slots_df)
        .groupBy("block", "category")
        .agg(F.sum("_rows").alias("nonzero_rows"))
    )
    source_column = get(lit(list(columns.predictors)), "block")
    return add_row_numbers(counts_df, ["block", "category"], "slot").select(
        col("slot").cast("int"),
        source_column.alias("source_column"),
        "category",
        concat_ws("_", source_column, "category").alias("feature_name"),
        "nonzero_rows",
    )


def _count_combinations(train_df: DataFrame, columns: ModelColumns) -> DataFrame:
    """Count rows, as ``_rows``, per listing and per combination of the remaining predictors.

    Both repeat across many rows, so each row is aggregated twice rather than once per predictor.
    Columns outside a grouping set are null, and numeric columns are reduced to non-zero flags.
    """
    listing_columns = [name for name in columns.predictors if name in LISTING_KEYS]
    weekly_columns = [
        name for name in columns.predictors if name not in listing_columns
    ]
    flagged_df = train_df.withColumns(
        {name: (col(name) != 0).cast("int") for name in columns.numeric}
    )
    grouping_sets = [names for names in (listing_columns, weekly_columns) if names]
    return flagged_df.groupingSets(grouping_sets, *columns.predictors).agg(
        count("*").alias("_rows")
    )


@dataclass(frozen=True)
class OneHotLayout:
    """The slot layout of a design matrix, shared by training and inference."""

    vocabulary: DataFrame
    columns: ModelColumns
    width: int
    block_bytes: dict[str, int]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: ModelColumns) -> OneHotLayout:
        vocabulary = build_one_hot_vocabulary(train_df, columns)
        block_stats = (
            vocabulary.groupBy("source_column")
            .agg(count("*").alias("slots"), lookup_bytes("category").alias("bytes"))
            .collect()
        )
        block_bytes = {block.source_column: block.bytes for block in block_stats}
        return cls(
            vocabulary, columns, sum(block.slots for block in block_stats), block_bytes
        )

    def encode(
        self,
        rows: DataFrame,
        output_column: str = "features",
        missing_value: float | None = None,
        *,
        keep: Sequence[str | Column] | None = None,
        path: str | None = None,
    ) -> DataFrame:
        """Encode each row as a sparse vector, retaining the ``keep`` columns (all by default).

        Spark cannot cast a struct to MLlib's vector type, but both have the same Parquet schema,
        so the result is written and read back. Without a ``path``, it is written to the workspace.
        """
        struct_df = self.vector_parts(rows, output_column, missing_value)
        matrix_df = (
            struct_df if keep is None else struct_df.select(*keep, output_column)
        )
        type_overrides = {output_column: VectorUDT()}
        if path is None:
            return materialize(matrix_df, read_as=type_overrides)
        return save_table(matrix_df, path, read_as=type_overrides)

    def vector_parts(
        self,
        rows: DataFrame,
        output_column: str = "features",
        missing_value: float | None = None,
    ) -> DataFrame:
        """Add each row's vector as a struct. Null and unseen categories encode as all zeros."""
        joined_df, indices, values = rows, [], []
        for name in self.columns.categorical:
            slot_column = f"_slot_{name}"
            lookup_df = self.vocabulary.filter(col("source_column") == name).select(
                col("category").alias("_category"), col("slot").alias(slot_column)
            )
            joined_df = joined_df.join(
                broadcast_if_small(lookup_df, self.block_bytes.get(name, 0)),
                col(name).cast("string") == col("_category"),
                "left",
            ).drop("_category")
            indices.append(coalesce(slot_column, lit(_NO_SLOT)))
            values.append(col(slot_column).isNotNull().cast("double"))

        first_numeric_slot = self.width - len(self.columns.numeric)
        for index, name in enumerate(self.columns.numeric, first_numeric_slot):
            value = to_numeric_input(name, missing_value)
            indices.append(when(value != 0, index).otherwise(_NO_SLOT))
            values.append(value)

        vector = struct(
            lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
            lit(self.width).alias("size"),
            array_remove(array(*indices), _NO_SLOT).alias("indices"),
            array_remove(array(*values), 0.0).alias("values"),
        )
        return joined_df.select(*rows.columns, vector.alias(output_column))

    def write_parts(self, folder: str) -> dict[str, Any]:
        self.vocabulary.write.parquet(join_path(folder, "vocabulary"))
        return {
            "columns": asdict(self.columns),
            "width": self.width,
            "bytes": self.block_bytes,
        }

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, metadata: dict
    ) -> OneHotLayout:
        vocabulary = spark.read.parquet(join_path(folder, "vocabulary"))
        columns = ModelColumns(**metadata["columns"])
        return cls(vocabulary, columns, metadata["width"], metadata["bytes"])


def describe_vector(vector: Column, max_entries: int) -> list[Column]:
    """Return columns for a sparse vector's width, non-zero slots and sum of values.

    A row has at most one entry per predictor. Entries are indexed individually because a
    higher-order aggregate would fall back from codegen to interpreted evaluation.
    """
    vector_struct = unwrap_udt(vector)
    positions = range(max_entries)
    slots = (
        get(vector_struct["indices"], position).cast("string") for position in positions
    )
    values = (
        coalesce(get(vector_struct["values"], position), lit(0.0))
        for position in positions
    )
    return [
        vector_struct["size"].alias("width"),
        concat_ws(",", *slots).alias("active_slots"),
        sum(values).alias("value_sum"),
    ]
