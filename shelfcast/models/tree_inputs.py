"""Feature encoding and pre-aggregation for boosted trees.

Under squared error, rows with identical predictors are equivalent to a single row with their mean
as the label and their count as the weight. Boosting scans its input once per level of every tree,
so rows are first aggregated into these weighted *cells*. The cell count scales with the number of
series and barely with history length, as the same week in different years usually maps to one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, array, col, try_divide

from shelfcast.config import ModelColumns
from shelfcast.models.base import to_numeric_input
from shelfcast.models.category_codes import CategoryCodes, code_column_name
from shelfcast.models.evaluation import TargetSummary
from shelfcast.models.merged_rows import (
    LABEL,
    SQUARES,
    SUM,
    WEIGHT,
    Batches,
    map_cells,
    merge_partial_cells,
    aggregate_rows,
)

FEATURES = "_features"
ROWS_PER_MERGE = 500_000
WORTHWHILE_SHARE = 0.75

_MAX_HASHES_COMPARED = 200_000
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Cells:
    """Pre-aggregated rows stored in encoded ``blocks``.

    ``parts`` counts the partial aggregates, and one cell may be split across several of them.
    ``inner_mse`` is the within-cell variance, which no model can explain.
    """

    blocks: DataFrame
    slot_types: dict[str, str]
    parts: int
    target: TargetSummary
    inner_mse: float | None

    @classmethod
    def of(cls, blocks: DataFrame, slot_types: dict[str, str]) -> Cells:
        mean, mean_sq, cell_var = (
            F.sum(name) / F.sum(WEIGHT) for name in (SUM, SQUARES, "scatter")
        )
        parts, count, *moments, inner_mse = blocks.agg(
            F.sum("parts"), F.sum(WEIGHT), mean, mean_sq - mean * mean, cell_var
        ).first()
        return cls(
            blocks,
            slot_types,
            parts or 0,
            TargetSummary(count or 0, *moments),
            inner_mse,
        )

    @property
    def table(self) -> DataFrame:
        """One row per partial aggregate, with its feature slots, ``WEIGHT`` and ``LABEL``."""
        return self._unpacked().drop(SUM, SQUARES)

    def map_batches(self, func: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Apply ``func`` like ``table.mapInArrow``, without converting each cell to a Spark row."""
        return map_cells(self.blocks, list(self.slot_types), func, schema)

    def distinct_numbers(self, column_names: Sequence[str]) -> DataFrame:
        """Return distinct (``source_column``, ``value``) pairs for the given numeric predictors."""
        slots = {name: code_column_name(name) for name in column_names}

        def extract_unique(batches: Batches) -> Batches:
            for batch in batches:
                for name, slot in slots.items():
                    values = batch[slot].unique()
                    source = pa.repeat(name, len(values))
                    yield pa.record_batch({"source_column": source, "value": values})

        return self.map_batches(
            extract_unique, "source_column string, value double"
        ).distinct()

    def brought_together(self) -> Cells:
        """Merge the partial aggregates so that each cell appears once."""
        blocks = merge_partial_cells(
            self._unpacked(), list(self.slot_types), ROWS_PER_MERGE
        )
        return Cells.of(blocks, self.slot_types)

    def distinct_share(self) -> float:
        """Estimate the ratio of distinct cells to partial aggregates using hash-based sampling."""
        slots = list(self.slot_types)
        max_hash = _MAX_HASHES_COMPARED / self.parts * 2.0**64

        def sample_hashes(batches: Batches) -> Batches:
            for batch in batches:
                hashes = np.ones(len(batch), np.uint64)
                for slot in slots:
                    values = batch[slot].to_numpy()
                    hashes += values.view(f"u{values.itemsize}")
                    hashes ^= hashes >> np.uint64(32)
                    hashes *= np.uint64(_HASH_MULTIPLIER)
                yield pa.record_batch(
                    {"hash": hashes[hashes <= max_hash].view(np.int64)}
                )

        distinct_ratio = try_divide(approx_count_distinct("hash"), F.count("*"))
        return (
            self.map_batches(sample_hashes, "hash bigint")
            .agg(distinct_ratio)
            .first()[0]
            or 0.0
        )

    def _unpacked(self) -> DataFrame:
        measure_types = {
            WEIGHT: "bigint",
            SUM: "double",
            SQUARES: "double",
            LABEL: "double",
        }
        dtypes = self.slot_types | measure_types
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
        return self.map_batches(lambda batches: batches, schema)


@dataclass(frozen=True, eq=False)
class TreeInputs:
    """Encodes feature rows as compact dense vectors with one slot per predictor."""

    columns: ModelColumns
    codes: CategoryCodes
    missing_value: float | None

    @classmethod
    def fit(
        cls, train: DataFrame, columns: ModelColumns, missing_value: float | None
    ) -> tuple[TreeInputs, Cells]:
        """Fit the category codes and build the cells in a single pass over the training data."""
        blocks = aggregate_rows(train, columns, missing_value, ROWS_PER_MERGE)
        inputs = cls(columns, CategoryCodes.fit(blocks, columns), missing_value)
        return inputs, inputs._coded(blocks)

    @property
    def slots(self) -> list[str]:
        return [code_column_name(name) for name in self.columns.predictors]

    def encode(
        self, rows: DataFrame, subset: Collection[str] | None = None
    ) -> DataFrame:
        """Add a column for each of the ``slots``; ``subset`` restricts the categorical ones."""
        numeric_columns = {
            code_column_name(name): to_numeric_input(name, self.missing_value)
            for name in self.columns.numeric
        }
        return self.codes.encode(rows, subset).withColumns(numeric_columns)

    def vectors(self, rows: DataFrame) -> DataFrame:
        """Add a ``FEATURES`` vector column for use with MLlib APIs."""
        return self._assemble(self.encode(rows))

    def cells(self, rows: DataFrame) -> Cells:
        """Aggregate rows with identical predictors into weighted cells.

        Each task aggregates one block of rows at a time to bound memory use. A cell's partial
        aggregates affect a tree just as the fully merged cell does, so they are shuffled and
        merged only when that is cheap or substantially reduces the row count.
        """
        return self._coded(
            aggregate_rows(rows, self.columns, self.missing_value, ROWS_PER_MERGE)
        )

    def write_parts(self, folder: str) -> dict[str, Any]:
        return {
            "columns": asdict(self.columns),
            "codes": self.codes.write_parts(folder),
            "missing_value": self.missing_value,
        }

    @classmethod
    def read_parts(cls, spark: SparkSession, folder: str, content: dict) -> TreeInputs:
        codes = CategoryCodes.read_parts(spark, folder, content["codes"])
        return cls(ModelColumns(**content["columns"]), codes, content["missing_value"])

    def _coded(self, blocks: DataFrame) -> Cells:
        dtypes = ["int"] * len(self.columns.categorical) + ["double"] * len(
            self.columns.numeric
        )
        cells = Cells.of(
            self.codes.encode_blocks(blocks), dict(zip(self.slots, dtypes))
        )
        if cells.parts <= ROWS_PER_MERGE or cells.distinct_share() <= WORTHWHILE_SHARE:
            return cells.brought_together()
        return cells

    def _assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Assemble the slots into a vector with MLlib metadata marking the nominal features."""
        nominal_attributes = [
            {"idx": index, "name": name, "num_vals": cardinality}
            for index, name in enumerate(self.columns.categorical)
            if (cardinality := self.codes.by_column[name].count) > 1
        ]
        attributes = {"num_attrs": len(self.slots)}
        if nominal_attributes:
            attributes["attrs"] = {"nominal": nominal_attributes}
        vector = array_to_vector(
            array(*(col(slot).cast("double") for slot in self.slots))
        )
        features = vector.alias(FEATURES, metadata={"ml_attr": attributes})
        return encoded_df.select("*", features).drop(*self.slots)
