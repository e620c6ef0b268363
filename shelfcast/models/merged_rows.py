"""Block-wise aggregation of rows with identical predictors into cells, one Spark row per block.

Each block is dictionary-encoded independently, so it can be built before category codes exist.
Fitting and looking up the codes then needs only one row per category and block, and individual
cells are never joined, sorted or written.

Executor-side code is defined in nested functions, so executors do not need this package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, monotonically_increasing_id

from shelfcast.config import ModelColumns
from shelfcast.models.base import to_numeric_input
from shelfcast.sources.workspace import materialize

LABEL = "_label"
WEIGHT = "_weight"
SUM = "_sum"
SQUARES = "_squares"
AGGREGATE_COLUMNS = (WEIGHT, SUM, SQUARES)

Batches = Iterator[pa.RecordBatch]

_BLOCK_SCHEMA = (
    f"cells binary, parts bigint, {WEIGHT} bigint, {SUM} double, {SQUARES} double, scatter double, "
    "categories array<struct<source_column: string, category: string, rows: double, total: double>>"
)


def aggregate_rows(
    df: DataFrame, columns: ModelColumns, missing_value: float | None, block_size: int
) -> DataFrame:
    """Aggregate rows into blocks of cells, each with an ID and overall and per-category totals."""
    predictors = [col(name).cast("string") for name in columns.categorical]
    predictors += [to_numeric_input(name, missing_value) for name in columns.numeric]
    target = to_numeric_input(columns.target)
    blocks_df = _aggregate_blocks(
        df, predictors, [target.alias(SUM)], columns.categorical, block_size
    )
    return materialize(blocks_df.withColumn("block", monotonically_increasing_id()))


def merge_partial_cells(
    partial_df: DataFrame, slots: Sequence[str], block_size: int
) -> DataFrame:
    """Merge each encoded cell's partial aggregates and repack into blocks with empty ``codes``."""
    cells_df = partial_df.groupBy(*slots).agg(
        *(F.sum(name).alias(name) for name in AGGREGATE_COLUMNS)
    )
    blocks_df = _aggregate_blocks(
        cells_df,
        list(map(col, slots)),
        list(map(col, AGGREGATE_COLUMNS)),
        (),
        block_size,
    )
    return materialize(blocks_df.withColumn("codes", array().cast("array<int>")))


def map_cells(
    blocks_df: DataFrame,
    slots: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Deserialize each block, apply its category ``codes`` and pass the batches to ``func``.

    Each batch contains the ``slots``, ``AGGREGATE_COLUMNS`` and ``LABEL``.
    """
    column_names = [*slots, *AGGREGATE_COLUMNS, LABEL]

    def deserialize_block(cells: pa.Buffer, codes: pa.Array) -> pa.RecordBatch:
        *predictors, weights, sums, sum_squares = (
            pa.ipc.open_stream(cells).read_next_batch().columns
        )
        slot_columns = []
        for column in predictors:
            values = column.dictionary
            if pa.types.is_string(values.type):
                values, codes = codes[: len(values)], codes[len(values) :]
            slot_columns.append(values.take(column.indices))
        labels = pa.array(sums.to_numpy() / weights.to_numpy())
        return pa.record_batch(
            [*slot_columns, weights.cast(pa.int64()), sums, sum_squares, labels],
            column_names,
        )

    def map_partition(batches: Batches) -> Batches:
        return func(
            deserialize_block(cells.as_buffer(), codes.values)
            for batch in batches
            for cells, codes in zip(*batch.columns)
        )

    return blocks_df.select("cells", "codes").mapInArrow(map_partition, schema)


def _aggregate_blocks(
    df: DataFrame,
    predictors: list[Column],
    measures: list[Column],
    categorical: Sequence[str],
    block_size: int,
) -> DataFrame:
    """Aggregate by ``predictors`` in blocks of roughly ``block_size`` input rows.

    ``measures`` is either all of ``AGGREGATE_COLUMNS`` or, for raw rows, just ``SUM``.
    """
    keys = [f"_{index}" for index in range(len(predictors))]

    def dictionary_encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
        encoded = column.dictionary_encode("encode")
        values = encoded.chunks[-1].dictionary
        values = (
            values.cast(pa.string())
            if pa.types.is_large_string(values.type)
            else values
        )
        indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
        return indices.astype(np.min_scalar_type(len(values))), values

    def assign_cell_ids(columns: list[tuple[np.ndarray, pa.Array]]) -> np.ndarray:
        composite_keys = np.zeros(len(columns[0][0]), np.int64)
        upper_bound = 1
        for indices, values in columns:
            if upper_bound * len(values) >= 2**63:
                composite_keys, upper_bound = np.unique(
                    composite_keys, return_inverse=True
                )[1], len(composite_keys)
            composite_keys *= len(values)
            composite_keys += indices
            upper_bound *= len(values)
        return (
            pa.array(composite_keys)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )

    def compute_category_totals(
        cells: list, weights: np.ndarray, sums: np.ndarray
    ) -> pa.Array:
        fields = {
            "source_column": "string",
            "category": "string",
            "rows": "f8",
            "total": "f8",
        }
        totals = [pa.array([], pa.struct(fields.items()))]
        for name, column in zip(categorical, cells):
            indices = column.indices.to_numpy().astype(np.intp)
            values = column.dictionary
            aggregates = np.bincount(indices, weights), np.bincount(indices, sums)
            field_arrays = pa.repeat(name, len(values)), values, *aggregates
            totals.append(pa.StructArray.from_arrays(field_arrays, list(fields)))
        return pa.ListArray.from_arrays(
            [0, sum(map(len, totals))], pa.concat_arrays(totals)
        )

    def build_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        columns = [dictionary_encode(table[key]) for key in keys]
        cell_ids = assign_cell_ids(columns)
        measure_arrays = [column.to_numpy() for column in table.columns[len(keys) :]]
        measure_arrays = (
            measure_arrays
            if len(measure_arrays) == len(AGGREGATE_COLUMNS)
            else [None, measure_arrays[0], measure_arrays[0] ** 2]
        )
        weights, sums, sum_squares = (
            np.bincount(cell_ids, measure) for measure in measure_arrays
        )
        weights = weights.astype(np.min_scalar_type(int(weights.max())))
        representative_indices = np.empty(len(weights), np.intp)
        representative_indices[cell_ids] = np.arange(len(cell_ids))
        cells = [
            pa.DictionaryArray.from_arrays(indices.take(representative_indices), values)
            for indices, values in columns
        ]

        cell_batch = pa.record_batch(
            [*cells, weights, sums, sum_squares], [*keys, *AGGREGATE_COLUMNS]
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, cell_batch.schema, options=options) as writer:
            writer.write_batch(cell_batch)
        return pa.record_batch(
            {
                "cells": [sink.getvalue().to_pybytes()],
                "parts": [len(weights)],
                WEIGHT: [int(weights.sum())],
                SUM: [sums.sum()],
                SQUARES: [sum_squares.sum()],
                "scatter": [(sum_squares - sums * (sums / weights)).clip(min=0).sum()],
                "categories": compute_category_totals(cells, weights, sums),
            }
        )

    def aggregate_partition(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += len(batch)
            if buffered_rows >= block_size:
                yield build_block(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield build_block(buffer)

    key_columns = (column.alias(key) for column, key in zip(predictors, keys))
    return df.select(*key_columns, *measures).mapInArrow(
        aggregate_partition, _BLOCK_SCHEMA
    )
