"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query to the buckets it probes. Both are
grouped into tiles of bounded size, where candidates are reranked exactly, so candidate pairs are
never shuffled. The hash tables scale with the data, and the probe count is tuned on measured recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from shelfcast.llm.batches import lookup_indices, get_run_positions, mark_run_starts
from shelfcast.llm.cross_polytope import CrossPolytopeHash
from shelfcast.llm.scratch import SaveFn, scratch_tables
from shelfcast.sources.small_tables import broadcast_if_small, create_small_table
from shelfcast.sources.workspace import materialize

logger = logging.getLogger(__name__)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_CELL_BYTES = 8 * 1024 * 1024
# Far above the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSettings:
    """LSH index parameters and the target recall.

    Each of the ``tables`` has about one bucket per ``bucket_rows`` vectors, and buckets are split
    into tiles of about ``tile_rows``. A sample of at most ``tuning_queries`` queries is searched by
    brute force, and all queries then use the fewest probes that reach ``recall`` on that sample.
    """

    tables: int = 8
    bucket_rows: int = 64
    tile_rows: int = 1024
    recall: float = 0.96
    tuning_queries: int = 256
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact cosine ``score``. Each
    query gets ``k`` rows, or all other vectors if there are fewer. A query never matches its own
    id, and ties go to the smaller id. Rows are ignored if their id is null or their vector is null,
    all zeros, or contains a null or non-finite value. Shorter vectors are zero-padded. A duplicate
    id counts once, with its best score.
    """
    spark = vectors.sparkSession
    queries, vectors = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    with scratch_tables(spark) as save:
        queries, vectors = save(queries), save(_limit_duplicate_vectors(vectors, k + 1))
        shape_aggs = count("*"), F.max(size("vector"))
        shapes = [df.agg(*shape_aggs).first() for df in (queries, vectors)]
        (n_queries, n_vectors), dimensions = zip(*shapes, strict=True)
        if not (n_queries and n_vectors):
            return _select_top_k(create_small_table(spark, [], _MATCHES_SCHEMA), k)

        scorer = _Scorer(max(dimensions), k)
        bits = max(1, round(math.log2(n_vectors / settings.bucket_rows)))
        hasher = CrossPolytopeHash(
            scorer.dimension, bits, settings.tables, settings.seed
        )
        probes = _tune_probes(queries, vectors, scorer, hasher, settings)
        index = save(_with_buckets(vectors, scorer, hasher, probes=1))
        results = []
        while n_queries:
            hashed_queries = save(_with_buckets(queries, scorer, hasher, probes))
            n_entries = settings.tables * (n_vectors + n_queries * probes)
            tiled = _assign_tiles(hashed_queries, index, settings.tile_rows, save)
            results.append(
                save(_select_top_k(_search_tiles(tiled, n_entries, scorer), k))
            )
            if probes >= hasher.n_buckets:
                break
            # A query far from all vectors may have fewer than k matches; retry it with more probes.
            completed_ids = (
                results[-1].filter(col("rank") == k).select(col("query_id").alias("id"))
            )
            queries = queries.join(completed_ids, "id", "left_anti")
            n_queries, probes = queries.count(), min(4 * probes, hasher.n_buckets)
        return materialize(_select_top_k(reduce(DataFrame.union, results), k))


class _Scorer:
    """Exact reranking inside a task."""

    def __init__(self, dimension: int, k: int) -> None:
        self.dimension = dimension
        self.k = k

    def matrix(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors and norms, scaled by powers of two to avoid overflow when squaring."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        value_mask = (
            np.arange(self.dimension) < vectors.value_lengths().to_numpy()[:, None]
        )
        matrix = np.zeros(value_mask.shape)
        matrix[value_mask] = vectors.flatten().to_numpy()
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
        return matrix, np.sqrt(np.square(matrix).sum(1))

    def units(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix, norms = self.matrix(vectors)
        return matrix / norms[:, None]

    def search(self, entries: pa.Table) -> pa.Table:
        """Return each query's top ``k`` matches among the vectors that share a tile with it.

        Matrix products are only used to select candidates, as their rounding depends on the tile.
        Final scores are computed pair by pair, so identical vectors get identical scores.
        """
        ids, is_query, tiles = (
            entries[name].to_numpy() for name in ("id", "is_query", "tile")
        )
        matrix, norms = self.matrix(entries["vector"])
        unit_vectors = matrix / norms[:, None]
        order = np.argsort(tiles)
        candidate_pairs = [np.empty((2, 0), np.int64)]
        for tile in np.split(order, np.flatnonzero(mark_run_starts(tiles[order]))[1:]):
            query_rows = tile[is_query[tile]]
            vector_rows = tile[~is_query[tile]]
            if len(query_rows) and len(vector_rows):
                ids_differ = ids[query_rows, None] != ids[vector_rows]
                approx_scores = np.where(
                    ids_differ,
                    unit_vectors[query_rows] @ unit_vectors[vector_rows].T,
                    -np.inf,
                )
                kth = -min(self.k, len(vector_rows))
                threshold = (
                    np.partition(approx_scores, kth, axis=1)[:, [kth]]
                    - _ROUNDING_TOLERANCE
                )
                rows, columns = np.nonzero(ids_differ & (approx_scores >= threshold))
                candidate_pairs.append(
                    np.stack([query_rows[rows], vector_rows[columns]])
                )

        a, b = np.concatenate(candidate_pairs, axis=1)
        chunk_starts = range(0, len(a) + 1, 4096)
        dot_products = [
            (matrix[a[i : i + 4096]] * matrix[b[i : i + 4096]]).sum(1)
            for i in chunk_starts
        ]
        return self._best(
            ids[a], ids[b], np.concatenate(dot_products) / (norms[a] * norms[b])
        )

    def _best(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        order = np.lexsort((-scores, vec_ids, query_ids))
        order = order[
            mark_run_starts(query_ids[order]) | mark_run_starts(vec_ids[order])
        ]
        order = order[np.lexsort((-scores[order], query_ids[order]))]
        counts = np.unique(query_ids[order], return_counts=True)[1]
        top_k = order[get_run_positions(counts) < self.k]
        return pa.table(
            {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
        ).take(top_k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return rows.dropna().filter(is_finite & exists("vector", lambda x: x != 0))


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep each vector's ``max_copies`` smallest ids; larger ids lose ties and miss the top k."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    numbered = vectors.distinct().withColumn("place", row_number)
    return numbered.filter(col("place") <= max_copies).drop("place")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _with_buckets(
    df: DataFrame, scorer: _Scorer, hasher: CrossPolytopeHash, probes: int
) -> DataFrame:
    def add_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                max_chunksize=1 + (1 << 16) // probes
            ):
                buckets = hasher.buckets(scorer.units(chunk["vector"]), probes)
                offsets = np.arange(len(buckets) + 1, dtype=np.int32) * buckets[0].size
                bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
                yield chunk.append_column("buckets", bucket_lists)

    vector_type = df.schema["vector"].dataType.simpleString()
    return df.mapInArrow(
        add_buckets, f"id long, vector {vector_type}, buckets array<long>"
    )


def _search_tiles(tiled: DataFrame, n_entries: int, scorer: _Scorer) -> DataFrame:
    """Search all tiles. Most are small, so they are batched into cells, one per scorer call."""
    n_cells = n_entries * 8 * scorer.dimension // _CELL_BYTES + 1
    cells = tiled.withColumn("cell", pmod("tile", lit(n_cells))).groupBy("cell")
    return cells.applyInArrow(lambda entries: scorer.search(entries), _MATCHES_SCHEMA)


def _assign_tiles(
    queries: DataFrame, index: DataFrame, tile_rows: int, save: SaveFn
) -> DataFrame:
    """Return one row per vector and ``tile``.

    Skewed buckets are split on both sides, with a tile for each pair of query and index splits.
    """
    tagged_queries = queries.withColumn("is_query", lit(True))
    hashed = tagged_queries.union(index.withColumn("is_query", lit(False)))
    entries = hashed.select(
        "id", "vector", "is_query", explode("buckets").alias("bucket")
    )
    is_query = col("is_query")
    sides = {"query_parts": is_query, "vector_parts": ~is_query}
    split_counts = (
        ceil(count_if(side) / tile_rows).alias(name) for name, side in sides.items()
    )
    skewed_buckets = save(
        entries.groupBy("bucket").agg(*split_counts).filter(greatest(*sides) > 1)
    )
    entries = entries.join(
        broadcast_if_small(skewed_buckets, 64 * skewed_buckets.count()),
        "bucket",
        "left",
    )
    for name, side in sides.items():
        n_splits = greatest(name, lit(1))
        assigned_split = array(pmod(xxhash64("id"), n_splits))
        all_splits = sequence(lit(0), n_splits - 1)
        entries = entries.withColumn(
            name, explode(when(side, assigned_split).otherwise(all_splits))
        )
    return entries.select(
        "id", "vector", "is_query", xxhash64("bucket", *sides).alias("tile")
    )


def _tune_probes(
    queries: DataFrame,
    vectors: DataFrame,
    scorer: _Scorer,
    hasher: CrossPolytopeHash,
    settings: SearchSettings,
) -> int:
    """Return the fewest probes per table that reach the target recall on a sample of queries."""
    sample = (
        queries.orderBy(xxhash64("id"), "id").limit(settings.tuning_queries).toArrow()
    )

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = pa.concat_tables(
                [sample, pa.table(batch)], promote_options="permissive"
            )
            entries = entries.append_column(
                "is_query", [np.arange(len(entries)) < len(sample)]
            )
            yield from scorer.search(
                entries.append_column("tile", [np.zeros(len(entries))])
            ).to_batches()

    ground_truth = broadcast(
        _select_top_k(vectors.mapInArrow(search_brute_force, _MATCHES_SCHEMA), scorer.k)
    )
    ground_truth = vectors.join(
        ground_truth, col("id") == col("vec_id")
    ).dropDuplicates(["query_id", "id"])
    ground_truth = ground_truth.toArrow()
    if not len(ground_truth):
        return 1
    query_vectors = scorer.units(sample["vector"])
    query_rows = lookup_indices(
        ground_truth["query_id"].to_numpy(), sample["id"].to_numpy()
    )
    neighbour_buckets = hasher.buckets(scorer.units(ground_truth["vector"]))

    max_probes = 16
    while True:
        hits = (
            hasher.buckets(query_vectors, max_probes)[query_rows] == neighbour_buckets
        ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if recalls[-1] >= min(settings.recall, 1):
            probes = int(np.argmax(recalls >= min(settings.recall, 1))) + 1
            logger.info(
                "%d probes per table give a recall of %.3f", probes, recalls[probes - 1]
            )
            return probes
        max_probes *= 4
