"""Near-duplicate detection with a grouped prefix join on word shingles (after Bouros et al., 2012).

Exact duplicates are merged before shingling. Texts with the same size and prefix are then grouped.
Groups that share a prefix shingle and pass the positional filter are expanded into member pairs,
which are verified against their full shingle sets. The resulting clusters are exact, but a cluster
of near duplicates never requires an all-pairs comparison:

1. For each prefix shingle, every group is compared with one leader. This connects most clusters.
2. The remaining candidates are then compared, skipping those already connected by the first step.

Joins on component and on text digest are salted. Other lookup tables are materialized first so that
adaptive query execution can split their skewed keys. The self-join is partitioned into tiles.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.components import connected_components
from shelfcast.llm.corpus import (
    content_digest,
    document_id,
    select_id_and_text,
    valid_utf8_text,
)
from shelfcast.llm.joins import select_retained_rows, salted_join, split_by_bitmap
from shelfcast.llm.prefixes import BITMAP_WORDS, BLOCK_BYTES, Similarity, prefix_table
from shelfcast.llm.scratch import SaveFn, scratch_tables
from shelfcast.sources.workspace import materialize

TILE_ENTRIES = 256

_ROW_BYTES = 64
_GROUP_KEYS = ["size", "private", "prefix"]
_GROUP_COLUMNS = ["group", *_GROUP_KEYS]


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``leads`` and text ``digest`` per row.

    ``component_id`` is the smallest id in the row's connected component, including its own. A text
    with no words matches nothing, not even its exact duplicates. Rows with null or duplicate ids
    are matched normally, but ``component_id`` is null only if the component has no non-null id.
    ``leads`` flags one representative id and text per component.
    """
    texts = select_id_and_text(docs, text_column)
    sort_key = _build_row_sort_key()
    with scratch_tables(docs.sparkSession) as save:
        rows = save(_select_row_keys(texts))
        nodes = save(_build_distinct_prefixes(texts, rows, similarity, block_bytes))
        components = _PrefixGroupJoin(nodes, similarity, save).components()
        clusters = save(
            _with_components(nodes["node", "doc_id", "digest", "size"], components)
        )
        leaders = clusters.groupBy("component").agg(F.min(sort_key).alias("leader"))
        clusters = salted_join(
            clusters.drop("doc_id"), leaders, "component", spread_by="node"
        )
        leader = when(col("size") > 0, col("leader")).otherwise(sort_key)
        return materialize(
            salted_join(rows, clusters, "digest", spread_by="row").select(
                "doc_id",
                col("size").alias("n_shingles"),
                leader["doc_id"].alias("component_id"),
                (leader == sort_key).alias("leads"),
                "digest",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), text_column: str = "text"
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns unchanged."""
    texts = select_id_and_text(docs, text_column)
    with scratch_tables(docs.sparkSession) as save:
        rows = save(_select_row_keys(texts))
        nodes = save(
            _build_distinct_prefixes(texts, rows, similarity, BLOCK_BYTES)
        ).filter("size > 0")
        clusters = _with_components(
            nodes, _PrefixGroupJoin(nodes, similarity, save).components()
        )
        leaders = clusters.groupBy("component").agg(
            F.min(_build_row_sort_key()).alias("leader")
        )
        blank_keys = rows.filter("wordless").select("doc_id", "digest").distinct()
        retained_keys = materialize(
            leaders.select("leader.doc_id", "leader.digest").union(blank_keys)
        )
        candidate_hashes = nodes.filter(col("group").isNotNull()).select(
            xxhash64("text")
        )
        affected_hashes = materialize(
            _get_duplicate_hashes(rows).union(candidate_hashes)
        )
    return select_retained_rows(
        docs, valid_utf8_text(text_column), retained_keys, affected_hashes
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``other_id`` once for each pair of distinct, similar texts.

    Each text is identified by the smallest id among its exact duplicates. The output is quadratic
    in cluster size, so prefer ``find_near_duplicates`` when cluster membership is enough.
    """
    texts = select_id_and_text(docs, text_column)
    with scratch_tables(docs.sparkSession) as save:
        nodes = save(
            _build_distinct_prefixes(
                texts, save(_select_row_keys(texts)), similarity, block_bytes
            )
        )
        ids = nodes.select("node", "doc_id")
        edges = _PrefixGroupJoin(nodes, similarity, save).links()
        id_pairs = edges.join(ids.toDF("a", "doc_id"), "a").join(
            ids.toDF("b", "other_id"), "b"
        )
        sorted_ids = sort_array(array("doc_id", "other_id"))
        return materialize(
            id_pairs.select(
                sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
            )
        )


class _PrefixGroupJoin:
    """Similarity self-join over *nodes*, the distinct texts that could match another text.

    Groups are identified by their full prefix. The group hash is only used to look up members, so a
    collision can add candidates but never drop any. A *cell* is a subset of a group's members that
    share a tile and are already known to be connected.
    """

    def __init__(self, nodes: DataFrame, similarity: Similarity, save: SaveFn) -> None:
        self._nodes = nodes.filter(col("group").isNotNull())
        self._similarity = similarity
        self._save = save
        n_tiles = ceil(count("*") / TILE_ENTRIES).alias("tiles")
        self._groups = save(
            self._nodes.groupBy(*_GROUP_COLUMNS).agg(
                F.min("node").alias("head"), n_tiles
            )
        )

    def components(self) -> DataFrame:
        components = connected_components(
            self._verified(self._leader_pairs()), self._save
        )
        members = _with_components(self._tiled_members(), components)
        members = self._save(
            members.withColumn("cell", xxhash64("group", "tile", "component"))
        )
        cell_pairs = self._save(self._cell_pairs(members))
        if cell_pairs.isEmpty():
            return components
        edges = self._verified(self._expanded(cell_pairs, members))
        return connected_components(components.union(edges), self._save)

    def links(self) -> DataFrame:
        cell = xxhash64("group", "tile")
        members = self._save(
            self._tiled_members().withColumns({"cell": cell, "component": cell})
        )
        intra_cell_pairs = self._expanded(
            members.selectExpr("cell", "cell AS other").distinct(), members
        )
        inter_cell_pairs = self._expanded(self._cell_pairs(members), members)
        return self._verified(inter_cell_pairs.union(intra_cell_pairs.filter("a < b")))

    def _tiled_members(self) -> DataFrame:
        large_groups = self._groups.filter("tiles > 1").select("group", "tiles")
        members = self._nodes.select("node", "bitmap", *_GROUP_COLUMNS).join(
            large_groups, "group", "left"
        )
        return members.withColumn("tile", pmod(xxhash64("node"), "tiles"))

    def _entries(self, groups: DataFrame) -> DataFrame:
        """Explode groups into inverted index entries, one per prefix shingle.

        If this is the first shingle two sets share, their overlap is limited to the shingles from
        this position on. ``reach`` is the largest set size that could still meet the threshold.
        """
        percent = self._similarity.percent
        size = col("size")
        max_overlap = size - col("private") - col("place")
        max_match_size = (
            call_function("div", max_overlap * (100 + percent), lit(percent)) - size
        )
        return (
            groups.select("*", posexplode("prefix").alias("place", "shingle"))
            .withColumns(
                {"reach": max_match_size, "previous": get("prefix", col("place") - 1)}
            )
            .withColumn("promise", col("reach") / size)
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each node with the leader (highest ``reach / size``) of each prefix shingle."""
        entries = self._entries(self._groups)
        leader = F.max(struct("promise", "head", "size", "reach")).alias("leader")
        leaders = entries.filter(col("promise") >= 1).groupBy("shingle").agg(leader)
        group_bounds = entries.select(
            "shingle", "group", struct("size", "reach").alias("own")
        )
        group_pairs = (
            group_bounds.join(self._save(leaders), "shingle")
            .filter(_passes_length_filter(col("own"), col("leader")))
            .select("group", col("leader.head").alias("b"))
            .distinct()
        )
        members = self._nodes.select("group", col("node").alias("a"))
        return members.join(group_pairs, "group").filter("a != b").select("a", "b")

    def _contested(self, members: DataFrame) -> DataFrame:
        """Return the cell entries whose shingle also occurs in another component.

        ``outsider`` flags entries that are not in the same component as the shingle's leader.
        """
        entries = self._entries(
            members.select("cell", "component", *_GROUP_COLUMNS).distinct()
        )
        shingle_stats = entries.groupBy("shingle").agg(
            (F.min("component") != F.max("component")).alias("mixed"),
            F.max(struct("promise", "component"))["component"].alias("leading"),
            struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
                "best_case"
            ),
            count("*").alias("n_all"),
            count_if(col("promise") >= 1).alias("n_promising"),
        )
        bitmap_words = [col("bitmap")[word] for word in range(BITMAP_WORDS)]
        cell_summaries = members.groupBy("cell").agg(
            F.min("private").alias("private"),
            array(*map(bit_and, bitmap_words)).alias("all_set"),
            array(*map(bit_or, bitmap_words)).alias("any_set"),
        )
        entry = struct(
            "component", "size", "reach", "previous", *cell_summaries.columns
        )
        return (
            entries.drop("private")
            .join(
                self._save(shingle_stats.filter("mixed AND n_promising > 0")), "shingle"
            )
            .filter(_passes_length_filter(struct("size", "reach"), col("best_case")))
            .join(cell_summaries, "cell")
            .select(
                "shingle",
                entry.alias("entry"),
                (col("promise") >= 1).alias("promising"),
                (col("component") != col("leading")).alias("outsider"),
                "n_all",
                "n_promising",
            )
        )

    def _cell_pairs(self, members: DataFrame) -> DataFrame:
        """Find candidate cell pairs by joining ``outsider`` entries to other components by shingle.

        When two entries pass the length filter, the smaller is ``promising`` (``reach >= size``).
        So ``promising`` entries probe all entries, while the rest probe only ``promising`` ones.
        """
        candidates = self._save(self._contested(members))
        n_indexed = when(col("all"), col("n_all")).otherwise(col("n_promising"))
        n_tiles = ceil(n_indexed / TILE_ENTRIES)
        probe_side = (
            candidates.filter("outsider")
            .withColumn("all", col("promising"))
            .withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
            .select("shingle", "all", "tile", col("entry").alias("a"))
        )
        index_side = (
            candidates.withColumn("all", explode(lit([True, False])))
            .filter(col("all") | col("promising"))
            .withColumn("tile", pmod("entry.cell", n_tiles))
            .select("shingle", "all", "tile", col("entry").alias("b"))
        )
        a, b = col("a"), col("b")
        already_compared = coalesce(a["previous"] == b["previous"], lit(False))
        return (
            probe_side.join(index_side, ["shingle", "all", "tile"])
            .filter(
                (a["component"] != b["component"])
                & _passes_length_filter(a, b)
                & ~already_compared
            )
            .filter(self._may_be_close(a, b))
            .select(least(a["cell"], b["cell"]), greatest(a["cell"], b["cell"]))
            .toDF("cell", "other")
            .distinct()
        )

    def _expanded(self, cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
        bitmap_columns = (col("bitmap").alias(name) for name in ("all_set", "any_set"))
        cell_members = members.select(
            "cell", struct("node", "size", "private", *bitmap_columns)
        )
        return (
            cell_pairs.join(cell_members.toDF("cell", "a"), "cell")
            .join(cell_members.toDF("other", "b"), "other")
            .filter(self._may_be_close(col("a"), col("b")))
            .select(col("a.node").alias("a"), col("b.node").alias("b"))
        )

    def _may_be_close(self, a: Column, b: Column) -> Column:
        """Check whether a lower bound on the symmetric difference still allows a match.

        Two sets differ in all their private shingles, plus at least one per mismatched bitmap bit.
        For cells, a bit is mismatched if set in all of one cell's bitmaps and none of the other's.
        """
        mismatched_bits = (
            left["all_set"][word].bitwiseAND(bitwise_not(right["any_set"][word]))
            for left, right in ((a, b), (b, a))
            for word in range(BITMAP_WORDS)
        )
        min_distance = a["private"] + b["private"]
        percent = self._similarity.percent
        min_distance += sum(map(bit_count, mismatched_bits))
        return min_distance * (100 + percent) <= (a["size"] + b["size"]) * (
            100 - percent
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        similarity = self._similarity

        def filter_similar_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(maxsize=4)(similarity.shingles)
            for batch in batches:
                text_pairs = zip(batch["text_a"], batch["text_b"], strict=True)
                shingle_sets = (
                    (get_shingles(a.as_py()), get_shingles(b.as_py()))
                    for a, b in text_pairs
                )
                is_similar = [similarity.links(a, b) for a, b in shingle_sets]
                yield batch.select(["a", "b"]).filter(is_similar)

        texts = self._nodes.select("node", "text")
        with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(
            texts.toDF("b", "text_b"), "b"
        )
        return with_texts.mapInArrow(filter_similar_pairs, "a long, b long")


def _build_row_sort_key() -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by text digest."""
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")


def _select_row_keys(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id",
        content_digest(col("text")).alias("digest"),
        xxhash64("text").alias("hash"),
        octet_length("text").alias("n_bytes"),
        (ltrim("text", lit(string.whitespace)) == "").alias("wordless"),
        monotonically_increasing_id().alias("row"),
    )


def _get_duplicate_hashes(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").count().filter("count > 1").select("hash")


def _build_distinct_prefixes(
    texts: DataFrame, rows: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Build the prefix table: one row per distinct text, with its smallest doc id and a node id.

    Only possible duplicates go through the extra deduplication shuffle, and each task sends each
    text once. ``group`` is null for a text that cannot match any other text.
    """
    possible_duplicates, unique_texts = split_by_bitmap(
        texts, xxhash64("text"), _get_duplicate_hashes(rows)
    )
    deduplicated = possible_duplicates.groupBy("text").agg(
        F.min("doc_id").alias("doc_id")
    )
    n_bytes = rows.agg(F.sum(col("n_bytes") + _ROW_BYTES)).first()[0] or 0
    prefixes = prefix_table(
        unique_texts.unionByName(deduplicated), similarity, n_bytes // block_bytes + 1
    )
    group = when(col("prefix").isNotNull(), xxhash64(*_GROUP_KEYS))
    return prefixes.withColumns({"node": monotonically_increasing_id(), "group": group})


def _passes_length_filter(a: Column, b: Column) -> Column:
    return (a["size"] <= b["reach"]) & (b["size"] <= a["reach"])


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
