"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    greatest,
    posexplode,
    when,
)

from shelfcast.llm.joins import salted_join
from shelfcast.llm.scratch import SaveFn


def connected_components(pairs: DataFrame, save: SaveFn) -> DataFrame:
    """Label each ``node`` in an edge list with its ``component``, the smallest reachable node.

    That root node has no output row. Neighbours are only aggregated, never collected into lists,
    the edge count never grows, and a chain converges in a logarithmic number of rounds.
    """
    endpoints = pairs.select(greatest(pairs[0], pairs[1]), F.least(pairs[0], pairs[1]))
    edges = save(endpoints.toDF("high", "low").filter("high != low").distinct())
    while any(violations := _check_star_violations(edges)):
        if violations.chained:
            edges = save(_large_star(edges))
        if violations.forked:
            edges = save(_small_star(edges))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).toDF("low", "least")
    joined = salted_join(edges, min_neighbours, "low", spread_by="high", how="left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    high = col("high")
    low = col("low")
    least = col("least")
    joined = salted_join(edges, _get_min_neighbours(edges), "high", spread_by="low")
    edges = joined.select(when(low == least, high).otherwise(low), least)
    return edges.toDF("high", "low").distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _check_star_violations(edges: DataFrame) -> Row:
    """Flag why the graph is not yet a set of stars. A step is a no-op without its violation.

    A ``chained`` node has both a larger and a smaller neighbour. A ``forked`` node has multiple
    edges to smaller neighbours, a count that the large-star step does not change.
    """
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    n_smaller = F.sum("is_high")
    n_larger = F.sum(1 - col("is_high"))
    checks = {"chained": (n_smaller > 0) & (n_larger > 0), "forked": n_smaller > 1}
    nodes = endpoints.groupBy("node").agg(
        *(check.alias(name) for name, check in checks.items())
    )
    return nodes.agg(*(bool_or(name).alias(name) for name in checks)).first()
