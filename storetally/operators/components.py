"""Connected components of an edge list, computed per brand by default.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The number of iterations is logarithmic in the length of a chain, and the edge count never grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.operators.joins import lookup_join
from storetally.runtime import materialize


def connected_components(
    edges: DataFrame, within: Sequence[str] = ("brand",)
) -> DataFrame:
    """Given (node, other) edges, return each non-root node with its ``root``, the smallest node in its component.

    Nodes are identified by their id together with the ``within`` columns.
    """
    edges = _orient_edges(edges, within)
    while not _has_converged(edges := materialize(edges), within):
        edges = _small_star(materialize(_large_star(edges, within)), within)
    return edges.withColumnRenamed("other", "root")


def _orient_edges(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    oriented = edges.select(
        *within,
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    return oriented.where(F.col("node") != F.col("other")).distinct()


def _min_neighbours(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges.groupBy(*within, "node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, within).withColumnRenamed("node", "other")
    joined = lookup_join(edges, min_neighbours, [*within, "other"], "left")
    return joined.select(*within, "node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = lookup_join(edges, _min_neighbours(edges, within), [*within, "node"])
    return joined.select(
        *within, source_node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _has_converged(edges: DataFrame, within: Sequence[str]) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        *within, F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*within, "end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.where((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
