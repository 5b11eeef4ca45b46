"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Chains of any length converge in roughly logarithmically many iterations, and no step collects an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from closebell.operators.joins import join_skewed
from closebell.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (minimum node) of its component, given edges between ``a`` and ``b``.

    Root nodes are omitted from the result.
    """
    directed_edges = _materialize_edges(
        edges.select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
    )
    while not _has_converged(directed_edges):
        directed_edges = _materialize_edges(
            _small_star(_materialize_edges(_large_star(directed_edges)))
        )
    return directed_edges


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("root")).distinct(), "links")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, root_min_neighbours, ["root"], "left", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    neighbour_edges = join_skewed(
        edges, min_neighbours, ["node"], spread_by="root"
    ).select("root", "lowest")
    return min_neighbours.union(neighbour_edges).toDF("node", "root")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one root and is not the root of another node."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        bool_or(col("side") == 0).alias("has_root"), count("*").alias("links")
    )
    return degrees.filter(col("has_root") & (col("links") > 1)).isEmpty()
