"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path graph
converges in a number of iterations logarithmic in its length, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from linepulse.operators.joins import join_lookup
from linepulse.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the minimum node of their component, given edges as columns ``a`` and ``b``.

    Returns ``node`` and ``root`` for every non-root node in the edge list.
    """
    edges = _materialize_edges(edges)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges.select(col("a").alias("node"), col("b").alias("root"))


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``a > b``, drop self-loops, deduplicate and materialize."""
    directed = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return materialize(directed.where(col("a") != col("b")).distinct(), "links")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(col("b").alias("a"), col("a").alias("b")))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = materialize(
        edges.groupBy("a").agg(F.min("b").alias("least")), "least"
    )
    return join_lookup(edges, min_neighbours, ["a"], "b")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        col("b") > col("a")
    )
    return larger_neighbours.select(least("a", "least").alias("a"), "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return _with_min_neighbour(edges).select(
        source_node.alias("a"), col("least").alias("b")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("links"), F.min("b").alias("least"))
    )
    return node_stats.where((col("least") < col("a")) & (col("links") > 1)).isEmpty()
