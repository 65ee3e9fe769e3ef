"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each iteration roughly halves the length of every path. Neighbours are aggregated and joined back,
so the adjacency list of a high-degree node is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, nullif

from cratewise.operators.relational import prepare_for_skew_join
from cratewise.sources.scratch import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    return (
        edges.toDF("node", "via")
        .join(prepare_for_skew_join(min_neighbours), "via", "left")
        .select("node", coalesce("lowest", "via").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    return (
        edges.join(prepare_for_skew_join(min_neighbours), "node")
        .select(
            coalesce(nullif("root", "lowest"), "node").alias("node"),
            col("lowest").alias("root"),
        )
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("low"), F.max("other").alias("high"))
    )
    return nodes.filter(
        (col("low") < col("node")) & (col("low") != col("high"))
    ).isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum id in its component.

    Root nodes have no row of their own in the result.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "edges")), "edges"
        )
    return edges
