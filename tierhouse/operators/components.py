"""Connected components of a graph of keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import salted_join
from tierhouse.scratch import cut_lineage, temp_working_dir


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each `node` to the smallest node in its `component`, excluding that root node itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star. The edge count never grows,
    a path of n nodes converges in O(log n) iterations, and a node's neighbours are never
    collected in a single task.
    """
    oriented_edges = input_edges.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
    with temp_working_dir(input_edges.sparkSession, "components") as checkpoint_dir:
        edges = cut_lineage(
            oriented_edges.filter("high > low").distinct(), checkpoint_dir
        )
        while not _has_converged(edges):
            edges = cut_lineage(
                _small_star(cut_lineage(_large_star(edges), checkpoint_dir)),
                checkpoint_dir,
            )
        return cut_lineage(edges.toDF("node", "component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "parent")
    edges_with_parent = salted_join(edges, parents, ["low"], "left")
    return edges_with_parent.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    edges_with_parent = salted_join(edges, parents, ["high"])
    return edges_with_parent.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
