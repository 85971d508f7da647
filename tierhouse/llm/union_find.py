"""Distributed union-find that uses DataFrame joins to merge sets and compress paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.workspace import MaterializedTable, Workspace


class UnionFind:
    """Disjoint sets of nodes, where the root of each set is its smallest node.

    Only non-root nodes are stored. A node's edges are never collected into a single task.
    """

    def __init__(self, workspace: Workspace):
        self._work = workspace
        self._parents: MaterializedTable | None = None

    def find(self, df: DataFrame, node_column: str, root_column: str) -> DataFrame:
        """Look up the root of each node in `node_column` and add it as `root_column`."""
        if self._parents is None:
            return df.withColumn(root_column, F.col(node_column))
        parents = self._parents.lookup().selectExpr(
            "node AS _node", "parent AS _parent"
        )
        joined = df.join(parents, F.col(node_column) == F.col("_node"), "left")
        return joined.withColumn(root_column, F.coalesce("_parent", node_column)).drop(
            "_node", "_parent"
        )

    def union(self, edges: DataFrame) -> None:
        """Merge the sets containing the endpoints `one` and `other` of each edge.

        Each iteration attaches every root to its smallest adjacent root, if that root is smaller.
        Every two iterations at least halve the number of roots that still have edges.
        """
        root_edges = self._between_roots(edges)
        while root_edges.count:
            parents = root_edges.rows.groupBy(F.col("other").alias("node")).agg(
                F.min("one").alias("parent")
            )
            if self._parents is not None:
                parents = parents.union(self._parents.rows.select("node", "parent"))
            self._parents = self._work.store(parents)
            self._flatten()
            root_edges = self._between_roots(root_edges.rows)

    def _between_roots(self, edges: DataFrame) -> MaterializedTable:
        root_edges = self.find(self.find(edges, "one", "one"), "other", "other").filter(
            "one != other"
        )
        canonical_edges = root_edges.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        return self._work.store(canonical_edges)

    def _flatten(self) -> None:
        """Compress all paths by pointer jumping. Each iteration divides every depth by four."""
        while True:
            ancestors = self._parents.rows.select("node", "parent")
            for _ in range(2):
                ancestors = self.find(ancestors, "parent", "parent")
            ancestors = self.find(ancestors, "parent", "next").selectExpr(
                "node", "next != parent AS moving", "next AS parent"
            )
            self._parents = self._work.store(ancestors, moving=F.bool_or("moving"))
            if not self._parents.figures["moving"]:
                return
