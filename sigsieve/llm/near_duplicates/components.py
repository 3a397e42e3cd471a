"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a pre-aggregated minimum and a join, so no task materializes a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from sigsieve.llm.support.tables import ScratchTables


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = scratch.lookup(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "least"
    )
    return edges.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(is_larger) AS unsettled")
    )
    return degrees.where("unsettled").count() == 0


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root node to its component's minimum node."""
    edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = scratch.store(edges.where("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = scratch.store(
            _small_star(_large_star(edges, scratch)).distinct(), "edges"
        )
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
