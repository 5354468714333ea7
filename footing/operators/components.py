"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is logarithmic in the path length. Each step is a
per-node minimum followed by a join, so no adjacency list is ever held in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, least, posexplode

from footing.operators.skew import skew_aware_join
from footing.sources.scratch import materialize_as_table


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row."""
    edges = edges_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    ).filter("node <> parent")
    edges = materialize_as_table(edges.distinct())
    while _count_unconverged_nodes(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _count_unconverged_nodes(edges: DataFrame) -> int:
    """Count nodes with a parent and another edge. Much cheaper than running a no-op iteration."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("role", "end"))
    node_stats = endpoints.groupBy("end").agg(
        F.min("role").alias("role"), count("*").alias("edges")
    )
    return node_stats.filter("role = 0 AND edges > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with its smallest grandparent, if there is one."""
    grandparents = edges.groupBy("node").agg(F.min("parent").alias("above"))
    return skew_aware_join(
        edges, grandparents.withColumnRenamed("node", "parent"), ["parent"], "left"
    ).selectExpr("node", "coalesce(above, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    reparented = skew_aware_join(edges, min_parents, ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return reparented.distinct()
