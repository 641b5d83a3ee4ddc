"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import store


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another node; the
    component is its smallest node.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours to its smallest neighbour, then every node keeps one link to
    its smallest neighbour and passes the others on. Both only need a minimum
    per node, so a hub is pre-aggregated in each task, and the number of
    rounds grows with the logarithm of the longest path. Each round is stored
    in the shared folder; no row passes through the driver. NULL ends and
    links of a node to itself are ignored.
    """
    links = store(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct()
        .withColumn("moved", F.lit(True)), "components")
    while not links.filter("moved").isEmpty():
        ends = links.selectExpr("inline(array(struct(child AS node, parent AS other), struct(parent AS node, child AS other)))")
        smallest = ends.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        up = (ends.filter("other > node").join(smallest, "node")
              .selectExpr("other AS child", "low AS parent", "low != node AS moved"))
        lowest = up.groupBy("child").agg(F.min("parent").alias("low"))
        links = store(
            up.join(lowest, "child")
            .selectExpr("IF(parent = low, child, parent) AS child", "low AS parent", "moved OR parent != low AS moved")
            .groupBy("child", "parent").agg(F.max("moved").alias("moved")), "components")
    return links.selectExpr("child AS node", "parent AS component").unionByName(
        links.selectExpr("parent AS node", "parent AS component").distinct())
