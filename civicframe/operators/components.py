"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.operators.skew import join_groups
from civicframe.session import Workspace


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one link only and no root has any."""
    ends = edges.select("node", F.lit(1).alias("n")).unionByName(edges.select(F.col("root").alias("node"), F.lit(0).alias("n")))
    linked = ends.groupBy("node").agg(F.sum("n").alias("links"), F.min("n").alias("least")).filter("links > least")
    return linked.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame, space: Workspace) -> DataFrame:
    """Component of every node that a link names: columns ``node`` and
    ``component``, the smallest node reachable.

    ``links`` has the columns ``node`` and ``root`` of one type that can be
    ordered.  Every pass ties the neighbours of each node to their smallest, first
    the larger ones and then the smaller ones, until every node has one link, to a
    node without any; passes grow with the logarithm of the longest chain, and links
    that are like that from the start need none.  Each pass is stored, so a lost
    executor costs one pass.
    """

    def tied(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = edges.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        near = join_groups(edges, least, "node")
        if larger:
            return near.filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        own = least.select("node", F.col("least").alias("root"))
        return near.select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(own).filter("node <> root").distinct()

    high, low = F.greatest("node", "root"), F.least("node", "root")
    edges = space.materialize(links.filter("node <> root").select(high.alias("node"), low.alias("root")).distinct(), "links")
    while not _settled(edges):
        edges = space.materialize(tied(tied(edges, True), False), "links")
    roots = edges.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return edges.withColumnRenamed("root", "component").unionByName(roots)
