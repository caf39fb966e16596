"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.sources.workspace import ensure_checkpoints


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b), the component being its smallest node.

    Alternates two steps until nothing changes: neighbours above a node are linked to the
    node's smallest neighbour, then a node's lower neighbours are linked to the smallest of
    them.  Long chains shrink fast, and every pass is a few joins on nodes, which Spark can
    split at a hub.
    """
    ensure_checkpoints(edges.sparkSession)
    links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        above = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = above.groupBy("u").agg(F.min("v").alias("low"))
        links = (above.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                 .where("u <> v").distinct().checkpoint())
