"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node
    reachable. Nodes are integers; links of a node with itself and repeated links do no harm,
    and no links give no rows.

    Each step hangs the larger neighbours of every node, then the node itself with its
    smaller ones, on the smallest neighbour. The links thin out to one star per component in
    a number of steps that grows with the logarithm of its size. Minima are aggregated and
    joined back, so a node may have any number of links. Every step is checkpointed.
    """
    links = reliable_checkpoint(links.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        down = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        small = down.join(low, "a").select(F.col("b"), F.col("low")).union(low.select(F.col("a").alias("b"), "low"))
        links = reliable_checkpoint(small.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
