"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A node with more than one in this many of all links is hot. Each link has two ends, so fewer than 2,000 nodes are.
HOT = 1000


def _move(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """`links` (`node, other`) with the `least` neighbour of `node`.

    Links of hot nodes stay spread over all tasks: what they need is sent to every task, and they are dealt by `other`.
    """
    hot = least.where(F.col("links") * HOT > total).select("node", F.col("least").alias("sent"))
    deal = F.when(F.col("sent").isNull(), 0).otherwise(F.xxhash64("other"))
    links = links.join(F.broadcast(hot), "node", "left").withColumn("deal", deal)
    found = links.join(least.select("node", "least", F.lit(0).cast("long").alias("deal")), ["node", "deal"], "left")
    return found.select("other", F.coalesce("sent", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of `links` (`a, b`) can reach: `node, root`, roots themselves left out.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its smallest neighbour,
    then its smaller ones. The number of rounds grows with the logarithm of the longest path. Each round is
    checkpointed. Links may repeat, go both ways or join a node to itself.
    """
    links = links.where("a != b")
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now
        total = now[0]
        turned = edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
        least = edges.unionByName(turned).groupBy("node").agg(F.least("node", F.min("root")).alias("least"), F.count("*").alias("links"))
        larger = _move(turned.withColumnRenamed("root", "other"), least, total).toDF("node", "root")
        least = larger.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("links"))
        smaller = _move(larger.withColumnRenamed("root", "other"), least, total).where("other != least").toDF("node", "root")
        edges = smaller.unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint()
