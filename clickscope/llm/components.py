"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage

PARTS = 16  # a node's links are dealt out to so many tasks


def _look_up(links: DataFrame, key: str, other: str, found: DataFrame) -> DataFrame:
    """``links`` with what ``found`` has for the node in ``key``, null if nothing.

    Both sides grow with the graph, so neither is broadcast.  A node may have very many
    links, so these are dealt out by their other end too and meet copies of the node's row.
    """
    copies = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = links.withColumn("part", F.pmod(F.xxhash64(other), F.lit(PARTS)).cast("int"))
    return dealt.join(copies.hint("merge"), [key, "part"], "left")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    Alternates two steps that rewire links towards smaller nodes until nothing
    changes: every node tells its larger neighbours, then its smaller ones, about the
    smallest node it knows.  The rounds grow with the logarithm of a component's size,
    not its length, and every aggregate is combined before it is shuffled.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    edges = cut_lineage(edges)
    while True:
        # A node without smaller neighbours is the smallest that it knows.
        least = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
        large = _look_up(edges, "low", "high", least).select("high", F.coalesce("least", "low").alias("low")).distinct()
        known = large.groupBy("high").agg(F.min("low").alias("least"), F.max("low").alias("most"))
        several = known.where("most > least").select("high", "least")
        small = _look_up(large, "high", "low", several).where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        after = cut_lineage(small.unionByName(known.select("high", F.col("least").alias("low"))).distinct())
        if after.count() == edges.count() and after.exceptAll(edges).isEmpty():
            break
        edges = after
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
