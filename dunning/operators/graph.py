"""Connected components, by stars that shrink towards the least node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.session import materialize


def linked_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links``, whose first two columns are linked nodes.

    Each round first links the larger neighbours of a node to its least
    neighbour, then its smaller ones. Rounds grow with the logarithm of the
    number of nodes, not with the length of chains, and a node with very many
    links is reduced before it is shuffled. Returns ``node`` and ``root``, the
    least node of its component; links of a node to itself count. Nulls are
    left out.
    """
    a, b = links.columns[:2]
    edges = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    alone = edges.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("root"))
    stars, before = edges.filter("a <> b"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = materialize(small.select("e.a", "e.b").filter("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).unionByName(alone)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).groupBy("node").agg(F.min("root").alias("root"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of the graph where nodes sharing a token are linked.

    ``nodes`` has ``node`` (any type) and ``label`` (the value whose minimum
    names a component); ``edges`` has ``node`` and ``token``. Every node is
    linked to the least node of each of its tokens. Returns ``node``, ``label``.
    """
    held = edges.select("node", "token").distinct()
    least = held.groupBy("token").agg(F.min("node").alias("first"))
    roots = linked_components(held.join(least, "token").select("node", "first"))
    placed = materialize(nodes.select("node", "label").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    return placed.join(placed.groupBy("root").agg(F.min("label").alias("_least")), "root").select("node", F.col("_least").alias("label"))
