"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, first) for every node of ``links`` (a, b): the smallest node that it is connected with.

    Large-star and small-star steps in turn: each node's greater neighbours, then its
    smaller ones, are linked to the smallest instead.  The links end as a star around
    the first node of each component.  Only a minimum is gathered for each node,
    so that one with very many links is no burden.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = materialize(large.where("a <> b"))
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        new = materialize(small.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            break
        links = new
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("first")), "node", "left").select("node", F.coalesce("first", "node").alias("first"))
