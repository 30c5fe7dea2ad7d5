"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evident.llm.storage import saved


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); linked nodes share a root.

    Each round every node joins the neighbour (or itself) that comes first in
    an order drawn anew, and the graph shrinks to the nodes that were joined; a
    constant share of them goes each round whatever the shape of the graph.
    Nothing is gathered per node but a minimum, and the joins are plain
    equi-joins, so that a node with very many links can be split.
    """
    links = saved(links.select("a", "b").where("a <> b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    turn = 0
    while not links.isEmpty():
        turn += 1

        def drawn(name: str, turn: int = turn):
            return F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("place"), F.col(name).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = saved(
            both.groupBy("a")
            .agg(F.min(drawn("b")).alias("first"))
            .select(F.col("a").alias("old"), F.least(drawn("a"), "first")["id"].alias("new"))
        )
        links = saved(
            links.join(joined, F.col("a") == F.col("old"))
            .select(F.col("new").alias("a"), "b")
            .join(joined, F.col("b") == F.col("old"))
            .select("a", F.col("new").alias("b"))
            .where("a <> b")
            .distinct()
        )
        roots = saved(
            roots.join(joined, F.col("root") == F.col("old"), "left")
            .select("node", F.coalesce("new", "root").alias("root"))
        )
    return roots
