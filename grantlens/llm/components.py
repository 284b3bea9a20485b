"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlens.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``: long, a differs from b).

    Randomised contraction: in each round every node joins whichever of itself and its neighbours
    comes first in a new random order, and links between joined nodes disappear. Each round
    removes a constant share of the nodes on average, so chains of any length end in few rounds.
    The steps are then followed back to the first round's nodes. Every round is written to the
    shared folder. Components are named by one of their nodes.
    """
    rounds: list[DataFrame] = []
    edges = written(edges.select("a", "b"), "links")
    while not edges.isEmpty():
        order = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))), F.col(node))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = written(
            both.groupBy("a")
            .agg(F.min(order("b")).alias("near"))
            .select(F.col("a").alias("node"), F.least("near", order("a").cast("struct<col1:bigint,b:bigint>"))["b"].alias("into")),
            "contraction",
        )
        rounds.append(joined)
        edges = written(
            edges.join(joined.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(),
            "links",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[-1].withColumnRenamed("into", "component")
    for earlier in reversed(rounds[:-1]):
        found = earlier.join(found.withColumnRenamed("node", "into"), "into", "left").select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return found
