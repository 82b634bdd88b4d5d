"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsignal.llm.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the edges (a, b), both long, so that connected nodes have one label: (node, label).

    In each round every node joins the neighbour that comes first in an order new to the round, or stays.
    Joined nodes become one and edges within them vanish, so the graph shrinks by a share each time. A label
    is one of the component's nodes. Rounds are written to the shared folder.
    """
    nodes = edges.filter("a = b").select(F.col("a").alias("node")).distinct()
    edges = materialize(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        number = F.lit(len(rounds))
        ends = edges.select("a", "b").unionAll(edges.selectExpr("b", "a"))
        first = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", number).alias("rank"), F.col("b").alias("node"))).alias("first"))
        own = F.struct(F.xxhash64("a", number).alias("rank"), F.col("a").alias("node"))
        joined = materialize(first.select(F.col("a").alias("node"), F.least("first", own)["node"].alias("label")), "joined")
        rounds.append(joined)
        a, b = joined.toDF("a", "la"), joined.toDF("b", "lb")
        edges = materialize(edges.join(a, "a").join(b, "b").filter("la <> lb").select(
            F.least("la", "lb").alias("a"), F.greatest("la", "lb").alias("b")).distinct(), "edges")
    if not rounds:
        return nodes.select("node", F.col("node").alias("label"))
    labels = rounds[0]
    for later in rounds[1:]:
        labels = labels.join(later.toDF("label", "next"), "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    alone = nodes.join(labels, "node", "left_anti").select("node", F.col("node").alias("label"))
    return materialize(labels.unionAll(alone), "labels")
