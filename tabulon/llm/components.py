"""Connected components of graphs that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a`` and ``b``).

    Each round lets every node follow its smallest neighbour down to a node that has no
    smaller one, then contracts the graph to those nodes. At least every second node that
    still has a neighbour disappears in a round. Neighbours are only ever reduced to their
    minimum, so a node with very many of them is no burden. Loops and repeated edges do no
    harm; edges with a null end are ignored.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = None
    links = stored(both.where("a is not null and b is not null").distinct(), "links")
    while True:
        down = stored(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "down")
        while True:
            further = down.select(F.col("node").alias("via"), F.col("root").alias("end"))
            ended = stored(
                down.join(further, F.col("root") == F.col("via"), "left")
                .select("node", F.coalesce("end", "root").alias("root"), (F.coalesce("end", "root") != F.col("root")).alias("moved")), "down"
            )
            down = ended.select("node", "root")
            if ended.where("moved").isEmpty():
                break
        if labels is None:
            labels = down.select("node", F.col("root").alias("component"))
        else:
            step = down.select(F.col("node").alias("via"), "root")
            labels = labels.join(step, F.col("component") == F.col("via"), "left").select("node", F.coalesce("root", "component").alias("component"))
        of_a, of_b = (down.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        contracted = links.join(of_a, "a").join(of_b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        links = stored(contracted.where("a != b").distinct(), "links")
        if links.isEmpty():
            return labels
