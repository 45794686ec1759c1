"""Connected components of a graph held as a table of links.

Every node hooks onto the neighbour (or itself) that comes first in a random
order, and the links are redrawn between what the nodes hooked onto. A new order
each round shrinks any shape of graph, long chains included, by a constant factor.
Links and nodes stay in Spark; each round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node with a link; a component shares its root.

    ``links`` has two long columns, a and b. Which node is the root is arbitrary.
    """
    edges = links.union(links.select("b", "a")).where("a != b").distinct().checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not edges.isEmpty():
        turn += 1
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("order"), "b"))
        hooks = (
            edges.groupBy("a")
            .agg(first.alias("first"))
            .select(
                F.col("a").alias("from"),
                F.when(F.xxhash64("a", F.lit(turn)) < F.col("first.order"), F.col("a"))
                .otherwise(F.col("first.b"))
                .alias("to"),
            )
            .checkpoint()
        )
        members = (
            members.join(hooks, F.col("root") == F.col("from"), "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        left = hooks.select(F.col("from").alias("a"), F.col("to").alias("new_a"))
        right = hooks.select(F.col("from").alias("b"), F.col("to").alias("new_b"))
        edges = (
            edges.join(left, "a")
            .join(right, "b")
            .where("new_a != new_b")
            .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .distinct()
            .checkpoint()
        )
    return members
