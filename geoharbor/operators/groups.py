"""Connected groups of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharbor.session import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (long columns ``a`` and ``b``); nodes that
    reach each other over links, in any number of steps, share a group.

    In each round every node joins the neighbour (or itself) that a fresh random order puts
    first, and that neighbour's choice in turn; links between nodes that joined the same one
    are done. The links left shrink by a constant factor, also along chains, so rounds grow
    with the logarithm of the number of nodes. A node's choice is a minimum, which tasks
    compute before the shuffle, so one with very many links is no burden.
    """
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    nodes = materialize(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                        .withColumn("group", F.col("node")))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        order = F.struct(F.xxhash64("b", F.lit(turn)), F.col("b").alias("to"))
        own = F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("to"))
        first = materialize(both.groupBy("a").agg(F.least(F.min(order), F.min(own))["to"].alias("to")))
        then = first.select(F.col("a").alias("to"), F.col("to").alias("next"))
        joined = materialize(first.join(then, "to").select("a", F.col("next").alias("to")))

        def moved(frame: DataFrame, column: str) -> DataFrame:
            step = joined.select(F.col("a").alias(column), F.col("to").alias("_to"))
            return frame.join(step, column, "left").withColumn(column, F.coalesce("_to", column)).drop("_to")

        nodes = materialize(moved(nodes, "group"))
        links = moved(moved(links, "a"), "b").where("a <> b")
        links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return nodes.select("node", "group")
