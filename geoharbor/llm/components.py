"""Connected groups of a link table, found by repeated joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoharbor.llm.stored import stored


def connected(links: DataFrame) -> DataFrame:
    """Give every node of links (``a``, ``b``) its ``component``: the smallest node reachable.

    Each round points every node past its neighbour to that neighbour's smallest neighbour,
    then ties a node's other neighbours to its smallest. Rounds grow with the logarithm of
    the longest path. Only nodes that still move are joined, so a hub with very many
    neighbours is not gathered in one task. No links give no rows.
    """
    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    seen = None
    while True:
        nearest = pairs.groupBy("node").agg(F.min("root").alias("least"))
        up = nearest.select(F.col("node").alias("root"), "least")
        jumped = pairs.join(up, "root", "left").select("node", F.coalesce("least", "root").alias("root")).distinct()
        best = jumped.groupBy("node").agg(F.min("root").alias("least"), F.count("*").alias("n"))
        tied = jumped.join(best.where("n > 1"), "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        pairs = stored(best.select("node", F.col("least").alias("root")).unionByName(tied).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == seen:
            return pairs.select("node", F.col("root").alias("component")).union(
                pairs.select("root", "root").distinct())
        seen = now


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the first row of each row's connected group."""
    root = np.arange(len(linked))
    todo = linked.any(1)
    for start in np.flatnonzero(todo).tolist():
        if not todo[start]:
            continue
        reached = np.array([start])
        todo[start] = False
        while len(reached):
            root[reached] = start
            reached = np.flatnonzero(linked[reached].any(0) & todo)
            todo[reached] = False
    return root
