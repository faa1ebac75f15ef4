"""Extend a set of visitors to everyone connected to them by identity-merge links.

Breadth-first search as a loop of joins: each round joins the newest frontier
with the edge list, keeps neighbours not yet reached and checkpoints them
(reliable checkpoint, which cuts the lineage and survives executor loss). Each
node is written once, and compared with the last two hops only. The
loop runs once per hop, so its length is the largest distance reached, and the
driver only sees one count per round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(nodes: DataFrame, key: str, link: str) -> DataFrame:
    """Both directions of every non-null link whose two ends are known nodes."""
    ids = nodes.select(F.col(key).alias("__id"))
    e = nodes.where(F.col(link).isNotNull()).select(F.col(key).alias("src"), F.col(link).alias("dst"))
    e = e.join(ids, e["dst"] == ids["__id"], "left_semi")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def hops_from(start: DataFrame, edges: DataFrame, key: str = "visitor_id", max_rounds: int | None = None) -> DataFrame:
    """Every node reachable from ``start`` with the fewest hops to any start node."""
    edges = edges.checkpoint()
    first = start.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    hops = [first.withColumn("hops", F.lit(0)).checkpoint()]
    while not hops[-1].isEmpty() and (max_rounds is None or len(hops) <= max_rounds):
        # Links go both ways, so a node next to the newest ones is new or belongs to the last two hops.
        known = reduce(DataFrame.union, hops[-2:]).select(key)
        near = hops[-1].join(edges, F.col(key) == F.col("src")).select(F.col("dst").alias(key)).distinct()
        hops.append(near.join(known, key, "left_anti").withColumn("hops", F.lit(len(hops))).checkpoint())
    return reduce(DataFrame.union, hops).select(F.col(key), F.col("hops").cast("int"))
