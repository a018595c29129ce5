"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenflow.llm.common import materialized


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Maps each node that has an edge and isn't the smallest of its component to that
    smallest node, as ``node`` and ``root``.

    Alternates two steps until nothing changes: every node's links move to the lowest
    link of what they point to, then a node's other links are tied to its lowest one.
    The number of rounds grows with the logarithm of the longest path, not with its
    length. Each round is stored in the shared checkpoint folder. Edges with a null end
    and from a node to itself are ignored.
    """
    links = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
    links = materialized(links.where(f"`{left}` <> `{right}`").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return links
        seen = state
        above = _lowest(links).select(F.col("node").alias("root"), F.col("lowest").alias("higher"))
        links = links.join(above, "root", "left").select("node", F.coalesce("higher", "root").alias("root")).distinct()
        lowest = _lowest(links)
        others = links.join(lowest, "node").where("root <> lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        links = materialized(lowest.select("node", F.col("lowest").alias("root")).union(others).distinct())
