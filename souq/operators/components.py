"""Connected components by alternating star contraction.

Each step links every node to the smallest node it has seen around it: first
its larger neighbours (large star), then the smaller ones (small star).  The
graph ends as one star per component.  The number of steps grows with the
logarithm of the longest chain, the number of edges never grows, and the loop
runs until an iteration changes nothing.  Minima are partial aggregates, and
the joins that hand them back are plain equi-joins, which adaptive execution
splits where one node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souq.session import stored


def _star(arcs: DataFrame) -> DataFrame:
    """Add ``low``, the smallest of each ``u`` and its neighbours ``v``."""
    low = arcs.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return arcs.join(low, "u")


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable, for every node with an edge.

    ``edges``: columns ``u`` and ``v`` of one orderable type; rows with a null
    are ignored and a node linked to itself alone is its own component.
    """
    given = edges.select("u", "v").where("u is not null and v is not null")
    given = stored(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    links, before = given.where("u != v"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _star(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _star(large)
        small = small.select("u", F.col("low").alias("v")).unionByName(small.select(F.col("v").alias("u"), F.col("low").alias("v")))
        links = stored(small.where("u != v").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    alone = given.select(F.explode(F.array("u", "v")).alias("node")).distinct().join(links, F.col("node") == F.col("u"), "left")
    return alone.select("node", F.coalesce("v", "node").alias("component"))


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every member with the smallest member id of its component.

    ``members``: one column ``member``.  ``edges``: columns ``member`` and
    ``hub``; members that share a hub are linked, without listing their pairs.
    Returns (member, component).
    """
    own = edges.select("member", "hub").where("member is not null and hub is not null").distinct()
    lowest = own.groupBy("hub").agg(F.min("member").alias("v"))
    labels = component_labels(own.join(lowest, "hub").select(F.col("member").alias("u"), "v"))
    joined = members.select("member").distinct().join(labels, F.col("member") == F.col("node"), "left")
    return joined.select("member", F.coalesce("component", "member").alias("component"))
