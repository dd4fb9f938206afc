"""Connected components of keyword and event graphs.

Edges are built as stars: every member of a group is linked to the group's smallest member, which
connects the group with one edge per member instead of one per pair. Components come from two steps in
turn, which keep the components and only ever move edges to smaller nodes:

* large star: the larger neighbours of a node link to the smallest node near it,
* small star: the node and its smaller neighbours link to the smallest of them.

They end when the edges stay the same: each node then links straight to the smallest of its component.
The number of rounds grows with the logarithm of the longest path. Every round is checkpointed to the
shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.config import materialize


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges ``(src, dst)`` linking each member of a group to the group's smallest member."""
    smallest = members.groupBy(group).agg(F.min(node).alias("dst"))
    linked = members.join(smallest, group).select(F.col(node).alias("src"), "dst")
    return linked.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``src`` to the smaller ``dst``."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("low"))
    moved = both.where(F.col("dst") > F.col("src")).join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(smallest, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(smallest.select("src", F.col("low").alias("dst"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and two sums of hashes, which tell sets of edges apart."""
    parts = [F.sum(F.xxhash64(F.lit(seed), "src", "dst").cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count("*"), *parts).first())


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: each node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src, dst`` (either direction). Null nodes are left out.
    """
    edges = edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = materialize(edges.distinct())
    before, now = None, _digest(edges)
    while now != before:
        edges = materialize(_small_star(_large_star(edges)))
        before, now = now, _digest(edges)
    distinct = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    return distinct.join(edges.select(F.col("src").alias("node"), "dst"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """:func:`component_labels` with ``component_size``, the number of nodes in the component."""
    labels = component_labels(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")


def keyword_cooccurrence_components(used_sets: DataFrame, keywords: DataFrame) -> DataFrame:
    """keyword, component, component_size over keywords linked by shared referenced sets."""
    members = used_sets.select("tags_id", F.explode("keywords").alias("keyword")).distinct()
    edges = star_edges(members, "tags_id", "keyword")
    comps = connected_components(keywords.select(F.col("keyword").alias("node")), edges)
    return comps.select(F.col("node").alias("keyword"), "component", "component_size")


def event_co_attendance_components(attendance: DataFrame) -> DataFrame:
    """event_id, component, component_size over events linked by a shared guest id."""
    listed = attendance.where(F.col("attendee_id").isNotNull()).select("attendee_id", "event_id").distinct()
    edges = star_edges(listed, "attendee_id", "event_id")
    comps = connected_components(listed.select(F.col("event_id").alias("node")), edges)
    return comps.select(F.col("node").alias("event_id"), "component", "component_size")
