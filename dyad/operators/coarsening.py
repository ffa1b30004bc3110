"""Shrinking a graph by merging matched neighbours, level by level.

Each level finds a maximal matching of the current graph and merges the two
ends of every pair, so a level at most halves the graph and two linked groups
never both stay as they were.  A group carries the smallest id it holds.  Only
the larger end of a pair changes its name, so that one table of renamed ids
updates both the edges and the members.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.edges import high, low
from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators.hubs import hub_ids, hub_join
from dyad.operators.matching import matched_ids, maximal_matching
from dyad.session import materialize, materialize_counted


@dataclass
class Coarsening:
    """``groups (id, level, group_id)`` of every vertex at every level, and the
    smaller graph ``(src, dst, edges)`` of each level: linked groups with the
    number of original edges between them."""

    groups: DataFrame
    graphs: list[DataFrame]


def merge_edges(edges: DataFrame, renamed: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """``edges (src, dst, edges)`` after every ``id`` of ``renamed (id,
    group_id)`` became its group; edges inside a group disappear."""
    for end in ("src", "dst"):
        names = renamed.select(F.col("id").alias(end), "group_id")
        edges = hub_join(edges, names, end, [end], "left", hubs).select(
            *[F.coalesce("group_id", end).alias(end) if c == end else F.col(c) for c in ("src", "dst", "edges")]
        )
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(low("src", "dst").alias("src"), high("src", "dst").alias("dst"))
        .agg(F.sum("edges").alias("edges"))
    )


def coarsen(simple: DataFrame, levels: int = 3, seed: int = DEFAULT_SEED) -> Coarsening:
    """Merge matched neighbours ``levels`` times.

    A graph without edges has no groups.  Once no two groups are linked, the
    groups of later levels stay the same.
    """
    graph, seen = materialize_counted(
        simple.select("src", "dst", F.lit(1).cast("bigint").alias("edges")), rows=F.count(F.lit(1))
    )
    members = materialize(matched_ids(graph).distinct().withColumn("group_id", F.col("id")))
    by_level, graphs = [], []
    for level in range(1, levels + 1):
        # Each level draws its own coins, so that an unlucky draw is not repeated.
        pairs = maximal_matching(graph.select("src", "dst"), seed=seed + level - 1, edge_count=seen["rows"]).matching
        renamed = materialize(pairs.select(F.col("dst").alias("id"), F.col("src").alias("group_id")))
        graph, seen = materialize_counted(merge_edges(graph, renamed, hub_ids(graph)), rows=F.count(F.lit(1)))
        moved = renamed.select(F.col("id").alias("group_id"), F.col("group_id").alias("merged"))
        members = materialize(
            members.join(moved, "group_id", "left").select("id", F.coalesce("merged", "group_id").alias("group_id"))
        )
        by_level.append(members.select("id", F.lit(level).alias("level"), "group_id"))
        graphs.append(graph)
    groups = by_level[0]
    for part in by_level[1:]:
        groups = groups.unionByName(part)
    return Coarsening(groups, graphs)
