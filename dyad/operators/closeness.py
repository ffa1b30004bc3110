"""Matching that prefers vertices with many neighbours in common.

Closeness comes from triangles.  Every edge is directed from its end with
fewer neighbours to the other, so no vertex, hubs included, starts more than
about ``sqrt(2 * edges)`` of them, and each triangle is found exactly once, at
the vertex that starts two of its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.edges import high, low
from dyad.functions.randomness import DEFAULT_SEED, TIE, random_key
from dyad.operators.graph import edge_degree_triplets
from dyad.operators.hubs import hub_ids
from dyad.operators.matching import RoundLimitError, union_all, without_vertices
from dyad.session import materialize, materialize_counted


def common_neighbors(simple: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """``(src, dst, common)``: every edge with the number of vertices that are
    neighbours of both its ends."""
    src_first = F.struct("src_degree", "src") < F.struct("dst_degree", "dst")
    directed = materialize(
        edge_degree_triplets(simple, hubs).select(
            F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("start"),
            F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("end"),
        )
    )
    corners = (
        directed.withColumnRenamed("end", "a")
        .join(directed.withColumnRenamed("end", "b"), "start")
        .where(F.col("a") < F.col("b"))
    )
    closing = simple.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    sides = F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
        F.struct(low("start", "a").alias("src"), high("start", "a").alias("dst")),
        F.struct(low("start", "b").alias("src"), high("start", "b").alias("dst")),
    )
    found = corners.join(closing, ["a", "b"]).select(F.inline(sides)).withColumn("common", F.lit(1))
    # Edges without a triangle keep their own row of zero.
    return (
        found.unionByName(simple.select("src", "dst", F.lit(0).alias("common")))
        .groupBy("src", "dst").agg(F.sum("common").alias("common"))
    )


def closest_pairs(weighted: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The edges of ``weighted (src, dst, common)`` that are the closest one
    left at both their ends.  Ties follow one random order of all edges."""
    rank = F.struct("common", random_key(seed, TIE, 0, "src", "dst").alias("tie"), "src", "dst")
    ranked = weighted.select("src", "dst", rank.alias("edge"))
    ends = ranked.select(F.col("src").alias("id"), "edge").unionByName(ranked.select(F.col("dst").alias("id"), "edge"))
    return (
        ends.groupBy("id").agg(F.max("edge").alias("edge"))
        .groupBy("edge.src", "edge.dst", "edge.common").agg(F.count(F.lit(1)).alias("choices"))
        .where(F.col("choices") == 2)
        .select("src", "dst", "common")
    )


def match_closest(simple: DataFrame, seed: int = DEFAULT_SEED, max_rounds: int = 1000) -> DataFrame:
    """``(src, dst, common)``: a maximal matching in which every edge left out
    shares an end with a chosen edge at least as close.

    Each round takes the edges that both ends prefer and drops all others at
    those ends.  An empty graph has no pairs.
    """
    simple = materialize(simple.select("src", "dst"))
    hubs = hub_ids(simple)
    residual, seen = materialize_counted(common_neighbors(simple, hubs), rows=F.count(F.lit(1)))
    weights = residual
    rounds = []
    while seen["rows"] > 0:
        if len(rounds) == max_rounds:
            raise RoundLimitError(f"matching not maximal after {max_rounds} rounds")
        chosen, taken = materialize_counted(closest_pairs(residual, seed), rows=F.count(F.lit(1)))
        rounds.append(chosen)
        ends = chosen.select(F.explode(F.array("src", "dst")).alias("id"))
        rest = without_vertices(residual, ends, vertex_count=2 * taken["rows"], hubs=hubs)
        residual, seen = materialize_counted(rest, rows=F.count(F.lit(1)))
    return union_all(rounds, weights, columns=("src", "dst", "common"))
