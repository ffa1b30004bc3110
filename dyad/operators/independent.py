"""A maximal independent set of a simple graph, by random local winners.

Every round each vertex draws a random number; a vertex that beats all its
neighbours joins the set, its neighbours are *dominated*, and every edge at a
dominated vertex goes.  A vertex whose edges are all gone without it being
dominated has dominated neighbours only, so it belongs to the set too: the
set is simply everyone who was never dominated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED, SELECT, random_key
from dyad.operators.graph import symmetric_arcs
from dyad.operators.hubs import hub_ids, hub_join
from dyad.operators.matching import RoundLimitError, without_vertices
from dyad.session import fits_broadcast, materialize_counted


def dominated_vertices(residual: DataFrame, seed: int, rnd: int, edges: int, hubs: DataFrame | None = None) -> DataFrame:
    """``(id)``: the neighbours of this round's winners.

    ``edges`` is the number of rows of ``residual`` and bounds the winners,
    since each has an edge of its own.
    """
    def draw(vertex):
        return F.struct(random_key(seed, SELECT, rnd, vertex), F.col(vertex))

    arcs = symmetric_arcs(residual)
    winners = arcs.groupBy("id").agg(F.max(draw("nbr")).alias("rival")).where(draw("id") > F.col("rival")).select("id")
    if fits_broadcast(residual.sparkSession, edges):
        beaten = arcs.join(F.broadcast(winners), "id", "left_semi")
    else:
        beaten = hub_join(arcs, winners, "id", ["id"], "left_semi", hubs)
    return beaten.select(F.col("nbr").alias("id")).distinct()


def maximal_independent_set(simple: DataFrame, seed: int = DEFAULT_SEED, max_rounds: int = 200) -> DataFrame:
    """``(id, label)`` for every vertex of ``simple``: 1 when it is in the set.

    No edge joins two members and every other vertex has a member neighbour.
    The same seed and graph give the same set under any partitioning.  An
    empty graph has no rows.
    """
    simple, seen = materialize_counted(simple.select("src", "dst"), rows=F.count(F.lit(1)))
    residual, edges = simple, seen["rows"]
    hubs = None if fits_broadcast(simple.sparkSession, edges) else hub_ids(simple)
    dominated = []
    while edges > 0:
        rnd = len(dominated) + 1
        if rnd > max_rounds:
            raise RoundLimitError(f"independent set not maximal after {max_rounds} rounds")
        lost, seen = materialize_counted(dominated_vertices(residual, seed, rnd, edges, hubs), rows=F.count(F.lit(1)))
        dominated.append(lost)
        rest = without_vertices(residual, lost, vertex_count=seen["rows"], hubs=hubs)
        residual, seen = materialize_counted(rest, rows=F.count(F.lit(1)))
        edges = seen["rows"]
    # One aggregation labels everyone: a vertex is out when any row says so.
    rows = symmetric_arcs(simple).select("id", F.lit(1).alias("label"))
    for lost in dominated:
        rows = rows.unionByName(lost.select("id", F.lit(0).alias("label")))
    return rows.groupBy("id").agg(F.min("label").alias("label"))
