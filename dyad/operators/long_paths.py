"""Enlarging a matching until no augmenting path of up to five edges is left.

A matched vertex is a *door* when its partner has a free neighbour.  An edge
between two doors is the middle of an augmenting path, provided that the free
ends differ: of three edges when the doors are partners, of five otherwise.
Keeping two free neighbours per vertex is enough to tell whether different
ends exist.  Each round finds all such edges, lets them compete for the free
ends and matched pairs that they need, and flips the paths that win everywhere.
The strongest path always does, so the rounds end with no path left.

A flip takes free neighbours away and gives new partners to the vertices of its
path only.  An edge can thus become a middle edge only at such a vertex.  Once few
vertices change, the next round looks at their edges and at the last middle
edges instead of at the whole graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.edges import high, low
from dyad.functions.randomness import CONTEST, DEFAULT_SEED, FREE_PROPOSE, random_key
from dyad.operators.graph import symmetric_arcs
from dyad.operators.hubs import hub_join
from dyad.operators.matching import MatchingRun, RoundStat, matched_ids
from dyad.session import fits_broadcast, materialize, materialize_counted


def doors(free_arcs: DataFrame, pairs: DataFrame, seed: int, rnd: int, among: DataFrame | None = None) -> DataFrame:
    """``(id, mate, free, spare)``: matched vertices whose partner ``mate`` has
    the free neighbour ``free`` and, if it has more than one, ``spare``.

    ``among (id)`` limits them to the vertices of a table small enough to broadcast."""
    mates = symmetric_arcs(pairs).select("id", F.col("nbr").alias("mate"))
    if among is not None:
        mates = mates.join(F.broadcast(among), "id", "left_semi")
        free_arcs = free_arcs.join(F.broadcast(mates.select(F.col("mate").alias("nbr"))), "nbr", "left_semi")
    near = free_arcs.groupBy(F.col("nbr").alias("mate")).agg(
        F.max_by("id", random_key(seed, FREE_PROPOSE, rnd, "id", "nbr")).alias("free"),
        F.min("id").alias("first"), F.max("id").alias("last"),
    )
    spare = F.when(F.col("free") != F.col("first"), F.col("first")).when(F.col("free") != F.col("last"), F.col("last"))
    return mates.join(near, "mate").select("id", "mate", "free", spare.alias("spare"))


def paths_between(simple: DataFrame, open_doors: DataFrame, small: bool, hubs: DataFrame | None = None) -> DataFrame:
    """``(src, dst, src_mate, dst_mate, src_free, dst_free)``: the middle edges
    of augmenting paths with their partners and two different free ends."""
    found = simple
    for end in ("src", "dst"):
        side = open_doors.select(
            F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("mate", "free", "spare")]
        )
        found = found.join(F.broadcast(side), end) if small else hub_join(found, side, end, [end], "inner", hubs)
    clash = F.col("src_free") == F.col("dst_free")
    swap = clash & F.col("dst_spare").isNull()
    return found.where(~clash | F.col("src_spare").isNotNull() | F.col("dst_spare").isNotNull()).select(
        "src", "dst", "src_mate", "dst_mate",
        F.when(swap, F.col("src_spare")).otherwise(F.col("src_free")).alias("src_free"),
        F.when(clash & ~swap, F.col("dst_spare")).otherwise(F.col("dst_free")).alias("dst_free"),
    )


def disjoint_paths(paths: DataFrame, seed: int, rnd: int) -> DataFrame:
    """Those of ``paths`` that are the strongest at everything they need."""
    needs = F.array_distinct(F.array("src_free", "dst_free", low("src", "src_mate"), low("dst", "dst_mate")))
    strength = random_key(seed, CONTEST, rnd, "src", "dst")
    wins = (
        paths.select("src", "dst", F.explode(needs).alias("need"))
        .groupBy("need").agg(F.max_by("src", strength).alias("src"), F.max_by("dst", strength).alias("dst"))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("wins"))
    )
    return paths.join(wins, ["src", "dst"]).where(F.col("wins") == F.size(needs)).drop("wins")


def edges_to_search(simple: DataFrame, paths: DataFrame, changed: DataFrame) -> DataFrame:
    """``(src, dst)``: all edges that may be the middle of an augmenting path after a
    round that found ``paths`` and gave new partners to ``changed (id)``, a table
    small enough to broadcast."""
    marked = simple.select("src", "dst")
    for end in ("src", "dst"):
        mark = changed.select(F.col("id").alias(end), F.lit(True).alias(f"{end}_changed"))
        marked = marked.join(F.broadcast(mark), end, "left")
    beside = marked.where("src_changed or dst_changed").select("src", "dst")
    kept = paths.select("src", "dst")
    for end in ("src", "dst"):
        kept = kept.join(F.broadcast(changed.withColumnRenamed("id", end)), end, "left_anti")
    return kept.select("src", "dst").unionByName(beside)


def flip(pairs: DataFrame, paths: DataFrame, small: bool = False) -> DataFrame:
    """``pairs`` with the edges of disjoint augmenting ``paths`` swapped, which are
    broadcast if they are known to be ``small``."""
    partners = F.col("src_mate") == F.col("dst")
    dropped = paths.select(F.explode(F.array(low("src", "src_mate"), low("dst", "dst_mate"))).alias("src"))
    outer = [
        paths.select(low(f"{end}_free", f"{end}_mate").alias("src"), high(f"{end}_free", f"{end}_mate").alias("dst"))
        for end in ("src", "dst")
    ]
    kept = pairs.join(F.broadcast(dropped) if small else dropped, "src", "left_anti").select("src", "dst")
    return kept.unionByName(outer[0]).unionByName(outer[1]).unionByName(paths.where(~partners).select("src", "dst"))


def augment_long_paths(
    simple: DataFrame, matching: DataFrame, seed: int = DEFAULT_SEED, hubs: DataFrame | None = None
) -> MatchingRun:
    """Enlarge a maximal ``matching (src, dst)`` of a checkpointed simple graph
    until no augmenting path of three or five edges is left.

    The result has at least three quarters of the pairs of a maximum matching.
    An empty matching, right only for a graph without edges, stays empty.
    """
    spark = simple.sparkSession
    pairs = materialize(matching.select("src", "dst"))
    free_arcs = materialize(hub_join(symmetric_arcs(simple), matched_ids(pairs), "id", ["id"], "left_anti", hubs))
    run, rows = MatchingRun(pairs), F.count(F.lit(1))
    edges, among = simple, None
    while True:
        rnd = len(run.rounds) + 1
        found, seen = materialize_counted(doors(free_arcs, pairs, seed, rnd, among), rows=rows)
        small = fits_broadcast(spark, seen["rows"])
        paths, seen = materialize_counted(paths_between(edges, found, small, hubs), rows=rows)
        if not seen["rows"]:
            run.matching = pairs
            return run
        chosen, flipped = materialize_counted(disjoint_paths(paths, seed, rnd), rows=rows)
        few = fits_broadcast(spark, 6 * flipped["rows"])
        pairs, grown = materialize_counted(flip(pairs, chosen, few), rows=rows)
        covered = chosen.select(F.explode(F.array("src_free", "dst_free")).alias("id"))
        free_arcs = materialize(free_arcs.join(F.broadcast(covered) if few else covered, "id", "left_anti"))
        run.rounds.append(RoundStat("extend", rnd, grown["rows"], seen["rows"]))
        edges, among = simple, None
        if few:
            ends = F.array("src", "dst", "src_mate", "dst_mate", "src_free", "dst_free")
            changed = chosen.select(F.explode(F.array_distinct(ends)).alias("id"))
            edges, seen = materialize_counted(edges_to_search(simple, paths, changed), rows=rows)
            if fits_broadcast(spark, 2 * seen["rows"]):
                among = matched_ids(edges).distinct()
