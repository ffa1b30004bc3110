"""Maximal matching of a bipartite graph whose two sides keep their own ids.

Allowed pairs are ``(left, right)`` rows; the two sides are separate, so an
id may occur once on each side.  Each round every unmatched left vertex
proposes to a random unmatched right neighbour and every right vertex that
received proposals accepts one at random.  Left vertices propose once and
right vertices accept once, so a round never conflicts, and every right
vertex with a proposal is matched, so each round makes progress.  Rounds run
until no allowed pair has two unmatched ends: a maximal matching.  A popular
right vertex (a celebrity followed by many) costs one map-side-combined
aggregate row per task, never a gathered list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED, LEFT_PROPOSE, RIGHT_ACCEPT, random_key
from dyad.operators.hubs import heaviest, hub_join
from dyad.operators.matching import RoundLimitError
from dyad.session import fits_broadcast, materialize_counted


def bipartite_round(pairs: DataFrame, left: str, right: str, seed: int, rnd: int) -> DataFrame:
    """The pairs ``(left, right)`` accepted in one round."""
    proposals = pairs.groupBy(left).agg(
        F.max_by(right, random_key(seed, LEFT_PROPOSE, rnd, left, right)).alias(right)
    )
    return proposals.groupBy(right).agg(
        F.max_by(left, random_key(seed, RIGHT_ACCEPT, rnd, right, left)).alias(left)
    ).select(left, right)


def bipartite_maximal_matching(
    pairs: DataFrame, left: str, right: str, seed: int = DEFAULT_SEED, max_rounds: int = 200
) -> DataFrame:
    """A maximal matching of the allowed ``(left, right)`` pairs (nulls dropped).

    Matched ids leave the residual pairs by anti-joins that broadcast the
    round's new pairs when their counted size allows; otherwise the rows of
    popular right-side ids are spread over many tasks.
    """
    spark = pairs.sparkSession
    residual, seen = materialize_counted(
        pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left, right).distinct(),
        rows=F.count(F.lit(1)),
    )
    remaining = seen["rows"]
    hot = None
    parts = []
    rnd = 0
    while remaining > 0:
        rnd += 1
        if rnd > max_rounds:
            raise RoundLimitError(f"bipartite matching not maximal after {max_rounds} rounds")
        new, seen = materialize_counted(bipartite_round(residual, left, right, seed, rnd), rows=F.count(F.lit(1)))
        if fits_broadcast(spark, seen["rows"]):
            kept = residual.join(F.broadcast(new.select(left)), left, "left_anti")
            kept = kept.join(F.broadcast(new.select(right)), right, "left_anti")
        else:
            if hot is None:
                hot = heaviest(residual.groupBy(F.col(right).alias("id")).agg(F.count(F.lit(1)).alias("degree")))
            kept = residual.join(new.select(left), left, "left_anti")
            kept = hub_join(kept, new.select(right), right, [right], "left_anti", hot)
        residual, seen = materialize_counted(kept.select(left, right), rows=F.count(F.lit(1)))
        remaining = seen["rows"]
        parts.append(new)
    out = pairs.select(left, right).where(F.lit(False))
    for part in parts:
        out = out.unionByName(part)
    return out
