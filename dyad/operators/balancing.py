"""Assigning items to allowed places so that the places are evenly loaded.

Every item starts at a random place that may hold it.  Then items move, many at
once, to their least loaded place while that evens out the two loads.  Moves of
one round are accepted as if they happened one after another in a random order:
an item moves only if its old place, less all items that leave before it, still
holds two more than the new one with all that arrive before it.  So every
accepted move lowers the sum of squared loads, the first one in the order is
always accepted, and the rounds end when no single move helps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED, LEFT_PROPOSE, MOVE, random_key
from dyad.operators.hubs import heaviest, hub_join
from dyad.session import materialize, materialize_counted

# The queue at one place is ranked in this many separate stretches.
STRETCHES = 1024


def queue_positions(moves: DataFrame, place: str, name: str) -> DataFrame:
    """``moves`` with the position (from 1) of each row among those of the same
    ``place`` in ascending ``turn``.

    The queue of a popular place is cut into stretches of ``turn`` that are
    ranked apart; each starts after the counted rows of the earlier ones.
    """
    stretch = F.shiftrightunsigned(F.col("turn").bitwiseXOR(F.lit(-(2**63))), 54)
    moves = moves.withColumn("stretch", stretch)
    earlier = Window.partitionBy(place).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = moves.groupBy(place, "stretch").agg(F.count(F.lit(1)).alias("rows")).select(
        place, "stretch", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy(place, "stretch").orderBy("turn", "item"))
    return (
        moves.withColumn("within", within).join(starts, [place, "stretch"])
        .withColumn(name, F.col("start") + F.col("within")).drop("start", "within", "stretch")
    )


def accepted_moves(options: DataFrame, choice: DataFrame, hot: DataFrame | None, seed: int, rnd: int) -> DataFrame:
    """``(item, target)`` of the items that move in this round."""
    loads = materialize(choice.groupBy("place").agg(F.count(F.lit(1)).alias("load")))
    priced = hub_join(options, loads.withColumnRenamed("place", "id"), "id", ["id"], "left", hot).select(
        "item", "id", F.coalesce("load", F.lit(0)).alias("load")
    )
    # Loads first, then a random order among equally loaded places.
    mixed = F.pmod(random_key(seed, MOVE, rnd, "item", "id"), F.lit(2**20))
    best = priced.groupBy("item").agg(
        F.min_by("id", F.col("load") * 2**20 + mixed).alias("target"), F.min("load").alias("target_load")
    )
    current = hub_join(
        choice.withColumnRenamed("place", "id"), loads.withColumnRenamed("place", "id"), "id", ["id"], "inner", hot
    ).withColumnRenamed("id", "place")
    wishes = materialize(
        current.join(best, "item").where(F.col("load") >= F.col("target_load") + 2)
        .withColumn("turn", random_key(seed, MOVE, rnd, "item"))
    )
    queued = queue_positions(queue_positions(wishes, "place", "leaving"), "target", "arriving")
    return queued.where(
        F.col("load") - F.col("leaving") >= F.col("target_load") + F.col("arriving")
    ).select("item", "target")


def balanced_assignment(pairs: DataFrame, item: str, place: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(item, place)``: one allowed place for every item of ``pairs``, such
    that moving any single item to another of its places would not even out
    the loads.  Rows with a null are ignored and repeats count once."""
    options = materialize(
        pairs.where(F.col(item).isNotNull() & F.col(place).isNotNull())
        .select(F.col(item).alias("item"), F.col(place).alias("id")).distinct()
    )
    hot = heaviest(options.groupBy("id").agg(F.count(F.lit(1)).alias("degree")))
    choice = materialize(
        options.groupBy("item").agg(F.max_by("id", random_key(seed, LEFT_PROPOSE, 0, "item", "id")).alias("place"))
    )
    rnd = 0
    while True:
        rnd += 1
        moves, seen = materialize_counted(accepted_moves(options, choice, hot, seed, rnd), rows=F.count(F.lit(1)))
        if not seen["rows"]:
            return choice.select(F.col("item").alias(item), F.col("place").alias(place))
        choice = materialize(
            choice.join(moves, "item", "left").select("item", F.coalesce("target", "place").alias("place"))
        )
