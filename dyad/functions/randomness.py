"""Seeded randomness as pure functions of (seed, purpose, round, ids).

Every random choice in the library is a 64-bit hash of the seed, a tag
naming the purpose, the round and the vertex ids involved.  Results are
therefore identical under any row order, partitioning or task retry, which
``rand(seed)`` cannot promise.  Choosing "a uniformly random neighbour" is
the arg-max of this hash over the candidates, a fixed-width aggregate that
Spark combines map-side, so hub vertices never gather their neighbour lists.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Purposes of the random draws; each gets an independent stream.
PROPOSE = "propose"        # a vertex picks one neighbour to propose to
COIN = "coin"              # a vertex decides to propose (0) or accept (1)
FREE_PROPOSE = "free"      # a free vertex picks a matched neighbour
MATCHED_ACCEPT = "accept"  # a matched vertex picks one free proposer
COLOUR = "colour"          # colour coding of vertices into two classes
LEFT_PROPOSE = "left"      # bipartite: a left vertex picks a right neighbour
RIGHT_ACCEPT = "right"     # bipartite: a right vertex picks a proposer
SELECT = "select"          # a vertex competes for a place in an independent set
TIE = "tie"                # order among equally close pairs
SLOT = "slot"              # an edge picks time slots to try
CONTEST = "contest"        # edges or paths compete for what they share
MOVE = "move"              # order in which items change their place


def round_salt(seed: int, tag: str, rnd: int) -> int:
    """A signed 64-bit constant for one (seed, purpose, round)."""
    digest = hashlib.blake2b(f"{seed}:{tag}:{rnd}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def random_key(seed: int, tag: str, rnd: int, *cols: Column | str) -> Column:
    """A pseudo-random BIGINT determined by the seed, tag, round and ``cols``."""
    return F.xxhash64(F.lit(round_salt(seed, tag, rnd)), *cols)


def fair_coin(seed: int, tag: str, rnd: int, col: Column | str) -> Column:
    """0 or 1 with probability 1/2 each, independently per id and round."""
    return F.pmod(random_key(seed, tag, rnd, col), F.lit(2)).cast("int")
