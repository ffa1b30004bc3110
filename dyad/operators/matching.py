"""Maximal matching by randomized proposals (Israeli and Itai, 1986).

One round on the *residual* graph (simple edges whose two ends are both
still unmatched):

1. every vertex flips a fair coin; coin 0 may propose, coin 1 may accept;
2. every vertex picks one neighbour uniformly at random as its target;
3. a coin-1 vertex accepts the largest coin-0 vertex that targeted it;
4. accepted pairs join the matching and their ends retire.

A round is conflict-free: a vertex has one coin, a proposer one target and a
receiver accepts one proposer.  Rounds repeat until the residual graph is
empty, so the result is maximal; degree-1 vertices and unlucky rounds never
end it early.  The expected number of rounds is O(log n).

Each round is two map-side-combined aggregations and two anti-joins against
the newly matched ids; the loop carries only the shrinking residual and cuts
its lineage with a checkpoint per round.  ``keys`` columns run independent
matchings per group (for example one per uploaded file) in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.edges import high, low
from dyad.functions.randomness import COIN, DEFAULT_SEED, PROPOSE, fair_coin, random_key
from dyad.operators.graph import symmetric_arcs
from dyad.operators.hubs import hub_ids, hub_join
from dyad.session import fits_broadcast, materialize_counted

MATCHING_COLUMNS = ("src", "dst")


def flip_coins(vertices: DataFrame, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """``(id, coin)``: 0 may propose, 1 may accept."""
    return vertices.select("id", fair_coin(seed, COIN, rnd, "id").alias("coin"))


def random_neighbor(simple: DataFrame, seed: int = DEFAULT_SEED, rnd: int = 1, keys: Sequence[str] = ()) -> DataFrame:
    """``(id, target)``: each vertex's uniformly random neighbour.

    The arg-max of a per-(round, id, neighbour) hash; repeated input rows
    were removed by the simple graph, so they carry no extra weight.
    """
    arcs = symmetric_arcs(simple, keys)
    return arcs.groupBy(*keys, "id").agg(
        F.max_by("nbr", random_key(seed, PROPOSE, rnd, "id", "nbr")).alias("target")
    )


def accept_proposals(
    proposals: DataFrame, seed: int = DEFAULT_SEED, rnd: int = 1, keys: Sequence[str] = ()
) -> DataFrame:
    """``(id, proposer, proposers)`` for every coin-1 vertex targeted by a coin-0 one.

    The receiver takes the largest eligible proposer id in signed order;
    ``proposers`` counts the eligible ones.
    """
    eligible = proposals.where(
        (fair_coin(seed, COIN, rnd, "id") == 0) & (fair_coin(seed, COIN, rnd, "target") == 1)
    )
    return eligible.groupBy(*keys, F.col("target").alias("id")).agg(
        F.max("id").alias("proposer"), F.count(F.lit(1)).alias("proposers")
    )


def round_pairs(
    residual: DataFrame, seed: int, rnd: int, keys: Sequence[str] = (), lone_pairs: bool = False
) -> DataFrame:
    """The pairs accepted in one proposal round on ``residual``.

    Equal to :func:`accept_proposals` over :func:`random_neighbor`: every
    vertex's target is an arg-max over its arcs, and each coin-1 receiver
    takes its largest coin-0 proposer.  Proposals and receivers meet in one
    aggregation keyed by the receiver.

    With ``lone_pairs`` the round also pairs every *isolated* residual edge
    (both ends without another residual neighbour) whose two coins agree, so
    that the coin rule cannot pair it.  Such an edge is a component of its
    own, so the extra pairs never conflict; the rule only spares the sparse
    last rounds their coin tosses.
    """
    def coin(c):
        return fair_coin(seed, COIN, rnd, c)

    arcs = symmetric_arcs(residual, keys)
    if not lone_pairs:
        arcs = arcs.where(coin("id") == 0)
    per_vertex = arcs.groupBy(*keys, "id").agg(
        F.max_by("nbr", random_key(seed, PROPOSE, rnd, "id", "nbr")).alias("target"),
        F.count(F.lit(1)).alias("degree"),
    )
    no_id = F.lit(None).cast("bigint")
    offers = per_vertex.where((coin("id") == 0) | (F.col("degree") == 1)).select(
        *keys,
        F.col("target").alias("receiver"),
        F.col("id").alias("proposer"),
        F.col("degree").alias("proposer_degree"),
        no_id.alias("own_degree"),
    )
    rows = offers
    if lone_pairs:
        selves = per_vertex.where(F.col("degree") == 1).select(
            *keys, F.col("id").alias("receiver"), no_id.alias("proposer"), no_id.alias("proposer_degree"),
            F.col("degree").alias("own_degree"),
        )
        rows = offers.unionByName(selves)
    eligible = (coin("proposer") == 0) & (coin("receiver") == 1)
    decided = rows.groupBy(*keys, "receiver").agg(
        F.max(F.when(eligible, F.col("proposer"))).alias("accepted"),
        F.max("own_degree").alias("own_degree"),
        F.max(F.when(F.col("proposer_degree") == 1, F.col("proposer"))).alias("lone"),
    )
    lone = (
        (F.col("own_degree") == 1)
        & (F.col("receiver") < F.col("lone"))
        & (coin("receiver") == coin("lone"))
    )
    partner = F.coalesce(F.col("accepted"), F.when(lone, F.col("lone"))) if lone_pairs else F.col("accepted")
    pairs = decided.select(*keys, "receiver", partner.alias("partner")).where(F.col("partner").isNotNull())
    return pairs.select(*keys, low("receiver", "partner").alias("src"), high("receiver", "partner").alias("dst"))


def crossing_pairs(residual: DataFrame, seed: int, rnd: int, keys: Sequence[str] = ()) -> DataFrame:
    """The pairs of a round in which each proposer picks only among neighbours
    that may accept.

    Reads one arc for every edge whose ends have different coins and none for
    the others, about a quarter of the arcs of :func:`round_pairs`, and pairs
    more vertices.  For rounds on a large residual.
    """
    src_proposes = fair_coin(seed, COIN, rnd, "src") == 0
    crossing = residual.where(fair_coin(seed, COIN, rnd, "src") != fair_coin(seed, COIN, rnd, "dst")).select(
        *keys,
        F.when(src_proposes, F.col("src")).otherwise(F.col("dst")).alias("id"),
        F.when(src_proposes, F.col("dst")).otherwise(F.col("src")).alias("nbr"),
    )
    proposals = crossing.groupBy(*keys, "id").agg(
        F.max_by("nbr", random_key(seed, PROPOSE, rnd, "id", "nbr")).alias("target")
    )
    accepted = proposals.groupBy(*keys, "target").agg(F.max("id").alias("id"))
    return accepted.select(*keys, low("target", "id").alias("src"), high("target", "id").alias("dst"))


def matched_ids(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(id)`` of both ends of every pair."""
    return pairs.select(*keys, F.col("src").alias("id")).unionByName(pairs.select(*keys, F.col("dst").alias("id")))


def retire(
    residual: DataFrame,
    pairs: DataFrame,
    keys: Sequence[str] = (),
    pair_count: int | None = None,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Drop residual edges with an end in ``pairs``, given their exact
    number if known; see :func:`without_vertices`."""
    ids = None if pair_count is None else 2 * pair_count
    return without_vertices(residual, matched_ids(pairs, keys), keys, ids, hubs)


def without_vertices(
    edges: DataFrame,
    vertices: DataFrame,
    keys: Sequence[str] = (),
    vertex_count: int | None = None,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """``edges``, with all their columns, that have no end in ``vertices (id)``.

    With ``vertex_count`` (exact or an upper bound) known and small, the ids
    are broadcast, so the edges are filtered where they lie.  Otherwise both
    anti-joins shuffle, with the edges at ``hubs`` spread over many tasks.
    """
    small = vertex_count is not None and fits_broadcast(edges.sparkSession, vertex_count)
    kept = edges
    for end in ("src", "dst"):
        ids = vertices.withColumnRenamed("id", end)
        if small:
            kept = kept.join(F.broadcast(ids), [*keys, end], "left_anti")
        else:
            kept = hub_join(kept, ids, end, [*keys, end], "left_anti", hubs, keys)
    return kept.select(*edges.columns)


def matching_round(
    residual: DataFrame, matching: DataFrame, seed: int, rnd: int, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """One propose-accept-retire step: ``(matching plus new pairs, new residual)``."""
    new = round_pairs(residual, seed, rnd, keys)
    return matching.unionByName(new), retire(residual, new, keys)


@dataclass
class RoundStat:
    phase: str
    round: int
    matching_size: int
    residual_edges: int


@dataclass
class MatchingRun:
    """The outcome of an iterative matching job: the pairs and per-round counts."""

    matching: DataFrame
    rounds: list[RoundStat] = field(default_factory=list)

    def size(self) -> int:
        return self.rounds[-1].matching_size if self.rounds else 0


class RoundLimitError(RuntimeError):
    """Raised when a matching is not maximal after the allowed rounds."""


def maximal_matching(
    simple: DataFrame,
    seed: int = DEFAULT_SEED,
    max_rounds: int = 200,
    keys: Sequence[str] = (),
    on_round=None,
    start_round: int = 1,
    start_pairs: DataFrame | None = None,
    persist=None,
    edge_count: int | None = None,
    hubs: DataFrame | None | str = "find",
) -> MatchingRun:
    """Repeat proposal rounds until no simple edge has two unmatched ends.

    ``simple`` must be a simple graph (``src < dst``, no repeats).  Raises
    :class:`RoundLimitError` when ``max_rounds`` pass without reaching a
    maximal matching.  ``on_round(round, new_pairs, residual)`` is called
    after each checkpointed round (used to persist progress);
    ``start_round`` and ``start_pairs`` resume a run from saved state, with
    ``simple`` then being the saved residual.  ``persist(df, name)`` cuts the
    lineage of each round's tables and returns them with their row count;
    it defaults to a reliable checkpoint that counts while it writes.  Pass
    ``edge_count`` when ``simple`` is a checkpointed table with that many
    rows, which then is not written again.  ``hubs`` of the graph are found when
    needed unless passed in (``None`` for none).

    While the residual is too large for its ids to be broadcast, the rounds are
    those of :func:`crossing_pairs`.
    """
    fused = persist is None
    persist = persist or (lambda df, name: materialize_counted(df, rows=F.count(F.lit(1))))
    residual, remaining = simple.select(*keys, "src", "dst"), edge_count
    if remaining is None:
        residual, seen = persist(residual, "start")
        remaining = seen["rows"]
    parts: list[DataFrame] = [] if start_pairs is None else [start_pairs]
    size = 0 if start_pairs is None else start_pairs.count()
    run = MatchingRun(matching=None)
    rnd = start_round - 1
    while remaining > 0:
        rnd += 1
        if rnd - start_round + 1 > max_rounds:
            raise RoundLimitError(f"matching not maximal after {max_rounds} rounds")
        small = fits_broadcast(residual.sparkSession, 2 * remaining)
        if fused and small:
            # A round pairs at most as many vertices as the residual has
            # edges, so the new ids are known to fit a broadcast before the
            # round runs: pairs and residual are then written in one job.
            new, residual, added, remaining = _fused_round(residual, seed, rnd, keys, remaining)
        else:
            found = round_pairs(residual, seed, rnd, keys, lone_pairs=True) if small else crossing_pairs(residual, seed, rnd, keys)
            new, seen = persist(found, f"match/{rnd}/pairs")
            added = seen["rows"]
            if isinstance(hubs, str) and not fits_broadcast(residual.sparkSession, 2 * added):
                hubs = hub_ids(residual, keys)
            known = None if isinstance(hubs, str) else hubs
            residual, seen = persist(retire(residual, new, keys, added, known), f"match/{rnd}/residual")
            remaining = seen["rows"]
        size += added
        parts.append(new)
        run.rounds.append(RoundStat("match", rnd, size, remaining))
        if on_round is not None:
            on_round(rnd, new, residual)
    run.matching = union_all(parts, simple, keys)
    return run


def _fused_round(residual: DataFrame, seed: int, rnd: int, keys: Sequence[str], edges: int):
    """One round whose pairs and new residual are checkpointed together.

    The pairs feed both the output rows and the broadcast anti-joins; Spark
    reuses their shuffles within the one job.
    """
    new = round_pairs(residual, seed, rnd, keys, lone_pairs=True)
    kept = retire(residual, new, keys, pair_count=edges)
    tagged = new.withColumn("pair", F.lit(True)).unionByName(kept.withColumn("pair", F.lit(False)))
    state, seen = materialize_counted(
        tagged,
        pairs=F.count(F.when(F.col("pair"), True)),
        edges=F.count(F.when(~F.col("pair"), True)),
    )
    pairs = state.where(F.col("pair")).drop("pair")
    rest = state.where(~F.col("pair")).drop("pair")
    return pairs, rest, seen["pairs"], seen["edges"]


def union_all(
    parts: list[DataFrame], like: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] = MATCHING_COLUMNS
) -> DataFrame:
    """Union of pair tables; an empty table shaped like ``like`` when there are none."""
    cols = [*keys, *columns]
    if not parts:
        return like.select(*cols).where(F.lit(False))
    out = parts[0].select(*cols)
    for part in parts[1:]:
        out = out.unionByName(part.select(*cols))
    return out
