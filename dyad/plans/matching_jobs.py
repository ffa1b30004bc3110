"""Matching jobs over the social and order tables.

The flagship, :func:`compute_matching`, pairs up friends so that nobody is in
two pairs: it simplifies the friendship table, runs proposal rounds to a
maximal matching, enlarges it by three-edge augmentations until growth
stalls, writes the pairs as one ``src,dst,1`` text file and returns them.
The other jobs reuse the same steps on other graphs, run single steps for
inspection, or make the flagship restartable.

Every job takes the session and the folder holding the Parquet tables;
outputs go to the given path or, when none is given, to a fresh folder
under the session's work folder (see :func:`dyad.session.work_dir`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators import augment, bipartite, closeness, cover, graph, long_paths, matching
from dyad.operators.claims import verify_claims
from dyad.operators.hubs import hub_ids, hubs_and_vertices
from dyad.session import materialize, materialize_counted, work_dir
from dyad.sources.tables import copurchase_edges, read_table
from dyad.sources.text import read_edges, read_matching, write_matching

TRACE_SCHEMA = "phase string, round int, matching_size bigint, free_vertices bigint"

log = logging.getLogger(__name__)


@dataclass
class MatchingResult:
    """Pairs of a finished matching job and its round-by-round trace."""

    matching: DataFrame
    trace: DataFrame
    vertices: int


def _trace(spark: SparkSession, rounds, vertices: int) -> DataFrame:
    rows = [(r.phase, r.round, r.matching_size, vertices - 2 * r.matching_size) for r in rounds]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def match_edges(
    edges: DataFrame,
    seed: int = DEFAULT_SEED,
    src: str = "src",
    dst: str = "dst",
    augment_rounds: int = 100,
    min_gain: float = 0.02,
    patience: int = 2,
    max_rounds: int = 200,
) -> MatchingResult:
    """Maximal matching plus augmentation of a raw edge table.

    Repeats, orientation and self-loops of the input are removed first; a
    null endpoint fails the job.  Returns canonical pairs ``src < dst``.
    """
    spark = edges.sparkSession
    simple, seen = materialize_counted(graph.simple_edges(edges, src, dst), rows=F.count(F.lit(1)))
    hubs, vertices = hubs_and_vertices(simple)
    first = matching.maximal_matching(simple, seed=seed, max_rounds=max_rounds, edge_count=seen["rows"], hubs=hubs)
    second = augment.augment_matching(
        simple, first.matching, seed=seed, min_gain=min_gain, patience=patience,
        max_rounds=augment_rounds, maximal=True, hubs=hubs,
    )
    for phase, rounds in (("match", first.rounds), ("augment", second.rounds)):
        final = rounds[-1].matching_size if rounds else 0
        log.info("%s phase: %d rounds, matching size %d", phase, len(rounds), final)
    return MatchingResult(second.matching, _trace(spark, first.rounds + second.rounds, vertices), vertices)


def _write_result(result: MatchingResult, path: str) -> None:
    """Write the pairs as text to ``path`` and the rounds as Parquet to ``<path>-rounds``."""
    write_matching(result.matching, path)
    result.trace.coalesce(1).write.mode("overwrite").parquet(f"{path}-rounds")


def _match_and_write(edges: DataFrame, output: str | None, name: str, seed: int, src="src", dst="dst") -> MatchingResult:
    """Match, write the pairs as text to ``output`` and the rounds of both
    phases as Parquet to ``<output>-rounds``."""
    result = match_edges(edges, seed=seed, src=src, dst=dst)
    _write_result(result, (output or work_dir(edges.sparkSession, name)).rstrip("/"))
    return result


def compute_matching(spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The friendship matching job: maximal matching of ``friend_links``
    enlarged by augmentations, written as ``src,dst,1`` text to ``output``."""
    return _match_and_write(read_table(spark, tables, "friend_links"), output, "matching", seed).matching


def nearly_maximum_matching(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Pair up as many friends as practical: a matching without augmenting paths
    of up to five edges, so with at least three quarters of the largest possible
    number of pairs.  Written like the result of :func:`compute_matching`."""
    simple, seen = materialize_counted(_friend_graph(spark, tables), rows=F.count(F.lit(1)))
    hubs, vertices = hubs_and_vertices(simple)
    first = matching.maximal_matching(simple, seed=seed, edge_count=seen["rows"], hubs=hubs)
    second = long_paths.augment_long_paths(simple, first.matching, seed, hubs)
    result = MatchingResult(second.matching, _trace(spark, first.rounds + second.rounds, vertices), vertices)
    _write_result(result, (output or work_dir(spark, "large-matching")).rstrip("/"))
    return result.matching


def matching_certificate(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Prove how many pairs any matching of the friendship graph can have:
    ``(id, weight)``, whose total is that bound.  Writes the total beside the
    size of a computed maximal matching to ``output`` as Parquet."""
    simple = materialize(_friend_graph(spark, tables))
    weights = cover.fractional_cover(simple, seed=seed)
    size = matching.maximal_matching(simple, seed=seed).size()
    report = weights.agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("total_weight")).withColumn(
        "matching_size", F.lit(size).cast("bigint")
    )
    report.write.mode("overwrite").parquet(output or work_dir(spark, "certificate"))
    return weights


def matching_trace(spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Round-by-round convergence of the friendship matching job:
    ``(phase, round, matching_size, free_vertices)``."""
    return _match_and_write(read_table(spark, tables, "friend_links"), output, "matching", seed).trace


def match_follow_graph(spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Matching of the follower graph read as undirected, enlarged by augmentation."""
    follows = read_table(spark, tables, "follow_edges")
    return _match_and_write(follows, output, "follow-matching", seed, "follower", "followee").matching


class VerificationError(RuntimeError):
    """Raised when a computed matching fails its own verification."""


def match_and_verify(spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Compute the friendship matching, write it and verify it against the raw
    table by the claim rules in the same run; fails unless it is a valid
    maximal matching.  Returns ``(valid, reason, size, maximal, free_vertices)``."""
    links = read_table(spark, tables, "friend_links")
    result = _match_and_write(links, output, "matching", seed)
    as_claim = result.matching.select(F.lit(1).alias("claim_id"), "src", "dst")
    simple = materialize(graph.simple_edges(links))
    verdict = materialize(
        verify_claims(as_claim, links, simple, hub_ids(simple)).select(
            "valid", "reason", "size", "maximal",
            (F.lit(result.vertices) - 2 * F.col("size")).alias("free_vertices"),
        )
    )
    if verdict.isEmpty():
        # An empty matching is valid, and maximal exactly when the graph has no edge.
        verdict = spark.createDataFrame(
            [(True, "ok", 0, result.vertices == 0, result.vertices)],
            "valid boolean, reason string, size bigint, maximal boolean, free_vertices bigint",
        )
    row = verdict.first()
    if not (row["valid"] and row["maximal"]):
        raise VerificationError(f"computed matching failed verification: {row['reason']}, maximal={row['maximal']}")
    return verdict


def match_edge_files(
    spark: SparkSession, edge_files: str, output: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """From edge-list text to a matching file: read ``src,dst`` lines, match,
    write, and return the pairs as read back from the written file.

    Fails when that file has a malformed line, lacks pairs, or is not a
    maximal matching of the graph.
    """
    edges = read_edges(spark, edge_files)
    path = output or work_dir(spark, "matching")
    result = _match_and_write(edges, path, "matching", seed)
    size = result.trace.agg(F.max("matching_size")).first()[0] or 0
    return checked_matching_file(spark, path, edges, size)


def checked_matching_file(spark: SparkSession, path: str, edges: DataFrame, size: int) -> DataFrame:
    """The pairs ``(src, dst)`` of a matching file; raises unless they are
    ``size`` pairs that form a maximal matching of ``edges``."""
    claim, simple = materialize(read_matching(spark, path)), materialize(graph.simple_edges(edges))
    verdict = verify_claims(claim, edges, simple, hub_ids(simple)).first()
    if verdict is None:
        # No pairs at all: right only for a graph without edges.
        if size or not simple.isEmpty():
            raise VerificationError(f"{path} holds no pairs")
    elif verdict["size"] != size:
        raise VerificationError(f"{path} holds {verdict['size']} pairs instead of {size}")
    elif not (verdict["valid"] and verdict["maximal"]):
        raise VerificationError(f"{path} failed verification: {verdict['reason']}, maximal={verdict['maximal']}")
    return claim.select("src", "dst")


def pair_closest_friends(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pair up friends, those with the most friends in common first."""
    return closeness.match_closest(_friend_graph(spark, tables), seed)


def pair_bulk_parts(spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pair parts bought together in bulk (quantity above 40 on both lines),
    each part at most once: matching of the bulk co-purchase graph."""
    edges = copurchase_edges(read_table(spark, tables, "lineitem"), min_quantity=40)
    return _match_and_write(edges, output, "bulk-parts", seed).matching


def pair_all_copurchased_parts(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pair parts ever ordered together, each at most once: a maximal
    matching of the dense co-purchase graph."""
    edges = copurchase_edges(read_table(spark, tables, "lineitem"))
    return matching.maximal_matching(edges, seed=seed).matching


def assign_parts_to_suppliers(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign parts to suppliers carrying them, each at most once, leaving no
    assignable pair unused (a maximal bipartite matching)."""
    items = read_table(spark, tables, "lineitem").select("l_partkey", "l_suppkey")
    return bipartite.bipartite_maximal_matching(items, "l_partkey", "l_suppkey", seed=seed)


def match_followers_to_creators(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Pair each followed user with at most one distinct follower, each
    follower used at most once (a maximal bipartite matching of follows)."""
    follows = read_table(spark, tables, "follow_edges").where(F.col("follower") != F.col("followee"))
    return bipartite.bipartite_maximal_matching(follows, "follower", "followee", seed=seed)


def _friend_graph(spark: SparkSession, tables: str) -> DataFrame:
    return graph.simple_edges(read_table(spark, tables, "friend_links"))


def flip_coins(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """Each user of the friendship graph with a fair coin for one round."""
    ids = graph.symmetric_arcs(_friend_graph(spark, tables)).select("id").distinct()
    return matching.flip_coins(ids, seed, rnd)


def random_neighbor(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """Each user's uniformly random friend: the proposal step."""
    return matching.random_neighbor(_friend_graph(spark, tables), seed, rnd)


def accept_proposals(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """One round of proposals resolved: each coin-1 user accepts the largest
    coin-0 friend that picked it."""
    proposals = matching.random_neighbor(_friend_graph(spark, tables), seed, rnd)
    return matching.accept_proposals(proposals, seed, rnd)


def two_round_matching(simple: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A cheap partial matching: two propose-accept-retire rounds from empty."""
    pairs = simple.select("src", "dst").where(F.lit(False))
    residual = materialize(simple)
    hubs = hub_ids(residual)
    for rnd in (1, 2):
        new = materialize(matching.round_pairs(residual, seed, rnd))
        pairs = pairs.unionByName(new)
        residual = materialize(matching.retire(residual, new, hubs=hubs))
    return pairs


def matching_round(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The friendship matching after two proposal rounds."""
    return two_round_matching(_friend_graph(spark, tables), seed)


def maximal_matching(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, max_rounds: int = 200) -> DataFrame:
    """Proposal rounds until no friendship has two unmatched users."""
    return matching.maximal_matching(_friend_graph(spark, tables), seed=seed, max_rounds=max_rounds).matching


def matching_bounds(spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """How far the friendship matching may be from a maximum matching.

    One row: ``size`` of the computed matching, ``vertices`` of the simple
    graph, the upper bounds on any matching (``2 * size``, as the computed
    matching is maximal, and half the vertices) with their minimum, and the
    three-edge augmenting paths still present (``remaining_paths``, counted
    by ordered choice of free ends) at ``pairs_with_paths`` matched pairs.
    No remaining path means the matching is within 2/3 of the maximum.
    """
    links = read_table(spark, tables, "friend_links")
    result = _match_and_write(links, output, "matching", seed)
    simple = materialize(graph.simple_edges(links))
    left = augment.remaining_augmenting_paths(simple, result.matching).agg(
        F.count(F.lit(1)).alias("pairs_with_paths"),
        F.coalesce(F.sum("paths"), F.lit(0)).cast("bigint").alias("remaining_paths"),
    )
    size = result.trace.agg(F.max("matching_size")).first()[0] or 0
    bound_pairs = F.lit(2 * size).cast("bigint")
    bound_vertices = F.lit(result.vertices // 2).cast("bigint")
    return left.select(
        F.lit(size).cast("bigint").alias("size"),
        F.lit(result.vertices).cast("bigint").alias("vertices"),
        bound_pairs.alias("bound_maximal"),
        bound_vertices.alias("bound_vertices"),
        F.least(bound_pairs, bound_vertices).alias("upper_bound"),
        "pairs_with_paths",
        "remaining_paths",
    )
