"""A maximal matching that follows a growing and shrinking friendship graph.

Each batch of uploads adds pairs to the graph and may withdraw others.  Matched
pairs that are still friends stay.  Only two kinds of friendships can have lost
or never had a matched end: new ones, and those of users whose own match was
withdrawn.  Proposal rounds on these alone make the matching maximal again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators.hubs import hub_ids, hub_join
from dyad.operators.matching import maximal_matching
from dyad.session import fits_broadcast, materialize_counted
from dyad.streaming.uploads import PAIR, PAIR_SCHEMA, Follower
from dyad.streaming.versions import VersionedTable


def matching_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{state_dir.rstrip('/')}/matching", PAIR, PAIR_SCHEMA)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(*PAIR)).alias("id")).distinct()


def _touching(pairs: DataFrame, ids: DataFrame, count: int, how: str) -> DataFrame:
    """The pairs with an end among ``count`` ids (``left_semi``), or with none
    (``left_anti``)."""
    small = fits_broadcast(pairs.sparkSession, count)
    hubs = None if small else hub_ids(pairs)

    def join(rows: DataFrame, end: str, how: str) -> DataFrame:
        side = ids.withColumnRenamed("id", end)
        return rows.join(F.broadcast(side), end, how) if small else hub_join(rows, side, end, [end], how, hubs)

    if how == "left_anti":
        return join(join(pairs, "src", how), "dst", how).select(*PAIR)
    return join(pairs, "src", how).select(*PAIR).unionByName(join(pairs, "dst", how).select(*PAIR)).distinct()


def repair_matching(edges: DataFrame, matching: DataFrame, changes: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """The pairs that a matching loses and those it gains when its graph changes.

    ``matching`` was maximal before the ``changes (src, dst, added)`` that led to
    the simple graph ``edges``.  Without the lost pairs and with the gained ones
    it is maximal again.
    """
    rows = F.count(F.lit(1))
    added, removed = (changes.where(F.col("added") == kind).select(*PAIR) for kind in (True, False))
    lost, seen = materialize_counted(matching.join(removed, list(PAIR), "left_semi").select(*PAIR), rows=rows)
    open_pairs = added
    if seen["rows"]:
        open_pairs = added.unionByName(_touching(edges, _ends(lost), 2 * seen["rows"], "left_semi")).distinct()
    open_pairs, _ = materialize_counted(open_pairs, rows=rows)
    covered = _ends(matching.join(lost, list(PAIR), "left_anti")).join(_ends(open_pairs), "id", "left_semi")
    covered, seen = materialize_counted(covered, rows=rows)
    return lost, maximal_matching(_touching(open_pairs, covered, seen["rows"], "left_anti"), seed=seed).matching


def keep_matching(spark: SparkSession, state_dir: str) -> Follower:
    """A follower of the upload stream that publishes a maximal matching of the
    accepted files after every batch, see :func:`read_matching`."""
    matching = matching_table(spark, state_dir)

    def follow(edges: VersionedTable, changes: DataFrame, batch_id: int) -> None:
        lost, gained = repair_matching(edges.read(batch_id + 1), matching.read(batch_id), changes)
        changed = matching.buckets_of(lost.unionByName(gained), batch_id)
        kept = matching.read(batch_id, changed).join(lost, list(PAIR), "left_anti")
        matching.publish(batch_id, kept.unionByName(gained), changed)

    return follow


def read_matching(spark: SparkSession, state_dir: str) -> DataFrame:
    """The matching ``(src, dst)`` as last published by the stream."""
    return matching_table(spark, state_dir).read()
