"""Bipartite matchings keep their two sides apart and are maximal."""

from __future__ import annotations

from dyad.operators.bipartite import bipartite_maximal_matching


def test_sides_apart_and_maximal(spark):
    allowed = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 3), (4, 3), (5, 9), (5, 9), (None, 4)]
    df = spark.createDataFrame(allowed, "l long, r long")
    out = [tuple(r) for r in bipartite_maximal_matching(df, "l", "r").collect()]
    lefts = [a for a, _ in out]
    rights = [b for _, b in out]
    assert len(lefts) == len(set(lefts)) and len(rights) == len(set(rights))
    pairs = {p for p in allowed if None not in p}
    assert set(out) <= pairs
    for a, b in pairs:
        assert a in lefts or b in rights


def test_celebrity_matched_once(spark):
    df = spark.createDataFrame([(i, 0) for i in range(1, 300)] + [(1, 5)], "follower long, followee long")
    out = [tuple(r) for r in bipartite_maximal_matching(df, "follower", "followee").collect()]
    assert sum(1 for _, b in out if b == 0) == 1
    assert len(out) == 2


def test_shuffled_path_matches_broadcast_path(spark):
    rows = [(i % 37, (i * 7) % 11) for i in range(400)] + [(i, 3) for i in range(50, 90)]
    df = spark.createDataFrame(rows, "l long, r long")
    plain = sorted(tuple(r) for r in bipartite_maximal_matching(df, "l", "r").collect())
    spark.conf.set("dyad.broadcast.maxRows", "0")
    try:
        forced = sorted(tuple(r) for r in bipartite_maximal_matching(df, "l", "r").collect())
    finally:
        spark.conf.unset("dyad.broadcast.maxRows")
    assert plain == forced
