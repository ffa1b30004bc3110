"""Generic graph operators against hand-computed results."""

from __future__ import annotations

from pyspark.sql import functions as F

from dyad.operators import graph

EDGES = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 3), (5, 5)]


def test_triplets_attach_both_ends(spark):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    verts = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id bigint, name string, w int")
    rows = {(r.src, r.dst): (r.src_attr, r.dst_attr) for r in graph.triplets(edges, verts).collect()}
    assert rows[(1, 2)] == (("a", 10), ("b", 20))
    assert rows[(3, 4)][1] is None and rows[(5, 5)] == (None, None)
    assert graph.triplets(edges, verts).count() == len(EDGES)


def test_aggregate_neighbors(spark):
    simple = graph.simple_edges(spark.createDataFrame(EDGES, "src bigint, dst bigint"))
    verts = spark.createDataFrame([(1, True), (2, False), (3, True), (4, True)], "id bigint, flag boolean")
    out = {
        r.id: (r.all_flag, r.best)
        for r in graph.aggregate_neighbors(
            simple, verts, F.bool_and("nbr_flag").alias("all_flag"), F.max("nbr").alias("best")
        ).collect()
    }
    assert out == {1: (False, 3), 2: (True, 3), 3: (False, 4), 4: (True, 3)}
    only_big = graph.aggregate_neighbors(simple, None, F.count(F.lit(1)).alias("n"), where=F.col("nbr") > 2)
    assert sorted(tuple(r) for r in only_big.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1)]


def test_matched_pairs(spark):
    labelled = spark.createDataFrame([(1, 2, True), (2, 3, False)], "src bigint, dst bigint, matched boolean")
    assert [tuple(r) for r in graph.matched_pairs(labelled).collect()] == [(1, 2)]


def test_triplets_same_with_hub_split(spark):
    from dyad.operators.hubs import hub_ids

    edges = spark.createDataFrame([(0, i) for i in range(1, 30)] + EDGES, "src bigint, dst bigint")
    verts = spark.createDataFrame([(i, i * 10) for i in range(0, 20)], "id bigint, w int")
    plain = sorted(map(str, graph.triplets(edges, verts).collect()))
    spark.conf.set("dyad.hub.minDegree", "3")
    try:
        hubs = hub_ids(graph.simple_edges(edges))
        assert hubs is not None and hubs.count() >= 1
        split = sorted(map(str, graph.triplets(edges, verts, hubs).collect()))
    finally:
        spark.conf.unset("dyad.hub.minDegree")
    assert plain == split
