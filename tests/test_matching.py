"""Maximal matching and augmentation on hand-made graphs and random ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from dyad.operators import graph, matching
from dyad.plans.matching_jobs import match_edges
from tests.laws import assert_maximal, assert_valid_matching, maximum_matching_size

EDGE_SCHEMA = "src bigint, dst bigint"


def edges_df(spark, edges):
    return spark.createDataFrame(edges, EDGE_SCHEMA)


def pairs_of(df):
    return sorted((r["src"], r["dst"]) for r in df.collect())


def run(spark, edges, seed=42):
    result = match_edges(edges_df(spark, edges), seed=seed)
    return pairs_of(result.matching), result


def test_empty_graph_ends_with_no_rows(spark):
    pairs, result = run(spark, [])
    assert pairs == []
    trace = result.trace.collect()
    assert [r["phase"] for r in trace] == ["augment", "augment"]


def test_single_edge(spark):
    assert run(spark, [(1, 2)])[0] == [(1, 2)]


def test_disjoint_edges_all_matched(spark):
    edges = [(2 * i, 2 * i + 1) for i in range(100)]
    first = matching.maximal_matching(graph.simple_edges(edges_df(spark, edges)))
    assert len(pairs_of(first.matching)) == 100


def test_star_gives_one_edge(spark):
    pairs, _ = run(spark, [(0, i) for i in range(1, 51)])
    assert len(pairs) == 1 and pairs[0][0] == 0


def test_dirty_rows_give_one_pair(spark):
    assert run(spark, [(1, 2), (2, 1), (1, 2), (3, 3)])[0] == [(1, 2)]


def test_extreme_ids_are_ordinary(spark):
    edges = [(-1, 0), (-1, 5), (-3, -2), (-(2**63), 2**63 - 1)]
    pairs, _ = run(spark, edges)
    assert len(pairs) == 3
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)


def test_null_endpoint_fails(spark):
    with pytest.raises(Exception, match="null edge endpoint"):
        run(spark, [(1, None)])


def random_graph(rng, n, m):
    edges = []
    for _ in range(m):
        a, b = rng.randrange(n), rng.randrange(n)
        edges.append((a, b))
    return edges


@pytest.mark.parametrize("case", range(6))
def test_random_graphs_valid_maximal_and_half_optimal(spark, case):
    rng = random.Random(case)
    edges = random_graph(rng, rng.randrange(4, 14), rng.randrange(3, 22))
    pairs, _ = run(spark, edges, seed=case)
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)
    assert 2 * len(pairs) >= maximum_matching_size(edges)


def test_same_rows_under_any_order_orientation_and_partitioning(spark):
    rng = random.Random(7)
    edges = random_graph(rng, 60, 200)
    first, _ = run(spark, edges)
    flipped = [(b, a) if i % 2 else (a, b) for i, (a, b) in enumerate(reversed(edges))]
    shuffled = edges_df(spark, flipped).repartition(5)
    second = pairs_of(match_edges(shuffled).matching)
    assert first == second


def test_round_limit_raises(spark):
    edges = [(i, i + 1) for i in range(40)]
    with pytest.raises(matching.RoundLimitError):
        matching.maximal_matching(graph.simple_edges(edges_df(spark, edges)), max_rounds=1)


def test_trace_laws(spark):
    rng = random.Random(3)
    edges = random_graph(rng, 80, 240)
    pairs, result = run(spark, edges)
    rows = result.trace.collect()
    vertices = len({v for e in edges if e[0] != e[1] for v in e})
    sizes = [r["matching_size"] for r in rows]
    assert sizes == sorted(sizes)
    assert all(r["free_vertices"] + 2 * r["matching_size"] == vertices for r in rows)
    aug = [r for r in rows if r["phase"] == "augment"]
    assert len(aug) >= 2 and aug[-1]["matching_size"] == len(pairs)
    gains = [b["matching_size"] - a["matching_size"] for a, b in zip(aug, aug[1:])]
    assert all(g <= 0.02 * r["matching_size"] for g, r in zip(gains[-1:], aug[-1:]))


def test_proposal_round_laws(spark):
    rng = random.Random(11)
    edges = random_graph(rng, 50, 150)
    simple = graph.simple_edges(edges_df(spark, edges))
    proposals = matching.random_neighbor(simple, 42, 1)
    accepted = matching.accept_proposals(proposals, 42, 1).collect()
    graph_pairs = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    proposers = [r["proposer"] for r in accepted]
    assert len(proposers) == len(set(proposers))
    assert not set(proposers) & {r["id"] for r in accepted}
    for r in accepted:
        assert (min(r["id"], r["proposer"]), max(r["id"], r["proposer"])) in graph_pairs
    targets = {r["id"]: r["target"] for r in proposals.collect()}
    for r in accepted:
        assert targets[r["proposer"]] == r["id"]


def test_coins_are_fair(spark):
    ids = spark.range(20000).select(F.col("id"))
    coins = matching.flip_coins(ids, 42, 1)
    ones = coins.where("coin = 1").count()
    assert abs(ones / 20000 - 0.5) <= 5 / 20000 ** 0.5


def test_matching_bounds_hold(spark, data_dir):
    from dyad.plans.matching_jobs import compute_matching, matching_bounds
    from dyad.sources.tables import read_table
    from tests.laws import three_edge_paths

    tables = f"{data_dir}/sf0.001"
    row = matching_bounds(spark, tables).collect()[0]
    edges = [tuple(r) for r in read_table(spark, tables, "friend_links").collect()]
    assert row.size <= row.upper_bound == min(2 * row.size, row.vertices // 2)
    pairs = [tuple(r) for r in compute_matching(spark, tables).collect()]
    assert len(pairs) == row.size
    assert row.remaining_paths == three_edge_paths(pairs, edges)


def test_proposers_choose_only_neighbours_that_may_accept(spark):
    """Every vertex that may propose and has a neighbour that may accept makes that neighbour a pair."""
    edges = random_graph(random.Random(5), 60, 150)
    simple = graph.simple_edges(edges_df(spark, edges))
    pairs = pairs_of(matching.crossing_pairs(simple, 42, 1))
    assert_valid_matching(pairs, edges)
    ids = graph.graph_vertices(simple)
    coin = {r["id"]: r["coin"] for r in matching.flip_coins(ids, 42, 1).collect()}
    assert all(coin[a] != coin[b] for a, b in pairs)
    used = {v for pair in pairs for v in pair}
    linked = pairs_of(simple)
    for a, b in linked:
        if coin[a] != coin[b]:
            proposer = a if coin[a] == 0 else b
            near = {x for pair in linked if proposer in pair for x in pair} - {proposer}
            assert used & {x for x in near if coin[x] == 1}


def test_matching_is_maximal_when_nothing_fits_a_broadcast(spark):
    edges = random_graph(random.Random(6), 60, 150)
    spark.conf.set("dyad.broadcast.maxRows", "0")
    try:
        pairs, _ = run(spark, edges)
    finally:
        spark.conf.unset("dyad.broadcast.maxRows")
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)
