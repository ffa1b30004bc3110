"""Matchings without short augmenting paths and covers that bound them, held against search in plain Python."""

from __future__ import annotations

import uuid

import pytest

from dyad.operators import long_paths
from dyad.operators.graph import simple_edges
from dyad.operators.hubs import hub_ids
from dyad.operators.long_paths import augment_long_paths
from dyad.plans import matching_jobs
from dyad.session import materialize
from tests.laws import assert_maximal, assert_valid_matching, simple_pairs
from tests.test_graph_jobs import SCHEMA, neighbors, plan, random_graph


def has_augmenting_path(pairs, edges, most: int = 5) -> bool:
    """Whether a path of at most ``most`` edges could enlarge the matching."""
    near = neighbors(simple_pairs(edges))
    mate = {a: b for p in pairs for a, b in (p, p[::-1])}

    def grows(path):
        for nxt in near[path[-1]] - set(path):
            if nxt not in mate:
                return True
            if len(path) + 2 <= most and mate[nxt] not in path and grows([*path, nxt, mate[nxt]]):
                return True
        return False

    return any(grows([v]) for v in near if v not in mate)


def greedy(edges):
    """A maximal matching that takes edges as they come."""
    used, out = set(), []
    for a, b in sorted(simple_pairs(edges), key=lambda p: (p[0] * 7919 + p[1] * 104729) % 1009):
        if not {a, b} & used:
            used |= {a, b}
            out.append((a, b))
    return out


def assert_cover(rows, edges):
    weight = dict(rows)
    pairs = simple_pairs(edges)
    assert len(rows) == len(weight) and set(weight) == {v for p in pairs for v in p}
    assert set(weight.values()) <= {0.0, 0.5, 1.0}
    assert all(weight[a] + weight[b] >= 1 for a, b in pairs)
    return sum(weight.values())


def smallest_cover(edges) -> float:
    """The smallest total of fractional weights: half a maximum matching of
    every vertex as a buyer with its neighbours as goods."""
    near, owner = neighbors(simple_pairs(edges)), {}

    def place(buyer, tried):
        for good in near[buyer] - tried:
            tried.add(good)
            if good not in owner or place(owner[good], tried):
                owner[good] = buyer
                return True
        return False

    return sum(place(v, set()) for v in near) / 2


def test_path_of_five_edges_is_flipped(spark):
    chain = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6)]
    simple = materialize(simple_edges(spark.createDataFrame(chain, SCHEMA)))
    run = augment_long_paths(simple, spark.createDataFrame([(2, 3), (4, 5)], SCHEMA))
    assert sorted(map(tuple, run.matching.collect())) == [(1, 2), (3, 4), (5, 6)]


def test_no_short_path_is_left(spark, plan):
    edges = random_graph(11, vertices=70, edges=70)
    start = greedy(edges)
    assert has_augmenting_path(start, edges)
    simple = materialize(simple_edges(spark.createDataFrame(edges, SCHEMA)))
    run = augment_long_paths(simple, spark.createDataFrame(start, SCHEMA), hubs=hub_ids(simple))
    pairs = [tuple(r) for r in run.matching.collect()]
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)
    assert len(pairs) > len(start) and run.size() == len(pairs)
    assert not has_augmenting_path(pairs, edges)


def test_later_rounds_search_only_where_partners_changed(spark, monkeypatch):
    edges = random_graph(13, vertices=400, edges=600)
    simple = materialize(simple_edges(spark.createDataFrame(edges, SCHEMA)))
    searched, search = [], long_paths.paths_between

    def counted(found, *rest):
        searched.append(found.count())
        return search(found, *rest)

    monkeypatch.setattr(long_paths, "paths_between", counted)
    pairs = [tuple(r) for r in augment_long_paths(simple, spark.createDataFrame(greedy(edges), SCHEMA)).matching.collect()]
    assert not has_augmenting_path(pairs, edges)
    assert searched[0] == simple.count() and searched[-1] < searched[0] / 2


def test_jobs_on_tables(spark, data_dir, scratch):
    tables, path = f"{data_dir}/sf0.001", f"{scratch}/bounds-{uuid.uuid4().hex}"
    edges = [tuple(r) for r in spark.read.parquet(f"{tables}/friend_links.parquet").select("src", "dst").collect()]
    pairs = [tuple(r) for r in matching_jobs.nearly_maximum_matching(spark, tables, f"{path}/pairs").collect()]
    assert_valid_matching(pairs, edges)
    assert not has_augmenting_path(pairs, edges)
    assert {r["phase"] for r in spark.read.parquet(f"{path}/pairs-rounds").collect()} == {"match", "extend"}
    rows = [tuple(r) for r in matching_jobs.matching_certificate(spark, tables, f"{path}/report").collect()]
    total = assert_cover(rows, edges)
    report = spark.read.parquet(f"{path}/report").first()
    assert report["total_weight"] == total >= len(pairs) >= report["matching_size"]
