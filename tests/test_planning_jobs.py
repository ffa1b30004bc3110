"""Coarser graphs, meeting schedules and balanced assignments, held against their laws in plain Python."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest
from dyad.operators.balancing import balanced_assignment, queue_positions
from dyad.operators.coarsening import coarsen
from dyad.operators.graph import simple_edges
from tests.laws import simple_pairs
from tests.test_graph_jobs import SCHEMA, neighbors, plan, random_graph


def assert_coarser(rows, graphs, edges):
    pairs = simple_pairs(edges)
    ids = {v for p in pairs for v in p}
    before = {v: v for v in ids}
    for level in (1, 2, 3):
        found = [(r["id"], r["group_id"]) for r in rows if r["level"] == level]
        group = dict(found)
        assert len(found) == len(group) and set(group) == ids
        linked = {frozenset((before[a], before[b])) for a, b in pairs if before[a] != before[b]}
        parts, members = {}, {}
        for v in ids:
            parts.setdefault(group[v], set()).add(before[v])
            members.setdefault(group[v], set()).add(v)
        assert all(name == min(members[name]) for name in members)
        assert all(len(p) == 1 or frozenset(p) in linked for p in parts.values())
        merged = {old for p in parts.values() if len(p) == 2 for old in p}
        assert all(link & merged for link in linked)
        expected = Counter(tuple(sorted((group[a], group[b]))) for a, b in pairs if group[a] != group[b])
        assert {(r["src"], r["dst"]): r["edges"] for r in graphs[level - 1].collect()} == expected
        before = group


def assert_schedule(rows, edges):
    near = neighbors(simple_pairs(edges))
    assert sorted((r["src"], r["dst"]) for r in rows) == sorted(simple_pairs(edges))
    busy = Counter((v, r["round"]) for r in rows for v in (r["src"], r["dst"]))
    assert all(n == 1 for n in busy.values())
    assert all(1 <= r["round"] <= 2 * max(len(near[r["src"]]), len(near[r["dst"]])) - 1 for r in rows)


def assert_balanced(rows, pairs):
    allowed = {}
    for item, place in pairs:
        if item is not None and place is not None:
            allowed.setdefault(item, set()).add(place)
    chosen = dict(rows)
    assert len(rows) == len(chosen) and set(chosen) == set(allowed)
    load = Counter(chosen.values())
    for item, place in chosen.items():
        assert place in allowed[item]
        assert all(load[place] <= load[other] + 1 for other in allowed[item] - {place})


def test_coarser_graphs(spark, plan):
    edges = random_graph(4, vertices=60, edges=90)
    result = coarsen(simple_edges(spark.createDataFrame(edges, SCHEMA)))
    assert_coarser(result.groups.collect(), result.graphs, edges)


def test_balanced_places(spark, plan):
    rng = random.Random(7)
    # Place 0 may hold everything; a third of the items may go nowhere else.
    pairs = [(i, 0) for i in range(300)] + [(i, rng.randrange(1, 9)) for i in range(100, 300) for _ in range(2)]
    pairs += [(None, 1), (1, None), (5, 0)]
    out = balanced_assignment(spark.createDataFrame(pairs, "part bigint, supplier bigint"), "part", "supplier")
    assert_balanced([tuple(r) for r in out.collect()], pairs)


def test_queue_positions_are_ranks(spark):
    rng = random.Random(8)
    rows = [(i, i % 2, rng.randrange(-(2**63), 2**63)) for i in range(500)]
    found = queue_positions(spark.createDataFrame(rows, "item bigint, place int, turn bigint"), "place", "position")
    for place in (0, 1):
        queue = sorted((r["turn"], r["position"]) for r in found.where(f"place = {place}").collect())
        assert [position for _, position in queue] == list(range(1, 251))
