"""Augmentation steps over the claimed matchings, checked by their laws and
against brute force on the small tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from dyad.functions.randomness import COLOUR, fair_coin
from dyad.operators import claims as claim_ops
from dyad.plans import claim_jobs
from dyad.sources.tables import read_table
from tests.laws import assert_maximal, assert_valid_matching, simple_pairs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def world(spark, tables):
    edges = [tuple(r) for r in read_table(spark, tables, "friend_links").collect()]
    claims = [tuple(r) for r in read_table(spark, tables, "matching_claims").select("claim_id", "src", "dst").collect()]
    graph = simple_pairs(edges)
    valid = {}
    by_claim: dict[int, list] = {}
    for c, a, b in claims:
        by_claim.setdefault(c, []).append((min(a, b), max(a, b)))
    for c, rows in by_claim.items():
        ends = Counter(v for p in rows for v in p)
        if len(set(rows)) == len(rows) and all(p in graph for p in rows) and max(ends.values()) == 1:
            valid[c] = rows
    nbrs: dict[int, set] = {}
    for a, b in graph:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    return {"edges": edges, "graph": graph, "valid": valid, "nbrs": nbrs}


def grouped(df, cols=("src", "dst")):
    out: dict[int, list] = {}
    for r in df.collect():
        out.setdefault(r["claim_id"], []).append(tuple(r[c] for c in cols))
    return out


def test_free_proposals_target_covered_neighbours(spark, tables, world):
    rows = claim_jobs.free_proposals(spark, tables).collect()
    assert {r.claim_id for r in rows} <= set(world["valid"])
    for r in rows:
        covered = {v for p in world["valid"][r.claim_id] for v in p}
        assert r.id not in covered and r.target in covered
        assert r.target in world["nbrs"][r.id]


def test_accepted_proposers_are_distinct_free_neighbours(spark, tables, world):
    rows = claim_jobs.accept_free_proposals(spark, tables).collect()
    for claim, items in grouped(claim_jobs.accept_free_proposals(spark, tables), ("id", "proposer")).items():
        proposers = [p for _, p in items]
        assert len(proposers) == len(set(proposers))
    for r in rows:
        covered = {v for p in world["valid"][r.claim_id] for v in p}
        assert r.proposer not in covered and r.proposer in world["nbrs"][r.id]


def test_paths_are_disjoint_and_flips_grow_by_one_each(spark, tables, world):
    paths = grouped(claim_jobs.augmenting_paths(spark, tables), ("free_src", "src", "dst", "free_dst"))
    flipped = grouped(claim_jobs.flip_paths(spark, tables))
    for claim, rows in world["valid"].items():
        found = paths.get(claim, [])
        ids = [v for p in found for v in p]
        assert len(ids) == len(set(ids))
        for a, u, v, b in found:
            assert (u, v) in set(rows) and a != b
        after = flipped[claim]
        assert len(after) == len(rows) + len(found)
        assert_valid_matching(sorted(after), world["edges"])
        assert {v for p in rows for v in p} <= {v for p in after for v in p}


@pytest.mark.parametrize("job", ["augment_matching", "color_coded_augment"])
def test_augmented_claims_stay_valid_and_keep_cover(spark, tables, world, job):
    kwargs = {"trials": 5} if job == "color_coded_augment" else {}
    out = grouped(getattr(claim_jobs, job)(spark, tables, **kwargs))
    assert set(out) == set(world["valid"])
    for claim, rows in world["valid"].items():
        after = sorted(out[claim])
        assert_valid_matching(after, world["edges"])
        assert len(after) >= len(rows)
        assert {v for p in rows for v in p} <= {v for p in after for v in p}


def test_remaining_paths_match_brute_force(spark, tables, world):
    got = {(r.claim_id, r.src, r.dst): r.paths for r in claim_jobs.remaining_augmenting_paths(spark, tables).collect()}
    want = {}
    for claim, rows in world["valid"].items():
        covered = {v for p in rows for v in p}
        for u, v in rows:
            fu = {x for x in world["nbrs"].get(u, ()) if x not in covered}
            fv = {x for x in world["nbrs"].get(v, ()) if x not in covered}
            n = sum(1 for a in fu for b in fv if a != b)
            if n:
                want[(claim, u, v)] = n
    assert got == want


def test_bipartite_subgraph_laws(spark, tables, world):
    rows = claim_jobs.random_bipartite_subgraph(spark, tables).collect()
    for r in rows:
        assert (r.src, r.dst) in world["graph"]
        assert r.matched == ((r.src, r.dst) in set(world["valid"][r.claim_id]))


def test_completed_claims_are_maximal(spark, tables, world):
    done = grouped(claim_jobs.complete_claims(spark, tables))
    repaired = grouped(claim_jobs.repair_claims(spark, tables))
    for claim, rows in done.items():
        assert_valid_matching(sorted(rows), world["edges"])
        assert_maximal(rows, world["edges"])
        assert set(repaired.get(claim, [])) <= set(rows)


def test_per_claim_repeats_rows_for_any_number_of_claims(spark):
    claims = spark.range(10_001).selectExpr("cast(id as int) as claim_id", "1L as src", "2L as dst")
    edges = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    rows = claim_ops.per_claim(edges, claims)
    assert rows.columns == ["claim_id", "src", "dst"]
    assert rows.count() == rows.distinct().count() == 2 * 10_001


def test_every_targeted_user_accepts_a_proposer(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    proposers = {}
    for row in claim_jobs.free_proposals(spark, tables).collect():
        proposers.setdefault((row["claim_id"], row["target"]), set()).add(row["id"])
    accepted = {(row["claim_id"], row["id"]): row["proposer"] for row in claim_jobs.accept_free_proposals(spark, tables).collect()}
    assert proposers and accepted.keys() == proposers.keys()
    assert all(accepted[key] in proposers[key] for key in accepted)


def test_two_colour_subgraph_has_every_edge_it_should(spark, data_dir):
    simple, valid = claim_jobs._valid(spark, f"{data_dir}/sf0.001")
    colour = fair_coin(42, COLOUR, 1, "id").alias("colour")
    colours = {row["id"]: row["colour"] for row in claim_ops.graph_ids(simple).select("id", colour).collect()}
    pairs = {tuple(row) for row in valid.select("claim_id", "src", "dst").collect()}
    dropped = {(claim, end) for claim, a, b in pairs if colours[a] == colours[b] for end in (a, b)}
    want = {
        (claim, a, b, colours[a], (claim, a, b) in pairs)
        for claim in {row[0] for row in pairs} for a, b in map(tuple, simple.select("src", "dst").collect())
        if colours[a] != colours[b] and not {(claim, a), (claim, b)} & dropped
    }
    assert want and {tuple(row) for row in claim_jobs.random_bipartite_subgraph(spark, f"{data_dir}/sf0.001").collect()} == want
