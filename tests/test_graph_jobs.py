"""Independent sets, closest pairs, file-to-file matching and written rounds, checked in plain Python."""

from __future__ import annotations

import random
import uuid

import pytest

from dyad.operators.closeness import match_closest
from dyad.operators.graph import simple_edges
from dyad.operators.independent import maximal_independent_set
from dyad.plans import claim_jobs, matching_jobs
from dyad.sources.tables import read_table
from dyad.sources.text import read_vertex_labels, write_edges, write_labels
from tests.laws import assert_maximal, assert_valid_matching, simple_pairs

LOWEST, HIGHEST = -(2**63), 2**63 - 1
SCHEMA = "src bigint, dst bigint"


def random_graph(seed: int, vertices: int = 40, edges: int = 160) -> list[tuple[int, int]]:
    """A made-up graph with repeats, self-loops, a hub and extreme ids."""
    rng = random.Random(seed)
    ids = [LOWEST, HIGHEST, -1, 0, *range(1, vertices)]
    hub = [(-1, i) for i in range(1, vertices, 2)]
    return hub + [(rng.choice(ids), rng.choice(ids)) for _ in range(edges)] + [(7, 7), (1, 2), (2, 1)]


def neighbors(pairs):
    out = {}
    for a, b in pairs:
        out.setdefault(a, set()).add(b)
        out.setdefault(b, set()).add(a)
    return out


@pytest.fixture(params=["small sides broadcast", "all joins shuffled, hubs split"])
def plan(spark, request):
    shuffled = request.param.startswith("all")
    if shuffled:
        spark.conf.set("dyad.broadcast.maxRows", "0")
        spark.conf.set("dyad.hub.minDegree", "15")
    yield
    spark.conf.unset("dyad.broadcast.maxRows")
    spark.conf.unset("dyad.hub.minDegree")


def test_independent_set_is_independent_and_maximal(spark, plan):
    edges = random_graph(1, edges=60)
    rows = maximal_independent_set(simple_edges(spark.createDataFrame(edges, SCHEMA))).collect()
    label = {r["id"]: r["label"] for r in rows}
    near = neighbors(simple_pairs(edges))
    assert len(rows) == len(label) and set(label) == set(near)
    for vertex, others in near.items():
        assert any(label[o] for o in others) != bool(label[vertex])


def test_closest_pairs_beat_every_pair_left_out(spark, plan):
    edges = random_graph(2)
    rows = match_closest(simple_edges(spark.createDataFrame(edges, SCHEMA))).collect()
    near = neighbors(simple_pairs(edges))
    assert_valid_matching([(r["src"], r["dst"]) for r in rows], edges)
    assert max(r["common"] for r in rows) > 0
    best = {}
    for r in rows:
        assert r["common"] == len(near[r["src"]] & near[r["dst"]])
        best[r["src"]] = best[r["dst"]] = r["common"]
    for a, b in simple_pairs(edges):
        assert max(best.get(a, -1), best.get(b, -1)) >= len(near[a] & near[b])


def test_graph_without_edges(spark):
    loops = simple_edges(spark.createDataFrame([(1, 1)], SCHEMA))
    assert maximal_independent_set(loops).collect() == []
    assert match_closest(loops).collect() == []


def test_labels_survive_the_text_files(spark, scratch):
    path = f"{scratch}/labels-{uuid.uuid4().hex}"
    write_labels(spark.createDataFrame([(LOWEST, 1), (HIGHEST, 0)], "id bigint, label int"), path)
    assert sorted(map(tuple, read_vertex_labels(spark, path).collect())) == [(LOWEST, 1), (HIGHEST, 0)]


def test_edge_files_to_matching_file(spark, scratch):
    edges = random_graph(3)
    base = f"{scratch}/files-{uuid.uuid4().hex}"
    write_edges(spark.createDataFrame(edges, SCHEMA), f"{base}/edges")
    pairs = [tuple(r) for r in matching_jobs.match_edge_files(spark, f"{base}/edges", f"{base}/out").collect()]
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)
    rounds = spark.read.parquet(f"{base}/out-rounds").collect()
    assert max(r["matching_size"] for r in rounds) == len(pairs)
    assert {r["phase"] for r in rounds} == {"match", "augment"}


@pytest.mark.parametrize(
    "lines, problem",
    [
        (["1,2,1"], "instead of 2"),
        (["1,2,1", "3,x,1"], "malformed"),
        (["1,2,1", "4,5,1"], "not_subset"),
        (["1,2,1", "2,3,1"], "not_matching"),
        ([], "no pairs"),
    ],
)
def test_damaged_matching_file_fails(spark, scratch, lines, problem):
    # The lines are damaged on purpose.
    path = f"{scratch}/damaged-{uuid.uuid4().hex}"
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], SCHEMA)
    with pytest.raises(Exception, match=problem):
        matching_jobs.checked_matching_file(spark, path, edges, 2)


def test_free_proposals_come_from_every_free_user_with_a_covered_friend(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    near = neighbors(simple_pairs([tuple(r) for r in read_table(spark, tables, "friend_links").select("src", "dst").collect()]))
    valid = {r["claim_id"] for r in claim_jobs.verify_claims(spark, tables).where("valid").collect()}
    covered = {claim: set() for claim in valid}
    for r in read_table(spark, tables, "matching_claims").collect():
        if r["claim_id"] in valid:
            covered[r["claim_id"]] |= {r["src"], r["dst"]}
    expected = {(c, v) for c in valid for v in near if v not in covered[c] and near[v] & covered[c]}
    found = claim_jobs.free_proposals(spark, tables).collect()
    assert expected and {(r["claim_id"], r["id"]) for r in found} == expected and len(found) == len(expected)
