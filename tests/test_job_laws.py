"""Matching jobs over the small tables, checked by their laws in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from dyad.operators import uploads
from dyad.plans import matching_jobs, upload_jobs
from dyad.sources.tables import read_table
from tests.laws import assert_maximal, assert_valid_matching


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df):
    return [tuple(r) for r in df.collect()]


def copurchase(spark, tables, bulk):
    items = [r for r in read_table(spark, tables, "lineitem").collect()
             if r.l_orderkey is not None and r.l_partkey is not None and r.l_linenumber is not None
             and (not bulk or (r.l_quantity is not None and r.l_quantity > 40))]
    by_order = defaultdict(list)
    for r in items:
        by_order[r.l_orderkey].append(r)
    edges = []
    for lines in by_order.values():
        for a in lines:
            for b in lines:
                if a.l_linenumber < b.l_linenumber:
                    edges.append((a.l_partkey, b.l_partkey))
    return edges


@pytest.mark.parametrize("bulk", [True, False])
def test_part_pairings_are_maximal_matchings(spark, tables, bulk):
    job = matching_jobs.pair_bulk_parts if bulk else matching_jobs.pair_all_copurchased_parts
    pairs = sorted(rows(job(spark, tables)))
    edges = copurchase(spark, tables, bulk)
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)


def assert_bipartite_maximal(chosen, allowed):
    lefts = [a for a, _ in chosen]
    rights = [b for _, b in chosen]
    assert len(lefts) == len(set(lefts)) and len(rights) == len(set(rights))
    assert set(chosen) <= allowed
    for a, b in allowed:
        assert a in set(lefts) or b in set(rights)


def test_parts_assigned_to_suppliers(spark, tables):
    allowed = {(r.l_partkey, r.l_suppkey) for r in read_table(spark, tables, "lineitem").collect()
               if r.l_partkey is not None and r.l_suppkey is not None}
    assert_bipartite_maximal(rows(matching_jobs.assign_parts_to_suppliers(spark, tables)), allowed)


def test_followers_matched_to_creators(spark, tables):
    allowed = {(r.follower, r.followee) for r in read_table(spark, tables, "follow_edges").collect()
               if r.follower != r.followee}
    assert_bipartite_maximal(rows(matching_jobs.match_followers_to_creators(spark, tables)), allowed)


def test_follow_graph_matching(spark, tables):
    edges = [(r.follower, r.followee) for r in read_table(spark, tables, "follow_edges").collect()]
    pairs = sorted(rows(matching_jobs.match_follow_graph(spark, tables)))
    assert_valid_matching(pairs, edges)
    assert_maximal(pairs, edges)


def test_uploaded_graphs_matched_per_file(spark, tables):
    parsed = uploads.parse_edge_lines(read_table(spark, tables, "edge_lines"))
    accepted = defaultdict(list)
    for r in uploads.accepted_lines(parsed).collect():
        accepted[r.file_name].append((r.src, r.dst))
    out = defaultdict(list)
    for f, a, b in rows(upload_jobs.match_uploaded_graphs(spark, tables)):
        out[f].append((a, b))
    assert set(out) <= set(accepted)
    for f, edges in accepted.items():
        assert_valid_matching(sorted(out.get(f, [])), edges)
        assert_maximal(out.get(f, []), edges)


def test_match_and_verify_reports_a_valid_maximal_matching(spark, tables):
    row = matching_jobs.match_and_verify(spark, tables).collect()[0]
    edges = [tuple(r) for r in read_table(spark, tables, "friend_links").collect()]
    vertices = len({v for a, b in edges if a != b for v in (a, b)})
    assert (row.valid, row.reason, row.maximal) == (True, "ok", True)
    assert row.free_vertices + 2 * row.size == vertices
