"""The verifier on hand-made claims, and the independent-set check."""

from __future__ import annotations

import pytest

from dyad.operators import claims, graph, labels

GRAPH = [(1, 2), (2, 3), (3, 4), (5, 5)]


@pytest.mark.parametrize(
    "claimed,valid,reason,size,maximal",
    [
        ([(1, 2), (3, 4)], True, "ok", 2, True),
        ([(3, 2)], True, "ok", 1, True),
        ([(1, 2)], True, "ok", 1, False),
        ([(1, 2), (2, 1)], False, "duplicate_edge", 2, False),
        ([(1, 4)], False, "not_subset", 1, False),
        ([(1, 2), (2, 3)], False, "not_matching", 2, False),
        ([(5, 5)], False, "not_matching", 1, False),
        ([(1, 4), (4, 1)], False, "duplicate_edge", 2, False),
        ([(1, 2), (1, 4)], False, "not_subset", 2, False),
    ],
)
def test_verdicts(spark, claimed, valid, reason, size, maximal):
    edges = spark.createDataFrame(GRAPH, "src bigint, dst bigint")
    rows = spark.createDataFrame([(1, a, b) for a, b in claimed], "claim_id int, src bigint, dst bigint")
    verdict = claims.verify_claims(rows, edges).collect()
    assert [(v.valid, v.reason, v.size, v.maximal) for v in verdict] == [(valid, reason, size, maximal)]


def test_defects_list_every_kind(spark):
    edges = spark.createDataFrame(GRAPH, "src bigint, dst bigint")
    rows = spark.createDataFrame(
        [(1, 1, 2), (1, 2, 1), (1, 1, 4), (1, 5, 5)], "claim_id int, src bigint, dst bigint"
    )
    kinds = sorted((r.kind, r.src, r.dst, r.id, r["count"]) for r in claims.claim_defects(rows, edges).collect())
    assert kinds == [
        ("duplicate_edge", 1, 2, None, 2),
        ("not_matching", None, None, 1, 3),
        ("not_matching", None, None, 2, 2),
        ("not_matching", None, None, 5, 1),
        ("not_subset", 1, 4, None, 1),
    ]


def test_repair_keeps_a_valid_claim(spark):
    edges = spark.createDataFrame(GRAPH, "src bigint, dst bigint")
    rows = spark.createDataFrame([(1, 2, 1), (1, 4, 3), (2, 2, 3), (2, 3, 2), (2, 1, 4)],
                                 "claim_id int, src bigint, dst bigint")
    repaired = sorted(tuple(r) for r in claims.repair_claims(rows, edges).collect())
    assert repaired == [(1, 1, 2), (1, 3, 4), (2, 2, 3)]


@pytest.mark.parametrize(
    "members,independent,maximal,size",
    [([1, 3], True, True, 2), ([1], True, False, 1), ([1, 2], False, False, 2), ([], True, False, 0)],
)
def test_independent_set(spark, members, independent, maximal, size):
    simple = graph.simple_edges(spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src bigint, dst bigint"))
    rows = [(m, 1) for m in members] + [(9, 0), (2, None)]
    labelled = spark.createDataFrame(rows, "id bigint, label int")
    out = labels.verify_independent_set(simple, labelled).collect()
    assert [(o.independent, o.maximal, o["size"]) for o in out] == [(independent, maximal, size)]


def test_verify_job_fails_on_invalid_claims(spark, data_dir, scratch):
    from dyad.plans import claim_jobs

    with pytest.raises(claim_jobs.InvalidClaimError):
        claim_jobs.verify_claims(spark, f"{data_dir}/sf0.001", f"{scratch}/verdicts-fail", fail_on_invalid=True)
    written = spark.read.parquet(f"{scratch}/verdicts-fail")
    assert written.count() == claim_jobs.verify_claims(spark, f"{data_dir}/sf0.001").count()
