"""Physical plans: no Python in the hot path, no Cartesian products over
edges, filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import re

import pytest

from dyad.operators import graph, matching
from dyad.operators.hubs import hub_ids
from dyad.plans import claim_jobs, graph_reports
from dyad.session import materialize
from dyad.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def simple(spark, data_dir):
    return graph.simple_edges(read_table(spark, f"{data_dir}/sf0.001", "friend_links"))


def test_round_has_no_python_and_no_cartesian(simple):
    plan = plan_text(matching.round_pairs(simple, 42, 1))
    assert "Python" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = graph_reports.copurchase_graph_profile(spark, f"{data_dir}/sf0.001")
    plan = plan_text(df)
    assert "l_extendedprice" not in plan and "l_shipdate" not in plan
    assert re.search(r"PushedFilters: \[IsNotNull\(l_quantity\)", plan)
    assert re.search(r"l_quantity#\d+ > 40\.0", plan)


def test_claim_expansion_never_joins_all_pairs(spark, data_dir):
    plan = plan_text(claim_jobs.residual_edges(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert "Generate explode" in plan


def test_edges_are_repeated_per_claim_after_all_joins(spark, data_dir):
    plan = plan_text(claim_jobs.residual_edges(spark, f"{data_dir}/sf0.001"))
    assert plan.index("Generate explode") < plan.index("Join")


def test_hubs_add_no_reads_of_the_graph(spark):
    simple = materialize(spark.range(1, 50).selectExpr("0L as src", "id as dst"))
    spark.conf.set("dyad.hub.minDegree", "10")
    try:
        hubs = hub_ids(simple)
    finally:
        spark.conf.unset("dyad.hub.minDegree")
    for job in (graph.neighbor_summary, graph.edge_degree_triplets):
        plain, spread = (plan_text(job(simple, found)).count("Scan ExistingRDD[src") for found in (None, hubs))
        assert plain == spread > 0


def test_neighbor_summary_reads_each_direction_of_the_graph_once(spark, data_dir):
    plan = plan_text(graph_reports.neighbor_summary(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Scan ExistingRDD[src") == 2
