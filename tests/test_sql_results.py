"""Every deterministic job equals the SQL statement of its result, on the small tables and
on the odd ones (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from dyad.plans import claim_jobs, graph_reports, label_jobs, upload_jobs
from tests.oracle import assert_same

CASES = [
    ("self_loops", graph_reports.self_loops, graph_reports.SELF_LOOPS_SQL),
    ("degrees", graph_reports.degrees, graph_reports.DEGREES_SQL),
    ("max_degree", graph_reports.max_degree, graph_reports.MAX_DEGREE_SQL),
    ("degree_histogram", graph_reports.degree_histogram, graph_reports.DEGREE_HISTOGRAM_SQL),
    ("top_hubs", graph_reports.top_hubs, graph_reports.TOP_HUBS_SQL),
    ("graph_profile", graph_reports.graph_profile, graph_reports.GRAPH_PROFILE_SQL),
    ("copurchase_graph_profile", graph_reports.copurchase_graph_profile, graph_reports.COPURCHASE_GRAPH_PROFILE_SQL),
    ("neighbor_summary", graph_reports.neighbor_summary, graph_reports.NEIGHBOR_SUMMARY_SQL),
    ("leaf_vertices", graph_reports.leaf_vertices, graph_reports.LEAF_VERTICES_SQL),
    ("edge_degree_triplets", graph_reports.edge_degree_triplets, graph_reports.EDGE_DEGREE_TRIPLETS_SQL),
    ("canonical_edges", graph_reports.canonical_edges, graph_reports.CANONICAL_EDGES_SQL),
    ("simple_edges", graph_reports.simple_edges, graph_reports.SIMPLE_EDGES_SQL),
    ("graph_vertices", graph_reports.graph_vertices, graph_reports.GRAPH_VERTICES_SQL),
    ("symmetric_arcs", graph_reports.symmetric_arcs, graph_reports.SYMMETRIC_ARCS_SQL),
    ("edge_multiplicity", graph_reports.edge_multiplicity, graph_reports.EDGE_MULTIPLICITY_SQL),
    ("verify_claims", claim_jobs.verify_claims, claim_jobs.VERIFY_CLAIMS_SQL),
    ("read_matching", claim_jobs.read_matching, claim_jobs.READ_MATCHING_SQL),
    ("write_matching", claim_jobs.write_matching, claim_jobs.WRITE_MATCHING_SQL),
    ("duplicate_edges", claim_jobs.duplicate_edges, claim_jobs.DUPLICATE_EDGES_SQL),
    ("foreign_edges", claim_jobs.foreign_edges, claim_jobs.FOREIGN_EDGES_SQL),
    ("conflicting_vertices", claim_jobs.conflicting_vertices, claim_jobs.CONFLICTING_VERTICES_SQL),
    ("claim_defects", claim_jobs.claim_defects, claim_jobs.CLAIM_DEFECTS_SQL),
    ("compare_claims", claim_jobs.compare_claims, claim_jobs.COMPARE_CLAIMS_SQL),
    ("label_edges", claim_jobs.label_edges, claim_jobs.LABEL_EDGES_SQL),
    ("matched_edges", claim_jobs.matched_edges, claim_jobs.MATCHED_EDGES_SQL),
    ("vertex_status", claim_jobs.vertex_status, claim_jobs.VERTEX_STATUS_SQL),
    ("matching_summary", claim_jobs.matching_summary, claim_jobs.MATCHING_SUMMARY_SQL),
    ("free_vertices", claim_jobs.free_vertices, claim_jobs.FREE_VERTICES_SQL),
    ("residual_edges", claim_jobs.residual_edges, claim_jobs.RESIDUAL_EDGES_SQL),
    ("repair_claims", claim_jobs.repair_claims, claim_jobs.REPAIR_CLAIMS_SQL),
    ("read_vertex_labels", label_jobs.read_vertex_labels, label_jobs.READ_VERTEX_LABELS_SQL),
    ("verify_independent_set", label_jobs.verify_independent_set, label_jobs.VERIFY_INDEPENDENT_SET_SQL),
    ("independent_set_violations", label_jobs.independent_set_violations, label_jobs.INDEPENDENT_SET_VIOLATIONS_SQL),
    ("undominated_vertices", label_jobs.undominated_vertices, label_jobs.UNDOMINATED_VERTICES_SQL),
    ("parse_edge_lines", upload_jobs.parse_edge_lines, upload_jobs.PARSE_EDGE_LINES_SQL),
    ("validate_edge_files", upload_jobs.validate_edge_files, upload_jobs.VALIDATE_EDGE_FILES_SQL),
    ("ingest_edge_files", upload_jobs.ingest_edge_files, upload_jobs.INGEST_EDGE_FILES_SQL),
    ("upload_graph_profile", upload_jobs.upload_graph_profile, upload_jobs.UPLOAD_GRAPH_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_its_sql(spark, data_dir, folder, name, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), sql, tables)
