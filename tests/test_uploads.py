"""Parsing and validating uploaded edge lines."""

from __future__ import annotations

from datetime import datetime

import pytest

from dyad.operators import uploads

# Lines made up for the test, covering well-formed and malformed shapes.
CASES = [
    ("7,3", (7, 3)),
    ("7,3,1", (7, 3)),
    ("7,3,w=0.5", (7, 3)),
    (" +007 , -3 \r", (7, -3)),
    ("-9223372036854775808,9223372036854775807", (-(2**63), 2**63 - 1)),
    ("7,3," + "x" * 5000, (7, 3)),
    ("src,dst", None),
    ("# comment", None),
    ("", None),
    ("7", None),
    ("7,", None),
    ("7;3", None),
    ("7\t3", None),
    ("0x7,3", None),
    ("7.0,3", None),
    ("7 1,3", None),
    ("７,3", None),
    ("9223372036854775808,3", None),
    ("+,3", None),
    ("7,3 ", None),
]


@pytest.mark.parametrize("line,expected", CASES, ids=[repr(c[0])[:20] for c in CASES])
def test_parse(spark, line, expected):
    at = datetime(2026, 3, 7, 12, 0, 0)
    df = spark.createDataFrame([("f.csv", 1, line, at)], "file_name string, line_no bigint, line string, landed_at timestamp")
    row = uploads.parse_edge_lines(df).collect()[0]
    assert row.ok == (expected is not None)
    assert (row.src, row.dst) == (expected if expected else (None, None))


def test_file_acceptance_and_redelivery(spark):
    t1, t2 = datetime(2026, 3, 1), datetime(2026, 3, 9)
    rows = [
        ("a.csv", 1, "1,2", t1), ("a.csv", 2, "2,1", t1), ("a.csv", 1, "1,2", t2), ("a.csv", 2, "2,1", t2),
        ("a.csv", 2, "2,1", t2),
        ("b.csv", 1, "3,4", t1), ("b.csv", 2, "oops", t1), ("b.csv", 3, "5,6", t1),
        ("c.csv", 1, "7,7", t1), ("c.csv", 2, "7,8", t1),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp")
    parsed = uploads.parse_edge_lines(df)
    assert parsed.count() == 9
    report = {r.file_name: r for r in uploads.validate_edge_files(parsed).collect()}
    assert (report["a.csv"].lines, report["a.csv"].deliveries, report["a.csv"].accepted, report["a.csv"].edges) == (2, 2, True, 1)
    assert (report["b.csv"].bad_lines, report["b.csv"].first_bad_line, report["b.csv"].accepted) == (1, 2, False)
    edges = sorted(tuple(r) for r in uploads.ingest_edges(parsed).collect())
    assert edges == [(1, 2), (7, 8)]
    profile = {r.file_name: r for r in uploads.upload_graph_profile(parsed).collect()}
    assert set(profile) == {"a.csv", "c.csv"}
    assert (profile["c.csv"].self_loop_lines, profile["c.csv"].simple_edges, profile["c.csv"].leaves) == (1, 1, 2)
