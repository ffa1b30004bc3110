"""Text scans and writers: parsing rules and exact round trips."""

from __future__ import annotations

import os
import uuid

import pytest

from dyad.sources import text


def write_lines(folder, lines):
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/part-0.txt"
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def fresh(scratch, name):
    return f"{scratch}/{name}-{uuid.uuid4().hex[:8]}"


def test_reads_two_and_three_fields_and_padding(spark, scratch):
    folder = write_lines(fresh(scratch, "edges"), ["1,2", "1,2,1", "1, 2", "+0003,-4,w=0.5"])
    rows = sorted(tuple(r) for r in text.read_edges(spark, folder).collect())
    assert rows == [(1, 2), (1, 2), (1, 2), (3, -4)]


# Malformed lines made up for the test.
@pytest.mark.parametrize("bad", ["from,to", "1", "1,", "", "0x1F,2", "1.5,2", "1 2,3", "9223372036854775808,1"])
def test_malformed_line_fails(spark, scratch, bad):
    folder = write_lines(fresh(scratch, "bad"), ["1,2", bad])
    with pytest.raises(Exception, match="malformed edge line"):
        text.read_edges(spark, folder).collect()


def test_matching_round_trip(spark, scratch):
    pairs = spark.createDataFrame([(1, 2), (-(2**63), 2**63 - 1), (5, -7)], "src bigint, dst bigint")
    out = fresh(scratch, "matching")
    text.write_matching(pairs, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{out}/{files[0]}") as fh:
        assert sorted(fh.read().split()) == sorted(["1,2,1", f"{-(2**63)},{2**63 - 1},1", "5,-7,1"])
    back = sorted((r.src, r.dst) for r in text.read_matching(spark, out).collect())
    assert back == sorted([(1, 2), (-(2**63), 2**63 - 1), (-7, 5)])
    text.write_matching(pairs.limit(1), out)
    assert text.read_edges(spark, out).count() == 1


def test_claims_written_one_file_per_claim(spark, scratch):
    rows = spark.createDataFrame([(1, 2, 1, 1), (1, 1, 2, None), (2, 5, 6, 1)],
                                 "claim_id int, src bigint, dst bigint, attr int")
    out = fresh(scratch, "claims")
    written = text.write_claims(rows, out)
    assert sorted(tuple(r) for r in written.collect()) == [(1, 1, 2, 1), (1, 2, 1, 1), (2, 5, 6, 1)]
    for claim, expected in [(1, [(2, 1), (1, 2)]), (2, [(5, 6)])]:
        folder = f"{out}/claim_id={claim}"
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
        got = sorted(tuple(r) for r in text.read_edges(spark, folder).collect())
        assert got == sorted(expected)


def test_vertex_labels(spark, scratch):
    folder = write_lines(fresh(scratch, "labels"), ["7,1", " 8 , 0", "9,-1"])
    rows = sorted(tuple(r) for r in text.read_vertex_labels(spark, folder).collect())
    assert rows == [(7, 1), (8, 0), (9, -1)]
