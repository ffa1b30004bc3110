"""Tables kept by the upload stream, batch by batch, against brute force."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from dyad.session import work_dir
from dyad.streaming import matching, uploads
from dyad.streaming.versions import VersionedTable


def pairs(df):
    return {tuple(row) for row in df.collect()}


def test_a_version_rewrites_only_changed_buckets(spark):
    table = VersionedTable(spark, work_dir(spark, "versions"), ("id",), "id bigint, name string")
    assert table.read().count() == 0
    rows = spark.createDataFrame([(n, "old") for n in range(100)], table.schema)
    table.publish(0, rows, table.buckets_of(rows))
    reader = table.read()
    one = spark.createDataFrame([(7, "new")], table.schema)
    changed = table.buckets_of(one)
    table.publish(1, table.read(1, changed).where("id != 7").unionByName(one), changed)
    assert pairs(table.read()) == {(n, "new" if n == 7 else "old") for n in range(100)}
    assert sum("/rows/1/" in name for name in table.read().inputFiles()) == len(changed) == 1
    assert pairs(reader) == pairs(table.read(1)) == {(n, "old") for n in range(100)}
    # Repeating a version replaces it; emptying a bucket leaves no rows of it.
    table.publish(1, one.limit(0), changed)
    assert pairs(table.read()) == pairs(rows) - pairs(table.read(1, changed))


def test_old_versions_are_deleted_once_unused(spark):
    table = VersionedTable(spark, work_dir(spark, "versions"), ("id",), "id bigint")
    for version in range(6):
        table.publish(version, spark.createDataFrame([(version,)], table.schema), set(range(8)))
    folders = {status.getPath().getName() for status in table._fs.listStatus(table._path("rows"))}
    assert folders == {"3", "4", "5"} and pairs(table.read()) == {(5,)}


@pytest.fixture
def deliveries():
    """Batches of made-up uploads: files grow, come twice, and some turn bad later."""
    chance, batches = random.Random(11), []
    for day in range(5):
        lines = []
        for file in range(4):
            name = f"f{chance.randint(0, 9)}"
            for line in range(12):
                ids = f"{chance.choice([1, chance.randint(-20, 20)])},{chance.randint(-20, 20)}"
                lines.append((name, 100 * day + line, ids, datetime(2026, 3, 1 + day, file)))
            if day > 2 and file == 0:
                lines.append((name, 999, "src;dst", datetime(2026, 3, 1 + day, file)))
        batches.append(lines + lines[:3])
    # Two users lose their only friendship when its file turns bad; one of them finds another friend.
    batches[0].append(("gone", 1, "100,101", datetime(2026, 3, 1)))
    batches[1].append(("stays", 1, "101,102", datetime(2026, 3, 2)))
    batches[3].append(("gone", 2, "src;dst", datetime(2026, 3, 4)))
    return batches


def test_tables_follow_every_batch(spark, deliveries):
    landing, state = work_dir(spark, "landing"), work_dir(spark, "state")
    seen, before, withdrawn = [], set(), 0
    for number, lines in enumerate(deliveries):
        spark.createDataFrame(lines, uploads.LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{number}")
        source = spark.readStream.schema(uploads.LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)
        # Every batch is a restart from the checkpoint.
        uploads.start_upload_stream(source, state, followers=[uploads.keep_degrees, matching.keep_matching]).awaitTermination()
        seen += lines
        bad = {name for name, _, line, _ in seen if ";" in line}
        ends = [sorted(map(int, line.split(","))) for name, _, line, _ in seen if name not in bad]
        edges = {(a, b) for a, b in ends if a != b}
        assert pairs(uploads.read_edge_table(spark, state)) == edges
        assert pairs(uploads.upload_degrees(spark, state)) == set(Counter(end for edge in edges for end in edge).items())
        rows = matching.read_matching(spark, state).collect()
        covered = Counter(end for row in rows for end in row)
        assert pairs(matching.read_matching(spark, state)) <= edges and set(covered.values()) == {1}
        assert all(a in covered or b in covered for a, b in edges)
        assert before & edges <= {tuple(row) for row in rows}
        withdrawn += len(before - edges)
        before = {tuple(row) for row in rows}
    assert withdrawn > 0


@pytest.mark.parametrize("most_rows", ["0", "1000000"])
def test_repair_is_maximal_with_and_without_hubs(spark, most_rows):
    spark.conf.set("dyad.broadcast.maxRows", most_rows)
    spark.conf.set("dyad.hub.minDegree", "5")
    try:
        edges = {(0, n) for n in range(1, 30)} | {(n, n + 1) for n in range(1, 40)}
        changes = [(0, 41, False), (0, 5, True), (50, 51, True)]
        old = {(0, 41), *((n, n + 1) for n in range(1, 40, 2))}
        frames = [spark.createDataFrame(sorted(rows), "src bigint, dst bigint") for rows in (edges | {(50, 51)}, old)]
        lost, gained = matching.repair_matching(*frames, spark.createDataFrame(changes, "src bigint, dst bigint, added boolean"))
        assert pairs(lost) == {(0, 41)} and pairs(gained) == {(50, 51)}
    finally:
        spark.conf.unset("dyad.broadcast.maxRows")
        spark.conf.unset("dyad.hub.minDegree")
