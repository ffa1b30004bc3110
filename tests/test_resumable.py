"""The restartable job resumes after a stop and ends with the same pairs."""

from __future__ import annotations

import os
import uuid

import pytest

from dyad.plans import matching_jobs, resumable


def test_stop_and_resume_equals_uninterrupted(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    uninterrupted = sorted(tuple(r) for r in matching_jobs.compute_matching(spark, tables).collect())
    out = f"{scratch}/resumable-{uuid.uuid4().hex[:8]}"
    for stop in (2, 3):
        with pytest.raises(InterruptedError):
            resumable.compute_matching_resumable(spark, tables, out, stop_after=stop)
    final = sorted(tuple(r) for r in resumable.compute_matching_resumable(spark, tables, out).collect())
    assert final == uninterrupted
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(f"{out}/{files[0]}") as fh:
        lines = sorted(fh.read().split())
    assert lines == sorted(f"{a},{b},1" for a, b in uninterrupted)
    again = sorted(tuple(r) for r in resumable.compute_matching_resumable(spark, tables, out).collect())
    assert again == uninterrupted


def _round_files(state: str) -> dict:
    found = {}
    for folder, _, names in os.walk(state):
        if "/match/" in folder or "/augment/" in folder or "/meta/" in folder:
            found |= {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns for name in names}
    return found


def test_finished_rounds_are_not_computed_again(spark, data_dir, scratch):
    tables, out = f"{data_dir}/sf0.001", f"{scratch}/resumable-{uuid.uuid4().hex[:8]}"
    with pytest.raises(InterruptedError):
        resumable.compute_matching_resumable(spark, tables, out, stop_after=3)
    before = {name: at for name, at in _round_files(f"{out}._rounds").items() if "/meta/" in name or "/match/1/" in name}
    assert before
    resumable.compute_matching_resumable(spark, tables, out)
    after = _round_files(f"{out}._rounds")
    assert {name: after.get(name) for name in before} == before


def test_changed_input_or_seed_gives_a_new_result(spark, data_dir, scratch):
    out = f"{scratch}/resumable-{uuid.uuid4().hex[:8]}"
    def run(tables, seed):
        return sorted(tuple(r) for r in resumable.compute_matching_resumable(spark, tables, out, seed=seed).collect())

    first = run(f"{data_dir}/sf0.001", 1)
    assert run(f"{data_dir}/sf0.001", 2) != first
    smaller = f"{scratch}/tables-{uuid.uuid4().hex[:8]}"
    spark.read.parquet(f"{data_dir}/sf0.001/friend_links.parquet").limit(500).write.parquet(f"{smaller}/friend_links.parquet")
    assert len(run(smaller, 1)) < len(first)
    with open(f"{out}/{resumable.RESULT_FILE}") as file:
        assert len(file.read().split()) < len(first)
