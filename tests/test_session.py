"""Durable tables of the loops."""

from __future__ import annotations

import time

from dyad.session import materialize


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = spark.range(1000).selectExpr("id % 10 AS id").distinct()
    table = materialize(rows)
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == rows.count() == 10
