"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ("friend_links", "follow_edges", "edge_lines", "matching_claims", "vertex_labels", "lineitem")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dyad-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dyad-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("dyad.work.dir", f"{scratch}/work")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark) -> str:
    return spark.conf.get("dyad.work.dir")
