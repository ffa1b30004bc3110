"""Session settings and durable working folders.

Iterative jobs cut their lineage after every round with ``checkpoint()``,
which writes to the shared folder named by ``spark.checkpoint.dir``.  The
folder is read from the session, never invented here: on a cluster it must
be a path every executor can reach (HDFS, object store, shared volume).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for.  Adaptive execution re-plans joins
# from runtime sizes (so small per-round sides broadcast without a static
# guess), coalesces tiny shuffle partitions and splits partitions skewed by
# hub vertices.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Loops checkpoint every round; let Spark delete checkpoint files of
    # rounds that are no longer referenced instead of keeping them all.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WORK_DIR_CONF = "dyad.work.dir"

# Largest row count of a per-round table (newly matched ids and the like)
# that the loops broadcast instead of shuffling the big side of a join.
BROADCAST_ROWS_CONF = "dyad.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# With this setting Spark deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "dyad", conf: dict | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` applied.

    ``conf`` entries win over the defaults.  ``spark.checkpoint.dir`` must be
    supplied by the caller (or the cluster's defaults) for iterative jobs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "iterative matching jobs need spark.checkpoint.dir: a folder shared by all executors"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs that the caller gave no path for.

    Uses ``dyad.work.dir`` when set, else a folder beside the checkpoints.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/dyad-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint and return it.

    A reliable checkpoint survives the loss of executors, unlike a local
    one, and keeps each loop round's plan from growing with the rounds.
    The rows are first coalesced (without a shuffle) to at most
    ``spark.sql.shuffle.partitions`` partitions: loop state built from
    unions with its own last value would otherwise gain partitions,
    and tasks, every round.

    Once the rows are written, the shuffle files behind them are of no more use
    and are deleted.  Otherwise those of all rounds would pile up until the
    driver collects its garbage.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return df.coalesce(partitions).checkpoint(eager=True)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize_counted(df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
    """:func:`materialize` that also returns aggregate ``metrics`` of the rows.

    The metrics (e.g. ``rows=F.count(F.lit(1))``) are observed while the
    checkpoint is written, so counting costs no extra job.
    """
    observation = Observation()
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    out = materialize(observed)
    return out, observation.get


def fits_broadcast(spark: SparkSession, rows: int) -> bool:
    """Whether ``rows`` (an exact count) is within ``dyad.broadcast.maxRows``."""
    return rows <= int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
