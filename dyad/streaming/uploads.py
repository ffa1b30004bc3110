"""Streaming ingestion of uploaded edge-list lines.

Uploaded lines arrive as a stream (files landing in a folder, a message
queue, ...) in roughly landing order, with late rows and whole files
delivered twice.  A file may only be loaded when *all* of its lines, in all
deliveries, are well-formed, and a bad line can arrive after good ones, so a
file that was accepted can be withdrawn later.  The job keeps, under its state
folder:

* ``bad_files/batch_id=N``: the files with a malformed line in micro-batch N;
* ``file_pairs``: every pair of every accepted file, and
* ``edges``: the distinct pairs among them, both as
  :class:`~dyad.streaming.versions.VersionedTable`;
* whatever tables its *followers* derive from the pairs that a batch adds to
  ``edges`` or takes away, such as :func:`keep_degrees`.

A batch rewrites only the buckets that its pairs fall into, and readers find a
complete table at any time.  Structured Streaming repeats a batch with the same
id and rows after a restart from the checkpoint, and every table of a batch
follows from the tables before it, so input is neither lost nor counted twice.
The end result does not depend on arrival order: it equals the batch ingestion
of the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dyad.functions.edges import high, low
from dyad.operators import uploads
from dyad.session import materialize
from dyad.streaming.versions import VersionedTable

LINES_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"
PAIR = ("src", "dst")
PAIR_SCHEMA = "src bigint, dst bigint"

# Called after each batch with the edge table, the changes (src, dst, added) and the batch id.
Follower = Callable[[VersionedTable, DataFrame, int], None]


def edge_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{state_dir.rstrip('/')}/edges", PAIR, PAIR_SCHEMA)


def degree_table(spark: SparkSession, state_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{state_dir.rstrip('/')}/degrees", ("id",), "id bigint, degree bigint")


def _land_batch(spark: SparkSession, state_dir: str, followers: Sequence[Follower]):
    file_pairs = VersionedTable(spark, f"{state_dir}/file_pairs", PAIR, f"file_name string, {PAIR_SCHEMA}")
    edges = edge_table(spark, state_dir)

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(uploads.parse_edge_lines(batch))
        bad = parsed.where(~F.col("ok")).select(uploads.FILE).distinct()
        bad.write.mode("overwrite").parquet(f"{state_dir}/bad_files/batch_id={batch_id}")
        every_bad = spark.read.schema("file_name string, batch_id bigint").parquet(f"{state_dir}/bad_files")
        every_bad = every_bad.where(F.col("batch_id") <= batch_id)
        rejected = every_bad.select(uploads.FILE).distinct()
        withdrawn = every_bad.groupBy(uploads.FILE).agg(F.min("batch_id").alias("since")).where(F.col("since") == batch_id)

        good = parsed.where(F.col("ok") & (F.col("src") != F.col("dst")))
        pairs = good.select(uploads.FILE, low().alias("src"), high().alias("dst")).distinct()
        pairs = materialize(pairs.join(rejected, uploads.FILE, "left_anti"))
        changed = file_pairs.buckets_of(pairs, batch_id)
        if not withdrawn.isEmpty():  # their pairs may be in any bucket
            changed |= file_pairs.buckets_of(file_pairs.read(batch_id).join(withdrawn, uploads.FILE, "left_semi"), batch_id)
        kept = file_pairs.read(batch_id, changed).join(withdrawn, uploads.FILE, "left_anti")
        file_pairs.publish(batch_id, kept.unionByName(pairs).distinct(), changed)

        before = edges.read(batch_id, changed)
        after = file_pairs.read(batch_id + 1, changed).select(*PAIR).distinct()
        edges.publish(batch_id, after, changed)
        if followers:
            after = edges.read(batch_id + 1, changed)
            added = after.join(before, list(PAIR), "left_anti").withColumn("added", F.lit(True))
            removed = before.join(after, list(PAIR), "left_anti").withColumn("added", F.lit(False))
            changes = materialize(added.unionByName(removed))
            for follow in followers:
                follow(edges, changes, batch_id)

    return land


def keep_degrees(spark: SparkSession, state_dir: str) -> Follower:
    """A follower that keeps every user's number of distinct friends, see
    :func:`upload_degrees`."""
    degrees = degree_table(spark, state_dir)

    def follow(edges: VersionedTable, changes: DataFrame, batch_id: int) -> None:
        step = F.when(F.col("added"), 1).otherwise(-1).cast("bigint").alias("degree")
        steps = changes.select(F.explode(F.array(*PAIR)).alias("id"), step)
        changed = degrees.buckets_of(steps, batch_id)
        summed = degrees.read(batch_id, changed).unionByName(steps).groupBy("id").agg(F.sum("degree").alias("degree"))
        degrees.publish(batch_id, summed.where(F.col("degree") > 0), changed)

    return follow


def start_upload_stream(
    lines: DataFrame,
    state_dir: str,
    available_now: bool = True,
    query_name: str | None = None,
    followers: Sequence[Callable[[SparkSession, str], Follower]] = (),
) -> StreamingQuery:
    """Start landing the streaming DataFrame ``lines`` (``file_name, line_no,
    line, landed_at``) into ``state_dir``; the stream's checkpoint lives in
    ``state_dir/checkpoint``.  With ``available_now`` the query stops after
    the input present at start has been processed.  ``followers`` keep further
    tables and must be the same at every restart."""
    state_dir, spark = state_dir.rstrip("/"), lines.sparkSession
    land = _land_batch(spark, state_dir, [follower(spark, state_dir) for follower in followers])
    writer = lines.writeStream.foreachBatch(land).option("checkpointLocation", f"{state_dir}/checkpoint")
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upload_degrees(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(id, degree)``: distinct friends of every user in the accepted files, as
    last published by a stream with :func:`keep_degrees`."""
    return degree_table(spark, state_dir).read()


def read_edge_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The simple graph of all files accepted so far, ``src < dst``, as last
    published by the stream."""
    return edge_table(spark, state_dir).read()
