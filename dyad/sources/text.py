"""Headerless comma-separated text: edge lists, matchings and labels.

The scans read lines with ``spark.read.text`` and parse them with built-in
expressions (see :mod:`dyad.functions.parsing`) rather than ``read.csv``:
CSV parsing would reject the three-field ``src,dst,1`` form of a written
matching under a two-column schema, yet accept ``1,`` as a null.  A
malformed line fails the job, naming the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.functions.parsing import fields, parse_edge, to_id
from dyad.operators.claims import CLAIM, read_claims


def parse_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(src, dst)`` from text lines; fails on the first malformed line."""
    parsed = lines.select(F.col(column).alias("line"), parse_edge(column).alias("e"))
    return parsed.select(
        F.when(F.col("e.ok"), F.col("e.src"))
        .otherwise(F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("line"))))
        .alias("src"),
        F.col("e.dst").alias("dst"),
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """An edge table ``(src, dst)`` from headerless ``src,dst[,...]`` lines."""
    return parse_lines(spark.read.text(path))


def read_matching(spark: SparkSession, path: str, claim_id: int = 1) -> DataFrame:
    """A written matching as canonical pairs ``(claim_id, src, dst)``, smaller
    id first, keeping every repeat so duplicates can be found."""
    edges = read_edges(spark, path).withColumn(CLAIM, F.lit(claim_id))
    return read_claims(edges)


def read_vertex_labels(spark: SparkSession, path: str) -> DataFrame:
    """``(id, label)`` rows from headerless ``id,label`` lines."""
    lines = spark.read.text(path)
    parts = fields("value")
    first = to_id(F.get(parts, 0))
    second = to_id(F.get(parts, 1)).try_cast("int")
    ok = first.isNotNull() & second.isNotNull()
    return lines.select(
        F.when(ok, first).otherwise(F.raise_error(F.concat(F.lit("malformed label line: "), F.col("value")))).alias("id"),
        second.alias("label"),
    )


def _lines(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string"), F.lit("1")).alias("value"))


def write_edges(edges: DataFrame, path: str) -> None:
    """Write ``src,dst`` lines as headerless text files at ``path``, replacing
    whatever was there."""
    edges.select(F.concat_ws(",", "src", "dst").alias("value")).write.mode("overwrite").text(path)


def write_labels(labels: DataFrame, path: str) -> None:
    """Write ``id,label`` lines as headerless text files at ``path``, replacing
    whatever was there."""
    labels.select(F.concat_ws(",", "id", "label").alias("value")).write.mode("overwrite").text(path)


def write_matching(pairs: DataFrame, path: str) -> None:
    """Write ``src,dst,1`` lines as one headerless text file at ``path``,
    replacing whatever was there.

    ``repartition(1)`` (not ``coalesce``) keeps the upstream work parallel;
    only the final write is one task.  Note that the earlier content of
    ``path`` is replaced, so ``path`` must not be the job's own input.
    """
    _lines(pairs).repartition(1).write.mode("overwrite").text(path)


def write_claims(claims: DataFrame, path: str) -> DataFrame:
    """Write each claim as one ``src,dst,1`` text file in ``path/claim_id=<c>/``.

    Rows go out as given (repeats and orientation kept).  All rows of a
    claim are routed to one writer task so each claim gets a single file;
    the task streams them, holding none in memory.  Returns the rows written
    as ``(claim_id, src, dst, attr)``.
    """
    rows = claims.select(CLAIM, "src", "dst")
    out = rows.select(CLAIM, F.concat_ws(",", F.col("src").cast("string"), F.col("dst").cast("string"), F.lit("1")).alias("value"))
    out.repartition(CLAIM).write.mode("overwrite").partitionBy(CLAIM).text(path)
    return rows.withColumn("attr", F.lit(1))
