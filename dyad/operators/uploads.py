"""Uploaded edge-list files: parsing, validation, ingestion and per-file graphs.

An upload table has one row per received line: ``(file_name, line_no,
line, landed_at)``, where a file may be delivered more than once (each
delivery with its own ``landed_at``) and rows equal in ``file_name``,
``line_no`` and ``landed_at`` are copies.  A file is *accepted* when every
line of every delivery is well-formed (see :mod:`dyad.functions.parsing`);
a single bad line rejects the whole file so it can be fixed and re-sent.

Every per-file figure is computed in two aggregation levels (per line or
pair first, then per file), so a very large file is spread over many tasks
before its totals are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.edges import high, low
from dyad.functions.parsing import parse_edge
from dyad.operators.graph import profile_graph

FILE = "file_name"
LINE_KEY = (FILE, "line_no", "landed_at")


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, landed_at, src, dst, ok)``, one row per distinct line key."""
    # Rows equal in the line key are exact copies, so a distinct over the
    # four columns (a hash aggregate) keeps one of each.
    unique = lines.select(*LINE_KEY, "line").distinct()
    return unique.select(*LINE_KEY, parse_edge("line").alias("e")).select(
        *LINE_KEY, "e.src", "e.dst", "e.ok"
    )


def validate_edge_files(parsed: DataFrame) -> DataFrame:
    """Per file: line and delivery counts, first landing, bad lines, the first
    bad line number, acceptance and the number of distinct simple edges."""
    per_line = parsed.groupBy(FILE, "line_no").agg(F.max(~F.col("ok")).alias("bad"))
    line_stats = per_line.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("bad"), True)).alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    deliveries = (
        parsed.select(FILE, "landed_at")
        .distinct()
        .groupBy(FILE)
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("landed_at").alias("first_landed_at"))
    )
    edges = (
        parsed.where(F.col("ok") & (F.col("src") != F.col("dst")))
        .select(FILE, low().alias("src"), high().alias("dst"))
        .distinct()
        .groupBy(FILE)
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return (
        line_stats.join(deliveries, FILE)
        .join(edges, FILE, "left")
        .select(
            FILE,
            "lines",
            "deliveries",
            "first_landed_at",
            "bad_lines",
            "first_bad_line",
            (F.col("bad_lines") == 0).alias("accepted"),
            F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"),
        )
    )


def rejected_files(report: DataFrame) -> DataFrame:
    """The files that cannot be loaded, with their first malformed line."""
    return report.where(~F.col("accepted")).select(FILE, "first_bad_line", "bad_lines", "lines")


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines of the files with no malformed line in any delivery."""
    bad_files = parsed.where(~F.col("ok")).select(FILE).distinct()
    return parsed.where(F.col("ok")).join(bad_files, FILE, "left_anti")


def file_edges(parsed: DataFrame) -> DataFrame:
    """``(file_name, src, dst)``: the simple graph of each accepted file."""
    good = accepted_lines(parsed).where(F.col("src") != F.col("dst"))
    return good.select(FILE, low().alias("src"), high().alias("dst")).distinct()


def ingest_edges(parsed: DataFrame) -> DataFrame:
    """The simple graph of all accepted files together."""
    good = accepted_lines(parsed).where(F.col("src") != F.col("dst"))
    return good.select(low().alias("src"), high().alias("dst")).distinct()


def upload_graph_profile(parsed: DataFrame) -> DataFrame:
    """Per accepted file: self-loop lines, simple edges, vertices, leaves, max degree."""
    good = accepted_lines(parsed)
    loops = (
        good.select(FILE, "line_no", (F.col("src") == F.col("dst")).alias("loop"))
        .groupBy(FILE, "line_no")
        .agg(F.max("loop").alias("loop"))
        .groupBy(FILE)
        .agg(F.count(F.when(F.col("loop"), True)).alias("self_loop_lines"))
    )
    profile = profile_graph(good.select(FILE, "src", "dst"), keys=[FILE], strict=False)
    return loops.join(profile, FILE).select(
        FILE, "self_loop_lines", "simple_edges", "vertices", "leaves", "max_degree"
    )
