"""Named Parquet tables and the graphs derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def copurchase_edges(lineitem: DataFrame, min_quantity: float | None = None) -> DataFrame:
    """Distinct part pairs ``(src < dst)`` bought in one order on different lines.

    Two order lines a, b with equal ``l_orderkey`` and
    ``a.l_linenumber < b.l_linenumber`` (and, with ``min_quantity``, both
    quantities above it) pair their part keys.  Each order is first reduced
    to one row per distinct part with its smallest and largest line number,
    so the self-join pairs distinct parts only once per order: parts p and
    q are paired when ``min(p) < max(q)`` or ``min(q) < max(p)``.
    """
    rows = lineitem.where(
        F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull()
    )
    if min_quantity is not None:
        rows = rows.where(F.col("l_quantity") > min_quantity)
    parts = rows.groupBy("l_orderkey", "l_partkey").agg(
        F.min("l_linenumber").alias("first"), F.max("l_linenumber").alias("last")
    )
    a = parts.select("l_orderkey", F.col("l_partkey").alias("src"), F.col("first").alias("a_first"), F.col("last").alias("a_last"))
    b = parts.select("l_orderkey", F.col("l_partkey").alias("dst"), F.col("first").alias("b_first"), F.col("last").alias("b_last"))
    pairs = a.join(b, "l_orderkey").where(
        (F.col("src") < F.col("dst"))
        & ((F.col("a_first") < F.col("b_last")) | (F.col("b_first") < F.col("a_last")))
    )
    return pairs.select("src", "dst").distinct()


def copurchase_counts(lineitem: DataFrame, min_quantity: float | None = None) -> DataFrame:
    """One row ``(raw_rows, self_loops)`` for the co-purchase pairs, counted
    without listing them.

    Per order with n lines, the pairs with a smaller line number first are
    ``C(n, 2)`` minus the pairs of lines sharing a line number; self-loops
    are the same count restricted to lines of one part.
    """
    rows = lineitem.where(
        F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull()
    )
    if min_quantity is not None:
        rows = rows.where(F.col("l_quantity") > min_quantity)

    def pairs(n):
        return n * (n - 1) / 2

    per_line = rows.groupBy("l_orderkey", "l_partkey", "l_linenumber").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_line.groupBy("l_orderkey", "l_partkey").agg(
        F.sum("n").alias("n"), F.sum(pairs(F.col("n"))).alias("tied")
    )
    per_order_line = per_line.groupBy("l_orderkey", "l_linenumber").agg(F.sum("n").alias("n"))
    order_tied = per_order_line.groupBy("l_orderkey").agg(F.sum("n").alias("n"), F.sum(pairs(F.col("n"))).alias("tied"))
    ordered = (pairs(F.col("n")) - F.col("tied")).alias("pairs")
    tagged = order_tied.select(F.lit(True).alias("raw"), ordered).unionByName(
        per_part.select(F.lit(False).alias("raw"), ordered)
    )
    return tagged.agg(
        F.coalesce(F.sum(F.when(F.col("raw"), F.col("pairs"))), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(~F.col("raw"), F.col("pairs"))), F.lit(0)).cast("bigint").alias("self_loops"),
    )


def part_supplier_edges(lineitem: DataFrame) -> DataFrame:
    """The bipartite part-supplier graph with parts as ``2k`` and suppliers as ``2k + 1``."""
    rows = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull())
    return rows.select((F.col("l_partkey") * 2).alias("src"), (F.col("l_suppkey") * 2 + 1).alias("dst"))
