"""Intermediate tables, free column names, and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.session import fits_broadcast, work_dir

# Keys holding at least 1 / MAX_HOT_KEYS of all rows count as hot, so there are at most this many.
MAX_HOT_KEYS = 2_000
SPREAD = 64


# The folders that the innermost temporary_tables() block is to delete.
_temporary: list[list[str]] = []


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared working folder and read it
    back: later steps neither recompute it nor depend on any executor."""
    path = work_dir(df.sparkSession, name)
    if _temporary:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that :func:`written` makes inside the block when it
    ends.  Results must have been written elsewhere by then."""
    _temporary.append([])
    try:
        yield
    finally:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for folder in _temporary.pop():
            path = hadoop.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sent_if_small(table: DataFrame, size: Column | None = None) -> DataFrame:
    """``table``, to be sent to every task of a join when a count shows that it
    has few rows, or few entries where ``size`` tells those of a row.  A larger one
    is joined as usual.  ``table`` should be a written one."""
    rows = table.agg(F.sum(size)).first()[0] or 0 if size is not None else table.count()
    return F.broadcast(table) if fits_broadcast(table.sparkSession, rows) else table


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in the one column of
    ``ids``; rows without id stay.  Texts are moved only if ``ids`` is large."""
    return docs.join(sent_if_small(written(ids.toDF("doc_id").distinct(), "left-out")), "doc_id", "left_anti").select(*docs.columns)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_facts(rows: DataFrame, facts: DataFrame, key: str, size: str, spread_by: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per key.

    ``size`` names the column of ``facts`` with about how many ``rows`` hold
    the key.  Rows of hot keys are dealt over :data:`SPREAD` tasks by the hash
    of their column ``spread_by``, and those few facts are repeated.  The list
    of hot keys is broadcast; it has :data:`MAX_HOT_KEYS` entries at most.
    ``facts`` is read more than once and should be a written table.
    """
    total = facts.agg(F.sum(F.col(size).cast("double"))).first()[0] or 0.0
    is_hot = F.col(size) >= F.lit(total / MAX_HOT_KEYS)
    hot = facts.where(is_hot).select(key, F.lit(True).alias("is_hot"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn(
        "share", F.when(F.col("is_hot"), F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")).otherwise(F.lit(0))
    )
    shares = F.when(is_hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    repeated = facts.withColumn("share", F.explode(shares))
    return dealt.drop("is_hot").join(repeated, [key, "share"]).drop("share")
