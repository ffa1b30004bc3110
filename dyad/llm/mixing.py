"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from dyad.llm.tables import free_name, written

# Means above this are drawn as a sum of equal parts, since exp(-mean) would vanish.
MAX_MEAN = 64.0
# Rate tables up to this many rows are broadcast.
MAX_BROADCAST_SOURCES = 100_000
SPREAD = 64


def poisson_cdf(means: pd.Series) -> pd.Series:
    """P(N <= 0), P(N <= 1), ... for Poisson counts N of the given means, until
    the rest is below the resolution of a double."""

    def cdf(value: float) -> list[float]:
        total, out = 0.0, []
        while len(out) <= value or out[-1] < 1 - 2**-53:
            count = len(out)
            step = math.exp(count * math.log(value) - value - math.lgamma(count + 1)) if value else float(count == 0)
            total += step
            out.append(total)
            if count > value and step < 2**-60:
                break
        return out

    return means.map(cdf)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """``(source, mean)``: how often to repeat each source's documents.

    ``weights`` are the wanted shares of characters by source; sources not
    named get none, and without ``weights`` all sources weigh the same.
    The mix has ``size`` times the characters of ``docs``.  A null source is a
    source named by the empty string.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.char_length(F.coalesce("text", F.lit(""))).cast("double")).alias("chars")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        sizes = sizes.join(F.broadcast(named), "source", "left").fillna(0.0, ["weight"])
    sizes = written(sizes, "source-sizes")
    filled = F.col("chars") > 0
    chars, weight = sizes.agg(F.sum("chars"), F.sum(F.when(filled, F.col("weight")))).first()
    wanted = F.lit(size * (chars or 0.0) / weight if weight else 0.0) * F.col("weight")
    return sizes.select("source", F.when(filled, wanted / F.col("chars")).otherwise(F.lit(0.0)).alias("mean"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Each document as often as its Poisson draw says, in random order.

    The draw is a hash of ``seed``, the document's id and its text, looked up
    in the distribution's cumulative table, so it does not depend on partitions
    or retries.  Adds the column ``copy`` (0, 1, ...; underscores are added to
    the name where ``docs`` has it).  Identical rows get the same draw.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("mean") / MAX_MEAN)).cast("int")
    tables = written(
        rates.withColumn("parts", parts).withColumn("cdf", pandas_udf(poisson_cdf, "array<double>")(F.col("mean") / F.col("parts"))), "mixing-rates"
    ).select(F.struct("source", "parts", "cdf").alias("rate"))

    row, copy = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), free_name(docs, "copy")
    keyed = docs.select(row, F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    same_source = F.coalesce("row.source", F.lit("")) == F.col("rate.source")
    if tables.count() <= MAX_BROADCAST_SOURCES:
        rated = keyed.join(F.broadcast(tables), same_source)
    else:  # one source may hold much of all rows, so its rows are dealt over many tasks
        shares = tables.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        keyed = keyed.withColumn("own_share", F.pmod("key", F.lit(SPREAD)).cast("int"))
        rated = keyed.join(shares, same_source & (F.col("own_share") == F.col("share")))

    def draw(part):
        uniform = F.shiftrightunsigned(F.xxhash64("key", part), 11) * F.lit(2.0**-53)
        return F.size(F.filter("rate.cdf", lambda bound: bound <= uniform))

    draws = F.transform(F.sequence(F.lit(1), "rate.parts"), draw)
    times = F.aggregate(draws, F.lit(0), lambda total, count: total + count)
    copies = F.when(times > 0, F.sequence(F.lit(0), times - 1))
    out = rated.select("row", "key", F.explode(copies).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "key", "copy")
    return (
        out.withColumn("place", place)
        .repartition("place")
        .sortWithinPartitions("place")
        .select("row.*", F.col("copy").alias(copy))
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 42) -> DataFrame:
    """:func:`replicate` at the rates that give the sources their weights."""
    return replicate(docs, repetition_rates(docs, weights, size), seed)
