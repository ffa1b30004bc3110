"""Connected components of graphs given as link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.llm.tables import join_facts, written


def _pull_to_minimum(arcs: DataFrame) -> DataFrame:
    """For arcs ``(a, b)``, connect each ``b`` with the smallest id next to ``a``."""
    arcs = written(arcs.where(F.col("a") != F.col("b")).distinct(), "component-arcs")
    minima = arcs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count(F.lit(1)).alias("arcs"))
    joined = join_facts(arcs, written(minima, "component-minima"), "a", "arcs", "b")
    return joined.select("a", "b", "low")


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id
    that links lead to.

    Alternates two steps until nothing changes: first every larger neighbour
    of a vertex is linked with the smallest one, then every smaller one.  Both
    keep components whole and end in stars around the smallest ids after a
    number of rounds that grows with the logarithm of the size.  No vertex
    gathers its neighbours.  Null ends are ignored.
    """
    links = links.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    edges, before = links, None
    while True:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        large = _pull_to_minimum(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        downward = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _pull_to_minimum(downward)
        small = small.select("b", "low").union(small.select("a", "low")).toDF("a", "b").where(F.col("a") != F.col("b"))
        edges = written(small.distinct(), "component-edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    stars = edges.groupBy("a").agg(F.min("b").alias("component"))
    return ids.join(stars, ids["id"] == stars["a"], "left").select("id", F.coalesce("component", "id").alias("component"))
