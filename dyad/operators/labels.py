"""Checking a labelled vertex set as a maximal independent set of a graph.

Labels are ``(id, label)`` rows that may repeat or conflict; an id is a
*member* when any of its rows has label 1.  A member set is independent when
no simple edge joins two members, and maximal when every other vertex of the
graph has a member neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.operators.graph import simple_degrees, symmetric_arcs
from dyad.operators.hubs import hub_join


def vertex_membership(labels: DataFrame) -> DataFrame:
    """``(id, member, rows, conflicting)``: one row per labelled id.

    ``member`` when some row says 1; ``rows`` counts rows, null labels
    included; ``conflicting`` when two or more distinct non-null labels occur.
    """
    return labels.groupBy("id").agg(
        F.coalesce(F.max(F.col("label") == 1), F.lit(False)).alias("member"),
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("label") >= 2).alias("conflicting"),
    )


def members(labels: DataFrame) -> DataFrame:
    """Distinct ids with a row labelled 1."""
    return labels.where(F.col("label") == 1).select("id").distinct()


def independent_set_violations(simple: DataFrame, labels: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Simple edges whose two ends are both members.

    Edges at ``hubs`` are spread over many tasks.
    """
    found = simple.select("src", "dst")
    for end in ("src", "dst"):
        found = hub_join(found, members(labels).withColumnRenamed("id", end), end, [end], "left_semi", hubs)
    return found.select("src", "dst")


def undominated_vertices(simple: DataFrame, labels: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """``(id, degree)``: non-members of the graph with no member neighbour.

    Arcs into ``hubs`` are spread over many tasks.
    """
    m = members(labels)
    arcs = symmetric_arcs(simple)
    dominated = hub_join(arcs, m.withColumnRenamed("id", "nbr"), "nbr", ["nbr"], "left_semi", hubs).select("id").distinct()
    return simple_degrees(simple).join(m, "id", "left_anti").join(dominated, "id", "left_anti")


def verify_independent_set(simple: DataFrame, labels: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """One row ``(independent, maximal, size)`` for the members of ``labels``."""
    tagged = (
        independent_set_violations(simple, labels, hubs).select(F.lit(0).alias("kind"))
        .unionByName(undominated_vertices(simple, labels, hubs).select(F.lit(1).alias("kind")))
        .unionByName(members(labels).select(F.lit(2).alias("kind")))
    )
    counts = tagged.agg(*[F.count(F.when(F.col("kind") == k, True)).alias(n) for k, n in
                          ((0, "violations"), (1, "undominated"), (2, "size"))])
    independent = F.col("violations") == 0
    return counts.select(
        independent.alias("independent"),
        (independent & (F.col("undominated") == 0)).alias("maximal"),
        "size",
    )
