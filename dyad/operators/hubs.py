"""Joins on vertex ids that stay balanced when hub vertices hold much of a graph.

In a social graph one user may sit on a large share of all edges.  Grouping
by vertex is harmless (aggregates combine map-side), but a shuffled join of
edge rows with a per-vertex table sends every row of a hub to one task.
:func:`hub_join` therefore deals the edge rows of a hub into slices by a hash
of the row, and repeats the hub's rows of the per-vertex table once per slice.
Both inputs are read once, and only the list of hubs is broadcast.

Hubs are the vertices of largest degree, at least ``dyad.hub.minDegree``
(default 10,000) and at most :data:`MAX_HUBS` of them.  A vertex beyond that
number holds less than one row in :data:`MAX_HUBS` and needs no slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.session import materialize, materialize_counted

MAX_HUBS = 10_000
# A hub gets one slice for about every ``dyad.hub.minDegree`` rows, up to this many.
MAX_SLICES = 10_000
MIN_DEGREE_CONF = "dyad.hub.minDegree"
DEFAULT_MIN_DEGREE = 10_000


def heaviest(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame | None:
    """The hubs among ``counts (keys, id, degree)`` as a small checkpointed
    ``(keys, id, slices)`` table, or ``None`` when no vertex is heavy enough."""
    min_degree = int(counts.sparkSession.conf.get(MIN_DEGREE_CONF, str(DEFAULT_MIN_DEGREE)))
    slices = F.least(F.ceil(F.col("degree") / min_degree), F.lit(MAX_SLICES)) + 1
    top = (
        counts.where(F.col("degree") >= min_degree)
        .orderBy(F.col("degree").desc(), *[F.col(k) for k in keys], F.col("id"))
        .limit(MAX_HUBS)
        .select(*keys, "id", slices.cast("int").alias("slices"))
    )
    hubs, seen = materialize_counted(top, rows=F.count(F.lit(1)))
    return hubs if seen["rows"] else None


def hub_ids(simple: DataFrame, keys: Sequence[str] = ()) -> DataFrame | None:
    """The hub vertices of a simple graph, see :func:`heaviest`."""
    return hubs_and_degrees(simple, keys)[0]


def hubs_and_degrees(simple: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame | None, DataFrame]:
    """:func:`hub_ids` and the checkpointed table ``(id, degree)`` behind them."""
    ends = simple.select(*keys, F.col("src").alias("id")).unionByName(simple.select(*keys, F.col("dst").alias("id")))
    degrees = materialize(ends.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree")))
    return heaviest(degrees, keys), degrees


def hubs_and_vertices(simple: DataFrame, keys: Sequence[str] = ()) -> tuple[DataFrame | None, int]:
    """:func:`hub_ids` and the number of vertices of the graph, both read from
    a checkpointed table of degrees, so that a repeated task cannot count
    vertices twice."""
    hubs, degrees = hubs_and_degrees(simple, keys)
    return hubs, degrees.count()


def hub_join(
    big: DataFrame,
    small: DataFrame,
    vertex: str,
    on: Sequence[str],
    how: str,
    hubs: DataFrame | None,
    hub_keys: Sequence[str] = (),
) -> DataFrame:
    """``big.join(small, on, how)`` with the rows of ``big`` at hub vertices
    spread over many tasks; ``how`` is inner, left, left_semi or left_anti.

    ``vertex`` is the column of ``on`` holding the vertex id; ``hubs`` comes
    from :func:`hub_ids` (``None`` plans an ordinary join) and ``hub_keys``
    are its group columns, if any.  Neither side may have a column ``slice``
    or ``slices``.
    """
    if hubs is None:
        return big.join(small, list(on), how)
    marks = F.broadcast(hubs.withColumnRenamed("id", vertex))
    match = [*hub_keys, vertex]
    slices = F.coalesce("slices", F.lit(1))
    # The slice follows from the row alone, so a repeated task deals it the same way.
    hashable = [name for name, kind in big.dtypes if "map<" not in kind]
    dealt = big.join(marks, match, "left").select(
        *big.columns, F.pmod(F.xxhash64(*hashable), slices).cast("int").alias("slice")
    )
    repeated = small.join(marks, match, "left").select(
        *small.columns, F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")
    )
    return dealt.join(repeated, [*on, "slice"], how).drop("slice")
