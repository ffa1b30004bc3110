"""Edge-list operators: canonical form, simple graph, vertices, degrees, profiles.

An edge table is a DataFrame with BIGINT columns ``src`` and ``dst`` read as
undirected: orientation carries no meaning, repeats and self-loops may occur,
and every 64-bit value (-1, 0 and the extremes included) is an ordinary id.
The *simple graph* keeps one row per unordered pair {a, b} with a != b,
stored as ``src < dst``; the *arcs* give every simple edge in both
directions as ``(id, nbr)``.

All per-vertex aggregates are fixed-width (counts, min, max), so Spark
combines them map-side and a hub vertex never concentrates its rows in one
task.  Optional ``keys`` columns run the same operator independently per
group (one graph per claim or per uploaded file) in a single plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyad.functions.edges import checked, high, low
from dyad.operators.hubs import hub_join


def canonical_edges(
    edges: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = (), strict: bool = True
) -> DataFrame:
    """Each row with the smaller id first; repeats and self-loops kept.

    With ``strict`` (the default) a null endpoint fails the job.  Pass
    ``strict=False`` only for rows already known to be complete: the check
    is an expression, and Spark may evaluate it before filters that sit
    above it in the plan.
    """
    s, d = (checked(src), checked(dst)) if strict else (F.col(src), F.col(dst))
    return edges.select(*keys, low(s, d).alias("src"), high(s, d).alias("dst"))


def simple_edges(
    edges: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = (), strict: bool = True
) -> DataFrame:
    """The simple undirected graph: one ``src < dst`` row per distinct pair."""
    canon = canonical_edges(edges, src, dst, keys, strict)
    return canon.where(F.col("src") != F.col("dst")).distinct()


def graph_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids occurring in the table, ids with only self-loops included."""
    return (
        edges.select(F.col(src).alias("id"))
        .unionByName(edges.select(F.col(dst).alias("id")))
        .distinct()
    )


def symmetric_arcs(simple: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every simple edge in both directions as ``(id, nbr)``."""
    forward = simple.select(*keys, F.col("src").alias("id"), F.col("dst").alias("nbr"))
    backward = simple.select(*keys, F.col("dst").alias("id"), F.col("src").alias("nbr"))
    return forward.unionByName(backward)


def endpoint_occurrences(edges: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = ()) -> DataFrame:
    """One ``id`` row per endpoint of every row: a self-loop gives two."""
    return edges.select(*keys, F.col(src).alias("id")).unionByName(edges.select(*keys, F.col(dst).alias("id")))


def row_degrees(edges: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = ()) -> DataFrame:
    """``(id, degree)``: rows at the id, repeats counted, self-loops twice."""
    return endpoint_occurrences(edges, src, dst, keys).groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))


def simple_degrees(simple: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(id, degree)``: number of distinct neighbours in the simple graph."""
    return symmetric_arcs(simple, keys).groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, degree, simple_degree)`` for every id of the raw table.

    ``degree`` counts rows (the verifier's degree); ``simple_degree`` counts
    distinct other ids joined to it, 0 for an id with only self-loops.
    """
    raw = row_degrees(edges)
    simple = simple_degrees(simple_edges(edges)).withColumnRenamed("degree", "simple_degree")
    return (
        raw.join(simple, "id", "left")
        .select("id", "degree", F.coalesce("simple_degree", F.lit(0)).cast("bigint").alias("simple_degree"))
    )


def max_degree(edges: DataFrame) -> DataFrame:
    """One row: the largest row degree, 0 for an empty table."""
    return row_degrees(edges).agg(F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_degree"))


def self_loops(edges: DataFrame) -> DataFrame:
    """``(id, rows)`` for ids with self-loop rows, counting repeats."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Unordered pairs listed more than once, with copies and reversed copies."""
    return (
        edges.groupBy(low().alias("src"), high().alias("dst"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count(F.when(F.col("src") > F.col("dst"), True)).alias("reversed"),
        )
        .where(F.col("copies") >= 2)
    )


def degree_histogram(simple: DataFrame) -> DataFrame:
    """``(degree, vertices)``: how many ids have each distinct-neighbour count."""
    return simple_degrees(simple).groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_hubs(simple: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` ids with most distinct neighbours, ties by smaller id.

    ``orderBy().limit()`` plans as a per-partition top-n with a merge of
    ``n`` rows per partition, so no task sees more than its own share.
    """
    top = simple_degrees(simple).orderBy(F.col("degree").desc(), F.col("id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("id").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "degree")


def triplets(edges: DataFrame, vertices: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Every edge with both endpoints' attributes: ``(src, dst, src_attr, dst_attr)``.

    ``vertices`` has an ``id`` column and any attribute columns, which are
    packed into one struct per endpoint; an endpoint without a vertex row
    gets a null struct.  Edge rows at ``hubs`` are spread over many tasks.
    """
    attrs = [c for c in vertices.columns if c != "id"]
    packed = vertices.select("id", F.struct(*attrs).alias("attr"))
    src_side = packed.select(F.col("id").alias("src"), F.col("attr").alias("src_attr"))
    dst_side = packed.select(F.col("id").alias("dst"), F.col("attr").alias("dst_attr"))
    with_src = hub_join(edges, src_side, "src", ["src"], "left", hubs)
    return hub_join(with_src, dst_side, "dst", ["dst"], "left", hubs).select(
        *[c for c in edges.columns], "src_attr", "dst_attr"
    )


def aggregate_neighbors(
    simple: DataFrame, vertices: DataFrame | None, *aggs, where=None, hubs: DataFrame | None = None
) -> DataFrame:
    """Reduce over each vertex's neighbours: ``(id, <aggs>)``.

    The arcs ``(id, nbr)`` of the simple graph carry the neighbour's
    attributes from ``vertices`` (an ``id`` column plus attributes, renamed
    ``nbr_<name>``) when given; ``where`` filters the arcs first.  The
    aggregates are any Spark aggregate columns (``max_by``, ``bool_and``,
    ``bit_or``, ...), combined map-side before the shuffle.  Arcs into ``hubs``
    are spread over many tasks when they meet the attributes.
    """
    arcs = symmetric_arcs(simple)
    if vertices is not None:
        renamed = vertices.select(
            F.col("id").alias("nbr"), *[F.col(c).alias(f"nbr_{c}") for c in vertices.columns if c != "id"]
        )
        arcs = hub_join(arcs, renamed, "nbr", ["nbr"], "left", hubs)
    if where is not None:
        arcs = arcs.where(where)
    return arcs.groupBy("id").agg(*aggs)


def matched_pairs(labelled: DataFrame, flag: str = "matched") -> DataFrame:
    """The pairs ``(src, dst)`` of an edge table whose ``flag`` column is true."""
    return labelled.where(F.col(flag)).select("src", "dst")


def leaf_vertices(simple: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Ids with one distinct neighbour: ``(id, nbr, nbr_degree)``.

    Many leaves may hang off one hub, so the neighbour-degree lookup spreads
    rows at ``hubs`` over many tasks (see :mod:`dyad.operators.hubs`).
    """
    deg = simple_degrees(simple)
    arcs = symmetric_arcs(simple)
    leaves = arcs.join(deg.where(F.col("degree") == 1).select("id"), "id", "left_semi")
    nbr_deg = deg.select(F.col("id").alias("nbr"), F.col("degree").alias("nbr_degree"))
    return hub_join(leaves, nbr_deg, "nbr", ["nbr"], "inner", hubs).select("id", "nbr", "nbr_degree")


def edge_degree_triplets(simple: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Every simple edge with both endpoints' distinct-neighbour counts.

    Edge rows at ``hubs`` are spread over many tasks.
    """
    deg = simple_degrees(simple)
    src_deg = deg.select(F.col("id").alias("src"), F.col("degree").alias("src_degree"))
    dst_deg = deg.select(F.col("id").alias("dst"), F.col("degree").alias("dst_degree"))
    with_src = hub_join(simple.select("src", "dst"), src_deg, "src", ["src"], "inner", hubs)
    return hub_join(with_src, dst_deg, "dst", ["dst"], "inner", hubs).select("src", "dst", "src_degree", "dst_degree")


def neighbor_summary(
    simple: DataFrame, hubs: DataFrame | None = None, degrees: DataFrame | None = None
) -> DataFrame:
    """Per id: neighbour count, smallest and largest neighbour, the largest
    neighbour degree and the number of neighbours that are leaves.

    ``degrees`` (see :func:`simple_degrees`) may be passed when already computed.
    """
    degrees = simple_degrees(simple) if degrees is None else degrees
    nbr_deg = degrees.select(F.col("id").alias("nbr"), F.col("degree").alias("nbr_degree"))
    arcs = hub_join(symmetric_arcs(simple), nbr_deg, "nbr", ["nbr"], "inner", hubs)
    return arcs.groupBy("id").agg(
        F.count(F.lit(1)).alias("neighbors"),
        F.min("nbr").alias("min_nbr"),
        F.max("nbr").alias("max_nbr"),
        F.max("nbr_degree").alias("max_nbr_degree"),
        F.count(F.when(F.col("nbr_degree") == 1, True)).alias("leaf_neighbors"),
    )


def profile_graph(
    edges: DataFrame, src: str = "src", dst: str = "dst", keys: Sequence[str] = (), strict: bool = True
) -> DataFrame:
    """Size profile of a raw edge table, one row per group of ``keys``.

    ``raw_rows``, ``self_loops``, ``simple_edges``, ``vertices`` (ids in a
    simple edge), ``leaves`` (one distinct neighbour) and ``max_degree``
    (most distinct neighbours, 0 for none).  The raw rows, the simple edges
    and the vertex degrees are tagged and reduced by one aggregation, so
    without ``keys`` the result is always one row, even for an empty table.
    """
    canon = canonical_edges(edges, src, dst, keys, strict)
    simple = canon.where(F.col("src") != F.col("dst")).distinct()
    no_flag = F.lit(None).cast("boolean")
    no_degree = F.lit(None).cast("bigint")
    raw = canon.select(*keys, F.lit(0).alias("kind"), (F.col("src") == F.col("dst")).alias("loop"), no_degree.alias("degree"))
    pairs = simple.select(*keys, F.lit(1).alias("kind"), no_flag.alias("loop"), no_degree.alias("degree"))
    degs = simple_degrees(simple, keys).select(*keys, F.lit(2).alias("kind"), no_flag.alias("loop"), "degree")
    tagged = raw.unionByName(pairs).unionByName(degs)
    kind = F.col("kind")
    return tagged.groupBy(*keys).agg(
        F.count(F.when(kind == 0, True)).alias("raw_rows"),
        F.count(F.when((kind == 0) & F.col("loop"), True)).alias("self_loops"),
        F.count(F.when(kind == 1, True)).alias("simple_edges"),
        F.count(F.when(kind == 2, True)).alias("vertices"),
        F.count(F.when((kind == 2) & (F.col("degree") == 1), True)).alias("leaves"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_degree"),
    )
