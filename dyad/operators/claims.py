"""Checks and bookkeeping for claimed matchings of a graph.

A claims table holds one or more claimed matchings, told apart by an integer
``claim_id``, with one ``(src, dst)`` row per claimed pair in either
orientation.  Rows may repeat, name non-edges or share an endpoint: finding
those defects is the point.  The graph is a raw edge table (see
:mod:`dyad.operators.graph`).

Every operator works on all claims in one plan, keyed by ``claim_id``.  The
handful of outputs that list *every* vertex or edge of the graph per claim
(the uncovered vertices, the residual edges) repeat each graph row once per
claim id, with the (size-checked) list of ids exploded map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.functions.edges import checked, high, low
from dyad.operators.graph import simple_degrees, simple_edges, symmetric_arcs
from dyad.operators.hubs import hub_join

CLAIM = "claim_id"

# Buckets that graph rows are dealt into when they are repeated for every claim.
EXPANSION_BUCKETS = 64


def read_claims(claims: DataFrame) -> DataFrame:
    """Canonical claimed pairs ``(claim_id, src, dst)``, smaller id first.

    Keeps every row, repeats included, so duplicates stay visible; drops any
    further columns.  Fails the job on a null endpoint.
    """
    s, d = checked("src", "claimed endpoint"), checked("dst", "claimed endpoint")
    return claims.select(F.col(CLAIM), low(s, d).alias("src"), high(s, d).alias("dst"))


def claimed_pairs(claims: DataFrame) -> DataFrame:
    """Distinct canonical pairs per claim."""
    return read_claims(claims).distinct()


def friendships(edges: DataFrame) -> DataFrame:
    """Distinct canonical pairs joined by some edge row, self-loops included."""
    return edges.select(low().alias("src"), high().alias("dst")).distinct()


def claim_ids(claims: DataFrame) -> DataFrame:
    return claims.select(CLAIM).distinct()


def per_claim(df: DataFrame, claims: DataFrame) -> DataFrame:
    """``df`` repeated once per distinct claim id, as a ``claim_id`` column.

    Used only where the output itself has a row per claim and vertex (or
    edge).  Rows are dealt into buckets by hash and the claim ids repeated
    once per bucket, so this is an even equi-join for any number of claims.
    """
    every = F.sequence(F.lit(0), F.lit(EXPANSION_BUCKETS - 1))
    ids = claim_ids(claims).withColumn("bucket", F.explode(every))
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(EXPANSION_BUCKETS)).cast("int")
    return df.withColumn("bucket", bucket).join(ids, "bucket").select(CLAIM, *df.columns)


def covered(claims: DataFrame) -> DataFrame:
    """``(claim_id, id)``: ids occurring in some row of the claim."""
    canon = read_claims(claims)
    return (
        canon.select(CLAIM, F.col("src").alias("id"))
        .unionByName(canon.select(CLAIM, F.col("dst").alias("id")))
        .distinct()
    )


def duplicate_edges(claims: DataFrame) -> DataFrame:
    """Pairs listed two or more times in a claim, either orientation."""
    return (
        read_claims(claims)
        .groupBy(CLAIM, "src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def foreign_edges(claims: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct claimed pairs that no edge row joins (a self-pair needs a self-loop)."""
    return claimed_pairs(claims).join(friendships(edges), ["src", "dst"], "left_anti").select(CLAIM, "src", "dst")


def claim_degrees(claims: DataFrame) -> DataFrame:
    """``(claim_id, id, degree, rows)``: endpoint occurrences and rows containing the id."""
    canon = read_claims(claims)
    ends = canon.select(CLAIM, F.posexplode(F.array("src", "dst")).alias("pos", "id"), "src", "dst")
    return ends.groupBy(CLAIM, "id").agg(
        F.count(F.lit(1)).alias("degree"),
        F.count(F.when((F.col("pos") == 0) | (F.col("src") != F.col("dst")), True)).alias("rows"),
    )


def conflicting_vertices(claims: DataFrame) -> DataFrame:
    """Ids occurring in two or more claimed rows; a self-pair counts twice."""
    return claim_degrees(claims).where(F.col("degree") >= 2).select(CLAIM, "id", "degree")


def covered_edge_counts(claims: DataFrame, simple: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """``(claim_id, touched)``: simple edges with at least one end covered.

    Computed as the sum of covered degrees minus the edges with both ends
    covered, so the per-claim residual never has to be listed.  Edge rows at
    ``hubs`` are spread over many tasks.
    """
    cov = covered(claims)
    deg = simple_degrees(simple)
    degree_sum = cov.join(deg, "id").groupBy(CLAIM).agg(F.sum("degree").alias("degree_sum"))
    at_src = hub_join(simple, cov.withColumnRenamed("id", "src"), "src", ["src"], "inner", hubs)
    both = (
        hub_join(at_src, cov.withColumnRenamed("id", "dst"), "dst", [CLAIM, "dst"], "inner", hubs)
        .groupBy(CLAIM)
        .agg(F.count(F.lit(1)).alias("both"))
    )
    return degree_sum.join(both, CLAIM, "left").select(
        CLAIM, (F.col("degree_sum") - F.coalesce("both", F.lit(0))).alias("touched")
    )


def verify_claims(
    claims: DataFrame, edges: DataFrame, simple: DataFrame | None = None, hubs: DataFrame | None = None
) -> DataFrame:
    """One verdict per claim: ``(claim_id, valid, reason, size, maximal)``.

    Counts the simple edges once (an action) to decide maximality.

    ``reason`` is the first rule broken, in order: ``duplicate_edge``,
    ``not_subset``, ``not_matching``; else ``ok``.  ``size`` counts the
    claim's rows.  ``maximal`` holds for a valid claim that leaves no simple
    edge with both ends uncovered.  ``simple`` (the simple graph of
    ``edges``) and its ``hubs`` may be passed when already computed.
    """
    canon = read_claims(claims)
    sizes = canon.groupBy(CLAIM).agg(F.count(F.lit(1)).alias("size"))
    dup = duplicate_edges(claims).select(CLAIM).distinct().withColumn("dup", F.lit(True))
    foreign = foreign_edges(claims, edges).select(CLAIM).distinct().withColumn("foreign", F.lit(True))
    conflict = conflicting_vertices(claims).select(CLAIM).distinct().withColumn("conflict", F.lit(True))
    simple = simple_edges(edges) if simple is None else simple
    total = simple.count()
    touched = covered_edge_counts(claims, simple, hubs)
    reason = (
        F.when(F.col("dup"), "duplicate_edge")
        .when(F.col("foreign"), "not_subset")
        .when(F.col("conflict"), "not_matching")
        .otherwise("ok")
    )
    verdict = (
        sizes.join(dup, CLAIM, "left")
        .join(foreign, CLAIM, "left")
        .join(conflict, CLAIM, "left")
        .join(touched, CLAIM, "left")
        .withColumn("reason", reason)
    )
    valid = F.col("reason") == "ok"
    return verdict.select(
        CLAIM,
        valid.alias("valid"),
        "reason",
        "size",
        (valid & (F.coalesce("touched", F.lit(0)) == F.lit(total))).alias("maximal"),
    )


def valid_claims(claims: DataFrame, edges: DataFrame) -> DataFrame:
    """Canonical pairs ``(claim_id, src, dst)`` of the claims that are valid
    matchings of the simple graph (a self-pair is never valid).

    ``edges`` may be the raw table or its simple graph.
    """
    broken = (
        duplicate_edges(claims).select(CLAIM)
        .unionByName(foreign_edges(claims, edges).select(CLAIM))
        .unionByName(conflicting_vertices(claims).select(CLAIM))
        .distinct()
    )
    return read_claims(claims).join(broken, CLAIM, "left_anti")


def claim_defects(claims: DataFrame, edges: DataFrame) -> DataFrame:
    """Every defect of every claim, one row each, ready for repair.

    ``duplicate_edge`` and ``not_subset`` rows name a pair, ``not_matching``
    rows an id; ``count`` is the number of claim rows involved.
    """
    canon = read_claims(claims)
    pair_rows = canon.groupBy(CLAIM, "src", "dst").agg(F.count(F.lit(1)).alias("count"))
    null_id = F.lit(None).cast("bigint")
    dup = pair_rows.where(F.col("count") >= 2).select(
        CLAIM, F.lit("duplicate_edge").alias("kind"), "src", "dst", null_id.alias("id"), "count"
    )
    foreign = pair_rows.join(friendships(edges), ["src", "dst"], "left_anti").select(
        CLAIM, F.lit("not_subset").alias("kind"), "src", "dst", null_id.alias("id"), "count"
    )
    conflict = claim_degrees(claims).where(F.col("degree") >= 2).select(
        CLAIM,
        F.lit("not_matching").alias("kind"),
        null_id.alias("src"),
        null_id.alias("dst"),
        "id",
        F.col("rows").alias("count"),
    )
    return dup.unionByName(foreign).unionByName(conflict)


def label_edges(edges: DataFrame, claims: DataFrame) -> DataFrame:
    """Every edge row, orientation kept, with the number of claims pairing its ends."""
    per_pair = claimed_pairs(claims).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("claims"))
    keyed = edges.select("src", "dst", low().alias("lo"), high().alias("hi"))
    return keyed.join(
        per_pair.select(F.col("src").alias("lo"), F.col("dst").alias("hi"), "claims"), ["lo", "hi"], "left"
    ).select("src", "dst", F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"))


def matched_edges(edges: DataFrame, claims: DataFrame) -> DataFrame:
    """Per claim, the edge rows it pairs, in their own orientation and multiplicity."""
    pairs = claimed_pairs(claims).select(CLAIM, F.col("src").alias("lo"), F.col("dst").alias("hi"))
    keyed = edges.select("src", "dst", low().alias("lo"), high().alias("hi"))
    return keyed.join(pairs, ["lo", "hi"]).select(CLAIM, "src", "dst")


def graph_ids(simple: DataFrame) -> DataFrame:
    """Ids in some simple edge."""
    return symmetric_arcs(simple).select("id").distinct()


def vertex_status(edges: DataFrame, claims: DataFrame) -> DataFrame:
    """Per claim and vertex of the simple graph: covered or not, and the mate.

    The mate is the other id of the claim row holding the vertex (the
    smallest one when an invalid claim has several; itself for a self-pair).
    """
    canon = read_claims(claims)
    mates = (
        canon.select(CLAIM, F.col("src").alias("id"), F.col("dst").alias("other"))
        .unionByName(canon.select(CLAIM, F.col("dst").alias("id"), F.col("src").alias("other")))
        .groupBy(CLAIM, "id")
        .agg(F.min("other").alias("mate"))
    )
    grid = per_claim(graph_ids(simple_edges(edges)), claims)
    return grid.join(mates, [CLAIM, "id"], "left").select(
        CLAIM, "id", F.col("mate").isNotNull().alias("matched"), "mate"
    )


def matching_summary(edges: DataFrame, claims: DataFrame) -> DataFrame:
    """Per claim: graph vertices (counted once, an action), distinct claimed
    pairs, vertices left uncovered."""
    ids = graph_ids(simple_edges(edges))
    vertices = F.lit(ids.count()).cast("bigint")
    sizes = claimed_pairs(claims).groupBy(CLAIM).agg(F.count(F.lit(1)).alias("matching_size"))
    covered_in_graph = covered(claims).join(ids, "id", "left_semi").groupBy(CLAIM).agg(
        F.count(F.lit(1)).alias("covered")
    )
    return sizes.join(covered_in_graph, CLAIM, "left").select(
        CLAIM,
        vertices.alias("vertices"),
        "matching_size",
        (vertices - F.coalesce("covered", F.lit(0))).alias("free_vertices"),
    )


def free_vertices(edges: DataFrame, claims: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Per claim, each uncovered vertex with its degree and uncovered-neighbour count.

    Arcs into ``hubs`` of the simple graph, when given, are spread over many tasks.
    """
    simple = simple_edges(edges)
    deg = simple_degrees(simple)
    cov = covered(claims)
    covered_nbrs = (
        hub_join(symmetric_arcs(simple), cov.withColumnRenamed("id", "nbr"), "nbr", ["nbr"], "inner", hubs)
        .groupBy(CLAIM, "id")
        .agg(F.count(F.lit(1)).alias("covered_nbrs"))
    )
    free = per_claim(deg, claims).join(cov, [CLAIM, "id"], "left_anti")
    return free.join(covered_nbrs, [CLAIM, "id"], "left").select(
        CLAIM,
        "id",
        "degree",
        (F.col("degree") - F.coalesce("covered_nbrs", F.lit(0))).alias("free_neighbors"),
    )


def uncovered_edges(
    simple: DataFrame, claims: DataFrame, cov: DataFrame | None = None, hubs: DataFrame | None = None
) -> DataFrame:
    """Per claim, the simple edges with neither end covered (the residual graph).

    Each edge meets the lists of claims that cover its ends and is then repeated
    for the other claims only, so that edges are moved once and not per claim.
    Edges at ``hubs`` are spread over many tasks.
    """
    cov = covered(claims) if cov is None else cov
    taken = cov.groupBy("id").agg(F.collect_set(CLAIM).alias("taken"))
    open_edges = simple.select("src", "dst")
    for end in ("src", "dst"):
        at_end = taken.withColumnsRenamed({"id": end, "taken": f"{end}_taken"})
        open_edges = hub_join(open_edges, at_end, end, [end], "left", hubs)
    # Collected as lists of one, because a claim id that is null would be left out.
    every = claim_ids(claims).agg(F.flatten(F.collect_list(F.array(CLAIM))).alias("every"))
    every = every.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(EXPANSION_BUCKETS - 1))))
    bucket = F.pmod(F.xxhash64("src", "dst"), F.lit(EXPANSION_BUCKETS)).cast("int")
    left = F.col("every")
    for end in ("src", "dst"):
        left = F.coalesce(F.array_except(left, f"{end}_taken"), left)
    return (
        open_edges.withColumn("bucket", bucket).join(F.broadcast(every), "bucket")
        .select(F.explode(left).alias(CLAIM), "src", "dst")
    )


def residual_edges(simple: DataFrame, claims: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Per claim, the friendships whose two users are both uncovered."""
    return uncovered_edges(simple, claims, hubs=hubs)


def repair_claims(claims: DataFrame, edges: DataFrame) -> DataFrame:
    """Valid matchings made from each claim by dropping repeats, non-edges,
    self-pairs and every pair at an id that occurs in two candidate pairs."""
    simple = simple_edges(edges)
    candidates = claimed_pairs(claims).join(simple, ["src", "dst"], "left_semi")
    uses = (
        candidates.select(CLAIM, F.col("src").alias("id"))
        .unionByName(candidates.select(CLAIM, F.col("dst").alias("id")))
        .groupBy(CLAIM, "id")
        .agg(F.count(F.lit(1)).alias("uses"))
        .where(F.col("uses") >= 2)
        .select(CLAIM, "id")
    )
    return (
        candidates.join(uses.withColumnRenamed("id", "src"), [CLAIM, "src"], "left_anti")
        .join(uses.withColumnRenamed("id", "dst"), [CLAIM, "dst"], "left_anti")
        .select(CLAIM, "src", "dst")
    )


def compare_claims(claims: DataFrame) -> DataFrame:
    """For every two claims a < b: pairs in common, in a only, in b only, Jaccard.

    Pairs are first reduced to their membership signature (the sorted set of
    claims holding them) and counted per signature, so the claim-pair
    expansion only ever touches the few distinct signatures.
    """
    pairs = claimed_pairs(claims)
    sizes = pairs.groupBy(CLAIM).agg(F.count(F.lit(1)).alias("size"))
    signatures = (
        pairs.groupBy("src", "dst")
        .agg(F.array_sort(F.collect_set(CLAIM)).alias("members"))
        .groupBy("members")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    common = (
        signatures.select(F.explode("members").alias("claim_a"), "members", "pairs")
        .select("claim_a", F.explode("members").alias("claim_b"), "pairs")
        .where(F.col("claim_a") < F.col("claim_b"))
        .groupBy("claim_a", "claim_b")
        .agg(F.sum("pairs").alias("common"))
    )
    a = sizes.select(F.col(CLAIM).alias("claim_a"), F.col("size").alias("size_a"))
    b = sizes.select(F.col(CLAIM).alias("claim_b"), F.col("size").alias("size_b"))
    grid = a.join(b, F.col("claim_a") < F.col("claim_b"))
    out = grid.join(common, ["claim_a", "claim_b"], "left").select(
        "claim_a",
        "claim_b",
        F.coalesce("common", F.lit(0)).cast("bigint").alias("common"),
        "size_a",
        "size_b",
    )
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return out.select(
        "claim_a",
        "claim_b",
        "common",
        (F.col("size_a") - F.col("common")).alias("only_a"),
        (F.col("size_b") - F.col("common")).alias("only_b"),
        F.when(union > 0, F.col("common") / union).cast("double").alias("jaccard"),
    )
