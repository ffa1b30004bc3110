"""Reports on the social and order graphs: degrees, hubs, leaves, profiles.

These are the sizing and skew checks a team runs before a matching job:
how many vertices and simple edges there are, how heavy the hubs are, how
many leaves hang off them, and how dirty the raw rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.operators import graph
from dyad.operators.hubs import hub_ids, hubs_and_degrees
from dyad.session import materialize
from dyad.sources.tables import copurchase_counts, copurchase_edges, part_supplier_edges, read_table


def _links(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "friend_links")


def canonical_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graph.canonical_edges(_links(spark, tables))


def simple_edges(spark: SparkSession, tables: str) -> DataFrame:
    return graph.simple_edges(_links(spark, tables))


def graph_vertices(spark: SparkSession, tables: str) -> DataFrame:
    return graph.graph_vertices(_links(spark, tables))


def symmetric_arcs(spark: SparkSession, tables: str) -> DataFrame:
    return graph.symmetric_arcs(graph.simple_edges(_links(spark, tables)))


def self_loops(spark: SparkSession, tables: str) -> DataFrame:
    return graph.self_loops(_links(spark, tables))


def degrees(spark: SparkSession, tables: str) -> DataFrame:
    return graph.degrees(_links(spark, tables))


def max_degree(spark: SparkSession, tables: str) -> DataFrame:
    return graph.max_degree(_links(spark, tables))


def edge_multiplicity(spark: SparkSession, tables: str) -> DataFrame:
    return graph.edge_multiplicity(_links(spark, tables))


def degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return graph.degree_histogram(graph.simple_edges(_links(spark, tables)))


def top_hubs(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    return graph.top_hubs(graph.simple_edges(_links(spark, tables)), n)


def _simple_with_hubs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    simple = materialize(graph.simple_edges(_links(spark, tables)))
    return simple, hub_ids(simple)


def leaf_vertices(spark: SparkSession, tables: str) -> DataFrame:
    return graph.leaf_vertices(*_simple_with_hubs(spark, tables))


def edge_degree_triplets(spark: SparkSession, tables: str) -> DataFrame:
    return graph.edge_degree_triplets(*_simple_with_hubs(spark, tables))


def neighbor_summary(spark: SparkSession, tables: str) -> DataFrame:
    simple = materialize(graph.simple_edges(_links(spark, tables)))
    return graph.neighbor_summary(simple, *hubs_and_degrees(simple))


def graph_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of the friendship and follower graphs, one row each."""
    friends = graph.profile_graph(_links(spark, tables)).select(F.lit("friend_links").alias("graph"), "*")
    follows = graph.profile_graph(read_table(spark, tables, "follow_edges"), "follower", "followee").select(
        F.lit("follow_edges").alias("graph"), "*"
    )
    return friends.unionByName(follows)


def _edge_profile(simple: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    raw = counts.first()
    shape = graph.profile_graph(simple).drop("raw_rows", "self_loops")
    return shape.select(
        F.lit(name).alias("graph"),
        F.lit(raw["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(raw["self_loops"]).cast("bigint").alias("self_loops"),
        "*",
    )


def copurchase_graph_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profiles of the bulk co-purchase, all co-purchase and part-supplier graphs.

    Raw pair and self-loop counts of the co-purchase graphs come from per-order
    counts, so the repeated pairs are never listed; only distinct pairs are.
    """
    lineitem = read_table(spark, tables, "lineitem")
    sparse = _edge_profile(copurchase_edges(lineitem, 40), copurchase_counts(lineitem, 40), "sparse")
    dense = _edge_profile(copurchase_edges(lineitem), copurchase_counts(lineitem), "dense")
    hub = graph.profile_graph(part_supplier_edges(lineitem)).select(F.lit("hub").alias("graph"), "*")
    return sparse.unionByName(dense).unionByName(hub)


# SQL (DuckDB, over the tables as views of the same names) stating
# each report's result independently of the DataFrame code above.

_SIMPLE = """
simple AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
           FROM friend_links WHERE src <> dst),
arcs AS (SELECT src AS id, dst AS nbr FROM simple UNION ALL SELECT dst, src FROM simple),
deg AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id)
"""

CANONICAL_EDGES_SQL = "SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM friend_links"

SIMPLE_EDGES_SQL = f"WITH {_SIMPLE} SELECT src, dst FROM simple"

GRAPH_VERTICES_SQL = "SELECT src AS id FROM friend_links UNION SELECT dst FROM friend_links"

SYMMETRIC_ARCS_SQL = f"WITH {_SIMPLE} SELECT id, nbr FROM arcs"

SELF_LOOPS_SQL = "SELECT src AS id, count(*) AS rows FROM friend_links WHERE src = dst GROUP BY src"

DEGREES_SQL = f"""
WITH {_SIMPLE},
ends AS (SELECT src AS id FROM friend_links UNION ALL SELECT dst FROM friend_links),
raw AS (SELECT id, count(*) AS degree FROM ends GROUP BY id)
SELECT raw.id, raw.degree, coalesce(deg.degree, 0) AS simple_degree
FROM raw LEFT JOIN deg USING (id)
"""

MAX_DEGREE_SQL = """
WITH ends AS (SELECT src AS id FROM friend_links UNION ALL SELECT dst FROM friend_links),
raw AS (SELECT id, count(*) AS degree FROM ends GROUP BY id)
SELECT coalesce(max(degree), 0) AS max_degree FROM raw
"""

EDGE_MULTIPLICITY_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(*) AS copies,
       count(*) FILTER (WHERE src > dst) AS reversed
FROM friend_links GROUP BY 1, 2 HAVING count(*) >= 2
"""

DEGREE_HISTOGRAM_SQL = f"WITH {_SIMPLE} SELECT degree, count(*) AS vertices FROM deg GROUP BY degree"

TOP_HUBS_SQL = f"""
WITH {_SIMPLE}
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree
FROM deg ORDER BY degree DESC, id LIMIT 20
"""

LEAF_VERTICES_SQL = f"""
WITH {_SIMPLE}
SELECT a.id, a.nbr, n.degree AS nbr_degree
FROM arcs a JOIN deg l ON l.id = a.id AND l.degree = 1 JOIN deg n ON n.id = a.nbr
"""

EDGE_DEGREE_TRIPLETS_SQL = f"""
WITH {_SIMPLE}
SELECT s.src, s.dst, a.degree AS src_degree, b.degree AS dst_degree
FROM simple s JOIN deg a ON a.id = s.src JOIN deg b ON b.id = s.dst
"""

NEIGHBOR_SUMMARY_SQL = f"""
WITH {_SIMPLE}
SELECT a.id, count(*) AS neighbors, min(a.nbr) AS min_nbr, max(a.nbr) AS max_nbr,
       max(n.degree) AS max_nbr_degree, count(*) FILTER (WHERE n.degree = 1) AS leaf_neighbors
FROM arcs a JOIN deg n ON n.id = a.nbr GROUP BY a.id
"""


def _profile_sql(name: str, pairs: str) -> str:
    return f"""
SELECT '{name}' AS graph,
  (SELECT count(*) FROM p) AS raw_rows,
  (SELECT count(*) FROM p WHERE a = b) AS self_loops,
  (SELECT count(*) FROM s) AS simple_edges,
  (SELECT count(*) FROM d) AS vertices,
  (SELECT count(*) FROM d WHERE degree = 1) AS leaves,
  (SELECT coalesce(max(degree), 0) FROM d) AS max_degree
FROM (SELECT 1)
""", f"""
p AS ({pairs}),
s AS (SELECT DISTINCT least(a, b) AS a, greatest(a, b) AS b FROM p WHERE a <> b),
d AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM s UNION ALL SELECT b FROM s) GROUP BY id)
"""


def _profile_union(parts: list[tuple[str, str]]) -> str:
    selects = []
    for name, pairs in parts:
        body, ctes = _profile_sql(name, pairs)
        selects.append(f"(WITH {ctes} {body})")
    return " UNION ALL ".join(selects)


GRAPH_PROFILE_SQL = _profile_union([
    ("friend_links", "SELECT src AS a, dst AS b FROM friend_links"),
    ("follow_edges", "SELECT follower AS a, followee AS b FROM follow_edges"),
])

COPURCHASE_GRAPH_PROFILE_SQL = _profile_union([
    ("sparse", """SELECT x.l_partkey AS a, y.l_partkey AS b FROM lineitem x JOIN lineitem y
                  ON x.l_orderkey = y.l_orderkey AND x.l_linenumber < y.l_linenumber
                  WHERE x.l_quantity > 40 AND y.l_quantity > 40
                    AND x.l_partkey IS NOT NULL AND y.l_partkey IS NOT NULL"""),
    ("dense", """SELECT x.l_partkey AS a, y.l_partkey AS b FROM lineitem x JOIN lineitem y
                 ON x.l_orderkey = y.l_orderkey AND x.l_linenumber < y.l_linenumber
                 WHERE x.l_partkey IS NOT NULL AND y.l_partkey IS NOT NULL"""),
    ("hub", """SELECT 2 * l_partkey AS a, 2 * l_suppkey + 1 AS b FROM lineitem
               WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL"""),
])
