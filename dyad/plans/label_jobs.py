"""Jobs that choose a maximal independent set of friendships or check a labelled one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators import graph, independent, labels
from dyad.operators.hubs import hub_ids
from dyad.session import materialize, work_dir
from dyad.sources.tables import read_table
from dyad.sources.text import write_labels


def _load(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    simple = graph.simple_edges(read_table(spark, tables, "friend_links"))
    return simple, read_table(spark, tables, "vertex_labels")


def read_vertex_labels(spark: SparkSession, tables: str) -> DataFrame:
    return labels.vertex_membership(read_table(spark, tables, "vertex_labels"))


def verify_independent_set(spark: SparkSession, tables: str) -> DataFrame:
    simple, labelled = _load(spark, tables)
    simple = materialize(simple)
    return labels.verify_independent_set(simple, labelled, hub_ids(simple))


def independent_set_violations(spark: SparkSession, tables: str) -> DataFrame:
    simple, labelled = _load(spark, tables)
    simple = materialize(simple)
    return labels.independent_set_violations(simple, labelled, hub_ids(simple))


def undominated_vertices(spark: SparkSession, tables: str) -> DataFrame:
    simple, labelled = _load(spark, tables)
    simple = materialize(simple)
    return labels.undominated_vertices(simple, labelled, hub_ids(simple))


def maximal_independent_set(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Choose users of whom no two are friends, such that everyone else has a
    chosen friend.  Writes ``id,label`` text lines (1: chosen) and returns
    the labels."""
    simple = graph.simple_edges(read_table(spark, tables, "friend_links"))
    chosen = materialize(independent.maximal_independent_set(simple, seed))
    write_labels(chosen, output or work_dir(spark, "independent-set"))
    return chosen


# SQL (DuckDB, over the tables as views of the same names) stating each
# job's exact result.

_LABEL_CTES = """
simple AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
           FROM friend_links WHERE src <> dst),
arcs AS (SELECT src AS id, dst AS nbr FROM simple UNION ALL SELECT dst, src FROM simple),
deg AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id),
members AS (SELECT DISTINCT id FROM vertex_labels WHERE label = 1)
"""

READ_VERTEX_LABELS_SQL = """
SELECT id, coalesce(bool_or(label = 1), false) AS member, count(*) AS rows,
       count(DISTINCT label) >= 2 AS conflicting
FROM vertex_labels GROUP BY id
"""

INDEPENDENT_SET_VIOLATIONS_SQL = f"""
WITH {_LABEL_CTES}
SELECT s.src, s.dst FROM simple s
WHERE s.src IN (SELECT id FROM members) AND s.dst IN (SELECT id FROM members)
"""

UNDOMINATED_VERTICES_SQL = f"""
WITH {_LABEL_CTES}
SELECT d.id, d.degree FROM deg d
WHERE d.id NOT IN (SELECT id FROM members)
  AND NOT EXISTS (SELECT 1 FROM arcs a JOIN members m ON m.id = a.nbr WHERE a.id = d.id)
"""

VERIFY_INDEPENDENT_SET_SQL = f"""
WITH {_LABEL_CTES},
bad AS (SELECT s.src FROM simple s
        WHERE s.src IN (SELECT id FROM members) AND s.dst IN (SELECT id FROM members)),
open AS (SELECT d.id FROM deg d WHERE d.id NOT IN (SELECT id FROM members)
         AND NOT EXISTS (SELECT 1 FROM arcs a JOIN members m ON m.id = a.nbr WHERE a.id = d.id))
SELECT NOT EXISTS (SELECT 1 FROM bad) AS independent,
       NOT EXISTS (SELECT 1 FROM bad) AND NOT EXISTS (SELECT 1 FROM open) AS maximal,
       (SELECT count(*) FROM members) AS size
"""
