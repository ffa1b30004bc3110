"""Jobs over uploaded edge-list files: parse, validate, ingest, profile, match.

The ingestion job loads every accepted file into one clean friendship edge
table and quarantines rejected files with the number of their first
malformed line.  Both outputs are rewritten whole on every run from the full
upload table, so a rerun on the same input leaves them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators import matching, uploads
from dyad.plans.matching_jobs import match_edge_files
from dyad.session import materialize, work_dir
from dyad.sources.tables import read_table
from dyad.sources.text import write_edges


def _parsed(spark: SparkSession, tables: str) -> DataFrame:
    return uploads.parse_edge_lines(read_table(spark, tables, "edge_lines"))


def parse_edge_lines(spark: SparkSession, tables: str) -> DataFrame:
    return _parsed(spark, tables)


def validate_edge_files(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Per-file load report; rejected files are also written on their own
    (``<output>/rejected``) so they can be fixed and re-sent."""
    report = materialize(uploads.validate_edge_files(_parsed(spark, tables)))
    path = output or work_dir(spark, "upload-report")
    report.write.mode("overwrite").parquet(f"{path}/report")
    uploads.rejected_files(report).write.mode("overwrite").parquet(f"{path}/rejected")
    return report


def edge_files_to_matching_file(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hand the pairs of all accepted files over as text lines, match the
    graph read from those files, and return the matching as read back from
    its own file, verified."""
    edge_files = work_dir(spark, "edge-files")
    write_edges(uploads.ingest_edges(_parsed(spark, tables)), edge_files)
    return match_edge_files(spark, edge_files, output, seed)


def ingest_edge_files(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Load accepted files into ``<output>/edges``; quarantine the rest in
    ``<output>/quarantine`` with their first malformed line."""
    parsed = materialize(_parsed(spark, tables))
    path = output or work_dir(spark, "ingest")
    report = uploads.validate_edge_files(parsed)
    uploads.rejected_files(report).write.mode("overwrite").parquet(f"{path}/quarantine")
    uploads.ingest_edges(parsed).write.mode("overwrite").parquet(f"{path}/edges")
    return spark.read.parquet(f"{path}/edges")


def upload_graph_profile(spark: SparkSession, tables: str) -> DataFrame:
    return uploads.upload_graph_profile(_parsed(spark, tables))


def match_uploaded_graphs(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A maximal matching of each accepted file's graph, all files in one loop."""
    edges = uploads.file_edges(_parsed(spark, tables))
    return matching.maximal_matching(edges, seed=seed, keys=(uploads.FILE,)).matching


# SQL (DuckDB, over the tables as views of the same names) stating each
# job's exact result.  A
# field is trimmed of characters with code 0-32 and must be an optionally
# signed run of ASCII digits that fits a signed 64-bit integer.

_PARSED = r"""
dedup AS (SELECT DISTINCT ON (file_name, line_no, landed_at) file_name, line_no, landed_at, line
          FROM edge_lines),
fields AS (SELECT file_name, line_no, landed_at, strpos(line, ',') > 0 AS has_two,
             regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
             regexp_replace(split_part(line, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2
           FROM dedup),
typed AS (SELECT file_name, line_no, landed_at, has_two,
            CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS a,
            CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS b
          FROM fields),
parsed AS (SELECT file_name, line_no, landed_at,
             coalesce(has_two AND a IS NOT NULL AND b IS NOT NULL, false) AS ok, a, b FROM typed),
bad_files AS (SELECT DISTINCT file_name FROM parsed WHERE NOT ok),
good AS (SELECT * FROM parsed WHERE file_name NOT IN (SELECT file_name FROM bad_files))
"""

PARSE_EDGE_LINES_SQL = f"""
WITH {_PARSED}
SELECT file_name, line_no, landed_at, CASE WHEN ok THEN a END AS src, CASE WHEN ok THEN b END AS dst, ok
FROM parsed
"""

VALIDATE_EDGE_FILES_SQL = f"""
WITH {_PARSED},
per_line AS (SELECT file_name, line_no, bool_or(NOT ok) AS bad FROM parsed GROUP BY 1, 2),
lines AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE bad) AS bad_lines,
                 min(line_no) FILTER (WHERE bad) AS first_bad_line FROM per_line GROUP BY 1),
deliveries AS (SELECT file_name, count(DISTINCT landed_at) AS deliveries,
                      min(landed_at) AS first_landed_at FROM parsed GROUP BY 1),
edges AS (SELECT file_name, count(DISTINCT (least(a, b), greatest(a, b))) AS edges
          FROM parsed WHERE ok AND a <> b GROUP BY 1)
SELECT l.file_name, l.lines, d.deliveries, d.first_landed_at, l.bad_lines, l.first_bad_line,
       l.bad_lines = 0 AS accepted, coalesce(e.edges, 0) AS edges
FROM lines l JOIN deliveries d USING (file_name) LEFT JOIN edges e USING (file_name)
"""

INGEST_EDGE_FILES_SQL = f"""
WITH {_PARSED}
SELECT DISTINCT least(a, b) AS src, greatest(a, b) AS dst FROM good WHERE a <> b
"""

UPLOAD_DEGREES_SQL = f"""
WITH {_PARSED},
simple AS (SELECT DISTINCT least(a, b) AS src, greatest(a, b) AS dst FROM good WHERE a <> b)
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM simple UNION ALL SELECT dst FROM simple)
GROUP BY id
"""

UPLOAD_GRAPH_PROFILE_SQL = f"""
WITH {_PARSED},
files AS (SELECT DISTINCT file_name FROM good),
loops AS (SELECT file_name, count(DISTINCT line_no) AS n FROM good WHERE a = b GROUP BY 1),
simple AS (SELECT DISTINCT file_name, least(a, b) AS src, greatest(a, b) AS dst FROM good WHERE a <> b),
deg AS (SELECT file_name, id, count(*) AS degree FROM
        (SELECT file_name, src AS id FROM simple UNION ALL SELECT file_name, dst FROM simple) GROUP BY 1, 2)
SELECT f.file_name,
  coalesce((SELECT n FROM loops l WHERE l.file_name = f.file_name), 0) AS self_loop_lines,
  (SELECT count(*) FROM simple s WHERE s.file_name = f.file_name) AS simple_edges,
  (SELECT count(*) FROM deg d WHERE d.file_name = f.file_name) AS vertices,
  (SELECT count(*) FROM deg d WHERE d.file_name = f.file_name AND d.degree = 1) AS leaves,
  coalesce((SELECT max(degree) FROM deg d WHERE d.file_name = f.file_name), 0) AS max_degree
FROM files f
"""
