"""Jobs over claimed matchings of the friendship graph.

``matching_claims`` holds matchings produced by earlier runs, one
``claim_id`` each.  These jobs verify them, list their defects, repair and
complete them, and run single augmentation steps on the valid ones (round 1,
seed 42 by default) so each step can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators import augment, claims, graph, matching
from dyad.operators.hubs import hub_ids
from dyad.session import materialize, work_dir
from dyad.sources.tables import read_table
from dyad.sources.text import write_claims

KEYS = ("claim_id",)


def _load(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "matching_claims"), read_table(spark, tables, "friend_links")


class InvalidClaimError(RuntimeError):
    """Raised by :func:`verify_claims` after writing a verdict with an invalid claim."""


def verify_claims(spark: SparkSession, tables: str, output: str | None = None, fail_on_invalid: bool = False) -> DataFrame:
    """Check every claim against the friendship graph and write the verdict
    table as Parquet.

    Run as a scheduled job with ``fail_on_invalid=True``, it then ends with an
    error (a failed application) when any claim is invalid; by default it
    returns the verdicts for inspection.
    """
    mc, fl = _load(spark, tables)
    simple = materialize(graph.simple_edges(fl))
    verdict = claims.verify_claims(mc, fl, simple, hub_ids(simple))
    path = output or work_dir(spark, "claim-verdicts")
    verdict.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if fail_on_invalid:
        bad = [r["claim_id"] for r in written.where(~F.col("valid")).select("claim_id").collect()]
        if bad:
            raise InvalidClaimError(f"invalid claims: {sorted(bad)}")
    return written


def read_matching(spark: SparkSession, tables: str) -> DataFrame:
    """Claimed pairs in canonical form, every repeat kept."""
    return claims.read_claims(read_table(spark, tables, "matching_claims"))


def write_matching(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write each claim as one ``src,dst,1`` text file in a folder of its own;
    returns the rows written."""
    mc = read_table(spark, tables, "matching_claims")
    return write_claims(mc, output or work_dir(spark, "claims-text"))


def duplicate_edges(spark: SparkSession, tables: str) -> DataFrame:
    return claims.duplicate_edges(read_table(spark, tables, "matching_claims"))


def foreign_edges(spark: SparkSession, tables: str) -> DataFrame:
    return claims.foreign_edges(*_load(spark, tables))


def conflicting_vertices(spark: SparkSession, tables: str) -> DataFrame:
    return claims.conflicting_vertices(read_table(spark, tables, "matching_claims"))


def claim_defects(spark: SparkSession, tables: str) -> DataFrame:
    return claims.claim_defects(*_load(spark, tables))


def compare_claims(spark: SparkSession, tables: str) -> DataFrame:
    return claims.compare_claims(read_table(spark, tables, "matching_claims"))


def label_edges(spark: SparkSession, tables: str) -> DataFrame:
    mc, fl = _load(spark, tables)
    return claims.label_edges(fl, mc)


def matched_edges(spark: SparkSession, tables: str) -> DataFrame:
    mc, fl = _load(spark, tables)
    return claims.matched_edges(fl, mc)


def vertex_status(spark: SparkSession, tables: str) -> DataFrame:
    mc, fl = _load(spark, tables)
    return claims.vertex_status(fl, mc)


def matching_summary(spark: SparkSession, tables: str) -> DataFrame:
    mc, fl = _load(spark, tables)
    return claims.matching_summary(fl, mc)


def free_vertices(spark: SparkSession, tables: str) -> DataFrame:
    mc, fl = _load(spark, tables)
    return claims.free_vertices(fl, mc, hub_ids(materialize(graph.simple_edges(fl))))


def residual_edges(spark: SparkSession, tables: str) -> DataFrame:
    mc, fl = _load(spark, tables)
    simple = materialize(graph.simple_edges(fl))
    return claims.residual_edges(simple, mc, hub_ids(simple))


def repair_claims(spark: SparkSession, tables: str) -> DataFrame:
    return claims.repair_claims(*_load(spark, tables))


def complete_claims(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Extend each repaired claim to a maximal matching by running proposal
    rounds on the edges it leaves with two uncovered ends."""
    mc, fl = _load(spark, tables)
    repaired = materialize(claims.repair_claims(mc, fl))
    simple = materialize(graph.simple_edges(fl))
    residual = claims.uncovered_edges(simple, mc, claims.covered(repaired), hub_ids(simple))
    added = matching.maximal_matching(residual, seed=seed, keys=KEYS).matching
    return repaired.unionByName(added.select(*KEYS, "src", "dst"))


def _valid(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    mc, fl = _load(spark, tables)
    simple = materialize(graph.simple_edges(fl))
    return simple, materialize(claims.valid_claims(mc, simple))


def _candidates(simple: DataFrame, valid: DataFrame) -> DataFrame:
    """Arcs from free to covered users per claim; those at hubs are spread over many tasks."""
    return augment.candidate_arcs(simple, valid, KEYS, hub_ids(simple))


def free_proposals(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """Round 1 of augmentation per valid claim: each free user's pick among
    its covered friends."""
    simple, valid = _valid(spark, tables)
    return augment.free_proposals(_candidates(simple, valid), seed, rnd, KEYS)


def accept_free_proposals(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """Each covered user's random pick among the free friends proposing to it."""
    simple, valid = _valid(spark, tables)
    proposals = augment.free_proposals(_candidates(simple, valid), seed, rnd, KEYS)
    return augment.accept_free_proposals(proposals, seed, rnd, KEYS)


def augmenting_paths(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """The vertex-disjoint augmenting paths found in round 1 per valid claim."""
    simple, valid = _valid(spark, tables)
    return augment.round_paths(_candidates(simple, valid), valid, seed, rnd, KEYS)


def flip_paths(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, rnd: int = 1) -> DataFrame:
    """Each valid claim after flipping its round-1 augmenting paths."""
    simple, valid = _valid(spark, tables)
    paths = augment.round_paths(_candidates(simple, valid), valid, seed, rnd, KEYS)
    return augment.flip_paths(valid, paths, KEYS)


def augment_matching(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each valid claim enlarged by augmentation rounds until growth stalls."""
    simple, valid = _valid(spark, tables)
    return augment.augment_matching(simple, valid, seed=seed, keys=KEYS).matching


def remaining_augmenting_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Per matched pair of each valid claim, the three-edge augmenting paths left."""
    simple, valid = _valid(spark, tables)
    return augment.remaining_augmenting_paths(simple, valid, KEYS, hub_ids(simple))


def random_bipartite_subgraph(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, trial: int = 1) -> DataFrame:
    """The two-colour subgraph of trial 1 per valid claim."""
    simple, valid = _valid(spark, tables)
    grid = claims.per_claim(simple, valid)
    return augment.random_bipartite_subgraph(simple, valid, grid, seed, trial, KEYS, hub_ids(simple))


def color_coded_augment(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, trials: int = 100) -> DataFrame:
    """Each valid claim augmented over ``trials`` random two-colourings."""
    simple, valid = _valid(spark, tables)
    return augment.color_coded_augment(simple, valid, seed=seed, trials=trials, keys=KEYS)


# SQL (DuckDB, over the tables as views of the same names) stating
# each deterministic claim job's result independently of the code above.

_CLAIM_CTES = """
canon AS (SELECT claim_id, least(src, dst) AS src, greatest(src, dst) AS dst FROM matching_claims),
pairs AS (SELECT DISTINCT claim_id, src, dst FROM canon),
friend AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM friend_links),
simple AS (SELECT src, dst FROM friend WHERE src <> dst),
arcs AS (SELECT src AS id, dst AS nbr FROM simple UNION ALL SELECT dst, src FROM simple),
deg AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id),
ends AS (SELECT claim_id, src AS id FROM matching_claims UNION ALL SELECT claim_id, dst FROM matching_claims),
cov AS (SELECT DISTINCT claim_id, id FROM ends),
claims AS (SELECT DISTINCT claim_id FROM matching_claims)
"""

READ_MATCHING_SQL = "SELECT claim_id, least(src, dst) AS src, greatest(src, dst) AS dst FROM matching_claims"

WRITE_MATCHING_SQL = "SELECT claim_id, src, dst, 1 AS attr FROM matching_claims"

DUPLICATE_EDGES_SQL = f"""
WITH {_CLAIM_CTES}
SELECT claim_id, src, dst, count(*) AS copies FROM canon GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

FOREIGN_EDGES_SQL = f"""
WITH {_CLAIM_CTES}
SELECT claim_id, src, dst FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM friend f WHERE f.src = p.src AND f.dst = p.dst)
"""

CONFLICTING_VERTICES_SQL = f"""
WITH {_CLAIM_CTES}
SELECT claim_id, id, count(*) AS degree FROM ends GROUP BY 1, 2 HAVING count(*) >= 2
"""

VERIFY_CLAIMS_SQL = f"""
WITH {_CLAIM_CTES},
flags AS (
  SELECT c.claim_id,
    EXISTS (SELECT 1 FROM canon x WHERE x.claim_id = c.claim_id
            GROUP BY x.src, x.dst HAVING count(*) >= 2) AS dup,
    EXISTS (SELECT 1 FROM pairs p WHERE p.claim_id = c.claim_id
            AND NOT EXISTS (SELECT 1 FROM friend f WHERE f.src = p.src AND f.dst = p.dst)) AS foreign_pair,
    EXISTS (SELECT 1 FROM ends e WHERE e.claim_id = c.claim_id
            GROUP BY e.id HAVING count(*) >= 2) AS conflict,
    (SELECT count(*) FROM matching_claims m WHERE m.claim_id = c.claim_id) AS size,
    NOT EXISTS (SELECT 1 FROM simple s
                WHERE NOT EXISTS (SELECT 1 FROM cov v WHERE v.claim_id = c.claim_id AND v.id = s.src)
                  AND NOT EXISTS (SELECT 1 FROM cov v WHERE v.claim_id = c.claim_id AND v.id = s.dst)) AS covers
  FROM claims c)
SELECT claim_id,
  NOT (dup OR foreign_pair OR conflict) AS valid,
  CASE WHEN dup THEN 'duplicate_edge' WHEN foreign_pair THEN 'not_subset'
       WHEN conflict THEN 'not_matching' ELSE 'ok' END AS reason,
  size,
  NOT (dup OR foreign_pair OR conflict) AND covers AS maximal
FROM flags
"""

CLAIM_DEFECTS_SQL = f"""
WITH {_CLAIM_CTES}
SELECT claim_id, 'duplicate_edge' AS kind, src, dst, CAST(NULL AS BIGINT) AS id, count(*) AS count
FROM canon GROUP BY claim_id, src, dst HAVING count(*) >= 2
UNION ALL
SELECT c.claim_id, 'not_subset', c.src, c.dst, NULL, count(*)
FROM canon c WHERE NOT EXISTS (SELECT 1 FROM friend f WHERE f.src = c.src AND f.dst = c.dst)
GROUP BY c.claim_id, c.src, c.dst
UNION ALL
SELECT e.claim_id, 'not_matching', NULL, NULL, e.id,
  (SELECT count(*) FROM matching_claims m
   WHERE m.claim_id = e.claim_id AND (m.src = e.id OR m.dst = e.id))
FROM ends e GROUP BY e.claim_id, e.id HAVING count(*) >= 2
"""

LABEL_EDGES_SQL = f"""
WITH {_CLAIM_CTES},
per_pair AS (SELECT src, dst, count(*) AS claims FROM pairs GROUP BY src, dst)
SELECT f.src, f.dst, coalesce(p.claims, 0) AS claims
FROM friend_links f LEFT JOIN per_pair p
  ON p.src = least(f.src, f.dst) AND p.dst = greatest(f.src, f.dst)
"""

MATCHED_EDGES_SQL = f"""
WITH {_CLAIM_CTES}
SELECT p.claim_id, f.src, f.dst
FROM friend_links f JOIN pairs p ON p.src = least(f.src, f.dst) AND p.dst = greatest(f.src, f.dst)
"""

VERTEX_STATUS_SQL = f"""
WITH {_CLAIM_CTES},
others AS (SELECT claim_id, src AS id, dst AS other FROM matching_claims
           UNION ALL SELECT claim_id, dst, src FROM matching_claims),
mate AS (SELECT claim_id, id, min(other) AS mate FROM others GROUP BY 1, 2)
SELECT c.claim_id, d.id, m.mate IS NOT NULL AS matched, m.mate
FROM claims c CROSS JOIN deg d LEFT JOIN mate m ON m.claim_id = c.claim_id AND m.id = d.id
"""

MATCHING_SUMMARY_SQL = f"""
WITH {_CLAIM_CTES}
SELECT c.claim_id,
  (SELECT count(*) FROM deg) AS vertices,
  (SELECT count(*) FROM pairs p WHERE p.claim_id = c.claim_id) AS matching_size,
  (SELECT count(*) FROM deg d WHERE NOT EXISTS
     (SELECT 1 FROM cov v WHERE v.claim_id = c.claim_id AND v.id = d.id)) AS free_vertices
FROM claims c
"""

FREE_VERTICES_SQL = f"""
WITH {_CLAIM_CTES},
free AS (SELECT c.claim_id, d.id, d.degree FROM claims c CROSS JOIN deg d
         WHERE NOT EXISTS (SELECT 1 FROM cov v WHERE v.claim_id = c.claim_id AND v.id = d.id))
SELECT f.claim_id, f.id, f.degree,
  (SELECT count(*) FROM arcs a WHERE a.id = f.id AND NOT EXISTS
     (SELECT 1 FROM cov v WHERE v.claim_id = f.claim_id AND v.id = a.nbr)) AS free_neighbors
FROM free f
"""

RESIDUAL_EDGES_SQL = f"""
WITH {_CLAIM_CTES}
SELECT c.claim_id, s.src, s.dst FROM claims c CROSS JOIN simple s
WHERE NOT EXISTS (SELECT 1 FROM cov v WHERE v.claim_id = c.claim_id AND v.id = s.src)
  AND NOT EXISTS (SELECT 1 FROM cov v WHERE v.claim_id = c.claim_id AND v.id = s.dst)
"""

REPAIR_CLAIMS_SQL = f"""
WITH {_CLAIM_CTES},
cand AS (SELECT p.claim_id, p.src, p.dst FROM pairs p JOIN simple s USING (src, dst)),
uses AS (SELECT claim_id, id, count(*) AS n FROM
         (SELECT claim_id, src AS id FROM cand UNION ALL SELECT claim_id, dst FROM cand) GROUP BY 1, 2)
SELECT c.claim_id, c.src, c.dst FROM cand c
JOIN uses a ON a.claim_id = c.claim_id AND a.id = c.src AND a.n = 1
JOIN uses b ON b.claim_id = c.claim_id AND b.id = c.dst AND b.n = 1
"""

COMPARE_CLAIMS_SQL = f"""
WITH {_CLAIM_CTES},
sizes AS (SELECT claim_id, count(*) AS size FROM pairs GROUP BY claim_id),
common AS (SELECT a.claim_id AS claim_a, b.claim_id AS claim_b, count(*) AS common
           FROM pairs a JOIN pairs b ON a.src = b.src AND a.dst = b.dst AND a.claim_id < b.claim_id
           GROUP BY 1, 2)
SELECT a.claim_id AS claim_a, b.claim_id AS claim_b,
  coalesce(c.common, 0) AS common,
  a.size - coalesce(c.common, 0) AS only_a,
  b.size - coalesce(c.common, 0) AS only_b,
  CASE WHEN a.size + b.size - coalesce(c.common, 0) > 0
       THEN coalesce(c.common, 0) / (a.size + b.size - coalesce(c.common, 0)) END AS jaccard
FROM sizes a JOIN sizes b ON a.claim_id < b.claim_id
LEFT JOIN common c ON c.claim_a = a.claim_id AND c.claim_b = b.claim_id
"""
