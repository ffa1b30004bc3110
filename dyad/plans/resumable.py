"""The friendship matching job made restartable.

Every finished round is written as Parquet under a state folder next to the
output (``<output>._rounds``), in a part of its own for each seed and input:
the round's new pairs and residual in the
proposal phase, the whole matching in the augmentation phase, and a one-row
record of the round's counts written last, which marks the round complete.
The written tables are also what cuts each round's lineage, so persisting
costs no extra pass.

On start the job lists the complete rounds, reloads the latest state and
continues with the next round number.  Because every random choice is a
hash of seed, round and ids, the resumed run makes the same choices as an
uninterrupted one and ends with the same pairs.  The final text file is
written to a staging folder and replaces the previous file by one rename, so a
reader sees the previous complete result or the new one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dyad.functions.randomness import DEFAULT_SEED
from dyad.operators import augment, graph, matching
from dyad.session import work_dir
from dyad.sources.tables import read_table
from dyad.sources.text import write_matching

_META = "phase string, round int, matching_size bigint, remaining bigint, streak int"
RESULT_FILE = "part-00000.csv"


class RoundStore:
    """Round state of one job in a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, rel: str) -> bool:
        return self._fs.exists(self._path(f"{self.root}/{rel}"))

    def save(self, df: DataFrame, rel: str) -> DataFrame:
        """Write ``df`` under ``rel`` (replacing a partial earlier attempt) and read it back."""
        return self.save_counted(df, rel)[0]

    def save_counted(self, df: DataFrame, rel: str) -> tuple[DataFrame, dict]:
        """:meth:`save`, also returning the row count observed during the write."""
        path = f"{self.root}/{rel}"
        observation = Observation()
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), observation.get

    def load(self, rel: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{rel}")

    def record(self, phase: str, rnd: int, size: int, remaining: int, streak: int = 0) -> None:
        """Mark a round complete; written after all of its tables."""
        row = self.spark.createDataFrame([(phase, rnd, size, remaining, streak)], _META)
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/meta/{phase}-{rnd:05d}")

    def records(self) -> list:
        if not self.exists("meta"):
            return []
        rows = self.spark.read.schema(_META).option("recursiveFileLookup", "true").parquet(f"{self.root}/meta").collect()
        return sorted(rows, key=lambda r: (r["phase"] != "match", r["round"]))

    def publish(self, pairs: DataFrame, output: str) -> None:
        """Write the final text file, then put it in the place of the old one."""
        staging = f"{self.root}/publish-{uuid.uuid4().hex[:12]}"
        write_matching(pairs, staging)
        files = self._fs.globStatus(self._path(f"{staging}/part-*"))
        self._fs.mkdirs(self._path(output))
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        rename = getattr(hadoop, "Options$Rename")
        overwrite = self.spark.sparkContext._gateway.new_array(rename, 1)
        overwrite[0] = rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        context.rename(files[0].getPath(), self._path(f"{output}/{RESULT_FILE}"), overwrite)


def input_key(edges: DataFrame, seed: int) -> str:
    """A name for the state of one seed and one content of the edge table."""
    row = F.xxhash64("src", "dst")
    content = edges.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(2**31 - 1)).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((seed, *map(str, content))).encode()).hexdigest()[:16]


def compute_matching_resumable(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    stop_after: int | None = None,
) -> DataFrame:
    """Run (or resume) the friendship matching job; returns the final pairs.

    ``stop_after`` ends the run after that many newly computed rounds, as an
    interruption would, leaving the state for the next start.
    """
    output = (output or work_dir(spark, "resumable-matching")).rstrip("/")
    edges = read_table(spark, tables, "friend_links")
    store = RoundStore(spark, f"{output}._rounds/{input_key(edges, seed)}")
    done = store.records()
    budget = [stop_after]

    def tick():
        if budget[0] is not None:
            budget[0] -= 1
            if budget[0] < 0:
                raise InterruptedError("stopped on request")

    if store.exists("simple/_SUCCESS"):
        simple = store.load("simple")
    else:
        simple = store.save(graph.simple_edges(edges), "simple")

    match_done = [r for r in done if r["phase"] == "match"]
    aug_done = [r for r in done if r["phase"] == "augment"]
    if match_done and match_done[-1]["remaining"] == 0 or aug_done:
        last = match_done[-1]["round"] if match_done else 0
        pairs = matching.union_all([store.load(f"match/{r}/pairs") for r in range(1, last + 1)], simple)
    else:
        start = match_done[-1]["round"] + 1 if match_done else 1
        residual = store.load(f"match/{start - 1}/residual") if match_done else simple
        earlier = [store.load(f"match/{r}/pairs") for r in range(1, start)]

        def on_match_round(rnd, new, res):
            store.record("match", rnd, 0, res.count())
            tick()

        run = matching.maximal_matching(
            residual, seed=seed, start_round=start,
            start_pairs=matching.union_all(earlier, simple) if earlier else None,
            on_round=on_match_round,
            persist=lambda df, name: (df, {"rows": df.count()}) if name == "start" else store.save_counted(df, name),
        )
        pairs = run.matching

    if aug_done and (aug_done[-1]["streak"] >= 2 or aug_done[-1]["round"] >= 100):
        final = store.load(f"augment/{aug_done[-1]['round']}/matching")
    else:
        start = aug_done[-1]["round"] + 1 if aug_done else 1
        current = store.load(f"augment/{start - 1}/matching") if aug_done else pairs
        streak = aug_done[-1]["streak"] if aug_done else 0

        def on_aug_round(rnd, cur, slow):
            store.record("augment", rnd, 0, 0, slow)
            tick()

        run = augment.augment_matching(
            simple, current, seed=seed, maximal=True, start_round=start, start_streak=streak,
            on_round=on_aug_round,
            persist=lambda df, name: df if name == "augment/start" else store.save(df, name),
        )
        final = run.matching
    store.publish(final, output)
    return final
