"""Removal of lines that many documents repeat, from levelled sorted runs.

A run is a table of line hashes, bucketed and sorted by hash, with the number
of documents holding each line and the largest of their ids.  Every batch of
documents is merge-joined against the runs so far: lines whose fate is sealed
are left out, the others become a new run.  When a level holds enough runs
they are merged into one run of the next level, so a batch never meets more
than a few runs per level.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.llm.lines import document_lines, remove_lines, with_kept_lines
from dyad.llm.tables import join_facts, written

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4


class LineRuns:
    """The runs of one collection, kept as tables ``<name>_<level>_<number>``.

    With a persistent catalog, a later session that uses the same ``name``
    carries on from the runs it finds.
    """

    def __init__(self, spark: SparkSession, name: str, min_documents: int = MIN_DOCUMENTS, runs_per_level: int = 3):
        self.spark = spark
        self.name = name
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def tables(self, level: int | None = None) -> list[str]:
        """The runs of one level, or of all levels."""
        prefix = f"{self.name}_" if level is None else f"{self.name}_{level}_"
        return sorted(t.name for t in self.spark.catalog.listTables() if t.name.startswith(prefix))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(doc_id, key)`` rows.  A document must not come
        again in a later batch."""
        batch = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("last_doc"))
        for table in self.tables():
            run = self.spark.table(table).where(F.col("docs") >= self.min_documents)
            sealed = (batch["key"] == run["key"]) & (run["last_doc"] > batch["last_doc"])
            batch = batch.join(run, sealed, "left_anti")
        self._write(batch, 0)
        level = 0
        while len(self.tables(level)) >= self.runs_per_level:
            merged = self.tables(level)
            self._write(self._merge(merged), level + 1)
            self._drop(merged)
            level += 1

    def frequent_lines(self) -> DataFrame:
        """``(key, docs, last_doc)`` of lines in at least ``min_documents``
        documents.  ``docs`` counts up to that many for certain; lines left
        out once sealed are not counted on."""
        return self._merge(self.tables()).where(F.col("docs") >= self.min_documents)

    def drop(self) -> None:
        """Drop all runs of this collection."""
        self._drop(self.tables())

    def _merge(self, tables: list[str]) -> DataFrame:
        def merge(left: DataFrame, right: DataFrame) -> DataFrame:
            right = right.toDF("key", "more_docs", "other_doc")
            docs = F.coalesce("docs", F.lit(0)) + F.coalesce("more_docs", F.lit(0))
            # greatest() skips nulls, so a key of one run keeps that run's document.
            last_doc = F.greatest("last_doc", "other_doc")
            return left.join(right, "key", "full").select("key", docs.alias("docs"), last_doc.alias("last_doc"))

        return reduce(merge, [self.spark.table(table).select("key", "docs", "last_doc") for table in tables])

    def _write(self, run: DataFrame, level: int) -> None:
        table = f"{self.name}_{level}_{uuid.uuid4().hex[:12]}"
        run.write.bucketBy(self.buckets, "key").sortBy("key").format("parquet").saveAsTable(table)

    def _drop(self, tables: list[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(doc_id, text_key, place)``: the lines that documents lose.

    A line is lost when it has at least ``min_chars`` characters, its
    normalised form is in at least ``min_documents`` documents, and the
    document is not the one with the largest id among them.  Rows that share
    an id are one document; rows without id lose nothing.
    """
    batch_of = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).cast("int")
    lines = written(document_lines(docs, min_chars).select("doc_id", "text_key", "place", "key", batch_of.alias("batch")), "line-keys")
    runs = LineRuns(docs.sparkSession, f"line_runs_{uuid.uuid4().hex[:12]}", min_documents)
    try:
        for batch in range(BATCHES):
            runs.add(lines.where(F.col("batch") == batch).select("doc_id", "key"))
        frequent = written(runs.frequent_lines(), "repeated-lines")
    finally:
        runs.drop()
    found = join_facts(lines, frequent, "key", "docs", "doc_id")
    return found.where(F.col("doc_id") != F.col("last_doc")).select("doc_id", "text_key", "place")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every column and row, without its repeated lines."""
    return remove_lines(docs, repeated_lines(docs))


def kept_lines(docs: DataFrame, name: str = "kept_lines") -> DataFrame:
    """``docs`` with the array of its remaining lines in a column ``name``."""
    return with_kept_lines(docs, repeated_lines(docs), name)
