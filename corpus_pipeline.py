"""The corpus pipeline: from raw documents to a deduplicated, balanced mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``run``
writes it as Parquet and reads it again as the next stage's documents.  All
stages but the last return the columns of ``documents``; the last adds the
number of the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.llm import contamination, line_runs, mixing, near_duplicates, quality
from dyad.llm.tables import temporary_tables
from dyad.session import work_dir
from dyad.sources.tables import read_table

# Documents that share this much of their shingles are copies of which a corpus needs one.
NEAR_DUPLICATE_PERCENT = 80


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, and boilerplate lines from the others."""
    return _with_length(quality.keep_good_documents(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents repeat from all but one of them."""
    return _with_length(line_runs.remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, NEAR_DUPLICATE_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up a good part of."""
    return contamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that every source weighs the same, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", balance_sources),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true to the text where documents have that column."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.  The output of every stage stays in the
    working folder; the tables made on the way to it are deleted."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = work_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(output)
        docs = spark.read.parquet(output)
    return docs
