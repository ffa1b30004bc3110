"""Jobs over the tables ``documents``, ``benchmark`` and ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dyad.llm import (
    contamination,
    language,
    lattice,
    lexical_search,
    licenses,
    line_runs,
    mixing,
    near_duplicates,
    phrases,
    quality,
    token_counts,
    toxicity,
)
from dyad.sources.tables import read_table

# The subword vocabulary of the language model, in the folder that TOKENIZER_DIR names.
VOCABULARY = "piece_bpe_32k.model"
# The vocabulary whose tokens are counted, in the same folder.
COUNTED_VOCABULARY = "byte_bpe_50k.json"


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts dealt by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of the documents is never learned from."""
    docs, held_out = read_table(spark, sf_dir, "documents"), in_fold(5, 0)
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"), ~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def score_likelihood(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How likely each document is in the language of the corpus; a seventh of
    the documents is never learned from."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return lattice.score_documents(read_table(spark, sf_dir, "documents"), ~in_fold(7, 2), vocabulary)


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is never
    learned from."""
    docs, held_out = read_table(spark, sf_dir, "documents"), in_fold(4, 2)
    filters = language.train_filters(docs.where(~held_out))
    return language.identify_languages(docs, filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    judged = quality.judge_documents(read_table(spark, sf_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def drop_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses and the digest of what remains."""
    kept = line_runs.kept_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    return kept.select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept_lines")).alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def find_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is taken from which benchmark items."""
    judged = contamination.judge_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents repeated so that every source weighs the same."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def rank_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its
    answers may have leaked from."""
    return lexical_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fixed phrases of each language."""
    return phrases.mine_phrases(read_table(spark, sf_dir, "documents"))


def count_tokens(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document takes, and whether that is too long for one
    training sequence."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_VOCABULARY)
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)
