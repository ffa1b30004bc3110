"""Document operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from dyad.llm import contamination, language, licenses, line_runs, mixing, near_duplicates, toxicity
from dyad.llm.tables import temporary_tables, written
from dyad.session import work_dir

# The columns beyond the first four clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, key string, share int, kept boolean, row string"


def words(count, start=0):
    return " ".join(f"word{number}" for number in range(start, start + count))


SHARED = "This line is long enough to be found in many documents."
TEXTS = {
    1: None,
    2: "",
    3: "one",
    4: words(60),
    5: words(59) + " changed",
    6: words(60),
    7: words(40, 100) + "\n" + SHARED,
    8: SHARED.upper() + "  \nÉ short\n" + words(60, 200),
    9: SHARED + "\n" + SHARED + "\n" + words(60, 300),
    10: "\t" + SHARED + "\n\n" + words(60, 400),
    11: SHARED + "\n" + words(60, 500),
    12: " ".join(["again and again"] * 30),
    13: words(3000, 1000),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "host" if i % 3 else None, "k", 1, False, "r") for i, text in TEXTS.items()]
    rows += [rows[3], (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_line_removal_keeps_the_largest_id(docs):
    kept = by_id(line_runs.kept_lines(docs))
    holders = defaultdict(set)
    normal = lambda line: line.strip(" \t\n\x0b\f\r").encode().lower().decode()
    for doc_id, text in TEXTS.items():
        for line in (text or "").split("\n"):
            holders[normal(line)].add(doc_id)
    for doc_id, text in TEXTS.items():
        want = [
            line for line in (text or "").split("\n")
            if len(normal(line)) < 40 or len(holders[normal(line)]) < 5 or doc_id == max(holders[normal(line)])
        ]
        assert kept[doc_id]["kept_lines"] == want
    assert line_runs.remove_repeated_lines(docs).columns == docs.columns


def test_near_duplicates_match_brute_force(docs):
    found = by_id(near_duplicates.near_duplicates(docs))
    assert [found[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7)] == [1, 2, 3, 4, 4, 4, 7]
    assert [found[i]["n_shingles"] for i in (1, 2, 3, 4)] == [0, 0, 1, 56]
    single = near_duplicates.keep_one_of_each(docs)
    assert Counter(row["doc_id"] for row in single.collect()) == Counter({None, *TEXTS} - {5, 6})


def test_pipeline_drops_copies_from_80_percent_on(spark):
    # 104 words have 100 shingles. The pairs share 90 of 110 (82%), 100 of 125 (80%) and 100 of 126 (79%).
    texts = {1: words(104), 2: words(94) + " " + words(10, 900), 3: words(104, 2000), 4: words(129, 2000), 5: words(104, 4000), 6: words(130, 4000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row["doc_id"] for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3, 5, 6}
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 6
    assert [near_duplicates.band_registers(percent) for percent in (80, 85)] == [6, 8]


def test_contamination_marks_words_in_benchmark_windows(spark, docs):
    items = [("a", words(20)), ("b", "one"), ("c", None), ("c", ""), ("d", words(13, 300))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(contamination.judge_contamination(docs, benchmark))
    assert (found[4]["n_hit"], found[4]["items"], found[4]["contaminated"]) == (20, ["a"], True)
    assert (found[3]["n_hit"], found[3]["items"]) == (1, ["b"])
    assert (found[9]["n_hit"], found[13]["n_hit"], found[1]["n_words"]) == (13, 0, 0)
    left = {row["doc_id"] for row in contamination.remove_contaminated(docs, benchmark).collect()}
    assert left == {None, *TEXTS} - {3, 4, 5, 6, 9}


def test_windows_searched_in_blocks_give_the_same(spark, docs, monkeypatch):
    benchmark = spark.createDataFrame([(n, words(15, 3 * n)) for n in range(12)], "item_id long, text string")
    look = lambda: sorted((r["doc_id"] or 0, r["n_hit"], sorted(r["items"])) for r in contamination.judge_contamination(docs, benchmark).collect())
    whole = look()
    monkeypatch.setattr(contamination, "MAX_WINDOWS", 10)
    assert look() == whole


def test_licenses_are_found_with_gaps(spark):
    notice = "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met"
    rows = [(1, "Released under the MIT License. CC-BY-NC"), (2, notice), (3, None), (4, "the mit license under")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["labels"] for i in (1, 2, 3, 4)] == ["cc-by-nc,mit", "bsd", "", ""]
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["last_word"]) == (2, 1, 5)


def test_languages_are_told_apart(spark):
    english, german = "the house and the garden with the old tree", "das haus und der garten mit dem alten baum"
    rows = [(1, english, "en"), (2, german, "de"), (3, None, "en"), (4, "12 34!", None), (5, "½ ² ①", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language.identify_languages(docs, language.train_filters(docs)))
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]


def test_toxicity_tolerates_disguise(spark):
    # The insults and sentences are made up for this test.
    texts = [(n, f"{words(20, n)}. you are a {'blorgface' if n % 2 else 'good friend'} today.", n % 2) for n in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.lit(True))
    trial = [(1, "what a blorgface"), (2, "b l o r g f a c e"), (3, "blorg-face!"), (4, "bloorgface"), (5, "a good friend"), (6, None)]
    scores = by_id(toxicity.score_toxicity(spark.createDataFrame(trial, "doc_id long, text string"), model))
    assert all(scores[i]["score"] >= 0.5 for i in (1, 2, 3, 4)) and all(scores[i]["score"] < 0.5 for i in (5, 6))


def test_toxicity_finds_short_insults_with_a_foreign_letter(spark):
    # The insults and sentences are made up for this test.
    texts = [(n, f"{words(20, n)}. you are a {'glorp' if n % 2 else 'good friend'} today.", n % 2) for n in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.lit(True))
    toxic = model.score(pa.array([f"what a {word}" for word in ("glorp", "gxlorp", "glxorp", "gloxrp", "glorxp", "glorm", "glop")])) >= 0.5
    assert toxic.tolist() == [True] * 5 + [False] * 2


def test_mixing_meets_the_weights(spark):
    rows = spark.range(20_000).selectExpr("id as doc_id", "'12345' as text", "if(id % 4 = 0, 'rare', 'common') as source", "1 as copy")
    mixed = mixing.mix_sources(rows, {"rare": 3.0, "common": 1.0})
    assert mixed.columns == [*rows.columns, "copy_"]
    counts = {row["source"]: row["count"] for row in mixed.groupBy("source").count().collect()}
    assert abs(counts["rare"] - 15_000) < 600 and abs(counts["common"] - 5_000) < 400


def test_long_texts_lose_many_lines_quickly(spark):
    lines = [f"line number {n} is the same in all five documents" for n in range(60_000)]
    docs = spark.createDataFrame([(n, "\n".join([*lines, f"own {n}"])) for n in range(5)], "doc_id long, text string")
    texts = {row["doc_id"]: row["text"] for row in line_runs.remove_repeated_lines(docs).collect()}
    assert texts == {**{n: f"own {n}" for n in range(4)}, 4: "\n".join([*lines, "own 4"])}


def test_rows_that_share_an_id_lose_their_own_lines(spark):
    rows = [(n, SHARED + f"\nown {n}") for n in range(5)] + [(0, f"first\n{SHARED}\nlast"), (0, None)]
    left = line_runs.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(row["text"] for row in left.collect()) == Counter(["own 0", "own 1", "own 2", "own 3", SHARED + "\nown 4", "first\nlast", None])


def test_tables_of_finished_stages_are_deleted(spark, docs):
    output = work_dir(spark, "kept")
    with temporary_tables(spark):
        table = written(docs, "temporary")
        table.write.parquet(output)
    assert spark.read.parquet(output).count() == docs.count()
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.inputFiles()[0].rsplit("/", 1)[0])
