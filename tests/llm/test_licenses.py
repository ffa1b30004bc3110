"""License phrases against a plain search, and passages that name one license only."""

from __future__ import annotations

import random
import re

from dyad.llm import licenses


def test_every_passage_gives_its_own_label_only(spark):
    rows = [(n, f"Some words before. {text}. Some words after.") for n, (_, text) in enumerate(licenses.PASSAGES)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["labels"] for row in found} == {n: label for n, (label, _) in enumerate(licenses.PASSAGES)}


def test_phrases_match_a_plain_search(spark):
    chance = random.Random(3)
    parts = ["Under the MIT license", "apache license, version 2", "CC-BY-NC", "under the", "mit", "license", "version é 2", "cc by", "nc\n", "2.0"]
    texts = {n: " ".join(chance.choices(parts, k=chance.randrange(12))) for n in range(200)} | {200: None, 201: "mit"}
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").lower())
        places = [
            (start, label)
            for label, phrase in licenses.PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
