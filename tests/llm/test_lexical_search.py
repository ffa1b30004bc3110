"""Ranked search against a plain scorer on small rows, odd ones included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dyad.llm import lexical_search

SCHEMA = "doc_id long, text string, length int, terms string, rank int, item int"


def terms(text):
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best(docs, items, size=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    counts = [(doc_id, own) for doc_id, own in counts if own]
    total = sum(own.total() for _, own in counts)
    holders = Counter(term for _, own in counts for term in own)
    ranked = []
    for item, text in items.items():
        scores = []
        for doc_id, own in counts:
            norm = 10 + 90 * own.total() * len(counts) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holders[term] + 1)))
                * (10**9 * own[term] // (1000 * own[term] + 8 * norm))
                for term in set(terms(text)) & set(own)
            )
            if score > 0:
                scores.append((-score, doc_id))
        ranked += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:size])]
    return sorted(ranked)


@pytest.fixture(scope="module")
def docs():
    words, chance = [f"w{n}" for n in range(300)], random.Random(7)
    texts = [" ".join(chance.choices(words, [1 / (n + 1) for n in range(300)], k=chance.randint(1, 120))) for _ in range(800)]
    texts += ["W1, w1! É-w2"] * 90 + [None, "", " .,;", "w299 " * 30_000, "w250 w251 w252 w253"]
    return [(n * 3 % 1009, text) for n, text in enumerate(texts)] + [(None, "w250 w251")]


@pytest.mark.parametrize("leaf", [1, 64])
def test_ranks_equal_a_plain_scorer(spark, docs, monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "_LEAF", leaf)
    items = {1: "w250 W251 w252 w1", 2: "é", 3: "w1 w2 w3 w4 w5 w299", 4: None, 5: "unheard", 6: " ".join(f"w{n}" for n in range(200))}
    rows = [(doc_id, text, 1, "t", 2, 3) for doc_id, text in docs]
    searched = spark.createDataFrame([*items.items(), (1, items[1]), (None, "w1")], "item_id long, text string")
    found = lexical_search.rank_documents(spark.createDataFrame(rows, SCHEMA), searched)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == best(docs, items)


def test_blocks_of_items_give_the_same_ranks(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "MAX_TERMS", 3)
    items = {"a": "w250 w251 w252", "b": "w1 w2", "c": "w7"}
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items.items()], "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == best(docs, items)


def test_empty_tables_have_no_ranks(spark):
    none, some = (spark.createDataFrame(rows, "doc_id long, item_id long, text string") for rows in ([], [(1, 1, "a")]))
    assert lexical_search.rank_documents(none, some).count() == lexical_search.rank_documents(some, none).count() == 0
