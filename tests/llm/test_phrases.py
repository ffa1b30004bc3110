"""Phrase mining against plain counting on small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dyad.llm import phrases


def mined(docs, min_count, size):
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda found: found[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for length in range(1, 5):
                counts[lang].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    rows = []
    for lang, own in counts.items():
        frequent = {phrase: count for phrase, count in own.items() if len(phrase) > 1 and count >= min_count}
        longer = Counter()
        for phrase, count in frequent.items():
            for length in range(2, len(phrase)):
                for part in (phrase[i : i + length] for i in range(len(phrase) - length + 1)):
                    longer[part] = max(longer[part], count)
        scored = []
        for phrase, count in frequent.items():
            if not longer[phrase] or 100 * longer[phrase] < 80 * count:
                score, cut = min((2_000_000 * count // (own[phrase[:k]] + own[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -count, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        for rank, (score, count, phrase, left, right) in enumerate(sorted(scored)[:size]):
            rows.append((lang, rank + 1, phrase.decode(), -count, left, right, words_of[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    chance, words = random.Random(3), ["New", "york", "in", "the", "É", "ça", "a", "b", "c", "d"]
    texts = [" ".join(chance.choices(words, k=chance.randint(0, 40))) for _ in range(300)]
    texts += ["in New York. City\tof new york, new\nyork"] * 40 + [None, "", ".;", "x y " * 20_000]
    return [(text, ("en", None, "de")[n % 3]) for n, text in enumerate(texts)]


@pytest.mark.parametrize("filter_bytes", [phrases.FILTER_BYTES, 8])  # the small filter lets nearly all pass
def test_phrases_equal_plain_counting(spark, docs, filter_bytes):
    rows = spark.createDataFrame([(*row, 1, "p", 2) for row in docs], "text string, lang string, words int, phrase string, a int")
    found = phrases.mine_phrases(rows, 12, 50, filter_bytes)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == mined(docs, 12, 50)


def test_no_frequent_item_leaves_a_summary():
    chance = np.random.default_rng(5)
    stream = chance.zipf(1.3, 200_000) % 50_000
    summary = phrases.FrequentItems(len(stream) // 30 + 1)
    for part in np.split(stream, 50):
        summary.merge(*(column.astype(kind) for column, kind in zip(np.unique(part, return_counts=True), (np.uint64, np.int64))))
    items, counts = np.unique(stream, return_counts=True)
    assert summary.lost < 30 and len(summary.items) <= summary.capacity
    assert set(items[counts >= 30]) <= set(summary.at_least(30))


def test_a_task_hands_on_each_sequence_once():
    """However many slices of texts it reads."""
    rows = pa.RecordBatch.from_pydict({"text": ["new york, new york"] * 50, "lang": ["en", "de"] * 25})
    everything = phrases._Filter({0: bytes([255] * 8)}, 1)
    found = pa.Table.from_batches(phrases._count_passing(everything)(iter([rows] * 20))).to_pylist()
    counts = {(row["lang"], row["words"], row["phrase"]): row["count"] for row in found}
    expected = {(0, ""): 2_000, (1, "new"): 1_000, (1, "york"): 1_000, (2, "new york"): 1_000}
    assert len(found) == len(counts) == 8
    assert counts == {(lang, *key): count for lang in ("en", "de") for key, count in expected.items()}


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
