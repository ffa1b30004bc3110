"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from dyad.llm import near_duplicates


def edited_copies(seed: int) -> dict[int, str | None]:
    """Made-up texts: three families of copies with ever more edits, and others."""
    chance = random.Random(seed)
    texts: dict[int, str | None] = {}
    for family in range(3):
        words = [f"w{family}x{chance.randrange(400)}" for _ in range(220)]
        for _ in range(40):
            copy = list(words)
            for place in chance.sample(range(len(copy)), chance.randrange(4)):
                copy[place] = f"edit{chance.randrange(10**6)}"
            texts[chance.randrange(-(10**9), 10**9)] = " ".join(copy).upper() if chance.random() < 0.2 else " ".join(copy)
            if chance.random() < 0.1:
                words = copy  # later copies drift away from the first ones
    return texts | {1: None, 2: " \n", 3: "one two", 4: "One\ttwo", 5: "two one"}


def all_pairs(texts: dict[int, str | None], percent: int) -> dict[int, int]:
    """The smallest id that similar texts lead to."""
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    lowest = {doc_id: doc_id for doc_id in texts}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != lowest[b]
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("block_docs", [1_000, 7])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCS", block_docs)
    texts = edited_copies(block_docs)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, 85).collect()
    want = all_pairs(texts, 85)
    assert 5 < len(set(want.values())) < len(want) - 50
    assert {row["doc_id"]: row["component_id"] for row in found} == want
    assert {row["doc_id"] for row in found if row["kept"]} == set(want.values())
