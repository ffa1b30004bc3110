"""Token counts equal the lengths of what the tokenizer library encodes."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from dyad.llm import token_counts

PARTS = ["a", "the ", " ", "\n", "é", "ß", "1", "½", "<|endoftext|>", "<|endof", "\x1c", "\x85", "漢", "😀", "\U00011de1", "'s", "'LL", "́", "\x00", "!"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, vocabulary):
    chance = random.Random(1)
    texts = ["".join(chance.choices(PARTS, k=chance.randint(0, 60))) for _ in range(2000)]
    texts += [None, "", "unbelievably " * 1024, "ab" * 100_000, texts[0]]
    rows = [(None if n == 5 else n, text, 1, 2) for n, text in enumerate(texts)]
    counted = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, n_bytes int"), vocabulary)
    library = Tokenizer.from_file(vocabulary)
    wanted = [(row[0], len((row[1] or "").encode()), len(library.encode(row[1] or "", add_special_tokens=False))) for row in rows]
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, counted.collect()), key=order) == sorted([(*row, row[2] > 1024) for row in wanted], key=order)


def test_an_empty_table_has_no_counts(spark, vocabulary):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
