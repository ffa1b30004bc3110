"""Token counts of texts by byte-pair merging, without listing any tokens.

A word starts as a chain of bytes.  The neighbouring pair that ranks lowest in
the vocabulary's merge list is merged again and again, so the number of tokens
is the number of bytes less the number of merges.  A heap holds the pairs and a
linked list the chain, so even a text that is one endless word takes little more
than linear time.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from dyad.llm.text import text_slices

# How byte-level vocabularies of this kind cut a text into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")
# Counts of words up to this length are remembered, for so many words at a time.
_REMEMBERED_CHARS = 64
_REMEMBERED_WORDS = 500_000
# The words of longer texts are read one by one instead of listed.
_LONG_TEXT = 1 << 22


def _byte_characters() -> list[str]:
    """The character by which vocabularies write each byte: printable ones stand
    for themselves, the others follow from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in printable]
    return [chr(byte) if byte in printable else chr(0x100 + hidden.index(byte)) for byte in range(256)]


def _read_merges(vocabulary: dict) -> dict[tuple[str, str], int]:
    pairs = (tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in vocabulary["model"]["merges"])
    return {pair: rank for rank, pair in enumerate(pairs)}


class TokenCounter(dict):
    """Maps a word to its number of tokens, counting it when first asked."""

    def __init__(self, vocabulary_file: str):
        """``vocabulary_file`` is a byte-level BPE vocabulary in the JSON form of
        the ``tokenizers`` library, without a normalizer."""
        super().__init__()
        with open(vocabulary_file, "rb") as file:
            content = file.read()
        vocabulary = json.loads(content)
        self.digest = hashlib.sha256(content).hexdigest()
        splitter, added = vocabulary["pre_tokenizer"] or {}, vocabulary["added_tokens"]
        plain = not any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip"))
        if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or vocabulary["normalizer"] or not plain:
            raise ValueError(f"{vocabulary_file} is not a plain byte-level vocabulary")
        self.ranks = _read_merges(vocabulary)
        self.characters = _byte_characters()
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None

    def __reduce__(self):
        return _restore, (self.__dict__,)

    def __missing__(self, word: str) -> int:
        count = self.merged([self.characters[byte] for byte in word.encode()])
        if len(word) <= _REMEMBERED_CHARS:
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged(self, symbols: list[str]) -> int:
        """How many symbols are left once no neighbouring pair can merge.

        The lowest rank goes first and, among equals, the leftmost pair.
        """
        rank_of, left = self.ranks.get, len(symbols)
        after, before = list(range(1, left + 2)), list(range(-1, left))
        # The rank of the pair that begins at each symbol; the heap may hold older ones.
        ranks = [*map(rank_of, zip(symbols, symbols[1:])), None]
        pairs = [(rank << 32) + at for at, rank in enumerate(ranks) if rank is not None]
        heapify(pairs)
        symbols.append("")  # the end of the chain, which merges with nothing
        while pairs:
            rank, at = divmod(heappop(pairs), 1 << 32)
            if ranks[at] != rank:
                continue
            other = after[at]
            symbols[at] += symbols[other]
            ranks[other] = None
            after[at] = following = after[other]
            left -= 1
            ranks[at] = rank = rank_of((symbols[at], symbols[following]))
            if rank is not None:
                heappush(pairs, (rank << 32) + at)
            before[following] = at
            previous = before[at]
            if previous >= 0:
                ranks[previous] = rank = rank_of((symbols[previous], symbols[at]))
                if rank is not None:
                    heappush(pairs, (rank << 32) + previous)
        return left

    def count(self, text: str) -> int:
        """The tokens of a text.  The strings of special tokens count as one each."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, _words(part))) for part in parts)


_COUNTERS: dict[str, TokenCounter] = {}


def _restore(state: dict) -> TokenCounter:
    """The counter of an earlier task in this process, with the words it knows."""
    counter = _COUNTERS.get(state["digest"])
    if counter is None:
        _COUNTERS.clear()
        counter = _COUNTERS[state["digest"]] = TokenCounter.__new__(TokenCounter)
        counter.__dict__.update(state)
    return counter


def _words(text: str) -> Iterable[str]:
    if not _BEYOND_16_BITS.search(text):
        return _WORDS.findall(text) if len(text) < _LONG_TEXT else (found[0] for found in _WORDS.finditer(text))
    # There, letters and digits depend on the Unicode version that the library was built with.
    pieces = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return (text[start:end] for _, (start, end) in pieces)


def _count_texts(counter: TokenCounter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            tokens = [counter.count(text.as_py()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``over_limit`` marks texts of more than ``limit`` tokens.  A null text is
    empty and has none.  Repeated rows and rows without id are counted one by
    one.  ``vocabulary_file`` is read on the driver, which sends it to the tasks.
    """
    counted = docs.select("doc_id", "text").mapInArrow(
        _count_texts(TokenCounter(vocabulary_file)), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
