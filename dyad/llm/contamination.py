"""Benchmark passages in training documents, found through FM-indexes.

Benchmark items are cut into windows of consecutive words.  Each shard of
documents gets an :class:`~dyad.llm.fm_index.FMIndex` over word numbers, and
all windows are searched in it at once.  Words that no window has cannot be
part of a match, so they only separate the stretches that are indexed, and
stretches shorter than the shortest window are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.llm.fm_index import FMIndex
from dyad.llm.tables import written
from dyad.llm.text import LOWER_ALPHANUMERIC, split_words, text_slices

WINDOW = 13
# Windows searched in one pass over the documents; more are searched block by block.
MAX_WINDOWS = 200_000
MIN_HIT_PERCENT = 5


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        words, offsets = split_words(texts, LOWER_ALPHANUMERIC)
        words = words.to_pylist()
        ids, found = [], []
        for item, start, end in zip(rows.column("item_id").to_pylist(), offsets[:-1], offsets[1:]):
            if end > start:
                first_words = range(start, max(start + 1, end - WINDOW + 1))
                windows = {" ".join(words[i : min(i + WINDOW, end)]) for i in first_words}
                ids += [item] * len(windows)
                found += windows
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.string())], ["item_id", "phrase"])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``(item_id, phrase)``: every window of every item; an item with fewer
    words is one window, and one without words or id has none."""
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text")
    return items.mapInArrow(_windows, "item_id string, phrase string").distinct()


class _Phrases:
    """Windows as rows of word numbers, with the items that have them."""

    def __init__(self, windows: pd.DataFrame):
        phrases, self.phrase_of = np.unique(windows["phrase"].to_numpy(str), return_inverse=True)
        order = np.argsort(self.phrase_of, kind="stable")
        self.items = windows["item_id"].to_numpy(str)[order]
        self.items_from = np.searchsorted(self.phrase_of[order], np.arange(len(phrases) + 1))
        split = [phrase.split(" ") for phrase in phrases]
        self.vocabulary = pa.array(sorted({word for words in split for word in words}))
        number = {word: index + 1 for index, word in enumerate(self.vocabulary.to_pylist())}
        self.lengths = np.array([len(words) for words in split])
        self.numbers = np.zeros((len(split), WINDOW), np.int64)
        for row, words in enumerate(split):
            self.numbers[row, : len(words)] = [number[word] for word in words]

    def indexed_text(self, words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Stretches of known words, each ended by a 0, and the place of each
        symbol among ``words``."""
        numbers = pc.index_in(words, value_set=self.vocabulary).fill_null(-1).to_numpy().astype(np.int64) + 1
        starts, ends = _runs(numbers > 0, offsets)
        long = ends - starts >= self.lengths.min(initial=WINDOW)
        starts, sizes = starts[long], (ends - starts)[long] + 1
        first = np.cumsum(sizes) - sizes
        places = np.repeat(starts - first, sizes) + np.arange(sizes.sum())
        text = np.append(numbers, 0)[places]
        text[first + sizes - 1] = 0
        return text, places


def _search(phrases: _Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            words, offsets = split_words(texts, LOWER_ALPHANUMERIC)
            text, places = phrases.indexed_text(words, offsets)
            edges = np.zeros(len(words) + 1, np.int64)
            items: list[list[str]] = [[] for _ in range(len(texts))]
            if len(text) and len(phrases.lengths):
                index = FMIndex(text, len(phrases.vocabulary))
                low, high = index.search(phrases.numbers)
                counts = high - low
                found = np.repeat(np.arange(len(counts)), counts)
                matched = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                starts = places[index.locate(matched)]
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + phrases.lengths[found], -1)
                document = np.searchsorted(offsets, starts, side="right") - 1
                for doc, phrase in np.unique(np.stack([document, found], axis=1), axis=0):
                    items[doc].extend(phrases.items[phrases.items_from[phrase] : phrases.items_from[phrase + 1]])
            yield pa.RecordBatch.from_arrays(
                [
                    *[rows.column(name) for name in rows.schema.names if name != "text"],
                    pa.array(np.diff(offsets), pa.int64()),
                    _spans(np.cumsum(edges)[:-1] > 0, offsets),
                    pa.array([sorted(set(own)) for own in items], pa.list_(pa.string())),
                ],
                [*[name for name in rows.schema.names if name != "text"], "n_words", "spans", "items"],
            )

    return search


def _runs(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of marked words, which end where a text ends."""
    bounds = np.unique(offsets)[1:-1]
    opens, closes = marked.copy(), marked.copy()
    opens[1:] &= ~marked[:-1]
    closes[:-1] &= ~marked[1:]
    opens[bounds] = marked[bounds]
    closes[bounds - 1] = marked[bounds - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _spans(hit: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The merged spans of hit words of each text, counted from its start."""
    starts, ends = _runs(hit, offsets)
    bounds = np.searchsorted(starts, offsets)
    text_start = np.repeat(offsets[:-1], np.diff(bounds))
    pairs = pa.StructArray.from_arrays([pa.array(starts - text_start), pa.array(ends - text_start)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs)


_FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, n_words, spans, items)`` for every row of ``docs``.

    ``spans`` are the word ranges inside occurrences of benchmark windows, to
    be removed or weighed, and ``items`` the ids of the items whose windows
    occur.  A null text has no words.  An empty benchmark finds nothing.
    """
    windows = written(benchmark_windows(benchmark), "benchmark-windows")
    blocks = windows.select("phrase").distinct().count() // MAX_WINDOWS + 1
    rows = docs.select("doc_id", "text", (F.xxhash64("text") if blocks > 1 else F.lit(0).cast("long")).alias("text_key"))
    block_of = F.pmod(F.xxhash64("phrase"), F.lit(blocks))
    found = None
    for block in range(blocks):
        phrases = _Phrases(windows.where(block_of == block).toPandas())
        passages = rows.mapInArrow(_search(phrases), f"doc_id long, text_key long, {_FOUND}")
        if found is None:
            found = passages
            continue
        more = passages.where(F.size("items") > 0).dropDuplicates(["doc_id", "text_key"])
        more = more.toDF("more_id", "more_key", "more_words", "more_spans", "more_items")
        same_row = F.col("doc_id").eqNullSafe(F.col("more_id")) & (F.col("text_key") == F.col("more_key"))
        joined = found.join(more, same_row, "left")
        for name in ("spans", "items"):
            both = F.array_union(name, f"more_{name}")
            joined = joined.withColumn(name, F.when(F.col("more_words").isNull(), F.col(name)).otherwise(both))
        found = joined.select(*found.columns)
    return found.drop("text_key")


def judge_contamination(docs: DataFrame, benchmark: DataFrame, min_percent: int = MIN_HIT_PERCENT) -> DataFrame:
    """:func:`find_passages` with ``n_hit``, the words inside spans, and
    ``contaminated``: whether they are at least ``min_percent`` of the text."""
    places = F.flatten(F.transform("spans", lambda span: F.sequence(span["start"], span["end"] - 1)))
    return (
        find_passages(docs, benchmark)
        .withColumn("n_hit", F.size(F.array_distinct(places)).cast("long"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.  Rows
    that share an id go together; rows without id stay."""
    judged = judge_contamination(docs, benchmark).where("contaminated")
    return docs.join(written(judged.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti")
