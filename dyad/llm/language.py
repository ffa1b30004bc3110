"""Language identification by Bloom filters that answer for all languages at once.

Every slot of a filter is a bit mask with one bit per language.  An n-gram's
slots, combined by AND, give all languages that have the n-gram.  A text's
n-grams are counted per language, the counts are corrected for the filter's
false positives, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyad.llm.tables import written
from dyad.llm.text import LOWER_CASE, fold, mix, sums, text_bytes, text_slices

UNKNOWN = "und"
# An n-gram counts as part of a language when it makes up this share of the
# language's n-grams, so a language has 1 / MIN_SHARE of them at most.
MIN_SHARE = 1e-5
SLOT_BITS = 20
PROBES = 2

# ASCII characters other than letters separate words.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in LOWER_CASE)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes of each text, as one number, and their offsets.

    Non-letters are blanks, and each text gets two blanks on both sides.
    """
    data, offsets = text_bytes(fold(texts, _LETTERS_ONLY))
    padded = np.full(len(data) + 4 * len(texts) + 3, 32, np.uint8)
    shift = np.repeat(4 * np.arange(len(texts)) + 2, np.diff(offsets))
    padded[np.arange(len(data)) + shift] = data
    grams = np.zeros(len(padded) - 3, np.uint32)
    for step in range(4):
        grams |= padded[step : step + len(grams)].astype(np.uint32) << np.uint32(8 * step)
    return grams, offsets + 4 * np.arange(len(texts) + 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for rows, texts in text_slices(batches):
        languages = rows.column("lang").dictionary_encode()
        codes = languages.indices.to_numpy()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            grams, _ = _ngrams(texts.filter(pa.array(codes == code)))
            grams, counts = np.unique(grams, return_counts=True)
            if language in totals:
                both = np.concatenate((totals[language][0], grams))
                grams, place = np.unique(both, return_inverse=True)
                counts = np.bincount(place, np.concatenate((totals[language][1], counts))).astype(np.int64)
            totals[language] = grams, counts
    for language, (grams, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())],
            ["lang", "gram", "count"],
        )


class LanguageFilters:
    """Bit-sliced Bloom filters for any number of languages, 64 in each."""

    def __init__(self, frequent: pd.DataFrame, languages: list[str]):
        """``frequent`` has the columns ``lang`` and ``gram``; ``languages``
        are ordered by how common they are."""
        self.languages = languages
        self.planes = np.zeros((max(1, -(-len(languages) // 64)), 1 << SLOT_BITS), np.uint64)
        for number, language in enumerate(languages):
            grams = frequent.loc[frequent["lang"] == language, "gram"].to_numpy(np.uint64)
            for slots in self._slots(grams):
                self.planes[number // 64, slots] |= np.uint64(1 << number % 64)
        filled = [self._has(self.planes[n // 64], n).mean() for n in range(len(languages))]
        self.false_positives = np.array(filled) ** PROBES

    @staticmethod
    def _slots(grams: np.ndarray) -> list[np.ndarray]:
        hashes = mix(grams.astype(np.uint64))
        return [(hashes >> np.uint64(SLOT_BITS * probe)) & np.uint64((1 << SLOT_BITS) - 1) for probe in range(PROBES)]

    @staticmethod
    def _has(masks: np.ndarray, number: int) -> np.ndarray:
        return (masks >> np.uint64(number % 64)) & np.uint64(1)

    def shares(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The share of each text's n-grams that each language has."""
        first, *more = self._slots(grams)
        counts = np.zeros((len(offsets) - 1, len(self.languages)))
        for plane, slots in enumerate(self.planes):
            masks = slots[first]
            for probe in more:
                masks &= slots[probe]
            for number in range(64 * plane, min(64 * plane + 64, len(self.languages))):
                counts[:, number] = sums(self._has(masks, number), offsets)
        observed = counts / np.diff(offsets)[:, None]
        return np.clip((observed - self.false_positives) / (1 - self.false_positives), 0, 1)


def train_filters(docs: DataFrame, min_share: float = MIN_SHARE) -> LanguageFilters:
    """Learn the n-grams of every language from all ``docs (text, lang)``;
    rows without language are ignored.  Only frequent n-grams reach the driver."""
    counts = docs.where(F.col("lang").isNotNull()).select("text", "lang").mapInArrow(
        _count, "lang string, gram long, count long"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    counts = written(counts, "language-ngrams")
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    frequent = counts.join(F.broadcast(totals), "lang").where(F.col("count") >= min_share * F.col("total"))
    order = totals.orderBy(F.desc("total"), "lang").toPandas()
    return LanguageFilters(frequent.select("lang", "gram").toPandas(), order["lang"].tolist())


def _predict(filters: LanguageFilters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*filters.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, max_bytes=2 << 20):
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(filters.languages):
                shares = filters.shares(*_ngrams(texts))
                lettered = np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()])
                best = np.where(lettered, shares.argmax(axis=1), best)
                score = np.where(lettered, shares.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"],
            )

    return predict


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    ``score`` is the share of the text's n-grams that the language has.  Equal
    shares go to the more common language.  A text that is null or has no
    letter is ``und`` with score 0, as is every text when no language is known.
    """
    return docs.select("doc_id", "text").mapInArrow(_predict(filters), "doc_id long, lang_pred string, score double")
