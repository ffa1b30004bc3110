"""Fixed phrases of each language: words that follow each other unusually often.

Most word sequences of a corpus occur a few times, and keeping a count for each
of them would take more room than the corpus.  So the frequent ones are found
first and counted afterwards:

1. Every sequence is hashed to a bucket.  A bucket is read once, with a
   Misra-Gries summary that has more counters than the bucket's occurrences
   divided by the wanted frequency.  No sequence that is frequent enough can
   drop out of it.
2. The survivors go into a Bloom filter of bounded size.  A second pass over the
   texts counts the sequences that pass it, exactly and by their words.  A filter
   too small for its survivors lets more sequences pass and costs time only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dyad.llm.tables import join_facts, written
from dyad.llm.text import AS_WRITTEN, LOWER_CASE, fold, hash_texts, mix, split_words, text_slices, window_hashes

MAX_WORDS = 4
MIN_COUNT = 30
MAX_PHRASES = 2_000
# A longer phrase stands for the ones inside it when it has this share of their occurrences.
CONTAINED_PERCENT = 80
# The survivors' filter takes this many bytes at most, and two for each survivor below that.
FILTER_BYTES = 32 << 20
_BUCKET_BYTES = 4 << 20
_PROBES = 3
# Texts worked through at a time; their sequences take about fifty times as much memory.
_SLICE_BYTES = 2 << 20
# Counts of sequences that a task adds up before it hands them on.
_WAITING_ROWS = 1_000_000
_PIECES = LOWER_CASE.translate(bytes(10 if chr(code) in ".,;:!?\n\v\f\r" else code for code in range(256)))


class FrequentItems:
    """A Misra-Gries summary: the largest counts of a stream, none of them too
    low by more than ``lost``, which stays under all occurrences / ``capacity``."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.items, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of other items or of another summary."""
        items, counts = np.concatenate([self.items, items]), np.concatenate([self.counts, counts])
        if len(items) and max(int(items.max()), int(counts.max())) < 1 << 32:
            # Sorting both as one number is several times faster than ordering one by the other.
            both = np.sort(items << np.uint64(32) | counts.astype(np.uint64))
            items, counts = both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
        else:
            order = np.argsort(items)
            items, counts = items[order], counts[order]
        starts = np.flatnonzero(np.append(True, items[1:] != items[:-1])[: len(items)])
        items, counts = items[starts], np.add.reduceat(counts, starts) if len(starts) else counts
        if len(items) > self.capacity:
            # What the largest count without a counter has is taken from all.
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += cut
            items, counts = items[counts > cut], counts[counts > cut] - cut
        self.items, self.counts = items, counts

    def at_least(self, count: int) -> np.ndarray:
        """All items that may occur ``count`` times."""
        return self.items[self.counts + self.lost >= count]


class _Sequences:
    """All sequences of one to :data:`MAX_WORDS` words within the pieces of texts.

    ``starts`` has the first word of each sequence by size, ``keys`` its hash.
    """

    def __init__(self, texts: pa.Array, langs: pa.Array):
        pieces = pc.split_pattern(fold(texts, _PIECES), "\n")
        words, bounds = split_words(pieces.flatten(), AS_WRITTEN)
        coded = words.dictionary_encode()
        self.words, self.word_of = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        piece_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        text_of_piece = np.repeat(np.arange(len(texts)), np.diff(pieces.offsets.to_numpy()))
        coded = langs.dictionary_encode()
        self.langs, self.lang_of = coded.dictionary, coded.indices.to_numpy()[text_of_piece][piece_of].astype(np.int64)
        hashes, lang_hashes = hash_texts(self.words)[self.word_of], mix(hash_texts(self.langs))[self.lang_of]
        self.starts, self.keys = [], []
        for size in range(1, MAX_WORDS + 1):
            starts = np.flatnonzero(piece_of[: max(0, len(piece_of) - size + 1)] == piece_of[size - 1 :])
            self.starts.append(starts)
            self.keys.append(mix(window_hashes(hashes, size)[starts] + lang_hashes[starts]))

    def counts(self, passes: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray]]:
        """For each size the languages, words and counts of the distinct sequences
        whose keys pass, as do those of the sequences inside them."""
        # The number of the passing sequence of the last size that starts at a word, or -1.
        number = self.lang_of
        for size, (starts, keys) in enumerate(zip(self.starts, self.keys), 1):
            if size > 1:
                inside = (number[starts] >= 0) & (number[starts + 1] >= 0)
                starts, keys = starts[inside], keys[inside]
            starts = starts[passes(keys)]
            # The shorter sequence and the last word tell sequences apart exactly.
            codes = number[starts] * len(self.words) + self.word_of[starts + size - 1]
            _, first, numbers, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            number = np.full(len(self.word_of), -1)
            number[starts] = numbers
            first = starts[first]
            words = [self.words.take(pa.array(self.word_of[first + step])) for step in range(size)]
            yield size, self.lang_of[first], pc.binary_join_element_wise(*words, " "), counts


def _bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of keys, so that sorted keys are sorted by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _bucket_counts(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, max_bytes=_SLICE_BYTES):
            keys, counts = np.unique(np.concatenate(_Sequences(texts, rows.column("lang")).keys), return_counts=True)
            filled, starts = np.unique(_bucket_of(keys, buckets), return_index=True)
            if not len(filled):
                continue
            mass = np.add.reduceat(counts, starts)
            # Within its bucket a key is told apart by its lower half.
            blobs = [
                [part.tobytes() for part in np.split(values.astype(np.uint32), starts[1:])]
                for values in (keys & np.uint64(0xFFFFFFFF), counts)
            ]
            empty = [b""] * len(filled)
            names = ["bucket", "part", "mass", "items", "counts"]
            for part, columns in enumerate(((empty, empty), blobs)):  # all masses of a bucket sort before its counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled), pa.array(np.full(len(filled), part)), pa.array(mass), *[pa.array(c, pa.binary()) for c in columns]], names
                )

    return count


def _filter_part(items: np.ndarray, max_bits: int) -> bytes:
    """A Bloom filter of the items, with a power of two of bits."""
    bits = 1 << max(6, min(max_bits.bit_length() - 1, (16 * len(items)).bit_length()))
    marked = np.zeros(bits, bool)
    for probe in range(_PROBES):
        marked[_place(items, probe) & np.uint64(bits - 1)] = True
    return np.packbits(marked, bitorder="little").tobytes()


def _place(items: np.ndarray, probe: int) -> np.ndarray:
    hashed = mix(items + np.uint64(1))
    return hashed + np.uint64(probe) * ((hashed >> np.uint64(32)) | np.uint64(1)) if probe else hashed


def _survivors(min_count: int, max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def survive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, mass, summary, waiting, size = None, 0, None, [], 0

        def merge_waiting() -> None:
            nonlocal waiting, size
            if waiting:
                items, counts = (np.frombuffer(b"".join(parts), np.uint32) for parts in zip(*waiting))
                summary.merge(items.astype(np.uint64), counts.astype(np.int64))
            waiting, size = [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            if summary is not None:
                merge_waiting()
                part = _filter_part(summary.at_least(min_count), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array([bucket]), pa.array([part], pa.binary())], ["bucket", "bits"])

        for batch in batches:
            for row in range(len(batch)):
                own, part, more, items, counts = (column[row].as_py() for column in batch.columns)
                if own != bucket:
                    yield from finished()
                    bucket, mass, summary = own, 0, None
                if part == 0:
                    mass += more
                    continue
                summary = summary or FrequentItems(mass // min_count + 1)
                waiting.append((items, counts))
                size += len(items) // 4
                if size > max(summary.capacity, 1 << 18):
                    merge_waiting()
        yield from finished()

    return survive


class _Filter:
    """The filters of all buckets behind each other; a bucket without one has no survivors."""

    def __init__(self, parts: dict[int, bytes], buckets: int):
        parts = [parts.get(bucket, bytes(8)) for bucket in range(buckets)]
        sizes = np.array([8 * len(part) for part in parts], np.uint64)
        self.buckets, self.masks, self.starts = buckets, sizes - np.uint64(1), np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(parts), np.uint8)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """The places of the keys that pass."""
        left = np.arange(len(keys))
        for probe in range(_PROBES):
            # Few keys pass the first probe, so that the others look at less.
            own, bucket = keys[left], _bucket_of(keys[left], self.buckets)
            place = self.starts[bucket] + (_place(own & np.uint64(0xFFFFFFFF), probe) & self.masks[bucket])
            left = left[(self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return left


def _merged(parts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """The parts as one, with the counts of equal sequences added up."""
    summed = pa.Table.from_batches(parts).group_by(["lang", "words", "phrase"], use_threads=False).aggregate([("count", "sum")])
    return summed.select(["lang", "words", "phrase", "count_sum"]).rename_columns(["lang", "words", "phrase", "count"]).to_batches()


def _count_passing(frequent: _Filter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, waiting, size = ["lang", "words", "phrase", "count"], [], 0
        for rows, texts in text_slices(batches, max_bytes=_SLICE_BYTES):
            found = _Sequences(texts, rows.column("lang"))
            totals = np.bincount(found.lang_of, minlength=len(found.langs))
            columns = [found.langs, pa.array(np.zeros(len(totals), np.int32)), pa.array([""] * len(totals), pa.string()), pa.array(totals, pa.int64())]
            waiting.append(pa.RecordBatch.from_arrays(columns, names))
            for words, langs, phrases, counts in found.counts(frequent.passes):
                columns = [found.langs.take(pa.array(langs)), pa.array(np.full(len(counts), words, np.int32)), phrases, pa.array(counts, pa.int64())]
                waiting.append(pa.RecordBatch.from_arrays(columns, names))
                size += len(counts)
            if size > _WAITING_ROWS:
                yield from _merged(waiting)
                waiting, size = [], 0
        if waiting:
            yield from _merged(waiting)

    return count


def frequent_sequences(docs: DataFrame, min_count: int = MIN_COUNT, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(lang, words, phrase, count)`` of every sequence of one to four words
    that occurs ``min_count`` times in a language.

    A row with no ``words`` has the number of all words of the language.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // _BUCKET_BYTES + 1
    counted = texts.mapInArrow(_bucket_counts(buckets), "bucket long, part long, mass long, items binary, counts binary")
    dealt = counted.repartition(buckets, "bucket").sortWithinPartitions("bucket", "part")
    parts = dealt.mapInArrow(_survivors(min_count, 8 * filter_bytes // buckets), "bucket long, bits binary")
    frequent = _Filter({bucket: bytes(bits) for bucket, bits in parts.collect()}, buckets)
    passed = texts.mapInArrow(_count_passing(frequent), "lang string, words int, phrase string, count long")
    totals = passed.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))
    return totals.where((F.col("count") >= min_count) | (F.col("words") == 0))


def _words(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def score_phrases(totals: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of each phrase of two words or more in
    a written table of :func:`frequent_sequences`.

    The score is two million times the phrase's count ``a`` over the counts ``l``
    and ``r`` of its two parts, at the place where that is lowest.
    """
    facts = totals.where(F.col("words") > 0).select(F.struct("lang", "phrase").alias("part"), F.col("count"))
    cuts = totals.where(F.col("words") > 1).select(
        "lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    )
    cuts = cuts.withColumn("part", F.struct("lang", _words(F.col("phrase"), F.lit(1), F.col("cut")).alias("phrase")))
    cuts = join_facts(cuts, facts.withColumnRenamed("count", "l"), "part", "l", "phrase")
    rest = _words(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut"))
    cuts = join_facts(cuts.withColumn("part", F.struct("lang", rest.alias("phrase"))), facts.withColumnRenamed("count", "r"), "part", "r", "phrase")
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(20, 0))")
    # Scores stay below two million, so one number orders cuts by score, then by place.
    place = score * MAX_WORDS + F.col("cut")
    lowest = cuts.withColumn("place", place).groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.min_by("l", "place").alias("l"), F.min_by("r", "place").alias("r"), F.min("place").alias("place")
    )
    return lowest.withColumn("score", F.floor((F.col("place") - 1) / MAX_WORDS).cast("long")).drop("place")


def contained_phrases(totals: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: phrases inside longer ones, with the highest
    count of those."""
    size, start = F.col("size"), F.col("start")
    parts = (
        totals.where(F.col("words") > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - size + 1)))
    )
    return parts.groupBy("lang", _words(F.col("phrase"), start, size).alias("phrase")).agg(F.max("count").alias("longer"))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, size: int = MAX_PHRASES, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``size`` best phrases of
    two to four words of each language, see :func:`score_phrases`.

    ``n`` is the number of all words of the language.  Phrases end at
    punctuation and line ends; A-Z count as lower case.  A phrase is left out when
    a longer one around it has 80% of its occurrences.  Equal scores rank by count,
    then by phrase.  Null texts are empty and a null language is ``und``; repeated
    rows count each time.
    """
    totals = written(frequent_sequences(docs, min_count, filter_bytes), "frequent-sequences")
    scored = score_phrases(totals).join(contained_phrases(totals), ["lang", "phrase"], "left")
    own = scored.where(F.col("longer").isNull() | (100 * F.col("longer") < CONTAINED_PERCENT * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank).where(F.col("rank") <= size)
    words = totals.where(F.col("words") == 0).select("lang", F.col("count").alias("n"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
