"""Language-model scores that add up all ways to cut a word into subwords.

The subwords come from an existing tokenizer vocabulary.  Their probabilities
are counted on the training words, and the probability of a word is the sum
over every segmentation, found by a forward recursion in log space.

The corpus is coded once: each chunk of documents holds its own list of words
and its texts as numbers in that list.  So corpus-wide counts and scores are
made once per different word and return to each chunk once per word, not once
per occurrence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyad.llm.tables import written
from dyad.llm.text import LOWER_CASE, split_words, sums, text_slices

_WORD_START = "▁"
_CHUNK_BYTES = 32 << 20


def _code_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    for number, (rows, texts) in enumerate(text_slices(batches, max_bytes=_CHUNK_BYTES)):
        words, offsets = split_words(texts, LOWER_CASE)
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy()
        learned = np.repeat(rows.column("training").to_numpy(zero_copy_only=False), np.diff(offsets))
        counts = np.bincount(codes[learned], minlength=len(coded.dictionary))
        vocabulary = pa.StructArray.from_arrays([coded.dictionary, pa.array(counts, pa.int64())], ["word", "count"])
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([(task << 32) + number], pa.int64()),
                whole(rows.column("doc_id").cast(pa.int64())),
                whole(rows.column("training")),
                whole(pa.array(offsets)),
                pa.array([codes.astype(np.int32).tobytes()], pa.binary()),
                whole(vocabulary),
            ],
            ["chunk", "doc_ids", "training", "offsets", "codes", "vocabulary"],
        )


def code_documents(docs: DataFrame, training: Column) -> DataFrame:
    """One row per chunk of documents, with its vocabulary and coded texts."""
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    schema = (
        "chunk long, doc_ids array<long>, training array<boolean>, offsets array<long>, codes binary,"
        " vocabulary array<struct<word: string, count: long>>"
    )
    return written(rows.mapInArrow(_code_texts, schema), "coded-documents")


def _count_pieces(vocabulary: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        total = np.zeros(model.get_piece_size(), np.int64)
        for batch in batches:
            pieces = model.encode(batch.column("word").to_pylist(), num_threads=1)
            repeats = np.repeat(batch.column("count").to_numpy(), [len(own) for own in pieces])
            np.add.at(total, np.fromiter((piece for own in pieces for piece in own), np.int64, len(repeats)), repeats)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "count"])

    return count


class SubwordLattice:
    """A unigram model of subwords that scores words over all segmentations."""

    def __init__(self, pieces: list[str], counts: np.ndarray, ends: int):
        """``counts`` has how often each piece was seen in training and
        ``ends`` how many texts ended there; one is added to all of them."""
        total = math.log(counts.sum() + ends + len(pieces) + 1)
        self.end = math.log(ends + 1) - total
        scores = dict(zip(pieces, np.log(counts + 1.0) - total))
        self.at_start = {p[1:]: float(s) for p, s in scores.items() if p.startswith(_WORD_START) and len(p) > 1}
        self.inside = {p: float(s) for p, s in scores.items() if not p.startswith(_WORD_START)}
        self.bare_start = float(scores.get(_WORD_START, -total))
        self.bytes = [float(scores.get(f"<0x{byte:02X}>", -total)) for byte in range(256)]
        self.longest = max(map(len, pieces), default=1)

    def log_probability(self, word: str) -> float:
        """The natural logarithm of the sum over all segmentations of ``word``.

        A character without a piece of its own is spelled in bytes.
        """
        inside, at_start, longest = self.inside, self.at_start, self.longest
        forward = [self.bare_start]
        for end in range(1, len(word) + 1):
            ways = []
            if end <= longest and (score := at_start.get(word[:end])) is not None:
                ways.append(score)
            for start in range(max(0, end - longest), end):
                if (score := inside.get(word[start:end])) is not None:
                    ways.append(forward[start] + score)
            if word[end - 1] not in inside:
                ways.append(forward[end - 1] + sum(self.bytes[byte] for byte in word[end - 1].encode()))
            best = max(ways)
            forward.append(best + math.log(sum([math.exp(way - best) for way in ways])) if len(ways) > 1 else best)
        return forward[-1]


def train_lattice(words: DataFrame, ends: int, model_file: str) -> SubwordLattice:
    """Count the vocabulary's pieces on all training words ``(word, count)``.

    ``model_file`` is a sentencepiece vocabulary on the driver, which sends it
    to the tasks.  One row per piece comes back.
    """
    with open(model_file, "rb") as file:
        vocabulary = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    counts = np.zeros(model.get_piece_size())
    found = words.where(F.col("count") > 0).mapInArrow(_count_pieces(vocabulary), "piece long, count long")
    for piece, count in found.groupBy("piece").agg(F.sum("count")).collect():
        counts[piece] = count
    usable = [i for i in range(len(counts)) if not (model.is_control(i) or model.is_unknown(i))]
    return SubwordLattice([model.id_to_piece(i) for i in usable], counts[usable], ends)


def _score_words(lattice: SubwordLattice) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lattice.log_probability(word) for word in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["word", "count", "score"])

    return score


def _score_texts(train_tokens: int, distinct: int, ends: int, end_score: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def smoothed(counts):
        return np.log10((counts + 1) / (train_tokens + distinct + 1))

    def score(chunk: pa.Table, facts: pa.Table) -> pa.Table:
        doc_ids, training, offsets = (chunk.column(name)[0].values for name in ("doc_ids", "training", "offsets"))
        codes, offsets = np.frombuffer(chunk.column("codes")[0].as_py(), np.int32), offsets.to_numpy()
        counts, scores = np.zeros(len(facts), np.int64), np.zeros(len(facts))
        counts[facts.column("code").to_numpy()] = facts.column("count").to_numpy()
        scores[facts.column("code").to_numpy()] = facts.column("score").to_numpy()
        known = sums(counts[codes] > 0, offsets) + (ends > 0)
        return pa.table(
            {
                "doc_id": doc_ids,
                "held_out": pa.array(~training.to_numpy(zero_copy_only=False)),
                "n_tokens": np.diff(offsets) + 1,
                "n_known": known.astype(np.int64),
                "train_tokens": np.full(len(known), train_tokens),
                "base_score": sums(smoothed(counts)[codes], offsets) + smoothed(ends),
                "score": (sums(scores[codes], offsets) + end_score) / math.log(10),
            }
        )

    return score


def score_documents(docs: DataFrame, training: Column, model_file: str) -> DataFrame:
    """Log10 probabilities of every row of ``docs``, learned from the rows that
    ``training`` marks (null: not).

    ``score`` sums over all segmentations.  ``base_score`` takes whole words by
    their add-one frequency; ``n_known`` tokens were seen in training.  Each
    text ends in a token of its own, so a null or empty text has one token.
    """
    chunks = code_documents(docs, training)
    entries = chunks.select("chunk", F.posexplode("vocabulary").alias("code", "entry")).select("chunk", "code", "entry.*")
    words = written(entries.groupBy("word").agg(F.sum("count").alias("count")), "corpus-words")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    marked = F.size(F.filter("training", lambda mark: mark)).cast("long")
    ends = chunks.agg(F.coalesce(F.sum(marked), F.lit(0))).first()[0]
    lattice = train_lattice(words, ends, model_file)
    scored = written(words.mapInArrow(_score_words(lattice), "word string, count long, score double"), "word-scores")
    facts = entries.select("chunk", "code", "word").join(scored, "word")
    facts = facts.select(F.col("chunk").alias("of_chunk"), "code", scored["count"], "score")
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    # A chunk comes together with one row per word of its own vocabulary.
    coded = chunks.select("chunk", "doc_ids", "training", "offsets", "codes")
    score = _score_texts(tokens + ends, distinct + (ends > 0), ends, lattice.end)
    return coded.groupBy("chunk").cogroup(facts.groupBy("of_chunk")).applyInArrow(score, schema)
