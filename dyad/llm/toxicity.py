"""Toxic sentences by a support vector machine on a subsequence string kernel.

Two words are alike when they share subsequences of three letters; gaps inside
a subsequence weaken it but do not break it.  A word is also like a landmark
whose stretches of four and five letters it holds, each with at most one letter
inserted, so ``idxiot`` is as good as ``idiot`` and ``idiom`` is not.  The kernel is approximated from a few landmark words
(Nyström): words typical of toxic training documents, chosen so that all of
those documents are covered.  A sentence is as close to a landmark as its
closest word, and a document scores as its worst sentence.

Labels are given for documents only.  In a toxic document, the sentences that
hold a landmark count as toxic and the others are not learned from; in a clean
document all are clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyad.llm.text import LOWER_CASE, split_words, text_bytes, text_slices

LANDMARKS = 64
# Words most typical of toxic documents, among which the landmarks are chosen.
_CANDIDATES = 500
# About how many documents of either label the model is fitted on.
MAX_TRAINING_DOCUMENTS = 4_000
# Sentences that each training document contributes, the ones closest to landmarks.
_SENTENCES = 3
_MAX_STEP = 3
_GAP_WEIGHT = 0.8
# Similarities below this count as none.
_MIN_SIMILARITY = 0.5

_LETTERS = np.zeros(256, np.int64)
_LETTERS[ord("a") : ord("z") + 1] = np.arange(1, 27)
# Letters beyond ASCII count by their last byte, in twelve groups.
_LETTERS[128:192] = 27 + np.arange(128, 192) % 12
_LETTERS[ord(" ")] = _WORD_END = 39
_FEATURES = (_WORD_END + 1) ** 3
# Raising similarities to a power keeps close words and silences distant ones.
_SHARPNESS = 2
# A sentence with a similarity from here on holds the landmark itself.
_HOLDS = 0.9


def _subsequences(letters: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Every three-letter subsequence: its word, its number and its weight."""
    for first in range(1, _MAX_STEP + 1):
        for second in range(1, _MAX_STEP + 1):
            count = len(letters) - first - second
            if count > 0:
                inside = np.flatnonzero(owner[:count] == owner[first + second :])
                number = letters[inside] * (_WORD_END + 1) + letters[inside + first]
                number = number * (_WORD_END + 1) + letters[inside + first + second]
                yield owner[inside], number, _GAP_WEIGHT ** (first + second - 2)


def _spell(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, between marks for their ends and without other
    characters, and the word that each belongs to."""
    data, offsets = text_bytes(pc.binary_join_element_wise("", words, "", " "))
    letters = _LETTERS[data]
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    return letters[letters > 0], owner[letters > 0]


def _norms(owner: np.ndarray, count: int) -> np.ndarray:
    """The length of each word's vector of subsequences.  It follows from the
    number of letters, as subsequences count one by one."""
    sizes = np.bincount(owner, minlength=count)
    squares = np.zeros(sizes.max(initial=0) + 1)
    for first in range(1, _MAX_STEP + 1):
        for second in range(1, _MAX_STEP + 1):
            places = np.maximum(np.arange(len(squares)) - first - second, 0)
            squares += places * _GAP_WEIGHT ** (2 * (first + second - 2))
    return np.sqrt(np.maximum(squares, 1e-9))[sizes]


class Stretches:
    """The stretches of four and five letters that landmarks consist of."""

    def __init__(self, landmarks: pa.Array):
        word, number = self._found(*_spell(landmarks), inserted=False)
        self.numbers = np.unique(number)
        self.shares = np.zeros((len(landmarks), len(self.numbers)))
        self.shares[word, np.searchsorted(self.numbers, number)] = 1
        self.shares /= np.maximum(1, self.shares.sum(axis=1, keepdims=True))

    @staticmethod
    def _found(letters: np.ndarray, owner: np.ndarray, inserted: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The stretches of words, also those around one inserted letter; none
        is inserted before the first or after the last letter of a word."""
        words, numbers = [owner[:0]], [letters[:0]]
        for size in (4, 5):
            for gap in range(size if inserted else 1):
                places = np.arange(size) + (np.arange(size) >= gap) * (gap > 0)
                count = max(0, len(letters) - places[-1])
                inside = owner[:count] == owner[len(owner) - count :]
                if gap:
                    inside &= (letters[gap - 1 :][:count] != _WORD_END) & (letters[gap + 1 :][:count] != _WORD_END)
                inside = np.flatnonzero(inside)
                number = np.zeros(len(inside), np.int64)
                for place in places:
                    number = number * (_WORD_END + 1) + letters[inside + place]
                words.append(owner[inside])
                numbers.append(number)
        return np.concatenate(words), np.concatenate(numbers)

    def held(self, letters: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
        """The share of each landmark (row) that each of ``count`` words holds."""
        word, number = self._found(letters, owner)
        column = np.searchsorted(self.numbers, number)
        known = np.append(self.numbers, -1)[column] == number
        pairs = np.unique(word[known] * (len(self.numbers) + 1) + column[known])
        word, column = np.divmod(pairs, len(self.numbers) + 1)
        return np.reshape([np.bincount(word, row[column], minlength=count) for row in self.shares], (len(self.shares), count))


class StringKernel:
    """Similarities of words to the landmarks, between 0 and about 1."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        letters, owner = _spell(pa.array(landmarks, pa.string()))
        self.table = np.zeros((len(landmarks), _FEATURES), np.float32)
        for word, number, weight in _subsequences(letters, owner):
            np.add.at(self.table, (word, number), weight)
        self.table /= _norms(owner, len(landmarks))[:, None]
        self.ceiling = self.table.max(axis=0, initial=0)
        self.stretches = Stretches(pa.array(landmarks, pa.string()))
        # How similar each landmark is to itself, and so a word that holds all of it.
        self.own = (self.table**2).sum(axis=1)
        values, vectors = np.linalg.eigh(self.similarities(pa.array(landmarks, pa.string()))[1])
        self.whiten = vectors * np.where(values > 1e-3, 1 / np.sqrt(np.maximum(values, 1e-3)), 0)

    def similarities(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words close to any landmark, and their similarities to all.

        A cheap upper bound over all landmarks rules out most words first.
        """
        letters, owner = _spell(words)
        norms = _norms(owner, len(words))
        bound = np.zeros(len(words))
        for word, number, weight in _subsequences(letters, owner):
            bound += weight * np.bincount(word, self.ceiling[number], minlength=len(words))
        close = np.flatnonzero(bound >= _MIN_SIMILARITY * norms)
        letters, owner = _spell(words.take(pa.array(close)))
        found = np.zeros((len(self.landmarks), len(close)))
        for word, number, weight in _subsequences(letters, owner):
            for landmark, row in enumerate(self.table):
                found[landmark] += weight * np.bincount(word, row[number], minlength=len(close))
        held = self.stretches.held(letters, owner, len(close))
        found = np.maximum(found / norms[close], self.own[:, None] * held).T
        similar = found.max(axis=1, initial=0) >= _MIN_SIMILARITY
        found = found[similar]
        return close[similar], np.where(found >= _MIN_SIMILARITY, found, 0) ** _SHARPNESS


def _join_spelled_out(words: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words with runs of three or more single characters replaced by one word.

    Returns the words, the place of each in the original order, and the
    offsets of each text.
    """
    single = pc.binary_length(words).to_numpy(zero_copy_only=False) == 1
    bounds = np.zeros(len(words) + 1, bool)
    bounds[offsets] = True
    opens = single & (bounds[:-1] | ~np.concatenate(([False], single[:-1])))
    run = np.cumsum(opens) * single
    sizes = np.bincount(run)
    long = (sizes >= 3)[run] & single
    if not long.any():
        return words, np.arange(len(words)), offsets
    starts = np.flatnonzero(opens & long)
    joined = ["".join(words.slice(start, sizes[run[start]]).to_pylist()) for start in starts]
    places = np.concatenate((np.flatnonzero(~long), starts))
    order = np.argsort(places)
    merged = pa.concat_arrays([words.filter(pa.array(~long)), pa.array(joined, pa.string())]).take(pa.array(order))
    return merged, places[order], np.searchsorted(places[order], offsets)


def _sentences(texts: pa.Array, kernel: StringKernel) -> tuple[np.ndarray, np.ndarray]:
    """The sentences with a word close to a landmark: their texts and features."""
    words, offsets = split_words(texts, LOWER_CASE)
    words, _, offsets = _join_spelled_out(words, offsets)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    close, similar = kernel.similarities(coded.dictionary)
    row_of = np.full(len(coded.dictionary) + 1, -1)
    row_of[close] = np.arange(len(close))
    places = np.flatnonzero(row_of[codes] >= 0)
    if not len(places):
        return places, np.zeros((0, len(kernel.landmarks)))
    stops = pc.match_substring_regex(coded.dictionary, r"[.!?]$").to_numpy(zero_copy_only=False)[codes]
    sentence = np.concatenate(([0], np.cumsum(stops)))[places]
    text = np.searchsorted(offsets, places, side="right") - 1
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(sentence) != 0) | (np.diff(text) != 0))))
    return text[starts], np.maximum.reduceat(similar[row_of[codes[places]]], starts)


def _bare(words: pa.Array) -> pa.Array:
    """Words without ASCII punctuation and digits."""
    return pc.replace_substring_regex(words, r"[!-@\[-`{-~]+", "")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        words, offsets = split_words(texts, LOWER_CASE)
        coded = _bare(words).dictionary_encode()
        text = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pairs = np.unique(text * (len(coded.dictionary) + 1) + coded.indices.to_numpy())
        toxic = rows.column("toxic").to_numpy()[pairs // (len(coded.dictionary) + 1)] == 1
        counts = [np.bincount(pairs[side] % (len(coded.dictionary) + 1), minlength=len(coded.dictionary)) for side in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary, *[pa.array(count, pa.int64()) for count in counts]], ["word", "toxic", "clean"]
        )


def _find_words(words: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    wanted = pa.array(words, pa.string())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            found, offsets = split_words(texts, LOWER_CASE)
            numbers = pc.index_in(_bare(found), value_set=wanted).fill_null(-1).to_numpy()
            places = np.flatnonzero(numbers >= 0)
            text = np.searchsorted(offsets, places, side="right") - 1
            text, number = np.unique(np.stack([text, numbers[places]]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), pa.array(number, pa.int64())], ["doc_id", "word"]
            )

    return find


def cover(words: list[str], places: pd.DataFrame) -> list[str]:
    """Choose landmarks among ``words`` by the documents that hold them,
    ``places (doc_id, word)``, whose need halves with each landmark they get."""
    document = np.unique(places["doc_id"], return_inverse=True)[1]
    word = places["word"].to_numpy()
    need, chosen = np.ones(document.max(initial=-1) + 1), []
    for _ in range(min(LANDMARKS, len(words))):
        gain = np.bincount(word, need[document], minlength=len(words))
        gain[chosen] = -1
        chosen.append(int(gain.argmax()))
        need[document[word == chosen[-1]]] /= 2
    return [words[number] for number in chosen]


def choose_landmarks(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Words that tell toxic documents from others and cover all of them.

    Candidates rank by how much likelier they surely are in toxic documents.
    Then each choice favours documents that have few landmarks yet, so a page
    that was copied often brings in few words of its own.
    """
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    surely = F.log(toxic / clean * (n_clean + 1) / (n_toxic + 1)) - 2 * F.sqrt(1 / toxic + 1 / clean)
    candidates = (
        sample.mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.length("word") >= 3) & (surely > 0))
        .orderBy(surely.desc(), "word")
        .limit(_CANDIDATES)
    )
    words = [row["word"] for row in candidates.collect()]
    places = sample.where(F.col("toxic") == 1).mapInArrow(_find_words(words), "doc_id long, word long").toPandas()
    return cover(words, places)


def _training_sentences(kernel: StringKernel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            text, found = _sentences(texts, kernel)
            order = np.lexsort((-np.linalg.norm(found, axis=1), text))
            place = np.arange(len(text)) - np.searchsorted(text, text)
            order = order[place < _SENTENCES]
            # A document without such a sentence has one without features.
            silent = np.setdiff1d(np.arange(len(texts)), text)
            text = np.concatenate((text[order], silent))
            found = np.concatenate((found[order], np.zeros((len(silent), found.shape[1]))))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(text)), rows.column("toxic").take(pa.array(text)), pa.array(list(found.astype(np.float32)), pa.list_(pa.float32()))],
                ["doc_id", "toxic", "features"],
            )

    return features


def _fit(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last
    weight is the constant."""
    rows = np.column_stack((features, np.ones(len(features))))
    machine = np.zeros(rows.shape[1])
    for _ in range(20):
        active = labels * (rows @ machine) < 1
        weighted = rows[active] * weights[active, None]
        new = np.linalg.solve(weighted.T @ rows[active] + penalty * np.eye(len(machine)), weighted.T @ labels[active])
        if np.allclose(new, machine, atol=1e-6):
            break
        machine = new
    return machine


def _calibrate(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns scores into chances."""
    rows, curve = np.column_stack((scores, np.ones(len(scores)))), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (toxic - chance) - 1e-2 * curve
        curvature = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-2 * np.eye(2)
        curve = curve + np.linalg.solve(curvature, slope)
    return max(float(curve[0]), 0.0), float(curve[1])


class ToxicityModel:
    def __init__(self, kernel: StringKernel, machine: np.ndarray, curve: tuple[float, float]):
        self.kernel, self.machine, self.curve = kernel, machine, curve

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of each text to be toxic, from its worst sentence."""
        worst = np.full(len(texts), self.machine[-1])
        text, features = _sentences(texts, self.kernel)
        np.maximum.at(worst, text, features @ self.machine[:-1] + self.machine[-1])
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * worst + self.curve[1], -30, 30)))


def fit_model(kernel: StringKernel, found: pd.DataFrame) -> ToxicityModel:
    """Fit on sentences ``(doc_id, toxic, features)`` labelled by document."""
    if not kernel.landmarks or found["toxic"].nunique() < 2:
        return ToxicityModel(kernel, np.zeros(len(kernel.landmarks) + 1), (0.0, -3.0))
    similar, is_toxic = np.stack(found["features"]).astype(float), found["toxic"].to_numpy() == 1
    sentences = [similar[~is_toxic], similar[is_toxic & (similar.max(axis=1) >= _HOLDS)]]
    labels = np.repeat([-1.0, 1.0], [len(rows) for rows in sentences])
    weights = np.concatenate([np.full(len(rows), 0.5 / max(1, len(rows))) for rows in sentences])
    machine = _fit(np.concatenate(sentences) @ kernel.whiten, labels, weights)
    machine = np.append(kernel.whiten @ machine[:-1], machine[-1])
    worst = pd.DataFrame({"doc_id": found["doc_id"], "toxic": is_toxic, "score": similar @ machine[:-1] + machine[-1]})
    worst = worst.groupby("doc_id").max()
    return ToxicityModel(kernel, machine, _calibrate(worst["score"].to_numpy(), worst["toxic"].to_numpy(float)))


def train_toxicity(docs: DataFrame, labels: DataFrame, training: Column, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the documents that ``labels (doc_id, toxic)`` and the column
    ``training`` over ``doc_id`` allow.

    At most about ``max_documents`` of either label are used, chosen by a hash
    of their id.  A document with several labels is toxic if one says so; null
    labels are ignored.  Without toxic documents every text scores the same.
    """
    known = labels.where(F.col("toxic").isNotNull() & training).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = F.lit(False)
    for label, size in sizes.items():
        chosen = chosen | ((F.col("toxic") == label) & (share < max_documents / size))
    # The sample's bound is the bound of this broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id")

    n_toxic, n_clean = (max(1, min(max_documents, sizes.get(label, 0))) for label in (1, 0))
    kernel = StringKernel(choose_landmarks(sample, n_toxic, n_clean))

    found = sample.mapInArrow(_training_sentences(kernel), "doc_id long, toxic long, features array<float>").toPandas()
    return fit_model(kernel, found)


def _score(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.score(texts))], ["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; a null text is empty."""
    return docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
