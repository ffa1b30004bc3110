"""The best documents for each of a set of search texts, by exact ranking.

Documents are reduced to the terms that the search texts have.  For each search
text the documents of a batch become a tree: the terms of a document, rarest
first, are its path, so documents with the same terms share nodes.  No document
below a node can score more than the largest counts and the smallest length
found below it allow.  The search goes down the most promising branches first
and leaves out those that cannot reach the best documents so far.  The best of
each task are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyad.llm.tables import written
from dyad.llm.text import LOWER_ALPHANUMERIC, split_words, text_slices

BEST = 10
# Terms of search texts looked for in one pass over the documents; more go block by block.
MAX_TERMS = 500_000
# Nodes with fewer documents are not split further.
_LEAF = 64


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        words, offsets = split_words(texts, LOWER_ALPHANUMERIC)
        items = rows.column(0).take(pa.array(np.repeat(np.arange(len(texts)), np.diff(offsets))))
        yield pa.RecordBatch.from_arrays([items, words], ["item_id", "term"])


def _vectors(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        for rows, texts in text_slices(batches):
            words, offsets = split_words(texts, LOWER_ALPHANUMERIC)
            numbers = pc.index_in(words, value_set=known).fill_null(-1).to_numpy().astype(np.int64)
            document = np.repeat(np.arange(len(texts)), np.diff(offsets))
            found, counts = np.unique((document * len(terms) + numbers)[numbers >= 0], return_counts=True)
            bounds = pa.array(np.searchsorted(found, np.arange(len(texts) + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(offsets), pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(found % max(1, len(terms)), pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                ],
                ["doc_id", "length", "terms", "counts"],
            )

    return vectors


def term_vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(doc_id, length, terms, counts)``: the number of all terms of each
    document, and which of the given ``terms`` it has how often."""
    return docs.select("doc_id", "text").mapInArrow(
        _vectors(terms), "doc_id long, length long, terms array<int>, counts array<int>"
    )


def _scores(weights: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Scores of documents, or of nodes given their largest counts and smallest norm."""
    counts = counts.astype(np.int64)
    return (weights * (1_000_000_000 * counts // (1_000 * counts + 8 * norms[:, None]))).sum(axis=1)


class DocumentTree:
    """Documents as paths of terms.  A node is a range of the sorted documents."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, counts: np.ndarray):
        """``counts`` has a row per document and a column per term, rarest first."""
        present = counts > 0
        bits = np.packbits(present, axis=1)
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(">u8").astype(np.uint64)
        order = np.lexsort(bits.T[::-1])[::-1]
        self.ids, self.norms, self.counts = ids[order], norms[order], counts[order]
        # A last column that all documents have ends every path.
        self.present = np.pad(present[order], ((0, 0), (0, 1)), constant_values=True)

    def children(self, low: int, high: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The first document of each child of a node, and the child's term."""
        following = self.present[low:high, depth:].argmax(axis=1) + depth
        starts = np.flatnonzero(np.diff(following, prepend=-1))
        return starts, following[starts]

    def best(self, weights: np.ndarray, found: np.ndarray, size: int) -> np.ndarray:
        """The ``size`` best of these documents and those ``found`` before, as
        rows ``(score, id)``, best first and equal scores by id."""
        nodes = [(np.iinfo(np.int64).max, 0, len(self.ids), 0)]
        while nodes:
            bound, low, high, depth = nodes.pop()
            if bound < (found[-1, 0] if len(found) == size else 1):
                continue
            starts, terms = self.children(low, high, depth) if high - low > _LEAF else ((), ())
            if len(starts) == 0 or terms[0] == len(weights):  # few documents, or all have the same terms
                scores = _scores(weights, self.counts[low:high], self.norms[low:high])
                found = np.concatenate([found, np.stack([scores, self.ids[low:high]], axis=1)[scores > 0]])
                found = found[np.lexsort((found[:, 1], -found[:, 0]))][:size]
                continue
            most = np.maximum.reduceat(self.counts[low:high], starts)
            bounds = _scores(weights, most, np.minimum.reduceat(self.norms[low:high], starts))
            ends = np.append(starts[1:], high - low)
            for child in np.argsort(bounds, kind="stable"):
                nodes.append((bounds[child], low + starts[child], low + ends[child], min(terms[child] + 1, len(weights))))
        return found


def _search(
    items: list[np.ndarray], weights: np.ndarray, documents: int, length: int, size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``items`` has the terms of each search text, rarest first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((0, 2), np.int64) for _ in items]
        for batch in batches:
            ids, norms = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
            norms = 10 + 90 * norms * documents // length
            terms, counts = batch.column("terms").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            sizes = pc.list_value_length(batch.column("terms")).to_numpy()
            order = np.argsort(terms, kind="stable")
            document, counts = np.repeat(np.arange(len(ids)), sizes)[order], counts[order]
            bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            for item, own in enumerate(items):
                table = np.zeros((len(ids), len(own)), np.int32)
                for column, (low, high) in enumerate(zip(bounds[own], bounds[own + 1])):
                    table[document[low:high], column] = counts[low:high]
                filled = table.any(axis=1)
                if filled.any():
                    tree = DocumentTree(ids[filled], norms[filled], table[filled])
                    found[item] = tree.best(weights[own], found[item], size)
        rows = np.concatenate([np.zeros((0, 2), np.int64), *found])
        item = np.repeat(np.arange(len(items)), [len(own) for own in found])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["item", "doc_id", "score"])

    return search


def _rank_block(docs: DataFrame, entries: DataFrame, size: int) -> DataFrame:
    """:func:`rank_documents` for the search terms ``(item_id, term)`` of one block."""
    own = entries.toPandas()
    terms, numbers = np.unique(own["term"].to_numpy(str), return_inverse=True)
    vectors = written(term_vectors(docs, terms.tolist()), "term-vectors")
    documents, length = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(terms), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in holders], np.int64)
    own["number"] = numbers
    ids, items = [], []
    for item_id, found in own.groupby("item_id")["number"]:
        ids.append((len(ids), item_id))
        items.append(found.to_numpy()[np.argsort(holders[found], kind="stable")])
    named = docs.sparkSession.createDataFrame(ids, f"item long, item_id {dict(entries.dtypes)['item_id']}")
    search = _search(items, weights, documents, max(1, length), size)
    found = vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= size)
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``size`` documents that score
    highest for each row ``(item_id, text)`` of ``items``; fewer where fewer
    share a term with it.

    A term scores more the rarer it is among documents, the more often the
    document has it and the shorter the document is.  Equal scores rank by id.
    Terms are runs of letters and digits; A-Z count as lower case.  Null and
    empty texts have no terms.  Items that share an id are searched as one;
    items and documents without id are left out.  Each row of ``docs`` is a
    document, repeated ones too.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    known = items.where(F.col("item_id").isNotNull()).select("item_id", "text")
    schema = f"item_id {dict(known.dtypes)['item_id']}, term string"
    entries = written(known.mapInArrow(_item_terms, schema).distinct(), "search-terms")
    blocks = entries.count() // MAX_TERMS + 1
    block_of = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    ranked = _rank_block(docs, entries.where(block_of == 0), size)
    for block in range(1, blocks):
        ranked = ranked.unionByName(_rank_block(docs, entries.where(block_of == block), size))
    return ranked
