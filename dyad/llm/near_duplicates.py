"""Near-duplicate documents by SetSketch registers on five-word shingles.

1. Each document's set of shingles is sketched.  Documents with equal sets
   form a class, and only its smallest id goes on.
2. Bands of registers bring similar documents together.  Documents that meet
   in some band, directly or through others, form a candidate cluster.
3. In a large cluster, each document is first checked against one other, its
   leader: of the smallest documents of its bands, the one it shares most bands
   with.  That joins nearly all copies of a text with one check each.
4. Small clusters, and what the leaders of a large one left apart, are packed into
   tasks of bounded size.  There, similarity is estimated from the sketches, and
   pairs that may pass are checked on their full sets.
5. Confirmed links make the final components.

The width of the bands follows the threshold: two documents just at it miss
each other in all bands with a chance below 1 in 10,000, more similar ones with
a far smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dyad.llm.components import components
from dyad.llm.setsketch import REGISTERS, joint_similarity, sketch_sets
from dyad.llm.tables import join_facts, sent_if_small, without_ids, written
from dyad.llm.text import hash_words, mix, split_words, text_slices, window_hashes

WORDS = 5
MIN_SIMILARITY_PERCENT = 85
# The chance that two documents at the threshold may have of sharing no band.
_MAX_MISSED = 1e-4
# Estimates this many standard deviations below the threshold are not checked.
_MARGIN = 6.3
# Most documents and shingles that a block of a cluster should have.
_BLOCK_DOCS = 1_000
_BLOCK_SHINGLES = 1_000_000
# Shingles that small clusters in one task should have together.
_PACK_SHINGLES = 250_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text and their offsets.

    A text with fewer words than a shingle has one: all its words.
    """
    words, offsets = split_words(texts)
    hashes = hash_words(words)
    windows = window_hashes(hashes, WORDS)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= WORDS:
            own = np.sort(windows[start : end - WORDS + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif end > start:
            sets.append(window_hashes(hashes[start:end], end - start))
        else:
            sets.append(windows[:0])
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    width = values.dtype.itemsize
    data = np.ascontiguousarray(values)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * width).astype(np.int32)), pa.py_buffer(data)]
    )


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        sets, offsets = shingle_sets(texts)
        sizes = np.diff(offsets)
        filled = sizes > 0
        starts = offsets[:-1][filled]
        registers = np.zeros((len(texts), REGISTERS), np.uint16)
        equal_set = np.zeros((2, len(texts)), np.uint64)
        if len(starts):
            registers[filled] = sketch_sets(sets, np.append(starts, len(sets)))
            for row, factor in zip(equal_set, (3, 5)):
                row[filled] = np.add.reduceat(mix(sets * np.uint64(factor)), starts)
        yield pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                *[pa.array(row.view(np.int64)) for row in equal_set],
                _binary_rows(registers, np.arange(len(texts) + 1) * REGISTERS),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "registers"],
        )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, registers)``; documents with equal
    shingle sets have equal ``set_a`` and ``set_b``."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"
    return docs.select("doc_id", "text").mapInArrow(_sketches, schema)


def band_registers(min_percent: int) -> int:
    """The most registers per band with which documents at the threshold still meet."""
    width = 1
    while width < REGISTERS and (1 - (min_percent / 100) ** (width + 1)) ** (REGISTERS // (width + 1)) <= _MAX_MISSED:
        width += 1
    return width


def _bands(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    count = REGISTERS // width

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16)
            parts = registers.reshape(len(batch), REGISTERS)[:, : count * width].reshape(len(batch), count, width).astype(np.uint64)
            keys = np.tile(np.arange(count, dtype=np.uint64), (len(batch), 1))
            for register in range(width):
                keys = mix(keys * np.uint64(65_599) + parts[:, :, register])
            ids = np.repeat(batch.column("doc_id").to_numpy(), count)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel().view(np.int64))], ["doc_id", "band"])

    return bands


def candidate_clusters(sketches: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, component, leader)``: documents joined through equal bands.
    The leader has a smaller id; the smallest document of a cluster has none."""
    bands = sketches.select("doc_id", "registers").mapInArrow(_bands(band_registers(min_percent)), "doc_id long, band long")
    members = written(bands, "bands")
    meetings = members.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("docs"))
    meetings = meetings.where(F.col("first") < F.col("last"))
    # Two documents meet in most bands as a pair; only larger bands need their members.
    pairs = meetings.where(F.col("docs") == 2).select(F.col("first").alias("a"), F.col("last").alias("b"))
    crowds = written(meetings.where(F.col("docs") > 2), "crowded-bands")
    stars = join_facts(members, crowds, "band", "docs", "doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = pairs.union(stars).where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("bands"))
    links = written(links, "band-links")
    leaders = links.groupBy(F.col("b").alias("doc_id")).agg(F.max_by("a", "bands").alias("leader"))
    return components(links).withColumnRenamed("id", "doc_id").join(leaders, "doc_id", "left")


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_slices(batches):
        sets, offsets = shingle_sets(texts)
        columns = [rows.column(name) for name in rows.schema.names if name != "text"]
        names = [name for name in rows.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*columns, _binary_rows(sets, offsets)], [*names, "shingles"])


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of each two sets."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    changed = np.concatenate(([False], values[1:] != values[:-1]))
    column = np.cumsum(changed)
    shared = np.bincount(column)[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owners = owners[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, (1 << 22) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, (start, start + step))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owners[low:high], column[low:high] - start] = 1
        common += holds @ holds.T
    return common


def _labels(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each row of a symmetric link matrix."""
    labels = np.arange(len(linked))
    while True:
        lower = np.where(linked, labels[None, :], len(linked)).min(axis=1, initial=len(linked))
        lower = np.minimum(lower, labels)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _estimated(registers: np.ndarray, sizes: np.ndarray, joined: np.ndarray, min_percent: int) -> np.ndarray:
    """Marks the pairs whose estimated similarity may reach the threshold, but
    for those that are ``joined`` already."""
    least = min_percent / 100
    margin = _MARGIN * np.sqrt(least * (1 - least) / REGISTERS)
    pairs, counts = [], []
    for row in range(1, len(sizes)):
        ratio = np.minimum(sizes[:row], sizes[row]) / np.maximum(sizes[:row], sizes[row])
        near = np.flatnonzero((ratio >= least) & (joined[:row] != joined[row]))
        above = (registers[row] > registers[near]).sum(axis=1)
        below = (registers[row] < registers[near]).sum(axis=1)
        pairs.append(np.stack([np.full(len(near), row), near]))
        counts.append(np.stack([above, below]))
    possible = np.zeros((len(sizes), len(sizes)), bool)
    if pairs:
        (a, b), (above, below) = np.concatenate(pairs, axis=1), np.concatenate(counts, axis=1)
        likely = joint_similarity(above, below, sizes[a], sizes[b]) >= least - margin
        possible[a[likely], b[likely]] = possible[b[likely], a[likely]] = True
    return possible


def _verify(min_percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def verify(pack: pd.DataFrame) -> pd.DataFrame:
        """Confirmed links within one pack, as stars around the smallest ids."""
        found = []
        for _, cluster in pack.groupby("component"):
            cluster = cluster.sort_values("doc_id")
            ids, sizes = cluster["doc_id"].to_numpy(), cluster["n_shingles"].to_numpy()
            registers = np.frombuffer(b"".join(cluster["registers"]), np.uint16).reshape(len(ids), -1)
            possible = _estimated(registers, sizes, cluster["joined"].to_numpy(), min_percent)
            near = _labels(possible)
            for label in np.flatnonzero(np.bincount(near) > 1):
                group = np.flatnonzero(near == label)
                common = _common([np.frombuffer(cluster["shingles"].iat[i], np.uint64) for i in group]).astype(np.int64)
                union = sizes[group][:, None] + sizes[group][None, :] - common
                linked = possible[np.ix_(group, group)] & (100 * common >= min_percent * union)
                lowest = _labels(linked)
                apart = lowest != np.arange(len(group))
                found.append(pd.DataFrame({"a": ids[group[lowest[apart]]], "b": ids[group[apart]]}))
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return verify


def one_row_per_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with one of the rows that share an id; rows without id stay.

    ``ids`` holds the same ids without the texts, so that texts are only
    grouped where an id does come twice.
    """
    if ids.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    known = F.col("doc_id").isNotNull()
    return docs.where(known).dropDuplicates(["doc_id"]).unionByName(docs.where(~known))


def _follow(min_percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def follow(pack: pd.DataFrame) -> pd.DataFrame:
        """Confirmed links between leaders and the documents that follow them."""
        found = []
        for (leader, _), group in pack.groupby(["leader", "block"]):
            sets = dict(zip(group["doc_id"], group["shingles"]))
            own = np.frombuffer(sets.pop(leader), np.uint64)
            for doc_id, shingles in sets.items():
                other = np.frombuffer(shingles, np.uint64)
                common = np.count_nonzero(own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other)
                if 100 * common >= min_percent * (len(own) + len(other) - common):
                    found.append((leader, doc_id))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return follow


def _with_shingles(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """``placed`` with the shingles of each ``doc_id``."""
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    # Only texts of candidates are moved, unless there are very many.
    texts = texts.join(sent_if_small(written(placed.select("doc_id").distinct(), "candidates")), "doc_id", "left_semi")
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in placed.schema)
    return texts.join(placed, "doc_id").select(*placed.columns, "text").mapInArrow(_shingles, f"{schema}, shingles binary")


def _blocks(docs: str, shingles: str) -> Column:
    return F.ceil(F.greatest(F.col(docs) / _BLOCK_DOCS, F.col(shingles) / _BLOCK_SHINGLES)).cast("int")


def _packs(members: DataFrame) -> int:
    return int((members.agg(F.sum("n_shingles")).first()[0] or 0) // _PACK_SHINGLES) + 1


def leader_links(docs: DataFrame, members: DataFrame, min_percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between documents and their leaders, for
    ``members (doc_id, leader, n_shingles, blocks)``.  The followers of one leader
    are dealt in as many blocks as their cluster has."""
    followers = members.where(F.col("leader").isNotNull()).select(
        "doc_id", "leader", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block")
    )
    leaders = followers.select(F.col("leader").alias("doc_id"), "leader", "block").distinct()
    pack = F.pmod(F.xxhash64("leader", "block"), F.lit(_packs(members)))
    rows = _with_shingles(docs, written(followers.union(leaders), "followers"))
    return rows.groupBy(pack.alias("pack")).applyInPandas(_follow(min_percent), "a long, b long")


def _left_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Places for the members of large clusters that ``links`` do not join.

    Every document outside the largest joined part of its cluster meets all
    others.  Blocks of such documents come first, those of the largest part
    after them; the latter meet only the former.
    """
    parts = components(links).toDF("doc_id", "joined")
    members = members.drop("leader", "blocks").join(parts, "doc_id", "left")
    members = written(members.withColumn("joined", F.coalesce("joined", "doc_id")), "joined-members")
    sizes = members.groupBy("component", "joined").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    clusters = sizes.groupBy("component").agg(
        F.max_by(F.struct("joined", "docs", "shingles"), "docs").alias("most"),
        F.sum("docs").alias("docs"),
        F.sum("shingles").alias("shingles"),
    )
    clusters = clusters.select(
        "component", "docs", F.col("most.joined").alias("largest"),
        F.col("most.docs").alias("most_docs"), F.col("most.shingles").alias("most_shingles"),
        (F.col("docs") - F.col("most.docs")).alias("other_docs"),
        (F.col("shingles") - F.col("most.shingles")).alias("other_shingles"),
    )
    clusters = clusters.where(F.col("other_docs") > 0).select(
        "component", "docs", "largest",
        _blocks("most_docs", "most_shingles").alias("most_blocks"), _blocks("other_docs", "other_shingles").alias("other_blocks"),
    )
    placed = join_facts(members, written(clusters, "clusters-apart"), "component", "docs", "doc_id")
    within = lambda blocks: F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    in_largest = F.col("joined") == F.col("largest")
    return placed.select(
        "doc_id", "component", "n_shingles", "registers", "joined", F.col("component").alias("pack"),
        F.when(in_largest, F.col("other_blocks") + within("most_blocks")).otherwise(within("other_blocks")).alias("block"),
        F.when(in_largest, F.col("other_blocks")).otherwise(F.col("other_blocks") + F.col("most_blocks")).alias("partners"),
    )


def confirmed_links(docs: DataFrame, sketches: DataFrame, clusters: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """Links ``(a, b)`` that join exactly the documents which are similar
    enough, directly or through others, within each candidate cluster."""
    members = written(sketches.join(clusters, "doc_id").drop("set_a", "set_b"), "cluster-members")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.select("component", "docs", _blocks("docs", "shingles").alias("blocks"))
    members = written(join_facts(members, written(sizes, "cluster-sizes"), "component", "docs", "doc_id").drop("docs"), "sized-members")
    small, large = members.where(F.col("blocks") == 1), members.where(F.col("blocks") > 1)

    # Small clusters share packs; the blocks of large ones meet in pairs.
    placed = small.select(
        "doc_id", "component", "n_shingles", "registers", F.col("doc_id").alias("joined"),
        F.pmod(F.xxhash64("component"), F.lit(_packs(small))).alias("pack"), F.lit(-1).alias("block"), F.lit(1).alias("partners"),
    )
    followed = None
    if not large.isEmpty():
        followed = written(leader_links(docs, large, min_percent), "leader-links")
        placed = placed.union(_left_apart(large, followed))
    rows = (
        _with_shingles(docs, written(placed, "placed-members"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumn("pack_a", F.least("block", "partner"))
        .withColumn("pack_b", F.greatest("block", "partner"))
        .drop("block", "partners", "partner")
    )
    links = rows.groupBy("pack", "pack_a", "pack_b").applyInPandas(_verify(min_percent), "a long, b long")
    return links if followed is None else links.union(followed)


def near_duplicates(docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row with an id.

    Documents are similar when they share at least ``min_percent`` of the
    shingles that either has.
    ``component_id`` is the smallest id that similar documents lead to, the
    document's own included; ``kept`` marks that document.  Documents without
    words or text are linked with nothing.  Rows that share an id are one
    document, compared by one of their texts.
    """
    sketches = written(sketch_documents(docs.where(F.col("doc_id").isNotNull())), "sketches")
    filled = sketches.where(F.col("n_shingles") > 0)
    classes = written(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    heads = sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    heads = written(heads, "distinct-sketches")
    single = one_row_per_id(docs.select("doc_id", "text"), sketches)
    links = written(confirmed_links(single, heads, candidate_clusters(heads, min_percent), min_percent), "near-links")
    merged = components(links).withColumnRenamed("id", "first")
    resolved = classes.join(merged, "first", "left").select(
        "set_a", "set_b", "copies", F.coalesce("component", "first").alias("component_id")
    )
    set_key = F.xxhash64("set_a", "set_b")
    facts = written(resolved.select(set_key.alias("set_key"), "copies", "component_id"), "set-components")
    rows = filled.select("doc_id", "n_shingles", set_key.alias("set_key"))
    found = join_facts(rows, facts, "set_key", "copies", "doc_id").select("doc_id", "n_shingles", "component_id")
    empty = sketches.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(docs: DataFrame, min_percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """The documents, with all their columns, of which one per group of near
    duplicates stays.  One of the rows that share an id stays, too; rows without
    id are kept as they are."""
    found = written(near_duplicates(docs, min_percent), "near-duplicates")
    copies = found.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept"))
    return without_ids(one_row_per_id(docs, found), copies.select("doc_id"))
