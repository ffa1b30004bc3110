"""Splitting whole Arrow columns of texts into words, batch by batch.

The functions run inside ``mapInArrow`` and ``applyInPandas`` tasks.  Texts
are folded and split by Arrow kernels; only the distinct words of a slice
ever become Python objects.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def _byte_table(changes: dict[int, int]) -> bytes:
    return bytes(changes.get(code, code) for code in range(256))


# Byte tables for :func:`split_words`.  Non-ASCII bytes always stay as they are.
AS_WRITTEN = _byte_table({})
LOWER_CASE = _byte_table(_UPPER_TO_LOWER)
LOWER_ALPHANUMERIC = _byte_table(
    _UPPER_TO_LOWER
    | {code: 32 for code in range(128) if not chr(code).isalnum()}
)

SLICE_BYTES = 8 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into slices of about ``max_bytes`` of text, never inside a
    row.  Yields each slice with its texts; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(column).cast(pa.string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets of each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def fold(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` with every byte replaced through a 256-byte table."""
    data, offsets = text_bytes(texts)
    folded = data.tobytes().translate(table)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(folded))


def split_words(texts: pa.Array, table: bytes = LOWER_CASE) -> tuple[pa.Array, np.ndarray]:
    """Fold texts and split them at ASCII white space.

    Returns the words of all texts in a row and the offsets at which each
    text's words begin; a text without words has none.
    """
    parts = pc.ascii_split_whitespace(fold(texts, table))
    words = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():  # the splitter leaves empty parts at the ends of a text
        words = words.filter(pa.array(filled))
        offsets = np.concatenate(([0], np.cumsum(filled)))[offsets]
    return words, offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed once per distinct word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word) for word in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary)
    )
    return hashes[coded.indices.to_numpy()]


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text, computed for all at once: the sum of a random
    number for every byte at its place.  Faster than :func:`hash_words` where
    most texts differ; the two give different values."""
    data, offsets = text_bytes(texts)
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    values = mix((place.astype(np.uint64) << np.uint64(8) | data) + np.uint64(0x9E3779B97F4A7C15))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))[offsets]
    return mix(total[1:] - total[:-1])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values, by its start."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for step in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[step : step + count]
    return mix(total)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two neighbouring offsets."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])
