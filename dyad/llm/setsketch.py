"""SetSketch registers: small summaries of sets whose equality tells similarity.

A register holds the smallest of exponentially distributed hashes of the
set's elements, on a logarithmic scale and cut to 16 bits.  Sketches of two
sets merge by the larger register.  The share of registers in which one
sketch is above, below or level with the other determines the sets'
similarity, which :func:`joint_similarity` estimates by maximum likelihood.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 256
_BASE = 1.001
_RATE = 20.0
_TOP = 2**16 - 1
# Elements hashed at a time; their hashes stay in the processor's cache.
_BLOCK = 1 << 15


def sketch_sets(elements: np.ndarray, offsets: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """A row of registers per non-empty set.

    ``elements`` are scrambled 64-bit hashes, ``offsets`` the bounds of each
    set.  Repeated elements do not matter.
    """
    factors = np.random.default_rng(42).integers(0, 2**63, registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    smallest = np.empty((len(offsets) - 1, registers), np.uint64)
    first = 0
    while first < len(smallest):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _BLOCK, side="right")) - 1)
        block = elements[offsets[first] : offsets[last]]
        starts = offsets[first:last] - offsets[first]
        hashed = np.empty_like(block)
        for register, factor in enumerate(factors):
            np.multiply(block, factor, out=hashed)
            smallest[first:last, register] = np.minimum.reduceat(hashed, starts)
        first = last
    exponential = -np.log1p(-(smallest + 0.5) / 2.0**64) / _RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(_BASE)), 0, _TOP).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(left, right)


def _step(share: np.ndarray) -> np.ndarray:
    return -np.log1p(-share * (_BASE - 1) / _BASE) / np.log(_BASE)


def joint_similarity(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets.

    ``above`` and ``below`` count the registers in which a's sketch is larger
    and smaller; the sizes are the known sizes of the sets.
    """
    part_a = size_a / (size_a + size_b)
    part_b = 1 - part_a
    low, high = np.zeros(len(part_a)), np.minimum(part_a / part_b, part_b / part_a)
    level = registers - above - below

    def log_likelihood(similarity):
        up, down = _step(np.maximum(part_a - part_b * similarity, 1e-12)), _step(np.maximum(part_b - part_a * similarity, 1e-12))
        return above * np.log(up) + below * np.log(down) + level * np.log(np.maximum(1 - up - down, 1e-12))

    for _ in range(14):  # the likelihood has one peak: narrow it down by thirds
        third = (high - low) / 3
        rising = log_likelihood(low + third) < log_likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2
