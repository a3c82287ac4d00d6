"""Sets of word shingles and their SetSketch registers.

A register holds the smallest of many exponentially distributed hash values of a
set's elements, truncated to a whole exponent of a base just above 1.  Registers of
two sets agree about as often as their elements do, the larger of two registers is
that of the union, and how often one set's register exceeds the other's tells how
much they overlap.
"""

from __future__ import annotations

import numpy as np
import xxhash

REGISTERS = 128
#: Ratio between the exponentially spaced values that a register can hold.
BASE = 1.001
#: Elements that are hashed for all registers at once.
CHUNK = 1024

_rng = np.random.default_rng(20_240_601)
_FACTOR = _rng.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, REGISTERS, np.uint32)


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``shingle_words`` lower-cased words.

    Fewer words than a shingle holds count as one shingle; no words give an empty
    set.  Only A to Z are lower-cased, and words are separated by spaces and
    control characters from tab to carriage return.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < shingle_words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - shingle_words + 1
    shingle = np.zeros(n, np.uint64)
    for i in range(shingle_words):
        shingle = (shingle ^ (shingle >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word[i : i + n]
    shingle ^= shingle >> np.uint64(32)
    return np.unique(shingle * np.uint64(0x94D049BB133111EB))


def registers(elements: np.ndarray) -> np.ndarray:
    """The sketch of a set: one small number per register; an empty set has all zeros."""
    if not len(elements):
        return np.zeros(REGISTERS, np.uint16)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(short), CHUNK):
        np.minimum(least, (short[i : i + CHUNK, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    # The values run from about 1e-10 to 22, so the exponents fit in 16 bits.
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + 4000, 1, 65535).astype(np.uint16)


def jaccard(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely overlap of pairs of sets, from rows of registers and the sets' true sizes.

    With u and v the sets' shares of their summed size and J their overlap, a
    register of the first exceeds the second's with probability about u - vJ and the
    reverse about v - uJ, as the base is close to 1; the counts of both and of ties
    are therefore multinomial, and their likelihood in J is concave.  Halving the
    range on the sign of its slope finds the peak.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = size_a / (size_a + size_b)
    v = 1 - u
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        j = (low + high) / 2
        tiny = 1e-12
        slope = (REGISTERS - more - less) / np.maximum(j, tiny) - v * more / np.maximum(u - v * j, tiny) - u * less / np.maximum(v - u * j, tiny)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2
