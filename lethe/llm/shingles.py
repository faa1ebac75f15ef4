"""Hashes of words and word shingles for a whole batch of texts at once.

A word is a run of letters, digits and characters beyond ASCII, in lower case. A shingle is five words in a row; a text
of one to four words has one shingle, all its words; an empty or null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
#: Bytes of text hashed at once; bounds a task's memory whatever the batch holds.
CHUNK_BYTES = 1_000_000

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_WORD_FACTORS = _RANDOM.integers(0, 2**64, WORDS, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class Powers:
    """Powers of the base and of its inverse modulo 2^64, as many as were asked for so far."""

    forward = backward = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.forward):
            cls.forward, cls.backward = powers(_BASE, n), powers(pow(_BASE, -1, 2**64), n)
        return cls.forward[:n], cls.backward[:n]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in all texts, and the texts' offsets into them."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.array([], np.uint8)
    at = at - at[0]
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.append(False, inside)
    starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | edge[1:])) + 1
    forward, backward = Powers.upto(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * forward[:-1]))
    return mixed((sums[ends] - sums[starts]) * backward[starts]), np.searchsorted(starts, at)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every shingle in all texts, repeats included, and the texts' offsets into them."""
    words, at = word_hashes(texts)
    counts = np.diff(at)
    n = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    offsets = np.append(0, np.cumsum(n))
    first = np.arange(offsets[-1]) + np.repeat(at[:-1] - offsets[:-1], n)
    left = np.repeat(at[1:], n) - first
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    total = np.zeros(len(first), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        total += np.where(left > k, padded[first + k] * factor, np.uint64(0))
    return mixed(total), offsets


def chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """All batches' texts in slices of about CHUNK_BYTES each; a longer text is a slice of its own."""
    for texts in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES, "right")))
            yield texts.slice(start, end - start)
            start = end


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's shingles, in order of place, repeats included."""
    hashes, offsets = shingle_hashes(texts)
    return (hashes[a:b] for a, b in zip(offsets[:-1], offsets[1:]))
