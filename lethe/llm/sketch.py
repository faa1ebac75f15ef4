"""Threshold-scaled document fingerprints.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range, so its size follows the text's length
and fingerprints of very unequal documents stay comparable: both hold the same part of the range. Short texts lower
the limit's say: they keep at least their FLOOR smallest hashes, and remember up to where they are complete. Two
fingerprints are compared, or merged, over the part of the range where both are complete.

A fingerprint is the base64 text of 32-bit numbers: the limit up to which it is complete, then the hashes in order.
Equal texts have equal fingerprints. Null and empty texts, and texts without words, have no hashes; they are fully like
each other and unlike anything else.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lethe.llm.shingles import chunks, shingle_sets

#: Part of the hash range whose hashes are kept.
FRACTION = 1 / 8
#: Hashes kept at least, if the text has so many.
FLOOR = 32
_ALL = 2**32 - 1


def sketch(hashes: np.ndarray, fraction: float = FRACTION) -> str:
    """The fingerprint of a text with these shingle hashes."""
    values = np.unique((hashes >> np.uint64(32)).astype(np.uint32))
    limit = int(fraction * _ALL)
    n = int(np.searchsorted(values, limit, "right"))
    if n < FLOOR:
        n = min(FLOOR, len(values))
        limit = int(values[n - 1]) if n < len(values) else _ALL
    return base64.b64encode(np.append(np.uint32(limit), values[:n]).astype("<u4").tobytes()).decode()


def parts(fingerprint: str) -> tuple[int, np.ndarray]:
    numbers = np.frombuffer(base64.b64decode(fingerprint), "<u4")
    return int(numbers[0]), numbers[1:]


def common(a: str, b: str) -> tuple[int, int, int]:
    """Hashes of both, of a and of b over the range where both fingerprints are complete."""
    (limit_a, x), (limit_b, y) = parts(a), parts(b)
    limit = min(limit_a, limit_b)
    x, y = x[: np.searchsorted(x, limit, "right")], y[: np.searchsorted(y, limit, "right")]
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


def jaccard(a: str, b: str) -> float:
    both, x, y = common(a, b)
    return both / (x + y - both) if x + y else float(a == b)


def contained(a: str, b: str) -> float:
    both, x, _ = common(a, b)
    return both / x if x else float(a == b)


def merged(a: str, b: str) -> str:
    (limit_a, x), (limit_b, y) = parts(a), parts(b)
    limit = min(limit_a, limit_b)
    values = np.union1d(x, y)
    return base64.b64encode(np.append(np.uint32(limit), values[values <= limit]).astype("<u4").tobytes()).decode()


def fingerprint(text: Column, fraction: float = FRACTION) -> Column:
    """The text's fingerprint: string. Only fingerprints of the same fraction can be compared."""

    @F.arrow_udf("string")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            yield pa.array([sketch(hashes, fraction) for hashes in shingle_sets(texts)], pa.string())

    return sketches(text)


def _of_pairs(function, kind: str, a: Column, b: Column) -> Column:
    @F.arrow_udf(kind)
    def apply(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else function(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64() if kind == "double" else pa.string())

    return apply(a, b)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints; null if either is null."""
    return _of_pairs(jaccard, "double", a, b)


def containment(a: Column, b: Column) -> Column:
    """Estimated part, 0 to 1, of a's shingles that b has too; null if either is null."""
    return _of_pairs(contained, "double", a, b)


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two documents' shingles together; null if either is null."""
    return _of_pairs(merged, "string", a, b)
