"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled texts. A text is cut into pieces, every
piece is compressed with either dictionary, and the difference of the total sizes by byte of text tells which kind of
text it resembles. Logistic regression on that difference, over labelled passages of their own, turns it into the
probability that the text is good.

Null and empty texts have no difference; their score is what the regression gives for 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.samples import passages, sampled
from lethe.llm.shingles import chunks

#: Bytes compressed at once: a longer piece would resemble itself more than any dictionary.
PIECE = 400
#: Training passages a label, their characters, and bytes of a dictionary.
PASSAGES, CHARS, DICTIONARY = 3000, 1200, 64_000
LEVEL = 3


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, difference: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * difference + self.intercept, -30, 30)))


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    own = zstandard.ZstdCompressionDict(dictionary)
    own.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=own, write_checksum=False, write_content_size=False, write_dict_id=False)


def difference(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes saved by the good dictionary over the bad one, by byte of text."""
    data = (text or "").encode()
    pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
    sizes = [sum(len(compressor(d).compress(p)) for p in pieces) for d in (good, bad)]
    return (sizes[1] - sizes[0]) / max(len(data), 1)


def dictionary(texts: list[str]) -> bytes:
    """The passages' pieces that zstandard's own trainer finds most useful, or all of them if they are few."""
    pieces = [t.encode()[i : i + PIECE] for t in texts for i in range(0, len(t.encode()), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY:] or b" "


def fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression, by Newton's method with a slight pull to 0."""
    scale = x.std() or 1.0
    features, weights = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.diag([1e-2, 1e-2])
        weights += np.linalg.solve(curve, features.T @ (y - p) - 1e-2 * weights)
    return float(weights[0] / scale), float(weights[1])


def train(examples: list[tuple[str, int]], good_share: float) -> Model:
    """A model from passages labelled 1 (good) or 0; every third is kept for the regression.

    `good_share` is the part of good texts among all texts to be scored; scores are probabilities under it.
    """
    own = [p for i, p in enumerate(examples) if i % 3]
    rest = examples[::3]
    good, bad = (dictionary([t for t, label in own if label == k]) for k in (1, 0))
    if len({label for _, label in rest}) < 2:
        return Model(good, bad, 0.0, float(np.log(max(good_share, 1e-6) / max(1 - good_share, 1e-6))))
    y = np.array([label for _, label in rest], float)
    slope, intercept = fit(np.array([difference(t, good, bad) for t, _ in rest]), y)
    share = min(max(good_share, 1e-6), 1 - 1e-6)
    return Model(good, bad, slope, intercept + float(np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))))


def learn(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> Model:
    """A model from the labels (1 good, 0 bad) of some documents; reads about PASSAGES documents a label."""
    known = labels.select(key, label).where(F.col(label).isNotNull())
    share = known.agg(F.avg(label)).first()[0]
    # The sample is small whatever the tables' sizes, so the texts needn't move.
    some = documents.select(key, text).join(F.broadcast(sampled(known, label, PASSAGES)), key)
    return train(passages(some, text, label, CHARS), 0.5 if share is None else float(share))


def score(text: Column, model: Model) -> Column:
    """Probability, 0 to 1, that the whole text is good."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            yield pa.array(model.score(np.array([difference(t.as_py(), model.good, model.bad) for t in texts], float)), pa.float64())

    return scores(text)
