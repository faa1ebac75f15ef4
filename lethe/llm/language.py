"""Language identification with a convolutional network over bytes.

A text's lower-case UTF-8 bytes are cut into windows of fixed length. Filters of several widths slide over each window,
the largest response of each filter goes into a softmax over the languages, and the text's probabilities are the mean
of its windows'. The network is trained in numpy on a bounded sample of labelled texts.

Null texts and texts without a letter are `und` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.llm.samples import passages, sampled
from lethe.llm.shingles import chunks

WINDOW = 128
WIDTHS = (2, 3, 4)
#: Filters of each width, and numbers that stand for a byte.
FILTERS, DEPTH = 12, 8
#: Training passages a language, and passes over them.
PASSAGES, EPOCHS = 1500, 8
UNKNOWN = "und"
#: Windows that go through the network at once; few enough for the processor's cache.
_BLOCK = 128


@dataclass
class ByteNet:
    languages: list[str]
    bytes: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # widest filter * DEPTH x all filters; the rows beyond a filter's width stay 0
    bias: np.ndarray
    output: np.ndarray  # all filters x languages
    output_bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str]) -> ByteNet:
        random, n = np.random.default_rng(1), len(WIDTHS) * FILTERS
        draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        net = cls(languages, draw(256, DEPTH, scale=1), draw(max(WIDTHS) * DEPTH, n, scale=0.2), np.zeros(n, np.float32), draw(n, len(languages), scale=0.1), np.zeros(len(languages), np.float32))
        net.filters *= net.mask()
        return net

    @staticmethod
    def mask() -> np.ndarray:
        return (np.arange(max(WIDTHS) * DEPTH)[:, None] < np.repeat(WIDTHS, FILTERS) * DEPTH).astype(np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Patches under the filters, and each filter's responses in each window."""
        padded = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
        embedded = self.bytes[padded].reshape(len(windows), -1)
        patches = np.lib.stride_tricks.sliding_window_view(embedded, len(self.filters), 1)[:, ::DEPTH]
        patches = np.ascontiguousarray(patches).reshape(-1, len(self.filters))
        responses = (patches @ self.filters).reshape(len(windows), WINDOW, -1)
        return padded, patches, responses

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = [self.pooled(windows[i : i + _BLOCK])[2].max(1) for i in range(0, len(windows), _BLOCK)]
        return softmax(np.maximum(np.concatenate(best) + self.bias, 0) @ self.output + self.output_bias)

    def step(self, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross entropy, in the order of parameters()."""
        padded, patches, responses = self.pooled(windows)
        n, at = len(windows), responses.argmax(1)
        hidden = np.maximum(np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.bias, 0)
        error = softmax(hidden @ self.output + self.output_bias)
        error[np.arange(n), target] -= 1
        error /= n
        back = (error @ self.output.T) * (hidden > 0)
        chosen = patches.reshape(n, WINDOW, -1)[np.arange(n)[:, None], at]
        to_filters = np.einsum("nf,nfp->pf", back, chosen) * self.mask()
        to_bytes = np.zeros_like(self.bytes)
        spread = (back[:, :, None] * self.filters.T).reshape(n, -1, max(WIDTHS), DEPTH)
        places = at[:, :, None] + np.arange(max(WIDTHS))
        np.add.at(to_bytes, padded[np.arange(n)[:, None, None], places], spread)
        return [to_bytes, to_filters, back.sum(0), hidden.T @ error, error.sum(0)]

    def parameters(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.output, self.output_bias]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' windows, the last of each filled up with zeros, and the number of windows of each text."""
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    counts = np.maximum(1, -(-sizes // WINDOW))
    data = np.frombuffer(b"".join(x.as_py().ljust(n * WINDOW, b"\0") for x, n in zip(texts, counts)), np.uint8)
    return data.reshape(-1, WINDOW), counts


def train(examples: list[tuple[str, str]]) -> ByteNet:
    """A network that tells apart the labels of these passages (Adam, mini-batches); it sees their beginnings too."""
    languages = sorted({label for _, label in examples})
    if not languages:
        return ByteNet.fresh([UNKNOWN])
    net = ByteNet.fresh(languages)
    random, seen = np.random.default_rng(2), 0
    examples = examples + [(text[: random.integers(8, WINDOW)], label) for text, label in examples]
    windows, counts = windows_of(pa.array([text for text, _ in examples], pa.string()))
    target = np.repeat([languages.index(label) for _, label in examples], counts)
    first, second = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    for _ in range(EPOCHS):
        order = random.permutation(len(windows))
        for i in range(0, len(order), 64):
            seen += 1
            some = order[i : i + 64]
            for p, g, m, v in zip(net.parameters(), net.step(windows[some], target[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**seen)) / (np.sqrt(v / (1 - 0.999**seen)) + 1e-8)
    return net


def learn(documents: DataFrame, text: str, language: str) -> ByteNet:
    """A network for the languages of these labelled documents, from about PASSAGES passages a language."""
    return train(passages(sampled(documents.select(text, language), language, PASSAGES), text, language, WINDOW))


def has_letters(text: Column) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def identify(text: Column, net: ByteNet) -> Column:
    """struct<lang: string, score: double>: the most probable language of the whole text, and its probability."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks(batches):
            windows, counts = windows_of(texts)
            mean = np.add.reduceat(net.probabilities(windows), np.cumsum(counts) - counts) / counts[:, None]
            names = pa.array(np.array(net.languages, object)[mean.argmax(1)], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(mean.max(1), pa.float64())], ["lang", "score"])

    found = predict(text)
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letters(text), found).otherwise(unknown)
