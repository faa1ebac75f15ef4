"""Byte-pair encoding and decoding of text columns.

The tokenizer is a JSON file of the `tokenizers` format with a BPE model over bytes, of one of two kinds. With word ends,
text is put into NFC and lower case and cut into words without the white space; at byte level, white space stays with
the words. Each word's bytes are merged pair by pair, lowest rank first. Many words are merged
together: their symbols lie in one flat array, every round looks all neighbouring pairs up by binary search over the
sorted pair keys, and each word merges its pair of lowest rank. A very long word has its own rounds, which only touch the
places of its lowest rank.

Null texts encode as empty texts, to an empty list; null lists of ids decode to an empty text. Special tokens written
out inside a text become their own ids, as in the format's default. The file's path must be readable on every worker.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters encoded at once; bounds a task's memory whatever the batch holds.
CHUNK_CHARS = 1_000_000
#: Distinct words whose tokens a worker remembers before it starts afresh.
CACHED_WORDS = 200_000
#: Characters from which a word is merged on its own.
LONG_WORD = 1000

#: Most text holds only ASCII and Latin letters whose lower case is one Latin letter too. None of them changes under
#: NFC, and the plain `re` module, which is faster, can tell their kinds.
_OTHER = re.compile("[^\\x00-\\x7f\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u012f\\u0131-\\u0239\\u023b-\\u023d\\u023f-\\u024f]")
_LATIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\\xdf-\\xf6\\xf8-\\u02af]+|[0-9]|[^ \\t-\\ra-z0-9\\xdf-\\xf6\\xf8-\\u02af]+")
_LATIN_PIECES = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f]+| ?[0-9]+| ?[^ \\t-\\rA-Za-z0-9\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u024f]+|[ \\t-\\r]+(?![^ \\t-\\r])|[ \\t-\\r]+"
)
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_NONE = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Places(dict):
    """Each word's place in the store; a word that is looked up for the first time gets the next one and is noted as fresh."""

    def __init__(self, words: list[str]):
        super().__init__(zip(words, range(len(words))))
        self.fresh = []

    def __missing__(self, word: str) -> int:
        self.fresh.append(word)
        self[word] = place = len(self)
        return place


class Bpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.word_ends = bool(suffix)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in characters], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.size = 1 + max(max(vocab.values()), *self.special.values(), 0)
        self.tokens = [""] * self.size
        self.byte_of = {c: b for b, c in enumerate(characters)}
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.forget()

    def forget(self) -> None:
        """Start the store of encoded words afresh, with the special tokens only."""
        self.known = Places([*self.special])
        self.flat = np.array([*self.special.values()], np.int32)
        self.start = np.arange(len(self.special), dtype=np.int64)
        self.length = np.ones(len(self.special), np.int64)

    def words(self, text: str) -> list[str]:
        """The text's words, in order; special tokens stay whole."""
        if self.special_pattern and "<" in text:
            parts = self.special_pattern.split(text)
            if len(parts) > 1:
                return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self.plain_words(part))]
        return self.plain_words(text)

    def plain_words(self, text: str) -> list[str]:
        latin = text.isascii() or not _OTHER.search(text)
        if not self.word_ends:
            return (_LATIN_PIECES if latin else _PIECES).findall(text)
        if latin:
            return _LATIN_WORDS.findall(text.lower())
        # Lower case goes character by character, so a final capital sigma isn't special.
        return _WORDS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words in one flat array, and each word's number of tokens."""
        coded = [w.encode("utf-8") for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        data = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        ranks = self.ranks(symbols, word, np.arange(len(symbols)))
        done_symbols, done_words = [], []
        while len(symbols):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
            ended = best == _NONE
            done_symbols.append(symbols[ended])
            done_words.append(word[ended])
            chosen = (ranks == best) & ~ended
            # In a run such as "aaa" neighbouring pairs overlap: every second one merges, from the left.
            place = np.arange(len(chosen))
            opens = chosen & ~np.append(False, chosen[:-1])
            chosen &= (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
            left = np.flatnonzero(chosen)
            symbols[left] = self.merged[ranks[left]]
            keep = ~ended
            keep[left + 1] = False
            symbols, word, ranks, chosen = symbols[keep], word[keep], ranks[keep], chosen[keep]
            changed = np.flatnonzero(chosen | np.append(chosen[1:], False))
            ranks[changed] = self.ranks(symbols, word, changed)
        if not done_words:
            return np.array([], np.int32), np.zeros(len(words), np.int64)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def merge_long(self, word: str) -> np.ndarray:
        """Token ids of one word; places keep links to their neighbours, and wait in a list for each rank."""
        data = np.frombuffer(word.encode("utf-8"), np.uint8)
        n, symbols = len(data), self.inner[data]
        symbols[-1] = self.last[data[-1]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank = self.ranks(symbols, np.zeros(n, np.int64), np.arange(n))
        waiting, order = {}, []

        def wait(places: np.ndarray) -> None:
            places = places[np.argsort(rank[places], kind="stable")]
            for some in np.split(places, np.flatnonzero(np.diff(rank[places])) + 1):
                if len(some) and (r := int(rank[some[0]])) != _NONE:
                    if r not in waiting:
                        heapq.heappush(order, r)
                    waiting.setdefault(r, []).append(some)

        wait(np.arange(n))
        while order:
            r = heapq.heappop(order)
            left = np.unique(np.concatenate(waiting.pop(r)))
            left = left[rank[left] == r]
            # In a run such as "aaa" neighbouring pairs overlap: every second one merges, from the left.
            place = np.arange(len(left))
            opens = np.append(True, after[left[:-1]] != left[1:])[: len(left)]
            left = left[(place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0]
            right = after[left]
            symbols[left], rank[right], after[left] = self.merged[r], _NONE, after[right]
            symbols[right] = -1
            inside = left[after[left] < n]
            before[after[inside]] = inside
            changed = np.unique(np.append(left, before[left]))
            changed = changed[changed >= 0]
            follows = np.minimum(after[changed], n - 1)
            rank[changed] = np.where(after[changed] < n, self.pair_rank(symbols[changed], symbols[follows]), _NONE)
            wait(changed)
        return symbols[symbols >= 0].astype(np.int32)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of symbols; _NONE where no merge exists."""
        keys = left * self.size + right
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], _NONE)

    def ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Merge ranks of the pairs that begin at the given places; _NONE where a word ends or no merge exists."""
        after = np.minimum(at + 1, len(symbols) - 1)
        return np.where((word[at] == word[after]) & (after > at), self.pair_rank(symbols[at], symbols[after]), _NONE)

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """Places of the texts' words in the store, and where each text ends among them; encodes the words it lacks."""
        words, ends = [], []
        for text in texts:
            words += self.words(text)
            ends.append(len(words))
        if len(self.known) > CACHED_WORDS or len(self.flat) > 10 * CACHED_WORDS:
            self.forget()
        which = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if fresh := self.known.fresh:
            self.known.fresh = []
            order = np.argsort([len(w) >= LONG_WORD for w in fresh], kind="stable")
            long = [self.merge_long(w) for w in fresh if len(w) >= LONG_WORD]
            ids, counts = self.merge([w for w in fresh if len(w) < LONG_WORD])
            lengths = np.empty(len(fresh), np.int64)
            lengths[order] = np.append(counts, [len(x) for x in long])
            starts = np.empty(len(fresh), np.int64)
            starts[order] = len(self.flat) + np.cumsum(lengths[order]) - lengths[order]
            self.start, self.length = np.append(self.start, starts), np.append(self.length, lengths)
            self.flat = np.concatenate([self.flat, ids, *long])
        return which, ends

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one flat array, and the texts' offsets into it."""
        which, ends = self.look_up(texts)
        starts, lengths = self.start[which], self.length[which]
        until = np.append(0, np.cumsum(lengths))
        source = np.arange(until[-1]) + np.repeat(starts - until[:-1], lengths)
        return self.flat[source], np.append(0, until[ends])

    def count(self, texts: list[str]) -> np.ndarray:
        """Each text's number of tokens."""
        which, ends = self.look_up(texts)
        until = np.append(0, np.cumsum(self.length[which]))
        return np.diff(until[ends], prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The ids' text: the exact bytes at byte level; else the tokens with one space between, as the format has it."""
        tokens = map(self.tokens.__getitem__, ids.tolist())
        if self.word_ends:
            return " ".join(tokens)
        return bytes(map(self.byte_of.__getitem__, "".join(tokens))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> Bpe:
    return Bpe(path)


def chunks(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """All batches' texts as lists of about CHUNK_CHARS characters; nulls become empty texts."""
    for texts in batches:
        some, size = [], 0
        for text in texts:
            some.append(text.as_py() or "")
            size += len(some[-1])
            if size >= CHUNK_CHARS:
                yield some
                some, size = [], 0
        if some:
            yield some


def count(text: Column, path: str) -> Column:
    """The text's number of tokens: bigint."""

    @F.arrow_udf("bigint")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for some in chunks(batches):
            yield pa.array(bpe.count(some), pa.int64())

    return counts(text)


def encode(text: Column, path: str) -> Column:
    """The text's token ids: array<int>."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for flat, offsets in map(bpe.encode, chunks(batches)):
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))

    return ids(text)


def encode_and_decode(text: Column, path: str) -> Column:
    """struct<ids: array<int>, text: string>: the text's token ids, and the text decoded from them."""

    @F.arrow_udf("struct<ids:array<int>,text:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for flat, offsets in map(bpe.encode, chunks(batches)):
            decoded = pa.array([bpe.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat)), decoded], ["ids", "text"])

    return both(text)


def decode(ids: Column, path: str) -> Column:
    """The text that an array of token ids stands for."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for lists in batches:
            yield pa.array([bpe.decode(np.asarray(x.values)) if x.is_valid else "" for x in lists], pa.string())

    return text(ids)
