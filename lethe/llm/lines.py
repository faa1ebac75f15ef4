"""Removal of lines that many documents share.

A line's key is the line without ASCII white space at its ends, A-Z in lower case; keys shorter than a limit don't count.
Three steps find the keys of at least `min_documents` documents:

1. Every task puts its documents' keys into two Bloom filters, one for keys seen once and one for keys seen twice.
   Merged over all tasks, the second holds every key of two or more documents, and few others.
2. Only lines in the second filter leave their task; an exact count by key confirms or clears them.
3. Confirmed lines leave their documents: everywhere, or everywhere but at their first occurrence.

The filters' size is fixed, whatever the corpus. With more lines they let more unique lines through to the exact count,
which costs time and changes no result. Rows count as documents; equal texts are looked at once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a Bloom filter, hash functions, and bytes of the parts in which filters travel.
BITS, HASHES, PART = 2**25, 2, 2**16
BLANKS = b" \t\n\x0b\x0c\r"


def keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """The key of every line; None for lines that are too short to count."""
    found = [line.strip(BLANKS).lower() for line in (text or "").encode().split(b"\n")]
    return [k if len(k) >= min_chars and len(k.decode()) >= min_chars else None for k in found]


def places(hashes: np.ndarray) -> np.ndarray:
    """The bits of each 64-bit hash in a filter."""
    return np.stack([(hashes >> np.uint64(32 * i)) % np.uint64(BITS) for i in range(HASHES)], 1).astype(np.int64)


class Filters:
    """Bloom filters of keys seen at least once and at least twice."""

    def __init__(self):
        self.seen = np.zeros(BITS, np.uint8)  # 1: in the first filter, 2: in both

    def add(self, hashes: np.ndarray) -> None:
        values, counts = np.unique(hashes, return_counts=True)
        bits = places(values)
        again = bits[(counts > 1) | self.seen[bits].all(1)]
        self.seen[bits] = np.maximum(self.seen[bits], 1)
        self.seen[again] = 2

    def parts(self) -> Iterator[tuple[int, bytes, bytes]]:
        once, twice = np.packbits(self.seen > 0), np.packbits(self.seen > 1)
        for i in range(0, len(once), PART):
            if once[i : i + PART].any():
                yield i // PART, once[i : i + PART].tobytes(), twice[i : i + PART].tobytes()


def repeated_filter(texts: DataFrame, min_chars: int) -> np.ndarray:
    """The merged filter, as packed bits, of keys in two or more rows of the column `text`."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = Filters()
        for batch in batches:
            hashes = [xxhash.xxh3_64_intdigest(k) for text in batch["text"] for k in {*keys(text.as_py(), min_chars)} if k is not None]
            filters.add(np.array(hashes, np.uint64))
        for part, once, twice in filters.parts():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "once": [once], "twice": [twice]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, once, twice in batch.itertuples(index=False):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                seen, again = merged.get(part, (np.uint8(0), np.uint8(0)))
                merged[part] = seen | once, again | twice | (seen & once)
        if merged:
            yield pd.DataFrame({"part": [*merged], "twice": [x.tobytes() for _, x in merged.values()]})

    parts = texts.mapInArrow(fill, "part int, once binary, twice binary").repartition("part").mapInPandas(merge, "part int, twice binary")
    packed = np.zeros(BITS // 8, np.uint8)
    for part, twice in parts.toLocalIterator():
        packed[part * PART : (part + 1) * PART] = np.frombuffer(twice, np.uint8)
    return packed


def suspects(texts: DataFrame, min_chars: int) -> DataFrame:
    """Each key of the column `text` that the merged filter holds, once a row: content, place, key."""
    packed = texts.sparkSession.sparkContext.broadcast(repeated_filter(texts.select("text"), min_chars))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = packed.value
        for batch in batches:
            own = [[*{k for k in keys(text.as_py(), min_chars) if k is not None}] for text in batch["text"]]
            flat = [k for some in own for k in some]
            row = np.repeat(np.arange(len(own)), [len(some) for some in own])
            at = places(np.array([xxhash.xxh3_64_intdigest(k) for k in flat], np.uint64))
            hit = np.flatnonzero(((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(1))
            rows = pa.array(row[hit])
            yield pa.RecordBatch.from_pydict({"content": batch["content"].take(rows), "place": batch["place"].take(rows), "key": pa.array([flat[i] for i in hit], pa.binary())})

    return texts.mapInArrow(pick, "content binary, place bigint, key binary")


def drop_lines(text: Column, everywhere: Column, later: Column, min_chars: int) -> Column:
    """struct<text, n_lines, n_dropped>: the text without lines of some keys, and of others without all but the first."""

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def dropped(texts: pa.Array, everywhere: pa.Array, later: pa.Array) -> pa.Array:
        rows = []
        for text, gone, once in zip(texts, everywhere, later):
            text, gone, once = text.as_py() or "", {*(gone.as_py() or ())}, {*(once.as_py() or ())}
            lines, kept = text.split("\n"), []
            for line, key in zip(lines, keys(text, min_chars) if gone or once else ()):
                if key is None or key not in gone:
                    kept.append(line)
                if key in once:
                    gone.add(key)
            kept = kept if gone or once else lines
            rows.append({"text": "\n".join(kept), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(rows, pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))

    return dropped(text, everywhere, later)


def without_shared_lines(documents: DataFrame, text: str, order: str, min_documents: int, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """The documents with `text` rid of shared lines, plus `n_lines` (before) and `n_dropped`.

    With `keep_first`, the document with the smallest `order` (a whole number) keeps the first line of each shared key;
    null is the largest. Null and empty texts have one empty line and come back as empty texts. Columns named n_lines or
    n_dropped are replaced.
    """
    content = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    place = F.coalesce(F.col(order).cast("bigint"), F.lit(2**63 - 1))
    texts = documents.select(F.coalesce(text, F.lit("")).alias("text"), content.alias("content"), place.alias("place"))
    seen = suspects(texts, min_chars).groupBy("key", "content").agg(F.count("*").alias("n"), F.min("place").alias("place"))
    shared = seen.groupBy("key").agg(F.sum("n").alias("n"), F.min("place").alias("first")).where(F.col("n") >= min_documents)
    hits = seen.select("key", "content").join(shared.select("key", "first"), "key")
    lists = hits.groupBy("content").agg(F.collect_list(F.struct("key", "first")).alias("shared"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), content.alias("content"), place.alias("place"))
    rows = rows.join(lists, "content", "left")
    first = F.filter("shared", lambda s: (s.first == F.col("place")) & F.lit(keep_first))
    rest = F.filter("shared", lambda s: ~((s.first == F.col("place")) & F.lit(keep_first)))
    rows = rows.withColumn("new", drop_lines(F.col("row").getField(text), rest["key"], first["key"], min_chars))
    kept = [F.col("new.text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return rows.select(*kept, "new.n_lines", "new.n_dropped")
