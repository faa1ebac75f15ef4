"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives.

Scores are exact inner products of whole numbers, several rows at a time: their components are made positive by an
offset and packed into separate bit fields of one wide number. One multiplication for each component of the anchor then
adds to the products of all packed rows, and as no field overflows, they can be read from the fields of the sum.

Anchors and rows are dealt into blocks, and every pair of blocks is one task's work: first for the anchors' best positives,
then, with these scores known, for the negatives just below each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.vectors import best_of_groups, one_each, parts, usable

#: Rows of a block of anchors and of a block of candidates, and anchors that are scored at once.
ANCHORS, ROWS, AT_ONCE = 16_384, 4096, 128
#: A double holds whole numbers of so many bits exactly, and products of doubles are fast.
DOUBLE_BITS = 53
#: Fields in one number where a double is too narrow for even one.
WIDE_FIELDS = 8
_LARGEST = np.iinfo(np.int64).max


class PackedRows:
    """Rows of whole numbers, packed for products with anchors whose components lie between `low` and `high`."""

    def __init__(self, rows: np.ndarray, low: int, high: int):
        self.n, self.low, self.offset = len(rows), low, int(rows.min())
        field = max(1, (rows.shape[1] * (high - low) * (int(rows.max()) - self.offset)).bit_length())
        self.fields = DOUBLE_BITS // field or WIDE_FIELDS
        self.kind = np.int64 if field <= DOUBLE_BITS else object
        self.shifts = [field * k for k in range(self.fields)]
        self.mask = (1 << field) - 1
        rows = rows.astype(self.kind)
        self.sums = rows.sum(1)
        padded = np.concatenate([rows - self.offset, np.zeros((-len(rows) % self.fields, rows.shape[1]), self.kind)])
        packed = sum(padded[k :: self.fields] << shift for k, shift in enumerate(self.shifts))
        self.packed = packed.astype(float) if self.kind is np.int64 else packed

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor with every row; beyond the range of bigint, the end of that range."""
        anchors = anchors.astype(self.kind) - self.low
        wide = (anchors.astype(self.packed.dtype) @ self.packed.T).astype(self.kind)
        read = np.stack([(wide >> shift) & self.mask for shift in self.shifts], 2).reshape(len(anchors), -1)[:, : self.n]
        exact = read + (self.offset * anchors.sum(1))[:, None] + self.low * self.sums
        return exact if self.kind is np.int64 else np.clip(exact, -_LARGEST - 1, _LARGEST).astype(np.int64)


def scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The anchors in small groups with their products with all rows."""
    vectors = np.stack(anchors["vector"])
    packed = PackedRows(np.stack(rows["vector"]), int(vectors.min()), int(vectors.max()))
    for start in range(0, len(anchors), AT_ONCE):
        yield anchors.iloc[start : start + AT_ONCE], packed.products(vectors[start : start + AT_ONCE])


def best(scores: np.ndarray, good: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of each anchor's k highest scores among the good ones."""
    if scores.shape[1] > k:
        some = np.where(good, scores, -_LARGEST - 1)
        good = good & (some >= np.partition(some, -k, axis=1)[:, [-k]])
    anchor, row = np.nonzero(good)
    at = best_of_groups(anchor, ~scores[anchor, row], ids[row], k)  # ~ turns the order round and never overflows
    return anchor[at], row[at]


def mine(anchors: DataFrame, rows: DataFrame, key: str, vector: str, label: str, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Each anchor's negatives for each positive: anchor_id, positive_id, rank (from 1), negative_id, both scores (bigint).

    An anchor's positives are the rows of its label with the highest scores. For each of them, its negatives are the rows
    of other labels with the highest scores from `percent` hundredths of the positive's up to all of it; below zero there
    are none. Ties go to the smaller key.

    Both tables have the columns `key` (bigint), `vector` (an array of whole numbers) and `label`; others are ignored. Rows
    with a null key or label and vectors that are null, empty or hold null or non-finite components take no part, nor do
    pairs of equal keys or of vectors of different lengths. Of anchors that share a key the smallest row counts; other
    repeated rows count each.
    """

    def valid(table: DataFrame) -> DataFrame:
        whole = F.col("vector").cast("array<bigint>").alias("vector")
        return usable(table, key, vector, F.col(label).alias("label")).where(F.col("label").isNotNull()).select("id", whole, "label")

    def dealt(table: DataFrame, own: str, n: int, other: str, times: int):
        copies = F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other)
        return table.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), copies).groupBy("width", "a", "r")

    anchors, rows = one_each(valid(anchors)), valid(rows)
    n_anchors, n_rows = parts(anchors.count(), ANCHORS), parts(rows.count(), ROWS)

    def best_positives(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
        for some, scores in scored(left, right):
            own = some["id"].to_numpy()
            a, r = best(scores, (some["label"].to_numpy()[:, None] == labels) & (own[:, None] != ids), ids, positives)
            yield pd.DataFrame({"anchor_id": own[a], "place": 0, "id": ids[r], "score": scores[a, r]})

    def best_negatives(left: pd.DataFrame, right: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
        for some, scores in scored(left, right):
            own, other = some["id"].to_numpy(), some["label"].to_numpy()[:, None] != labels
            for place in range(positives):
                limit = [int(x[place]["score"]) if len(x) > place else -1 for x in some["positives"]]
                least = [-(-percent * x // 100) for x in limit]  # rounded up
                near = (scores >= np.array(least)[:, None]) & (scores <= np.array(limit)[:, None])
                a, r = best(scores, near & other & (own[:, None] != ids), ids, negatives)
                yield pd.DataFrame({"anchor_id": own[a], "place": place, "id": ids[r], "score": scores[a, r]})

    def search(function, left: DataFrame):
        def found(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
            none = pd.DataFrame({c: np.empty(0, np.int64) for c in ("anchor_id", "place", "id", "score")})
            return none if some.empty or others.empty else pd.concat([none, *function(some, others)])

        return dealt(left, "a", n_anchors, "r", n_rows).cogroup(dealt(rows, "r", n_rows, "a", n_anchors)).applyInPandas(found, "anchor_id long, place long, id long, score long")

    def ranked(table: DataFrame, *group: str) -> DataFrame:
        return table.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id")))

    found = ranked(search(best_positives, anchors), "anchor_id").where(F.col("rank") <= positives)
    chosen = found.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    anchors = anchors.join(chosen, "id").checkpoint()
    found = ranked(search(best_negatives, anchors), "anchor_id", "place").where(F.col("rank") <= negatives)
    found = found.join(anchors.select(F.col("id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive")), ["anchor_id", "place"])
    return found.select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
