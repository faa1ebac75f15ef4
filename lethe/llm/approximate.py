"""Approximate nearest neighbours by Euclidean distance: an adaptive dimension scan within probed lists.

Fitting, on a bounded sample: centres of lists (k-means), a random rotation, and how many lists near a query hold nearly
all of its neighbours. Every row then goes to the list of its nearest centre. Lists are dealt into parts of bounded size,
and a query is searched in its own list first and then, with the distance found there as its limit, in the others.

Within a list the rotated vectors are scanned by blocks of columns. After each block the distance so far, scaled up to
all columns, is tested against the query's limit; rows that are very probably further away are abandoned. Distances of
the rest are computed in full, from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lethe.llm.vectors import best_of_groups, one_each, parts, usable
from lethe.sources.workspace import new_folder

#: Vectors that an index is fitted on, about, and how many of them serve as queries.
SAMPLE, TRIED = 20_000, 500
#: Most lists of an index.
LISTS = 256
#: Share of the sample's true neighbours that the probed lists must hold.
RECALL = 0.98
#: Queries of a block, and rows of a part of a list.
QUERIES, ROWS = 16_384, 8192
#: Queries and rows that are scanned together; the first rows only give queries a limit.
QUERIES_AT_ONCE, FIRST_ROWS, ROWS_AT_ONCE = 64, 64, 1024
#: Columns of a block.
COLUMNS = 16
#: How sure the test must be: rows are abandoned that exceed the limit by a factor of 1 + CAUTION / sqrt(columns so far).
CAUTION = 2.1
SEED = 11


@dataclass(frozen=True)
class Index:
    """For vectors of one length: a centre for each list, the rotation, and the number of lists to probe."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The n lists nearest to each vector, nearest first."""
        far = (self.centres**2).sum(1) - 2 * vectors @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]


def fit(vectors: np.ndarray, lists: int, k: int) -> Index:
    """An index for vectors like these."""
    draw = np.random.default_rng(SEED)
    width = vectors.shape[1]
    rotation = np.linalg.qr(draw.normal(size=(width, width)))[0]
    centres = vectors[draw.choice(len(vectors), min(lists, len(vectors)), replace=False)]
    for _ in range(10):
        own = Index(centres, rotation, 1).lists(vectors, 1)[:, 0]
        order = np.argsort(own, kind="stable")
        some, first = np.unique(own[order], return_index=True)
        centres = centres.copy()
        centres[some] = np.add.reduceat(vectors[order], first) / np.diff(np.append(first, len(own)))[:, None]
    index = Index(centres, rotation, len(centres))
    own, tried = index.lists(vectors, 1)[:, 0], vectors[:TRIED]
    far = (vectors**2).sum(1) - 2 * tried @ vectors.T
    far[np.arange(len(tried)), np.arange(len(tried))] = np.inf
    near = np.argpartition(far, min(k, len(vectors)) - 1, axis=1)[:, :k]
    place = np.argsort(index.lists(tried, len(centres)), axis=1)
    needed = np.sort(np.take_along_axis(place, own[near], axis=1).ravel())
    return Index(centres, rotation, int(needed[int(RECALL * (len(needed) - 1))]) + 1)


def single_list(width: int) -> Index:
    """The index of vectors of a length that the sample doesn't have."""
    return Index(np.zeros((1, width)), np.eye(width), 1)


def nearest_lists(vector: Column, indexes: dict[int, Index], probed: bool) -> Column:
    """array<int>: the lists to probe for a query, or the one list of a row."""

    @F.arrow_udf("array<int>")
    def lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            widths, found = batch.value_lengths().to_numpy(zero_copy_only=False), [None] * len(batch)
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                index = indexes.get(int(width)) or single_list(width)
                vectors = batch.take(pa.array(at)).flatten().to_numpy().reshape(-1, width)
                for i, own in zip(at, index.lists(vectors, index.probes if probed else 1)):
                    found[i] = own
            yield pa.array(found, pa.list_(pa.int32()))

    return lists(vector)


def scan(queries: np.ndarray, query_ids: np.ndarray, limits: np.ndarray, rows: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query's place, row's place, distance) of each query's k nearest rows within its limit, as far as the tests let them."""
    blocks = [slice(a, a + COLUMNS) for a in range(0, rows.shape[1], COLUMNS)]
    turned, columns = queries @ rotation, np.ascontiguousarray((rows @ rotation).T)
    query, row, distance = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    limits = limits.copy()
    for start, end in zip(cuts := [0, *range(FIRST_ROWS, len(rows), ROWS_AT_ONCE), len(rows)], cuts[1:]):
        q, r = np.nonzero(query_ids[:, None] != ids[start:end])
        r, so_far, seen = r + start, 0.0, 0
        for block in blocks:
            so_far = so_far + ((columns[block][:, r] - turned[q, block].T) ** 2).sum(0)
            seen += len(turned[0, block])
            share = seen / len(rotation)
            sure = (1 + CAUTION / np.sqrt(seen)) ** 2 if share < 1 else 1 + 1e-9
            near = so_far <= share * sure * limits[q] ** 2
            q, r, so_far = q[near], r[near], so_far[near]
        query, row = np.append(query, q), np.append(row, r)
        distance = np.append(distance, np.sqrt(((rows[r] - queries[q]) ** 2).sum(1)))
        best = best_of_groups(query, distance, ids[row], k)
        query, row, distance = query[best], row[best], distance[best]
        full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        limits[full] = np.minimum(limits[full], distance[np.searchsorted(query, full, "right") - 1])
    return query, row, distance


def nearest(queries: DataFrame, data: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """Each query's k nearest rows, as far as found: query_id, rank (from 1), `key`, score (the distance, a double).

    Both tables have the columns `key` (bigint) and `vector` (an array of numbers); others are ignored. Rows with a null key
    and vectors that are null, empty, all zero or hold null or non-finite components take no part, nor do pairs of equal
    keys or of vectors of different lengths. Ties go to the smaller key. Of queries that share a key the smallest row counts;
    other repeated rows count each.
    """
    spark = data.sparkSession

    def valid(table: DataFrame) -> DataFrame:
        return usable(table, key, vector).where(F.exists("vector", lambda x: x != 0))

    rows, queries = valid(data), one_each(valid(queries))
    n, blocks = rows.count(), parts(queries.count(), QUERIES)
    by_width = {}
    for r in rows.sample(min(1.0, SAMPLE / max(n, 1)), SEED).select("vector").toLocalIterator():
        by_width.setdefault(len(r[0]), []).append(r[0])
    indexes = {width: fit(np.array(some), min(LISTS, 1 + int(n**0.5 / 2)), k) for width, some in by_width.items()}

    path = new_folder(spark, "vector-lists")
    rows.select("*", F.size("vector").alias("width"), nearest_lists(F.col("vector"), indexes, False)[0].alias("list")).write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("width", "list").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("parts"))
    place = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part")
    groups = ["width", "list", "part", "block"]
    data = rows.join(sizes, ["width", "list"]).select("*", place, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).drop("parts")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.empty(0, np.int64), "id": np.empty(0, np.int64), "score": np.empty(0)})]
        if not left.empty and not right.empty:
            vectors, ids, own = np.stack(right["vector"]), right["id"].to_numpy(), left["id"].to_numpy()
            index = indexes.get(vectors.shape[1]) or single_list(vectors.shape[1])
            asked, limits = np.stack(left["vector"]), left["reach"].to_numpy()
            for start in range(0, len(left), QUERIES_AT_ONCE):
                some = slice(start, start + QUERIES_AT_ONCE)
                q, r, distance = scan(asked[some], own[some], limits[some], vectors, ids, index.rotation, k)
                found.append(pd.DataFrame({"query_id": own[some][q], "id": ids[r], "score": distance}))
        return pd.concat(found)

    def searched(asked: DataFrame) -> DataFrame:
        asked = asked.join(sizes, ["width", "list"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        found = asked.groupBy(*groups).cogroup(data.groupBy(*groups)).applyInPandas(search, "query_id long, id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    probed = nearest_lists(F.col("vector"), indexes, True).alias("lists")
    queries = queries.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), probed)
    own = searched(queries.select("*", F.col("lists")[0].alias("list"), F.lit(float("inf")).alias("reach"))).checkpoint()
    limits = own.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reach"))
    others = queries.join(limits, "id", "left").fillna(float("inf"), "reach").withColumn("list", F.explode(F.slice("lists", F.lit(2), F.size("lists"))))
    found = own.union(searched(others)).drop("rank")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
