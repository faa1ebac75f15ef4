"""Exact top-k search by inner product with two cover trees.

Queries and data are dealt into blocks of bounded size, and every pair of a query block and a data block is one task's
work. The task indexes both blocks as cover trees and walks pairs of nodes, most promising first. By the covering
radii no inner product between two nodes exceeds a bound; a pair whose bound is below the worst k-th score so far of
the query node's queries is left out with all beneath it. Each query's best rows of all blocks are then ranked.

Scores are exact for whole-number components whose products stay below 2^63. Vectors that are null or hold null, NaN or
infinite components take no part, nor do pairs of vectors of different lengths or with equal ids. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a query block and of a data block.
QUERIES, ROWS = 1024, 8192
#: Nodes with fewer points are not split.
LEAF = 64
#: By how much a node's radius shrinks from one level to the next.
SHRINK = 0.75


@dataclass
class Node:
    """A centre, the radius that covers all points beneath, the points held here and the child nodes."""

    centre: np.ndarray
    radius: float
    norm: float
    all: np.ndarray
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray) -> Node:
    """A node over the given rows; its first row is the centre."""
    centre = vectors[members[0]]
    far = distances(vectors[members], centre)
    node = Node(centre, float(far.max()), float(np.sqrt(centre @ centre)), members, members)
    if len(members) <= LEAF or node.radius == 0:
        return node
    reach, left, single = node.radius * SHRINK, members, []
    while len(left):
        near = distances(vectors[left], vectors[left[0]]) <= reach
        if near.sum() > LEAF // 4:
            node.children.append(cover_tree(vectors, left[near]))
        else:
            single.append(left[near])
        left = left[~near]
    node.points = np.concatenate(single) if single else members[:0]
    return node


def distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - centre) ** 2).sum(1))


class Best:
    """The k best rows of every query so far."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        # Sums of whole numbers are exact as doubles below 2^53, and only then.
        most = np.abs(queries).max() * np.abs(data).max() * queries.shape[1]
        whole = (queries == np.floor(queries)).all() and (data == np.floor(data)).all()
        self.kind = np.int64 if whole and most >= 2**53 else np.float64
        self.queries, self.data = queries.astype(self.kind), data.astype(self.kind)
        self.found = [[(np.empty(0, self.kind), np.empty(0, np.int64))] for _ in queries]
        self.worst = np.full(len(queries), -np.inf)

    def offer(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self.queries[queries] @ self.data[rows].T
        good = (scores >= self.worst[queries][:, None]) & (self.query_ids[queries][:, None] != self.ids[rows])
        for i in np.flatnonzero(good.any(1)):
            q, [(old, old_ids)] = queries[i], self.found[queries[i]]
            score, ids = np.append(old, scores[i][good[i]]), np.append(old_ids, self.ids[rows][good[i]])
            order = np.lexsort((ids, -score))[: self.k]
            self.found[q] = [(score[order], ids[order])]
            if len(order) == self.k:
                self.worst[q] = score[order[-1]]


def search_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The k best rows of one data block for each query of one query block."""
    best, turn = Best(queries, query_ids, data, ids, k), count()
    trees = cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data)))

    def bound(q: Node, d: Node) -> float:
        product = float(q.centre @ d.centre) + q.norm * d.radius + d.norm * q.radius + q.radius * d.radius
        return product + 1e-9 * (1 + abs(product))

    heap = [(-bound(*trees), next(turn), *trees)]
    while heap:
        negative, _, q, d = heapq.heappop(heap)
        if -negative < best.worst[q.all].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            pairs = [(child, d) for child in q.children]
            if len(q.points):
                pairs.append((Node(q.centre, q.radius, q.norm, q.points, q.points), d))
        else:
            best.offer(q.all, d.points)
            pairs = [(q, child) for child in d.children]
        for pair in pairs:
            limit = bound(*pair)
            if limit >= best.worst[pair[0].all].min():
                heapq.heappush(heap, (-limit, next(turn), *pair))
    return best


def top_k(queries: DataFrame, data: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """Each query's k rows of highest inner product: query_id, rank (from 1), `key`, score (double).

    Both tables have the columns `key` (bigint) and `vector` (an array of numbers); others are ignored. Queries for
    which no row is left have no result. Rows with a null key take no part.
    """

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)

    def blocks(n: int, size: int) -> int:
        return max(1, -(-n // size))

    def dealt(rows: DataFrame, own: str, n: int, other: str, times: int) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other)
        return rows.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own), spread)

    queries, data = valid(queries), valid(data)
    n, m = blocks(queries.count(), QUERIES), blocks(data.count(), ROWS)
    sides = [x.groupBy("width", "q", "d") for x in (dealt(queries, "q", n, "d", m), dealt(data, "d", m, "q", n))]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        left, right = left.sort_values("id"), right.sort_values("id")
        best = search_block(np.stack(left["vector"]), left["id"].to_numpy(), np.stack(right["vector"]), right["id"].to_numpy(), k)
        parts = [x for [x] in best.found]
        return pd.DataFrame({"query_id": np.repeat(left["id"].to_numpy(), [len(s) for s, _ in parts]), "id": np.concatenate([i for _, i in parts]), "score": np.concatenate([s for s, _ in parts]).astype(float)})

    found = sides[0].cogroup(sides[1]).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
