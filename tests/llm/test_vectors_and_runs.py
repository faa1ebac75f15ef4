"""Searches over vectors and periodic runs against brute force. All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lethe.llm import approximate, hard_negatives, periodic
from lethe.sources.workspace import checkpoint_root

SCHEMA = "key bigint, vector array<double>, label int, id string, score int"
ODD = [(900, None, 1), (901, [], 1), (902, [None, 1.0], 1), (903, [float("nan"), 1.0], 1), (904, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (905, [1.0] * 3, 1), (906, [0.0] * 8, None)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)


def whole_rows(n, seed, most=9):
    draw = random.Random(seed)
    rows = [(i, [float(draw.randint(-most, most)) for _ in range(8)], draw.randrange(3)) for i in range(n)]
    return rows + [(n + 1 + i, rows[i][1], rows[i][2]) for i in range(20)]  # copies, for ties


def negatives_by_brute_force(rows):
    found = set()
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, v, other in rows if i != anchor)
        for top, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            found |= {(anchor, positive, rank, i, -top, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    checkpoint_root(spark)
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    rows = whole_rows(200, 1)
    every = table(spark, rows + ODD)
    found = hard_negatives.mine(every.where("key % 10 = 0"), every, "key", "vector", "label")
    assert {tuple(r) for r in found.collect()} == negatives_by_brute_force(rows)
    assert hard_negatives.mine(table(spark, []), table(spark, []), "key", "vector", "label").count() == 0


@pytest.mark.parametrize("most", [1, 300, 10**6, 10**8])
def test_packed_products_are_exact(most):
    draw = np.random.default_rng(most)
    anchors, rows = (draw.integers(-most, most, (n, 64), endpoint=True) for n in (5, 23))
    packed = hard_negatives.PackedRows(rows, int(anchors.min()), int(anchors.max()))
    assert (packed.products(anchors) == anchors @ rows.T).all()
    assert packed.fields > 1 or most == 10**6


def test_nearest_neighbours_by_distance(spark):
    checkpoint_root(spark)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 32)) * 3
    points = centres[draw.integers(0, 20, 3000)] + draw.normal(size=(3000, 32))
    points[100:130] = points[0]  # copies, for ties
    every = table(spark, [(i, p.tolist(), 0) for i, p in enumerate(points)] + ODD)
    found = approximate.nearest(every.where("key % 50 = 0"), every, "key", "vector", 10).collect()
    hits = 0
    for query in range(0, 3000, 50):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        expected = [i for i in np.lexsort((np.arange(3000), far)) if i != query][:10]
        own = sorted((r.rank, r.key, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11)) and np.allclose([r[2] for r in own], far[[r[1] for r in own]], rtol=1e-12)
        hits += len(set(expected) & {r[1] for r in own})
        if query == 0:
            assert [r[1] for r in own] == list(range(100, 110))
    assert hits >= 0.9 * 600
    assert approximate.nearest(table(spark, []), table(spark, []), "key", "vector").count() == 0


def runs_by_brute_force(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        end = 0
        for start in range(len(words) - q):
            if start < end or words[start] != words[start + q]:
                continue
            end = next((i for i in range(start, len(words) - q) if words[i] != words[i + q]), len(words) - q)
            run = words[start : end + q]
            if len(run) >= max(6, 4 * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start, len(run), q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_brute_force(spark):
    draw = random.Random(2)
    texts = [None, [], ["a"], ["a"] * 5, ["a"] * 6, [None] * 7, list("ab") * 4, (["a"] * 7 + ["b"]) * 5, ["long"] * 50_000]
    for _ in range(300):
        words = draw.choices("abcdefgh"[: draw.choice([1, 2, 3, 8])], k=draw.randrange(40))
        at = draw.randrange(len(words) + 1)
        words[at:at] = draw.choices("abcd", k=draw.randrange(1, 8)) * draw.randrange(1, 8)
        texts += [words] * draw.choice([1, 1, 3])
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, words array<string>").select("i", periodic.collapse(F.col("words")).alias("found")).collect()
    assert len(rows) == len(texts)
    for i, found in rows:
        words = texts[i] or []
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else runs_by_brute_force(words)
        assert [tuple(r) for r in found.runs] == runs
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert found.kept == [w for j, w in enumerate(words) if j not in dropped]
