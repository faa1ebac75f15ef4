"""What searches over vectors share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(table: DataFrame, key: str, vector: str, *others: str) -> DataFrame:
    """(id, vector, others) of rows with a key and a vector of finite numbers only."""
    rows = table.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), *others)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)


def one_each(rows: DataFrame) -> DataFrame:
    """One row for each id: the smallest, where several have it."""
    others = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.min(F.struct(*others)).alias("row")).select("id", "row.*")


def parts(n: int, size: int) -> int:
    return max(1, -(-n // size))


def best_of_groups(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each group's k lowest scores, group by group and lowest first; ties go to the smaller id."""
    order = np.lexsort((ids, score, group))
    group = group[order]
    first = np.searchsorted(group, group, "left")
    return order[np.arange(len(group)) - first < k]
