"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 7


def sampled(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About `per_label` random rows of every label, or all that it has; the number of labels must be small."""
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    return rows.sampleBy(label, {k: min(1.0, per_label / n) for k, n in counts.items()}, SEED)


def passages(rows: DataFrame, text: str, label: str, chars: int) -> list[tuple[str, object]]:
    """(passage, label) for every row: up to `chars` characters from a random place of its text.

    Null and empty texts and null labels give none. All come to the driver, so the rows must be a bounded sample.
    """
    start = 1 + F.floor(F.rand(SEED) * F.greatest(F.char_length(text) - chars + 1, F.lit(1))).cast("int")
    some = rows.where((F.col(text) != "") & F.col(label).isNotNull())
    return [(r[0], r[1]) for r in some.select(F.substring(text, start, F.lit(chars)), label).collect()]
