"""Row selection by age or by SQL predicate, and the small aggregates built on it.

Expired and kept rows are plain filters over the table, so they stay lazy and
Catalyst pushes the age comparison into the scan. Predicates are Spark SQL
text and may use any built-in function.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lethe.functions.dates import DateColumn, cutoff_date, to_date


def age_rule(df: DataFrame, column: str, days: int, as_of, fmt: str | None = None, unit: str | None = None):
    """(DateColumn, cutoff) for an age rule on ``df``."""
    return DateColumn.of(df.schema, column, fmt, unit), cutoff_date(to_date(as_of), days)


def expired_by_age(
    df: DataFrame, column: str, days: int, as_of: _dt.date | str, fmt: str | None = None, unit: str | None = None
) -> DataFrame:
    """Rows whose day is before ``as_of - days``; undecodable days never expire."""
    dc, cutoff = age_rule(df, column, days, as_of, fmt, unit)
    return df.where(dc.before(cutoff))


def retained_by_age(
    df: DataFrame,
    column: str,
    days: int,
    as_of: _dt.date | str,
    fmt: str | None = None,
    unit: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rows a run keeps: the complement of :func:`expired_by_age`.

    With ``strict=True`` only rows dated after the cutoff are kept, the rule
    of the original tool (boundary-day and undated rows are dropped without
    being counted as expired).
    """
    dc, cutoff = age_rule(df, column, days, as_of, fmt, unit)
    return df.where(dc.retained(cutoff, strict))


def predicate_hit(predicates: Sequence[str] | None) -> Column | None:
    """OR of the SQL predicates (null where none is true and some is null)."""
    preds = [F.expr(f"({p})") for p in (predicates or [])]
    if not preds:
        return None
    return reduce(lambda a, b: a | b, preds)


def predicate_flag(predicates: Sequence[str] | None) -> Column:
    """Never-null flag: true when at least one predicate is true."""
    hit = predicate_hit(predicates)
    return F.lit(False) if hit is None else F.coalesce(hit, F.lit(False))


def expired_by_predicates(df: DataFrame, predicates: Sequence[str] | None) -> DataFrame:
    """Rows where at least one predicate is true; an empty list selects nothing."""
    hit = predicate_hit(predicates)
    return df.where(F.lit(False)) if hit is None else df.where(hit)


def retained_by_predicates(df: DataFrame, predicates: Sequence[str] | None, strict: bool = False) -> DataFrame:
    """Rows no predicate positively matches, as a SQL ``DELETE`` would leave them.

    The whole disjunction is negated as a unit. By default a predicate that is
    null does not remove the row; ``strict=True`` keeps only rows where every
    predicate is false.
    """
    hit = predicate_hit(predicates)
    if hit is None:
        return df
    return df.where(~hit) if strict else df.where(~F.coalesce(hit, F.lit(False)))


def expired_keys(expired: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """Project selected rows onto the primary key, the input of a delete by key."""
    return expired.select(*primary_key)


def has_rows(df: DataFrame, name: str = "has_rows") -> DataFrame:
    """One row, one boolean: does ``df`` hold any row? Stops at the first hit."""
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias(name))


def has_expired_by_age(
    df: DataFrame, column: str, days: int, as_of, fmt: str | None = None, unit: str | None = None
) -> DataFrame:
    """Whether the smallest decoded day is before the cutoff.

    Written as an existence test on the pushed-down age filter, which equals
    ``min(day) < cutoff`` and lets every task stop at its first hit.
    """
    return has_rows(expired_by_age(df, column, days, as_of, fmt, unit), "has_expired")


def retention_counts(df: DataFrame, expired: Column) -> DataFrame:
    """Current, expired and remaining row counts in one aggregate."""
    return df.agg(F.count(F.lit(1)).alias("current_count"), F.count_if(expired).alias("expired_count")).withColumn(
        "remaining_count", F.col("current_count") - F.col("expired_count")
    )


def _map_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.MapType)]


def comparable(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Replace map columns by their entries sorted by key, so rows can be compared.

    Two maps holding the same pairs in any order become equal arrays.
    """
    maps = _map_columns(df.schema)
    out = df
    for m in maps:
        out = out.withColumn(m, F.array_sort(F.map_entries(F.col(m))))
    return out, {m: m for m in maps}


def _restore_maps(df: DataFrame, maps: dict[str, str]) -> DataFrame:
    for m in maps:
        df = df.withColumn(m, F.map_from_entries(F.col(m)))
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, treating maps with the same pairs as equal and nulls as equal."""
    cols = df.columns
    norm, maps = comparable(df)
    return _restore_maps(norm.distinct(), maps).select(*cols)


def removed_rows_distinct(before: DataFrame, after: DataFrame) -> DataFrame:
    """``EXCEPT DISTINCT`` of a table and its kept rows, map columns included."""
    cols = before.columns
    b, maps = comparable(before)
    a, _ = comparable(after.select(*cols))
    return _restore_maps(b.subtract(a), maps).select(*cols)
