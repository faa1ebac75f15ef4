"""Carry expiry from a parent table to its children by equi-join keys.

A child row is selected when its link columns equal those of at least one
selected parent row (a semi join); null keys never match. The parent side is
always reduced to its *distinct* non-null keys first, so the join never
multiplies child rows and the shuffle carries one row per key (partial
aggregation collapses hot keys before the exchange).

No broadcast is forced: a first run can select most of a table. Spark's
adaptive execution measures the key set at run time, broadcasts it when it is
small and otherwise splits skewed child partitions (one hot key can hold a
large share of the child) across several tasks. It can only do so if the keys
are read from storage or a checkpoint: an aggregate between the key set's
shuffle and the join would need whole partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pairs = Sequence[tuple[str, str]]


def key_names(tag: str, n: int) -> list[str]:
    return [f"__lethe_{tag}_k{i}" for i in range(n)]


def link_keys(parent_rows: DataFrame, on: Pairs, tag: str = "p") -> DataFrame:
    """Distinct non-null parent keys, renamed so they never clash with child columns."""
    names = key_names(tag, len(on))
    keys = parent_rows.select(*[F.col(p).alias(k) for (p, _), k in zip(on, names)])
    notnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in names])
    return keys.where(notnull).distinct()


def _condition(on: Pairs, names: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c) == F.col(k) for (_, c), k in zip(on, names)])


def semi_join_keys(child: DataFrame, keys: DataFrame, on: Pairs, tag: str = "p", how: str = "left_semi") -> DataFrame:
    """Child rows whose link matches (``left_semi``) or misses (``left_anti``) the keys."""
    names = key_names(tag, len(on))
    return child.join(keys, _condition(on, names), how)


def flag_by_keys(child: DataFrame, keys: DataFrame, on: Pairs, flag: str, tag: str = "p") -> DataFrame:
    """Add a never-null boolean column ``flag``: the row's link matches a key.

    A left join against distinct keys, so each child row appears once.
    """
    names = key_names(tag, len(on))
    hit = f"__lethe_{tag}_hit"
    marked = keys.withColumn(hit, F.lit(True))
    joined = child.join(marked, _condition(on, names), "left")
    return joined.withColumn(flag, F.coalesce(F.col(hit), F.lit(False))).drop(hit, *names)


def cascade_expired(child: DataFrame, expired_parent: DataFrame, on: Pairs) -> DataFrame:
    """Child rows linked to at least one expired parent row, once each."""
    return semi_join_keys(child, link_keys(expired_parent, on), on)


def cascade_retained(child: DataFrame, expired_parent: DataFrame, on: Pairs) -> DataFrame:
    """Child rows linked to no expired parent row; orphans and null keys stay."""
    return semi_join_keys(child, link_keys(expired_parent, on), on, how="left_anti")


def cascade_composite_key(
    child: DataFrame, expired_parent: DataFrame, on: Pairs, retained: bool = False
) -> DataFrame:
    """Cascade over several column pairs, all of which must be equal."""
    if retained:
        return cascade_retained(child, expired_parent, on)
    return cascade_expired(child, expired_parent, on)


def pairs(join_parent: Sequence[str], join_self: Sequence[str]) -> list[tuple[str, str]]:
    return list(zip(join_parent, join_self))
