"""Apply a rule tree to tables: which rows each rule selects, and per table.

Every rule's selection is a lazy DataFrame over the table as it is when the
selector is built. A child rule selects from its parent *rule's own*
selection, recursively, through the parent's distinct link keys. Key sets can
be handed to a ``materialize`` hook (a run writes them to durable storage
before changing any table, so that tables that feed each other in a cycle
still see their pre-run contents and a stopped run can be resumed). Without
one they are checkpointed: Spark splits a hot or null key of the child among
tasks only where the keys' side comes from storage, not from an aggregate.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lethe.functions.dates import DateColumn, cutoff_date, to_date
from lethe.operators.cascade import flag_by_keys, link_keys, pairs, semi_join_keys
from lethe.operators.select import predicate_flag, predicate_hit
from lethe.plans.policy import Policy, Rule
from lethe.sources.workspace import checkpoint_root

REMOVED = "__lethe_removed"


def rule_flag_name(rule_id: int) -> str:
    return f"__lethe_rule_{rule_id}"


class Selector:
    """Selections of a set of valid rules over a table source.

    ``holds``: when true, rules below a held rule select nothing and tables
    named by a held rule are protected (keep every row).
    """

    def __init__(
        self,
        source,
        policy: Policy,
        rule_ids: Iterable[int],
        as_of: _dt.date | str,
        holds: bool = True,
        materialize: Callable[[int, DataFrame], DataFrame] | None = None,
    ):
        self.source = source
        self.policy = policy
        self.rule_ids = sorted(set(rule_ids))
        self.as_of = to_date(as_of)
        self.holds = holds
        self.materialize = materialize
        self._keys: dict[int, DataFrame] = {}

    # ------------------------------------------------------------------ basics
    def rule(self, rid: int) -> Rule:
        return self.policy.rules[rid]

    def frame(self, rid: int) -> DataFrame:
        r = self.rule(rid)
        return self.source.read(r.database, r.table)

    def suppressed(self, rid: int) -> bool:
        """Below a held rule: selects nothing when holds apply."""
        return self.holds and self.policy.under_hold(rid)

    def protected_tables(self) -> set[str]:
        if not self.holds:
            return set()
        return {self.rule(r).table_name for r in self.rule_ids if self.rule(r).held}

    def tables(self) -> dict[str, list[int]]:
        return self.policy.tables(self.rule_ids)

    def date_column(self, rid: int, df: DataFrame | None = None) -> DateColumn:
        r = self.rule(rid)
        df = df if df is not None else self.frame(rid)
        return DateColumn.of(df.schema, r.expiration_column, r.date_format)

    def cutoff(self, rid: int) -> _dt.date | None:
        return cutoff_date(self.as_of, self.rule(rid).expiration_days)

    # ------------------------------------------------------------------ per rule
    def selected(self, rid: int) -> DataFrame:
        """Rows of the rule's table that this rule alone selects (filter form)."""
        r = self.rule(rid)
        df = self.frame(rid)
        if self.suppressed(rid):
            return df.where(F.lit(False))
        if r.kind == "dated":
            return df.where(self.date_column(rid, df).before(self.cutoff(rid)))
        if r.kind == "predicate":
            hit = predicate_hit(r.filters)
            return df.where(F.lit(False)) if hit is None else df.where(hit)
        return semi_join_keys(df, self.keys(rid), pairs(r.join_parent, r.join_self), tag=f"r{rid}")

    def keys(self, rid: int) -> DataFrame:
        """Distinct non-null link keys of the parent rule's selection, for child ``rid``."""
        if rid not in self._keys:
            r = self.rule(rid)
            keys = link_keys(self.selected(r.parent_rule_id), pairs(r.join_parent, r.join_self), tag=f"r{rid}")
            if self.materialize is None:
                checkpoint_root(keys.sparkSession)
            self._keys[rid] = self.materialize(rid, keys) if self.materialize else keys.checkpoint()
        return self._keys[rid]

    def flag(self, rid: int, df: DataFrame) -> tuple[DataFrame, Column]:
        """``df`` (the rule's table, possibly with added columns) and a never-null flag."""
        r = self.rule(rid)
        if self.suppressed(rid):
            return df, F.lit(False)
        if r.kind == "dated":
            return df, self.date_column(rid, df).expired(self.cutoff(rid))
        if r.kind == "predicate":
            return df, predicate_flag(r.filters)
        name = rule_flag_name(rid)
        out = flag_by_keys(df, self.keys(rid), pairs(r.join_parent, r.join_self), name, tag=f"r{rid}")
        return out, F.col(name)

    # ------------------------------------------------------------------ per table
    def flagged(self, table_name: str, rule_ids: Iterable[int] | None = None) -> tuple[DataFrame, list[str]]:
        """The table with one flag column per rule and ``REMOVED`` (their OR).

        Returns the frame and the user column names. A protected table gets
        ``REMOVED`` false everywhere while the rule flags still show what each
        rule would select.
        """
        rids = sorted(rule_ids if rule_ids is not None else self.tables()[table_name])
        df = self.frame(rids[0])
        cols = df.columns
        flags = []
        for rid in rids:
            df, flag = self.flag(rid, df)
            df = df.withColumn(rule_flag_name(rid), flag)
            flags.append(F.col(rule_flag_name(rid)))
        removed = reduce(lambda a, b: a | b, flags)
        if table_name in self.protected_tables():
            removed = F.lit(False)
        return df.withColumn(REMOVED, removed), cols
