"""When the policy will remove which rows: deletions per table and day, links included.

A row's due day under a rule is the first run date at which the rule selects
it. Children inherit the earliest due day of their linked parent rows, so due
days travel down the rule trees as one small aggregate per link.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.jobs.common import folder_context
from lethe.operators.cascade import key_names, pairs
from lethe.operators.select import predicate_flag
from lethe.plans.selection import Selector


def with_due_day(sel: Selector, rid: int, rows: DataFrame, start: _dt.date) -> tuple[DataFrame, Column]:
    """``rows`` of the rule's table, and the rule's due day: from ``start`` to the selector's date, else null."""
    rule = sel.rule(rid)
    if rule.kind == "dated":
        column = sel.date_column(rid, rows)
        due = F.greatest(F.lit(start), F.date_add(column.day(), F.lit(rule.expiration_days) + 1))
        return rows, F.when(column.expired(sel.cutoff(rid)), due)
    if rule.kind == "predicate":
        return rows, F.when(predicate_flag(rule.filters), F.lit(start))
    on, due_name = pairs(rule.join_parent, rule.join_self), f"__lethe_due_{rid}"
    names = key_names(f"due{rid}", len(on))
    parents, due = with_due_day(sel, rule.parent_rule_id, sel.frame(rule.parent_rule_id), start)
    keys = parents.select(*[F.col(p).alias(k) for (p, _), k in zip(on, names)], due.alias(due_name)).dropna()
    first = keys.groupBy(*names).agg(F.min(due_name).alias(due_name))
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(k) for (_, c), k in zip(on, names)])
    return rows.join(first, same, "left").drop(*names), F.col(due_name)


def policy_removal_forecast(
    spark: SparkSession, tables_dir: str, start: _dt.date = REPORT_DATE, end: _dt.date = _dt.date(2027, 12, 31)
) -> DataFrame:
    """Rows per table and day on which daily runs of the policy would first remove them; changes no table."""
    sel = folder_context(spark, tables_dir).selector(as_of=end)
    found = []
    for table, rule_ids in sel.tables().items():
        rule_ids = [rid for rid in rule_ids if not sel.suppressed(rid)]
        if table in sel.protected_tables() or not rule_ids:
            continue
        rows, days = sel.frame(rule_ids[0]), []
        for rid in rule_ids:
            rows, due = with_due_day(sel, rid, rows, start)
            days.append(due)
        first = F.array_min(F.array(*days)).alias("due_day")
        found.append(rows.select(F.lit(table).alias("table_name"), first).where("due_day IS NOT NULL"))
    empty = spark.createDataFrame([], "table_name string, due_day date, row_count bigint")
    counts = [f.groupBy("table_name", "due_day").agg(F.count(F.lit(1)).alias("row_count")) for f in found]
    return reduce(DataFrame.unionByName, counts, empty)
