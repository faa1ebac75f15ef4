"""Operating a policy over time: scheduled runs, lifted holds, mistaken rules, and proof of erasure."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.operators.cascade import link_keys, pairs, semi_join_keys
from lethe.plans import runs
from lethe.plans.policy import Policy
from lethe.plans.selection import Selector, rule_flag_name
from lethe.sources.lake import FILE_STORAGE, Lake

MONTHS = (_dt.date(2026, 11, 1), _dt.date(2026, 12, 1), REPORT_DATE)


def retire_series(lake: Lake, policy: Policy, dates=MONTHS) -> DataFrame:
    """Run the policy at each date in turn; per run and table, its status, rows and data files before and after."""
    tables = {r.table_name: (r.database, r.table) for r in policy.rules.values() if lake.exists(r.database, r.table)}

    def files() -> dict[str, int]:
        return {t: lake.file_count(*name) for t, name in tables.items() if lake.storage(*name) in FILE_STORAGE}

    rows, before = [], files()
    for as_of in dates:
        result, after = runs.run_policy(lake, policy, as_of), files()
        rows += [
            (as_of, t.table_name, t.status, t.original_count, t.new_count, before.get(t.table_name), after.get(t.table_name))
            for t in result.tables
        ]
        before = after
    return lake.spark.createDataFrame(
        rows, "as_of date, table_name string, status string, original_count bigint, new_count bigint, files_before int, files_after int"
    )


def retire_with_errors(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Retire what can be retired; tables of failing trees stay whole and report why."""
    report = runs.run_policy(lake, policy, as_of).frame(lake.spark)
    return report.select("table_name", "status", "original_count", "new_count", "error")


def retire_after_hold_release(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Run with holds, lift them all, run again: what goes from the tables that were held."""
    held = {t.table_name for t in runs.run_policy(lake, policy, as_of).tables if t.status == "held"}
    released = runs.run_policy(lake, policy.without_holds(), as_of).tables
    rows = [(t.table_name, t.original_count, t.original_count - t.new_count, t.new_count) for t in released if t.table_name in held]
    return lake.spark.createDataFrame(rows, "table_name string, original_count bigint, removed_count bigint, kept_count bigint")


def restore_rule(lake: Lake, policy: Policy, rule_id: int) -> DataFrame:
    """Take back what one rule alone removed from its table in the policy's last run; the table afterwards.

    Rows that another rule selected too stay removed, and rows that arrived
    since then stay. The rows come from the table's previous generation.
    """
    rule = policy.rules[rule_id]
    run_id, as_of = runs.last_run_date(lake, policy)
    before = lake.before_run(rule.database, rule.table, run_id)

    class Before:
        """The lake, with the rule's table as it was before the run."""

        def read(self, database: str, table: str) -> DataFrame:
            return before if (database, table) == (rule.database, rule.table) else lake.read(database, table)

    valid = policy.valid_ids(policy.problems(lake))
    sel = Selector(Before(), policy, valid, as_of, materialize=lambda rid, keys: runs.stored_keys(lake, run_id, rid))
    flagged, columns = sel.flagged(rule.table_name)
    others = [F.col(rule_flag_name(rid)) for rid in sel.tables()[rule.table_name] if rid != rule_id]
    back = flagged.where(F.col(rule_flag_name(rule_id)) & ~reduce(lambda a, b: a | b, others, F.lit(False))).select(*columns)
    runs.replace_rows(lake, rule, lake.read(rule.database, rule.table).unionByName(back), "restore", as_of)
    return lake.read(rule.database, rule.table)


def erasure_certificates(lake: Lake, policy: Policy, rule_ids=(4, 5, 6, 7, 8), as_of=REPORT_DATE) -> DataFrame:
    """Erase the accounts that asked for it, check that nothing linked is left, and certify each account.

    The certificates, one row per account with the rows that went from each
    table and those a hold keeps, are added to the table `erasure_certificates`.
    They state purchases as held and all other rows as removed, so a policy with
    other holds is refused before anything is removed.
    """
    sub = policy.subset(rule_ids)
    root = next(r for r in sub.rules.values() if r.kind == "predicate")
    holds = Selector(lake, sub, rule_ids, as_of)
    held = {r.table for r in sub.rules.values() if r.table_name in holds.protected_tables() or holds.suppressed(r.rule_id)}
    if held != {"purchases"}:
        raise ValueError(f"certificates need a hold on purchases alone; held: {sorted(held)}")
    sel = Selector(lake, sub, rule_ids, as_of, holds=False)
    accounts = sel.selected(root.rule_id).select("account_id").distinct().checkpoint()

    def per_account(table: str, name: str) -> DataFrame:
        return lake.read(root.database, table).groupBy("account_id").agg(F.count(F.lit(1)).alias(name))

    owners = lake.read(root.database, "visitors").select("visitor_id", "account_id").join(accounts, "account_id").distinct().checkpoint()
    clicks = lake.read(root.database, "web_events").groupBy("visitor_id").count()  # a crawler is one row from here on
    counts = [
        per_account("support_tickets", "removed_tickets"),
        per_account("visitors", "removed_visitors"),
        clicks.join(owners, "visitor_id").groupBy("account_id").agg(F.sum("count").alias("removed_events")),
        per_account("purchases", "held_purchases"),
    ]
    certificates = reduce(lambda found, c: found.join(c, "account_id", "left"), counts, accounts).fillna(0).checkpoint()
    result = runs.run_policy(lake, sub, as_of).by_table()
    parents = {root.rule_id: accounts, **{r.rule_id: owners for r in sub.rules.values() if r.table == "visitors"}}
    for r in sub.rules.values():
        if r.kind == "child" and result[r.table_name].status != "held":
            on = pairs(r.join_parent, r.join_self)
            left = semi_join_keys(lake.read(r.database, r.table), link_keys(parents[r.parent_rule_id], on), on)
            if not left.isEmpty():
                raise RuntimeError(f"{r.table_name} still holds rows of erased accounts")
    lake.append(root.database, "erasure_certificates", certificates)
    return certificates


def retire_and_read(lake: Lake, policy: Policy, rule_id: int, as_of=REPORT_DATE) -> DataFrame:
    """Retire one rule's table; its rows afterwards."""
    runs.run_policy(lake, policy.subset([rule_id]), as_of)
    return lake.read(policy.rules[rule_id].database, policy.rules[rule_id].table)
