"""Retention that respects links: nothing goes while a row that stays still points to it."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.operators.references import kept_by_links
from lethe.plans.policy import Policy
from lethe.plans.selection import REMOVED, Selector
from lethe.sources.lake import FILE_STORAGE, Lake

#: The rule by which each table's rows expire, in the order in which tables lose rows.
EXPIRY = {"web_events": 1, "support_tickets": 10, "purchases": 9, "visitors": 2, "accounts": 15}
#: Keys of the tables that others link to, and the links: table, column, linked table.
KEYS = {"visitors": "visitor_id", "accounts": "account_id"}
LINKS = [
    ("web_events", "visitor_id", "visitors"),
    ("visitors", "merged_into", "visitors"),
    ("visitors", "account_id", "accounts"),
    ("purchases", "account_id", "accounts"),
    ("support_tickets", "account_id", "accounts"),
]


def retire_unreferenced(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Remove expired rows, but visitors and accounts only if no row that stays links to them; holds are ignored.

    One row per expired visitor or account; `removed` is false where a link keeps it. What to remove is settled for all
    tables before the first one changes; tables that others link to come last.
    """
    selector = Selector(lake, policy, EXPIRY.values(), as_of, holds=False)
    rules = {table: policy.rules[rid] for table, rid in EXPIRY.items()}
    flagged = {table: selector.flagged(rule.table_name, [rule.rule_id]) for table, rule in rules.items()}
    expired = reduce(DataFrame.union, [flagged[t][0].where(REMOVED).select(F.lit(t).alias("table_name"), F.col(k).alias("row_id")) for t, k in KEYS.items()])
    stays = [flagged[t][0].where(~F.col(REMOVED) & F.col(c).isNotNull()).select(F.lit(to).alias("table_name"), F.col(c).alias("row_id")) for t, c, to in LINKS]
    links = [
        flagged[t][0].where(F.col(REMOVED)).select(F.lit(to).alias("table_name"), F.col(c).alias("row_id"), F.lit(t).alias("from_table"), F.col(KEYS[t]).alias("from_id"))
        for t, c, to in LINKS
        if t in KEYS
    ]
    kept = kept_by_links(expired, reduce(DataFrame.union, [s.distinct() for s in stays]), reduce(DataFrame.union, links))
    report = expired.join(kept.withColumn("kept", F.lit(True)), ["table_name", "row_id"], "left")
    report = report.select("table_name", "row_id", F.col("kept").isNull().alias("removed")).checkpoint()

    run_id, steps = f"unreferenced-{uuid.uuid4().hex[:12]}", []
    for table, rule in rules.items():
        rows, columns = flagged[table]
        if table in KEYS:
            gone = report.where(F.col("removed") & (F.col("table_name") == table)).select(F.col("row_id").alias(KEYS[table]))
            left = lake.read(rule.database, table).join(gone, KEYS[table], "left_anti").select(*columns)
        else:
            gone, left = rows.where(REMOVED), rows.where(~F.col(REMOVED)).select(*columns)
        info = lake.info(rule.database, table)
        if info.storage not in FILE_STORAGE:
            steps.append((lake.delete_by_key, rule.database, table, gone.select(*info.primary_key).checkpoint()))
        elif not gone.isEmpty():
            steps.append((lake.publish, rule.database, table, lake.write_generation(rule.database, table, left, keep_file_count=True)))
    for step, *arguments in steps:
        step(*arguments, run_id)
    return report
