"""Retention over keyed tables outside the catalog, which lose rows in place."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.jobs.common import union_all
from lethe.plans.policy import Policy, Rule
from lethe.plans.selection import Selector
from lethe.sources.keyed_store import KeyedStores
from lethe.sources.workspace import new_folder

#: Accounts that asked for erasure, their visitors, and what is known of these.
ERASURE = Policy.from_rules(
    [
        Rule(1, "", "accounts", "kudu", filters=("lower(trim(status)) = 'erasure_requested'",)),
        Rule(2, "", "visitors", "kudu", 1, ("account_id",), ("account_id",)),
        Rule(3, "", "visitor_traits", "kudu", 2, ("visitor_id", "site_code"), ("visitor_id", "site_code")),
    ]
)


def retire(stores: KeyedStores, policy: Policy, as_of=REPORT_DATE) -> None:
    """Delete what the policy selects from its stores, children before parents.

    Connections, keys and rules of all tables are checked first, and all keys to delete are written down before any table
    changes. As parents go last, a run that stopped is finished by running it again. Tables that a rule holds keep their rows.
    """
    problems = stores.problems() + [f"rule {rid}: {', '.join(found)}" for rid, found in policy.problems(stores).items()]
    if problems:
        raise ValueError("; ".join(problems))
    spark = stores.spark

    def written(name: str, rows: DataFrame) -> DataFrame:
        path = new_folder(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    selector = Selector(stores, policy, policy.rules, as_of, materialize=lambda rid, keys: written(f"links-{rid}", keys))
    tables = {t: rules for t, rules in selector.tables().items() if t not in selector.protected_tables()}
    keys = {}
    for table, rules in tables.items():
        key = stores.stores[policy.rules[rules[0]].table].key
        selected = reduce(DataFrame.union, [selector.selected(rid).select(*key) for rid in rules])
        keys[table] = written("keys", selected.distinct())
    for table in sorted(tables, key=lambda t: -max(map(policy.depth, tables[t]))):
        if not keys[table].isEmpty():
            stores.stores[policy.rules[tables[table][0]].table].delete(keys[table])


def erase_requested(stores: KeyedStores) -> DataFrame:
    """Erase the people who asked for it from accounts, visitors and visitor_traits; the keys of all rows that are left."""
    retire(stores, ERASURE)
    left = [stores.read("", t).select(F.lit(t).alias("table_name"), F.concat_ws(",", *s.key).alias("row_key")) for t, s in stores.stores.items()]
    return union_all(left, left[0])
