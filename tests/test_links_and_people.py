"""Links that keep rows, hot keys in cascades, and estimates for mixes of rules. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lethe.jobs import people, references
from lethe.operators.references import kept_by_links
from lethe.plans.policy import Policy, Rule
from lethe.plans.selection import Selector
from lethe.sources.folder import FolderTables
from lethe.sources.lake import Lake

OLD, NEW = dt.date(2010, 1, 1), dt.date(2026, 12, 1)


def test_marks_follow_links_and_ignore_rings(spark):
    nodes, ends = "table_name string, row_id bigint", "from_table string, from_id bigint"
    expired = spark.createDataFrame([("v", i) for i in range(12)] + [("a", i) for i in range(3)], nodes)
    chain = [("v", i + 1, "v", i) for i in range(6)]  # 0 keeps 1, which keeps 2, and so on
    ring = [("v", 9, "v", 8), ("v", 8, "v", 9), ("v", 10, "v", 10), ("a", 2, "v", 8)]
    links = spark.createDataFrame([*chain, *ring, ("a", 1, "v", 6), ("v", 99, "v", 0), ("v", None, "v", 0)], f"{nodes}, {ends}")
    linked = spark.createDataFrame([("v", 0), ("v", 0), ("v", 500), (None, 1)], nodes)
    kept = {tuple(r) for r in kept_by_links(expired, linked, links).collect()}
    assert kept == {("v", i) for i in range(7)} | {("a", 1)}
    assert kept_by_links(expired, linked.limit(0), links).count() == 0


def test_linked_visitors_and_accounts_stay(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "links"})
    clicks = [(1, OLD), (2, OLD), (3, OLD), (3, NEW), (4, OLD), (5, OLD), (None, OLD)]
    visitors = [(1, None, 10), (2, 1, 11), (3, 2, None), (4, 5, 12), (5, 4, None), (6, None, 13)]
    lake.create_file_table("lake", "web_events", spark.createDataFrame(clicks, "visitor_id bigint, day date"))
    lake.create_file_table("lake", "visitors", spark.createDataFrame(visitors, "visitor_id bigint, merged_into bigint, account_id bigint"))
    lake.create_keyed_table("lake", "accounts", spark.createDataFrame([(i, OLD if i < 14 else NEW) for i in range(10, 16)], "account_id bigint, day date"), ["account_id"])
    lake.create_keyed_table("lake", "purchases", spark.createDataFrame([(1, 12, OLD), (2, 15, NEW)], "purchase_id bigint, account_id bigint, day date"), ["purchase_id"])
    lake.create_file_table("lake", "support_tickets", spark.createDataFrame([(12, OLD), (13, None)], "account_id bigint, day date"), "avro")
    rule = lambda rid, table: Rule(rid, "lake", table, "parquet", expiration_column="day", expiration_days=365)
    dated = [rule(rid, t) for t, rid in references.EXPIRY.items() if t != "visitors"]
    policy = Policy.from_rules([*dated, Rule(2, "lake", "visitors", "parquet", 1, ("visitor_id",), ("visitor_id",))])
    found = {tuple(r) for r in references.retire_unreferenced(lake, policy, "2027-01-01").collect()}
    # Visitor 3 still clicks and keeps 2, which keeps 1; 4 and 5 only have each other. Accounts 10, 11 and 13 are in use.
    assert found == {("visitors", 1, False), ("visitors", 2, False), ("visitors", 3, False), ("visitors", 4, True), ("visitors", 5, True), ("accounts", 10, False), ("accounts", 11, False), ("accounts", 12, True), ("accounts", 13, False)}
    left = {t: lake.read("lake", t).count() for t in references.EXPIRY}
    assert left == {"web_events": 1, "support_tickets": 1, "purchases": 1, "visitors": 4, "accounts": 5}


@pytest.fixture()
def clicks_with_hot_keys(spark, scratch):
    keys = [6] * 20_000 + [None] * 20_000 + [*range(20_000)]
    clicks = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "visitor_id bigint, page bigint")
    clicks.withColumn("page", F.sha2(F.col("page").cast("string"), 512)).repartition(16).write.parquet(f"{scratch}/clicks.parquet")
    spark.range(0, 20_000, 3).toDF("visitor_id").write.parquet(f"{scratch}/visitors.parquet")
    return FolderTables(spark, scratch)


def test_hot_and_null_keys_are_split_among_tasks(spark, clicks_with_hot_keys):
    settings = {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.advisoryPartitionSizeInBytes": "64k", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "adaptive.skewJoin.skewedPartitionFactor": "1.2", "shuffle.partitions": "16"}
    before = {k: spark.conf.get(f"spark.sql.{k}", None) for k in settings}
    policy = Policy.from_rules([Rule(1, "", "visitors", "parquet", filters=("visitor_id % 2 = 0",)), Rule(2, "", "clicks", "parquet", 1, ("visitor_id",), ("visitor_id",))])
    try:
        for k, v in settings.items():
            spark.conf.set(f"spark.sql.{k}", v)
        selector = Selector(clicks_with_hot_keys, policy, [1, 2], "2027-01-01")
        selected, flagged = selector.selected(2), selector.flagged("clicks")[0]
        assert len(selected.collect()) == 20_000 + len(range(0, 20_000, 6)) and len(flagged.collect()) == 60_000
        for rows in (selected, flagged):
            assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(f"spark.sql.{k}") if v is None else spark.conf.set(f"spark.sql.{k}", v)


def test_people_affected_by_mixes_of_rules(spark, clicks_with_hot_keys, scratch):
    bounds = {1: "visitor_id < 15000", 2: "visitor_id >= 5000", 3: "visitor_id < 0", 4: "visitor_id IS NULL OR visitor_id < 100"}
    policy = Policy.from_rules([Rule(rid, "", "clicks", "parquet", filters=(f,)) for rid, f in bounds.items()])
    people.summarise(Selector(clicks_with_hot_keys, policy, bounds, "2027-01-01"), "visitor_id", f"{scratch}/people")
    summaries = spark.read.parquet(f"{scratch}/people")
    sets = {1: {*range(15_000)}, 2: {*range(5000, 20_000)}, 3: set(), 4: {*range(100)}}
    found = people.pairs(summaries).collect()
    assert {(r.rule_a, r.rule_b) for r in found} == {(a, b) for a in sets for b in sets if a < b}
    for r in found:
        a, b = sets[r.rule_a], sets[r.rule_b]
        for estimate, exact in ((r.either_estimate, a | b), (r.both_estimate, a & b), (r.only_a_estimate, a - b)):
            assert abs(estimate - len(exact)) <= 0.05 * len(a | b)
    assert abs(people.affected(summaries, [2, 4], [1]) - 5000) <= 1000
