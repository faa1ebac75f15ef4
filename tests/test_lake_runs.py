import datetime as dt

import pytest
from pyspark.sql import functions as F

from lethe.plans import runs
from lethe.plans.policy import Policy, Rule
from lethe.sources.lake import Lake

AS_OF = dt.date(2027, 1, 1)


def _lake(spark, scratch, tag):
    lake = Lake(spark, scratch, {"lake": f"t_{tag}"})
    # Made-up rows: clicks, visitors (a dimension of clicks) and accounts (keyed).
    clicks = spark.createDataFrame(
        [(1, 10, dt.date(2020, 1, 1)), (2, 10, dt.date(2026, 6, 1)), (3, 11, dt.date(2020, 1, 1)),
         (4, None, dt.date(2020, 1, 1)), (5, 12, None), (5, 12, None), (6, 13, dt.date(2026, 6, 1))],
        "click_id int, visitor_id int, day date",
    )
    visitors = spark.createDataFrame(
        [(10, 100), (11, None), (12, None), (13, 101), (14, None)], "visitor_id int, account_id int"
    )
    accounts = spark.createDataFrame([(100, "active"), (101, " Erasure_Requested ")], "account_id int, status string")
    lake.create_file_table("lake", "clicks", clicks)
    lake.create_file_table("lake", "visitors", visitors, "avro")
    lake.create_keyed_table("lake", "accounts", accounts, ["account_id"])
    return lake


def _policy(hold=False):
    return Policy.from_rules(
        [
            Rule(1, "lake", "clicks", "parquet", expiration_column="day", expiration_days=365),
            Rule(2, "lake", "visitors", "avro", 1, ("visitor_id",), ("visitor_id",), hold_active=hold),
            Rule(3, "lake", "accounts", "kudu", filters=("lower(trim(status)) = 'erasure_requested'",)),
            Rule(4, "lake", "visitors", "avro", 3, ("account_id",), ("account_id",)),
            Rule(5, "lake", "clicks", "parquet", 4, ("visitor_id",), ("visitor_id",)),
        ]
    )


def _ids(lake, table, col):
    return sorted(r[0] for r in lake.read("lake", table).select(col).collect())


def test_retire_cycle_then_undo(spark, scratch):
    lake = _lake(spark, scratch, "a")
    res = runs.run_policy(lake, _policy(), AS_OF)
    by = res.by_table()
    assert _ids(lake, "clicks", "click_id") == [2, 5, 5]  # old clicks and clicks of visitor 13
    assert _ids(lake, "visitors", "visitor_id") == [12, 14]
    assert _ids(lake, "accounts", "account_id") == [100]
    assert by["lake.clicks"].original_count == 7 and by["lake.clicks"].new_count == 3
    again = runs.run_policy(lake, _policy(), AS_OF)
    assert {t.status for t in again.tables} == {"nothing_expired"}
    undone = dict((t, s) for t, s, _ in runs.undo_last_run(lake, _policy()))
    # the second run changed nothing, so the last run has nothing to undo
    assert set(undone.values()) == {"unchanged"}


def test_undo_restores_and_keyed_fails(spark, scratch):
    lake = _lake(spark, scratch, "b")
    runs.run_policy(lake, _policy(), AS_OF)
    out = {t: (s, n) for t, s, n in runs.undo_last_run(lake, _policy())}
    assert out["lake.clicks"] == ("undone", 7)
    assert out["lake.visitors"] == ("undone", 5)
    assert out["lake.accounts"][0] == "failed"


def test_restart_after_stop_matches_one_run(spark, scratch):
    lake = _lake(spark, scratch, "c")

    def stop(table):
        raise runs.RunStopped(table)

    with pytest.raises(runs.RunStopped):
        runs.run_policy(lake, _policy(), AS_OF, on_published=stop)
    runs.run_policy(lake, _policy(), AS_OF)
    assert _ids(lake, "clicks", "click_id") == [2, 5, 5]
    assert _ids(lake, "visitors", "visitor_id") == [12, 14]
    assert _ids(lake, "accounts", "account_id") == [100]


def test_hold_protects_table_and_subtree(spark, scratch):
    lake = _lake(spark, scratch, "d")
    res = runs.run_policy(lake, _policy(hold=True), AS_OF, dry_run=True).by_table()
    assert res["lake.visitors"].status == "held"
    assert _ids(lake, "visitors", "visitor_id") == [10, 11, 12, 13, 14]  # dry run writes nothing


def test_purge_leaves_no_removed_rows(spark, scratch):
    lake = _lake(spark, scratch, "e")
    runs.run_policy(lake, _policy(), AS_OF)
    runs.purge_last_run(lake, _policy())
    info = lake.info("lake", "clicks")
    for g in info.generations:
        assert sorted(r.click_id for r in spark.read.parquet(g).collect()) == [2, 5, 5]
    assert lake.undo("lake", "clicks")[0] is False


def test_partitioned_rewrite_drops_empty_partitions(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_p"})
    rows = [(1, "2020-01-01", "a"), (2, "2026-06-01", "a"), (3, "2020-01-01", "b"), (4, "2026-06-01", "c")]
    lake.create_file_table("lake", "ev", spark.createDataFrame(rows, "id int, d string, p string"), partition_by=["p"])
    pol = Policy.from_rules([Rule(1, "lake", "ev", "parquet", expiration_column="d", expiration_days=365)])
    runs.run_policy(lake, pol, AS_OF)
    parts = sorted(r[0] for r in spark.sql("SHOW PARTITIONS `t_p`.`ev`").collect())
    assert parts == ["p=a", "p=c"]
    assert sorted(r.id for r in lake.read("lake", "ev").collect()) == [2, 4]
    assert lake.undo("lake", "ev") == (True, None)
    assert sorted(r.id for r in lake.read("lake", "ev").collect()) == [1, 2, 3, 4]


def test_keyed_table_rejects_duplicate_keys(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_k"})
    with pytest.raises(ValueError):
        lake.create_keyed_table("lake", "k", spark.createDataFrame([(1,), (1,)], "id int"), ["id"])
