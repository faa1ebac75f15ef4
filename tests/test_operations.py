"""Policies over time: stops, failures, lifted holds and mistaken rules. All rows are made up."""

import datetime as dt

import pytest

from lethe.jobs import forecast, operations
from lethe.plans import runs
from lethe.plans.policy import Policy, Rule
from lethe.sources.lake import Lake
from lethe.streaming import ingest

AS_OF = dt.date(2027, 1, 1)
CLICKS = [(1, 10, dt.date(2020, 1, 1)), (2, 11, dt.date(2026, 1, 15)), (3, 12, dt.date(2026, 12, 1)), (4, None, None), (4, None, None)]


def _lake(spark, scratch, name, kind=Lake):
    lake = kind(spark, scratch, {"lake": name})
    lake.create_file_table("lake", "clicks", spark.createDataFrame(CLICKS, "id int, visitor int, day date"))
    lake.create_file_table("lake", "visitors", spark.createDataFrame([(i,) for i in (10, 11, 12, None, 99)], "id int"))
    return lake


def _policy(hold=None, days=365):
    return Policy.from_rules([
        Rule(1, "lake", "clicks", "parquet", expiration_column="day", expiration_days=days),
        Rule(2, "lake", "visitors", "parquet", 1, ("visitor",), ("id",), hold_active=hold),
    ])


def _ids(lake, table):
    return sorted((r.id for r in lake.read("lake", table).collect()), key=str)


def test_a_stopped_run_is_finished_before_one_of_a_later_date(spark, scratch):
    lake = _lake(spark, scratch, "t_later")

    def stop(table):
        raise runs.RunStopped(table)

    with pytest.raises(runs.RunStopped):
        runs.run_policy(lake, _policy(), AS_OF, on_published=stop)
    assert _ids(lake, "visitors") == [11, 12, 99, None] and len(_ids(lake, "clicks")) == 5
    runs.run_policy(lake, _policy(), AS_OF + dt.timedelta(days=30))
    assert (_ids(lake, "clicks"), _ids(lake, "visitors")) == ([3, 4, 4], [12, 99, None])
    done = runs.read_audit(lake).where("table_name = 'lake.visitors'").orderBy("as_of").collect()
    assert [(r.original_count, r.new_count) for r in done] == [(5, 4), (4, 3)]


@pytest.mark.parametrize("step", ["write_generation", "publish"])
def test_a_failure_leaves_linked_tables_as_they_were(spark, scratch, monkeypatch, step):
    lake = _lake(spark, scratch, f"t_fails_{step}")
    real = getattr(Lake, step)

    def refuses(self, database, table, *rest, **more):
        if table == "clicks":
            raise OSError("storage refuses")
        return real(self, database, table, *rest, **more)

    monkeypatch.setattr(Lake, step, refuses)
    report = operations.retire_with_errors(lake, _policy(), AS_OF).collect()
    assert {(r.table_name, r.status, r.original_count == r.new_count, r.error is None) for r in report} == {
        ("lake.clicks", "failed", True, False), ("lake.visitors", "failed", True, False)}
    assert (len(_ids(lake, "clicks")), len(_ids(lake, "visitors"))) == (5, 5)
    monkeypatch.undo()
    runs.run_policy(lake, _policy(), AS_OF)
    assert (_ids(lake, "clicks"), _ids(lake, "visitors")) == ([2, 3, 4, 4], [11, 12, 99, None])


def test_a_lifted_hold_removes_what_it_kept(spark, scratch):
    lake = _lake(spark, scratch, "t_hold")
    runs.run_policy(lake, _policy(hold=True), AS_OF)
    runs.run_policy(lake, _policy(hold=True), AS_OF + dt.timedelta(days=30))  # the first run's keys are kept on
    assert (_ids(lake, "clicks"), len(_ids(lake, "visitors"))) == ([3, 4, 4], 5)
    [row] = operations.retire_after_hold_release(lake, _policy(hold=True), AS_OF + dt.timedelta(days=30)).collect()
    assert (row.original_count, row.removed_count, row.kept_count) == (5, 2, 3)
    lake.append("lake", "visitors", spark.createDataFrame([(10,)], "id int"))
    runs.run_policy(lake, _policy(), AS_OF + dt.timedelta(days=30))
    assert _ids(lake, "visitors") == [10, 12, 99, None]  # keys take effect once


def test_restoring_a_rule_keeps_other_removals_and_new_rows(spark, scratch):
    lake = _lake(spark, scratch, "t_restore")
    policy = Policy.from_rules([_policy().rules[1], Rule(3, "lake", "clicks", "parquet", filters=("id <> 3",))])
    runs.run_policy(lake, policy, AS_OF)
    lake.append("lake", "clicks", spark.createDataFrame([(5, 1, dt.date(2019, 1, 1))], "id int, visitor int, day date"))
    assert sorted(r.id for r in operations.restore_rule(lake, policy, 3).collect()) == [2, 3, 4, 4, 5]
    with pytest.raises(LookupError):
        operations.restore_rule(lake, policy, 3)  # taken back already


def test_bytes_are_text_only_on_request(spark, scratch):
    rows = spark.createDataFrame([(1, "2020-01-01", "é"), (2, "2026-12-01", "ü€"), (3, None, None)], "id int, day string, name string")
    stored = rows.selectExpr("id", "cast(day AS binary) day", "cast(name AS binary) name")
    policy = Policy.from_rules([Rule(1, "lake", "files", "parquet", expiration_column="day", expiration_days=365)])
    Lake(spark, scratch, {"lake": "t_bytes"}).create_file_table("lake", "files", stored)
    plain = Lake(spark, scratch, {"lake": "t_bytes"})
    assert policy.problems(plain) == {1: ["bad_date_type"]}
    assert operations.retire_and_read(plain, policy, 1).count() == 3
    text = Lake(spark, scratch, {"lake": "t_bytes"}, bytes_as_text=True)
    assert {tuple(r) for r in operations.retire_and_read(text, policy, 1).collect()} == {(2, "2026-12-01", "ü€"), (3, None, None)}
    assert plain.schema("lake", "files")["name"].dataType.simpleString() == "binary"


def test_forecast_adds_up_to_a_run(spark, data_dir):
    found = forecast.policy_removal_forecast(spark, f"{data_dir}/sf0.001")
    sel = forecast.folder_context(spark, f"{data_dir}/sf0.001").selector(as_of=dt.date(2027, 6, 1))
    counts = {r.table_name: r[1] for r in found.where("due_day <= '2027-06-01'").groupBy("table_name").sum("row_count").collect()}
    for table in ("lake.web_events", "lake.visitors"):
        assert counts[table] == sel.flagged(table)[0].where("__lethe_removed").count()


def test_clicks_of_erased_people_are_suppressed(spark, scratch):
    clicks = [(1, "2026-01-01"), (1, "2026-01-02"), (2, "2020-01-01"), (3, "2026-01-05"), (None, "2026-01-05")]
    spark.createDataFrame(clicks, "visitor_id int, ingest_day string").repartition(2).write.parquet(f"{scratch}/web_events.parquet")
    accounts = spark.createDataFrame([(7, " Erasure_Requested", "2026-01-02"), (8, "erasure_requested", "2026-13-01"), (9, "active", None)], "account_id int, status string, erasure_requested_day string")
    visitors = spark.createDataFrame([(1, 7), (2, 8), (3, 9)], "visitor_id int, account_id int")
    found = ingest.suppress_erased_visitors(spark, scratch, accounts, visitors, f"{scratch}/out", max_files=1)
    assert {tuple(r) for r in found.collect()} == {(7, 1, 1), (8, 0, 1)}


def test_certificates_are_refused_under_other_holds(spark, scratch):
    policy = Policy.from_rules([Rule(4, "lake", "accounts", "kudu", filters=("status = 'erasure_requested'",))])
    with pytest.raises(ValueError, match="held: \\[\\]"):
        operations.erasure_certificates(Lake(spark, scratch, {"lake": "t_refused"}), policy, (4,))
