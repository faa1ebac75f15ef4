"""Rewrites that must not lose rows, whatever the paths, partitions and stops. All rows are made up."""

import datetime as dt
from pathlib import Path

import pytest

from lethe.jobs import lake_jobs
from lethe.plans import runs
from lethe.plans.policy import Policy, Rule
from lethe.sources.lake import Lake
from lethe.streaming import ingest

AS_OF = dt.date(2027, 1, 1)
CLICKS = [(1, dt.date(2020, 1, 1)), (2, dt.date(2025, 1, 1)), (3, dt.date(2026, 12, 1)), (4, None)]


def _ids(lake, table):
    return sorted(r.id for r in lake.read("lake", table).select("id").collect())


def _dated(days=365):
    return Policy.from_rules([Rule(1, "lake", "clicks", "parquet", expiration_column="day", expiration_days=days)])


def test_every_spelling_of_the_root_keeps_the_rows(spark, scratch):
    databases = {"lake": "t_root"}
    Lake(spark, scratch, databases).create_file_table("lake", "clicks", spark.createDataFrame(CLICKS, "id int, day date"))
    left = {"": [2, 3, 4], "file:": [3, 4], "file://": [4]}
    for (prefix, expected), days in zip(left.items(), (2000, 365, 10)):
        lake = Lake(spark, prefix + scratch, databases)
        runs.run_policy(lake, _dated(days), AS_OF)
        assert _ids(lake, "clicks") == expected


def test_partitions_keep_their_text(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_part"})
    rows = [(1, "old", "01"), (2, "new", "01"), (3, "old", None), (4, "new", None), (5, "old", "2026-01-01"), (6, "new", "a b/c=d"), (7, "old", "a b/c=d")]
    lake.create_file_table("lake", "events", spark.createDataFrame(rows, "id int, kind string, part string"), partition_by=["part"])
    assert lake.schema("lake", "events")["part"].dataType.simpleString() == "string"
    policy = Policy.from_rules([Rule(1, "lake", "events", "parquet", filters=("kind = 'old'",))])
    runs.run_policy(lake, policy, AS_OF)
    assert {(r.id, r.part) for r in lake.read("lake", "events").collect()} == {(2, "01"), (4, None), (6, "a b/c=d")}
    runs.undo_last_run(lake, policy)
    assert {(r.id, r.kind, r.part) for r in lake.read("lake", "events").collect()} == {*rows}
    runs.run_policy(lake, Policy.from_rules([Rule(1, "lake", "events", "parquet", filters=("id > 0",))]), AS_OF)
    assert _ids(lake, "events") == []


def test_purge_after_an_idle_run_leaves_no_removed_row(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_purge"})
    first = lake.create_file_table("lake", "clicks", spark.createDataFrame(CLICKS, "id int, day date"))
    removed = lake_jobs.removed_rows(lake, _dated())
    runs.run_policy(lake, _dated(), AS_OF)
    assert lake_jobs.stored_again(lake, "lake", "clicks", removed["lake.clicks"]).count() == 2
    runs.run_policy(lake, _dated(), AS_OF)  # finds nothing new
    [row] = lake_jobs.purge_previous_generation(lake, _dated(), removed).collect()
    assert (row.live_count, row.removed_rows_stored) == (2, 0)
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [3, 4]
    assert _ids(lake, "clicks") == [3, 4] and not lake.undo("lake", "clicks")[0]


def test_purge_names_folders_made_elsewhere_and_leaves_them(spark, scratch):
    lake = Lake(spark, f"{scratch}/root", {"lake": "t_foreign"})
    spark.sql("CREATE DATABASE IF NOT EXISTS t_foreign")
    spark.createDataFrame(CLICKS, "id int, day date").write.option("path", f"{scratch}/elsewhere").saveAsTable("t_foreign.clicks")
    removed = lake_jobs.removed_rows(lake, _dated())
    runs.run_policy(lake, _dated(), AS_OF)
    [(_, live, ok, error)] = runs.purge_last_run(lake, _dated())
    assert (live, ok) == (2, False) and f"{scratch}/elsewhere" in error
    [row] = lake_jobs.purge_previous_generation(lake, _dated(), removed).collect()
    assert (row.live_count, row.removed_rows_stored) == (2, 2)
    assert spark.read.parquet(f"{scratch}/elsewhere").count() == 4


def test_purge_deletes_old_copies_of_partitions(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_purge_parts"})
    rows = [(1, "a:b"), (2, "a:b"), (3, "a:b"), (1, None), (1, "gone"), (9, "whole")]
    first = lake.create_file_table("lake", "events", spark.createDataFrame(rows, "id int, part string"), partition_by=["part"])
    for last in (1, 2):
        policy = Policy.from_rules([Rule(1, "lake", "events", "parquet", filters=(f"id <= {last}",))])
        runs.run_policy(lake, policy, AS_OF)
    other = Lake(spark, scratch, {"lake": "t_purge_parts"})  # as a later process would be
    assert other.purge("lake", "events")[0] is False
    assert spark.read.parquet(first).count() == 6
    assert runs.purge_last_run(lake, policy) == [("lake.events", 2, True, None)]
    assert {(r.id, r.part) for r in lake.read("lake", "events").collect()} == {(3, "a:b"), (9, "whole")}
    stored = [r.id for g in lake.info("lake", "events").generations for r in lake.read_generation("lake", "events", g).collect()]
    assert sorted(stored) == [3, 9]
    assert not lake.undo("lake", "events")[0]


def test_saving_over_a_managed_table_keeps_its_files(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_managed"})
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_managed LOCATION '{scratch}/warehouse'")
    clicks = spark.createDataFrame(CLICKS, "id int, day date")
    clicks.write.saveAsTable("t_managed.clicks")
    lake.save_table("lake", "clicks", clicks.where("id = 1"), 3)
    assert _ids(lake, "clicks") == [1]
    assert spark.read.parquet(f"{scratch}/warehouse/clicks").count() == 4


def test_rewrites_keep_text_stored_as_bytes(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_bytes"}, bytes_as_text=True)
    lake.create_file_table("lake", "files", spark.createDataFrame([(1, b"x"), (2, b"y")], "id int, name binary"))
    runs.run_policy(lake, Policy.from_rules([Rule(1, "lake", "files", "parquet", filters=("name = 'x'",))]), AS_OF)
    assert spark.read.parquet(lake.info("lake", "files").location).schema["name"].dataType.simpleString() == "binary"
    assert [r.name for r in lake.read("lake", "files").collect()] == ["y"]


def test_deletes_by_key_leave_no_copy_behind(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_copies"})
    lake.create_keyed_table("lake", "accounts", spark.createDataFrame([(i,) for i in range(9)], "id int"), ["id"])
    assert lake.delete_by_key("lake", "accounts", spark.createDataFrame([(1,), (2,)], "id int")) == (9, 7)
    assert _ids(lake, "accounts") == [0, 3, 4, 5, 6, 7, 8]
    assert not any((Path(scratch) / "_lethe/pending").iterdir())


def test_one_bad_rule_leaves_other_trees_alone(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch, {"lake": "t_isolated"})
    for name in ("clicks", "bad", "full"):
        lake.create_file_table("lake", name, spark.createDataFrame(CLICKS, "id int, day date"))
    policy = Policy.from_rules([
        Rule(1, "lake", "clicks", "parquet", expiration_column="day", expiration_days=365),
        Rule(2, "lake", "bad", "parquet", filters=("no_such_column = 1",)),
        Rule(3, "lake", "full", "parquet", filters=("id = 1",)),
    ])
    write = Lake.write_generation

    def fails(self, database, table, *rest, **more):
        if table == "full":
            raise OSError("disk full")
        return write(self, database, table, *rest, **more)

    monkeypatch.setattr(Lake, "write_generation", fails)
    result = runs.run_policy(lake, policy, AS_OF, rule_status=True)
    assert result.rule_status[2][0] == "failed" and result.by_table()["lake.full"].status == "failed"
    assert (_ids(lake, "clicks"), _ids(lake, "bad"), _ids(lake, "full")) == ([3, 4], [1, 2, 3, 4], [1, 2, 3, 4])
    monkeypatch.undo()
    runs.run_policy(lake, policy, AS_OF)
    assert _ids(lake, "full") == [2, 3, 4]


def test_a_stopped_delete_by_key_is_finished_later(spark, scratch, monkeypatch):
    lake = Lake(spark, scratch, {"lake": "t_keyed"})
    lake.create_keyed_table("lake", "accounts", spark.createDataFrame([(i,) for i in range(9)], "id int"), ["id"])

    def stops(self, database, table):
        self.spark.createDataFrame([], "id int").write.insertInto("t_keyed.accounts", overwrite=True)  # the overwrite had begun
        raise KeyboardInterrupt

    monkeypatch.setattr(Lake, "recover", stops)
    with pytest.raises(KeyboardInterrupt):
        lake.delete_by_key("lake", "accounts", spark.createDataFrame([(1,), (2,)], "id int"), "run")
    monkeypatch.undo()
    runs.run_policy(lake, Policy.from_rules([Rule(1, "lake", "accounts", "kudu", filters=("id = 3",))]), AS_OF)
    assert _ids(lake, "accounts") == [0, 4, 5, 6, 7, 8]


def test_parent_cycles_are_problems(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_cycle"})
    lake.create_file_table("lake", "clicks", spark.createDataFrame(CLICKS, "id int, day date"))
    rules = [Rule(i, "lake", "clicks", "parquet", 3 - i, ("id",), ("id",)) for i in (1, 2)]
    assert all("parent_cycle" in found for found in Policy.from_rules(rules).problems(lake).values())


def test_streams_read_files_and_folders(spark, scratch):
    rows = spark.createDataFrame([(1, 1_600_000_000_000, "2023-01-01"), (2, 1_700_000_000_000, "2023-11-15")], "visitor_id bigint, event_time_ms bigint, ingest_day string")
    rows.repartition(2).write.parquet(f"{scratch}/in/web_events.parquet")
    _, counts = ingest.drop_expired_arrivals(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r.ingest_day, r.dropped_count) for r in ingest.arrivals_per_day(spark, counts).collect()} == {("2023-01-01", 1), ("2023-11-15", 0)}


def test_undo_of_partitions_is_whole_or_nothing(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "undo_partitions"})
    rows = [(i, p) for p in ("2026-01-01", "a/b", "c", None) for i in range(4)]
    lake.create_file_table("lake", "events", spark.createDataFrame(rows, "id int, part string"), partition_by=["part"])
    policy = Policy.from_rules([Rule(1, "lake", "events", "parquet", filters=("id < 2 OR part = 'c'",))])
    runs.run_policy(lake, policy, "2026-01-01")
    read = lambda: sorted(map(str, lake.read("lake", "events").collect()))
    retired = read()
    assert len(retired) == 6

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    add, lake._add_partitions = lake._add_partitions, stop
    with pytest.raises(Stopped):  # the changed partitions are back, the emptied one is not
        lake.undo("lake", "events")
    assert len(read()) == 12
    lake._add_partitions = add
    assert lake.undo("lake", "events") == (True, None) and len(read()) == 16  # finished, not reversed
    assert lake.undo("lake", "events")[0] and read() == retired
    assert lake.undo("lake", "events")[0] and len(read()) == 16
    folder = lake.info("lake", "events").properties["lethe.partition_undo"]
    gone = next(r.location for r in spark.read.json(folder).collect() if r.location)
    Path(gone.removeprefix("file:")).rename(f"{scratch}/moved")
    done, error = lake.undo("lake", "events")
    assert not done and "no longer exists" in error and len(read()) == 16


def test_proofs_find_one_altered_row(spark, scratch):
    lake = Lake(spark, scratch, {"lake": "t_proofs"})
    rows = [(i % 50, None if i % 3 else "", {"a": i % 2, "b": None}, dt.date(2020 + i % 7, 1, 1)) for i in range(200)]
    frame = spark.createDataFrame(rows, "id int, note string, props map<string, int>, day date")
    lake.create_file_table("lake", "clicks", frame)
    lake.create_keyed_table("lake", "people", spark.createDataFrame([(i, "x") for i in range(9)], "id int, name string"), ["id"])
    lake.create_file_table("lake", "empty", frame.limit(0))
    empty = Rule(3, "lake", "empty", "parquet", expiration_column="day", expiration_days=365)
    policy = Policy.from_rules([*_dated().rules.values(), Rule(2, "lake", "people", "kudu", filters=("id < 4",)), empty])
    runs.run_policy(lake, policy, AS_OF, prove=True)
    proof = lambda: {r.table_name: tuple(r)[1:] for r in runs.check_last_run(lake, policy).collect()}
    gone = sum(r[3] < dt.date(2026, 1, 1) for r in rows)
    expected = {"lake.clicks": (200, gone, 200 - gone, True, True, []), "lake.people": (9, 4, 5, True, True, []), "lake.empty": (0, 0, 0, True, True, [])}
    assert proof() == expected
    runs.purge_last_run(lake, policy)
    assert proof() == expected
    left = lake.read("lake", "clicks").collect()
    for name, changed, intact in (("anew", left[::-1], True), ("altered", [(left[0].id, "" if left[0].note is None else None, *left[0][2:]), *left[1:]], False)):
        spark.createDataFrame(changed, frame.schema).repartition(3).write.parquet(f"{scratch}/{name}")
        spark.sql(f"ALTER TABLE t_proofs.clicks SET LOCATION '{scratch}/{name}'")
        spark.catalog.refreshTable("t_proofs.clicks")
        found = proof()["lake.clicks"]
        assert found[3:5] == (True, intact) and len(found[5]) == (not intact)


class BusyLake(Lake):
    """A lake whose clicks keep arriving: some after a run has written what it keeps, some while it publishes."""

    arrivals = ()

    def arrive(self):
        if self.arrivals:
            row, *self.arrivals = self.arrivals
            self.append("lake", "clicks", self.spark.createDataFrame([row], "id int, day date"))

    def write_generation(self, *args, **more):
        location = super().write_generation(*args, **more)
        self.arrive()
        return location

    def _record_generations(self, *args):
        super()._record_generations(*args)
        self.arrive()


def test_rows_that_arrive_during_a_run_stay(spark, scratch):
    lake = BusyLake(spark, scratch, {"lake": "t_busy"})
    lake.create_file_table("lake", "clicks", spark.createDataFrame(CLICKS, "id int, day date"))
    lake.arrivals = [(10 + i, dt.date(2020, 1, 1)) for i in range(3)]
    result = runs.run_policy(lake, _dated(), AS_OF)
    assert lake.arrivals == [] and _ids(lake, "clicks") == [3, 4, 10, 11, 12]
    runs.undo_last_run(lake, _dated())
    assert _ids(lake, "clicks") == [1, 2, 3, 4, 10, 11, 12]
