"""Keyed tables outside the catalog: the data source itself, and retention over linked stores. All rows are made up."""

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from lethe.jobs import keyed_stores
from lethe.plans.policy import Policy, Rule
from lethe.sources.keyed_folder import Folder, KeyedFolder, Writer
from lethe.sources.keyed_store import KeyedStore, KeyedStores

SCHEMA = "id bigint, part string, at timestamp, day date, tags array<string>, more struct<x: int, y: string>, props map<string, int>"


@pytest.fixture()
def source(spark):
    spark.dataSource.register(KeyedFolder)
    return spark


def row(i, part="a", tag="t"):
    return i, part, dt.datetime(2026, 1, 1, i % 24), dt.date(2026, 1, 1), [tag, None], (i, None), {"k": i}


def save(rows, path, key, **options):
    rows.write.format("keyed_folder").options(path=path, key=key, **options).mode("append").save()


def load(spark, path):
    return spark.read.format("keyed_folder").option("path", path).load()


def test_rows_are_replaced_and_deleted_by_key(source, scratch):
    path = f"{scratch}/t"
    save(source.createDataFrame([row(i, p) for i in range(50) for p in "ab"], SCHEMA), path, "id,part", buckets=3)
    save(source.createDataFrame([(i, "a") for i in range(0, 50, 2)] + [(999, "z")], "id bigint, part string"), path, "id,part", operation="delete")
    save(source.createDataFrame([row(0, "a", "back"), row(1, "b", "new")], SCHEMA), path, "id,part")
    found = {(r.id, r.part): r for r in load(source, path).collect()}
    assert {*found} == {(i, p) for i in range(50) for p in "ab" if p == "b" or i % 2} | {(0, "a")}
    assert found[0, "a"].tags[0] == "back" and found[1, "b"].tags[0] == "new" and found[3, "b"].tags[0] == "t"
    assert tuple(found[3, "b"]) == (3, "b", *row(3)[2:5], found[3, "b"].more, {"k": 3}) and tuple(found[3, "b"].more) == (3, None)


def test_an_aborted_write_leaves_nothing(source, scratch):
    path = f"{scratch}/t"
    save(source.range(10), path, "id")
    folder = Folder(path)
    writer = Writer(path, ["id"], "delete", folder.table(), False)
    message = writer.write(iter([pa.record_batch({"id": pa.array(range(5), pa.int64())})]))
    assert message.files and load(source, path).count() == 10
    writer.abort([message, None])
    assert load(source, path).count() == 10 and not any(folder.names(f.rsplit("/", 1)[0]) for f in message.files)
    with pytest.raises(PySparkException):
        save(source.createDataFrame([(None,), (1,)], "id bigint"), path, "id", operation="delete")
    assert load(source, path).count() == 10 and len(folder.names("_commits")) == 1


def stores(source, scratch, **changed):
    """Three linked tables; `changed` replaces a table's store."""
    rows = {
        "accounts": (source.createDataFrame([(1, " ERASURE_requested "), (2, "active"), (3, None)], "account_id bigint, status string"), "account_id"),
        "visitors": (source.createDataFrame([(10, 1, "s"), (11, 2, "s"), (12, None, "s"), (13, 1, None)], "visitor_id bigint, account_id bigint, site_code string"), "visitor_id"),
        "visitor_traits": (source.createDataFrame([("a", 10, "s"), ("b", 10, "S"), ("c", 11, "s"), ("d", 13, None), ("e", None, "s")], "trait_id string, visitor_id bigint, site_code string"), "trait_id"),
    }
    for table, (frame, key) in rows.items():
        save(frame, f"{scratch}/{table}", key)
    return KeyedStores(source, {t: KeyedStore("keyed_folder", {"path": f"{scratch}/{t}", "key": key}, (key,)) for t, (_, key) in rows.items()} | changed)


def test_erasure_follows_links_down_three_levels(source, scratch):
    linked = stores(source, scratch)
    left = {("accounts", "2"), ("accounts", "3"), ("visitors", "11"), ("visitors", "12"), *(("visitor_traits", t) for t in "bcde")}
    assert {tuple(r) for r in keyed_stores.erase_requested(linked).collect()} == left
    assert {tuple(r) for r in keyed_stores.erase_requested(linked).collect()} == left


@pytest.mark.parametrize("options, key", [({"key": "account_id"}, "account_id"), ({"path": "/nowhere", "key": "account_id"}, "account_id"), (None, "no_such_column"), (None, "")])
def test_errors_come_before_any_delete(source, scratch, options, key):
    options = options or {"path": f"{scratch}/accounts", "key": "account_id"}
    linked = stores(source, scratch, accounts=KeyedStore("keyed_folder", options, tuple(filter(None, [key]))))
    with pytest.raises(ValueError, match="accounts"):
        keyed_stores.erase_requested(linked)
    assert [linked.read("", t).count() for t in ("visitors", "visitor_traits")] == [4, 5]


def test_held_tables_and_their_children_stay(source, scratch):
    linked = stores(source, scratch)
    rules = keyed_stores.ERASURE.rules
    held = Policy.from_rules([rules[1], Rule(**{**rules[2].__dict__, "hold_active": True}), rules[3]])
    keyed_stores.retire(linked, held)
    assert [linked.read("", t).count() for t in linked.stores] == [2, 4, 5]
