"""A keyed table in a shared folder, as a Spark data source: rows are written and deleted by key, in atomic commits.

    spark.dataSource.register(KeyedFolder)
    rows.write.format("keyed_folder").options(path=path, key="account_id").mode("append").save()
    keys.write.format("keyed_folder").options(path=path, key="account_id", operation="delete").mode("append").save()
    spark.read.format("keyed_folder").options(path=path).load()

Every write is one commit. Its tasks write their rows, or the keys to delete, into files for each bucket of the key; nobody
sees them before the commit's marker exists, and a write that fails has none. A reader takes one task for each bucket,
goes from the newest commit to the oldest and skips keys that a newer commit has named, so a row also replaces an earlier
one with its key. Keys are never null; one write names a key once. Only one write may commit at a time.

Options: `path` (any file system that pyarrow opens); for writing also `key` (columns, comma-separated), `operation`
(`upsert`, the default, or `delete`) and, for a new table, `buckets` (16).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

TABLE, COMMITS = "_table.json", "_commits"


class Folder:
    """The files of one table."""

    def __init__(self, uri: str):
        self.files, self.root = fs.FileSystem.from_uri(uri)

    def table(self) -> dict | None:
        """The table's schema, key and buckets; None if there is no table."""
        if self.files.get_file_info(f"{self.root}/{TABLE}").type == fs.FileType.NotFound:
            return None
        with self.files.open_input_stream(f"{self.root}/{TABLE}") as file:
            return json.loads(file.read())

    def names(self, folder: str) -> list[str]:
        found = self.files.get_file_info(fs.FileSelector(f"{self.root}/{folder}", allow_not_found=True))
        return sorted(f.base_name for f in found)

    def put(self, name: str, content: str) -> None:
        self.files.create_dir(f"{self.root}/{name}".rsplit("/", 1)[0], recursive=True)
        with self.files.open_output_stream(f"{self.root}/{name}") as file:
            file.write(content.encode())


def bucket_of(keys: pa.Table, buckets: int):
    """Each row's bucket, from its key alone."""
    import pandas as pd

    if any(column.null_count for column in keys.columns):
        raise ValueError(f"a key of {keys.column_names} is null")
    return pd.util.hash_pandas_object(keys.to_pandas(), index=False, categorize=False).to_numpy() % buckets


@dataclass
class Bucket(InputPartition):
    number: int
    commits: list[str]

    def __init__(self, number: int, commits: list[str]):
        super().__init__(number)
        self.number, self.commits = number, commits


class Reader(DataSourceReader):
    def __init__(self, uri: str, table: dict):
        self.uri, self.known = uri, table

    def partitions(self) -> list[Bucket]:
        commits = Folder(self.uri).names(COMMITS)
        return [Bucket(i, commits) for i in range(self.known["buckets"])]

    def read(self, partition: Bucket) -> Iterator[pa.RecordBatch]:
        folder, key, newer = Folder(self.uri), self.known["key"], None
        for commit in reversed(partition.commits):
            _, operation, name = commit.split("-")
            place = f"data/{name}/{partition.number}"
            named = [newer] if newer else []
            for file in folder.names(place):
                rows = pq.read_table(f"{folder.root}/{place}/{file}", filesystem=folder.files)
                keys = rows.select(key)
                named.append(keys)
                if operation == "upsert":
                    if newer:
                        left = keys.append_column("a row", pa.array(range(len(keys)))).join(newer, key, join_type="left anti")
                        rows = rows.take(left["a row"].sort())
                    yield from rows.to_batches()
            newer = pa.concat_tables(named) if named else None


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class Writer(DataSourceArrowWriter):
    def __init__(self, uri: str, key: list[str], operation: str, table: dict, fresh: bool):
        self.uri, self.key, self.operation, self.known, self.fresh = uri, key, operation, table, fresh
        self.name = uuid.uuid4().hex

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        folder, task, files = Folder(self.uri), uuid.uuid4().hex, []
        for i, batch in enumerate(iterator):
            rows = pa.Table.from_batches([batch])
            buckets = bucket_of(rows.select(self.key), self.known["buckets"])
            for bucket in sorted({*buckets.tolist()}):
                place = f"data/{self.name}/{bucket}"
                folder.files.create_dir(f"{folder.root}/{place}", recursive=True)
                files.append(f"{place}/{task}-{i}.parquet")
                pq.write_table(rows.filter(pa.array(buckets == bucket)), f"{folder.root}/{files[-1]}", filesystem=folder.files)
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        folder = Folder(self.uri)
        if self.fresh:
            folder.put(TABLE, json.dumps(self.known))
        last = max((int(c.split("-")[0]) for c in folder.names(COMMITS)), default=0)
        folder.put(f"{COMMITS}/{last + 1:012}-{self.operation}-{self.name}", "")

    def abort(self, messages: list[Written | None]) -> None:
        folder = Folder(self.uri)
        for file in (f for message in messages if message for f in message.files):
            folder.files.delete_file(f"{folder.root}/{file}")


class KeyedFolder(DataSource):
    @classmethod
    def name(cls) -> str:
        return "keyed_folder"

    def option(self, name: str) -> str:
        if not self.options.get(name):
            raise ValueError(f"option {name} is missing")
        return self.options[name]

    def table(self) -> dict:
        if not (table := Folder(self.option("path")).table()):
            raise ValueError(f"there is no keyed table at {self.options['path']}")
        return table

    def schema(self) -> StructType:
        return StructType.fromJson(self.table()["schema"])

    def reader(self, schema: StructType) -> Reader:
        return Reader(self.option("path"), self.table())

    def writer(self, schema: StructType, overwrite: bool) -> Writer:
        uri, key, operation = self.option("path"), self.option("key").split(","), self.options.get("operation", "upsert")
        if operation not in ("upsert", "delete") or overwrite:
            raise ValueError("only appends are supported, with operation upsert or delete")
        known = Folder(uri).table()
        fresh = known is None and operation == "upsert"
        table = {"schema": schema.jsonValue(), "key": key, "buckets": int(self.options.get("buckets", 16))} if fresh else self.table()
        if table["key"] != key or {*key} - {*schema.names}:
            raise ValueError(f"the key of the table is {table['key']}, not {key}")
        return Writer(uri, key, operation, table, fresh)
