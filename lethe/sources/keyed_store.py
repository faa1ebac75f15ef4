"""Keyed tables outside the catalog, reached by storage format and connection options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class KeyedStore:
    """One table: a data source's format and options, the primary key, and the options that make an append a delete by key.

    Connectors for row stores take such a write. The one for Kudu, for example, has format `kudu`, the options
    `kudu.master` and `kudu.table`, and deletes with `kudu.operation` set to `delete`.
    """

    format: str
    options: Mapping[str, str]
    key: tuple[str, ...]
    delete_options: Mapping[str, str] = field(default_factory=lambda: {"operation": "delete"})

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with these keys, in place."""
        keys.select(*self.key).write.format(self.format).options(**{**self.options, **self.delete_options}).mode("append").save()


class KeyedStores:
    """A table source for policies: each table name with its store. Databases are ignored."""

    def __init__(self, spark: SparkSession, stores: Mapping[str, KeyedStore]):
        self.spark, self.stores = spark, dict(stores)

    def read(self, database: str, table: str) -> DataFrame:
        if table not in self.stores:
            raise LookupError(f"no store is given for table {table}")
        return self.stores[table].read(self.spark)

    def exists(self, database: str, table: str) -> bool:
        return self.schema(database, table) is not None

    def schema(self, database: str, table: str) -> T.StructType | None:
        try:
            return self.read(database, table).schema
        except (LookupError, PySparkException):
            return None

    def problems(self) -> list[str]:
        """Why tables can't be reached or lack their key, if any; reads no rows."""
        found = []
        for table, store in self.stores.items():
            try:
                columns = store.read(self.spark).columns
            except PySparkException as error:
                found.append(f"{table}: {str(error).strip().splitlines()[-1]}")
                continue
            if not store.key or {*store.key} - {*columns}:
                found.append(f"{table}: key {', '.join(store.key) or '(none)'} is not among its columns")
        return found
