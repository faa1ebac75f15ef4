"""Read raw tables from a folder holding one Parquet dataset per table.

A landing folder lays tables out as ``<folder>/<table>.parquet`` (a file or a
directory of part files). The database part of a policy's table name is
ignored here: the folder is the namespace.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class FolderTables:
    """Tables stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame | None] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _load(self, table: str) -> DataFrame | None:
        if table not in self._frames:
            try:
                self._frames[table] = self.spark.read.parquet(self.path(table))
            except AnalysisException:
                self._frames[table] = None
        return self._frames[table]

    def read(self, database: str, table: str) -> DataFrame:
        df = self._load(table)
        if df is None:
            raise LookupError(f"table {table} not found under {self.folder}")
        return df

    def table(self, table: str) -> DataFrame:
        return self.read("", table)

    def schema(self, database: str, table: str) -> T.StructType | None:
        df = self._load(table)
        return None if df is None else df.schema

    def exists(self, database: str, table: str) -> bool:
        return self._load(table) is not None
