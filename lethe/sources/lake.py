"""Catalog tables of a lake, and the storage actions a retention run needs.

File tables (Parquet or Avro) are never changed in place. A run writes the kept
rows as a new *generation* directory, then repoints the catalog table at it;
readers that already listed the old files keep reading them. Every generation
is a directory of its own, recorded before anything is written to it, so no
rewrite can meet live data; earlier generations stay until a purge. Partitioned
tables get one directory per run holding only the partitions that changed, and
each changed partition is repointed on its own; partitions left empty are
dropped. What undo needs is recorded before the first partition changes.

Keyed tables (a declared primary key, bucketed by it) are changed in place by
deleting keys: the kept rows are written to a folder beside the table, which is
recorded, and then over the table's own location. If that last write is cut
short, the next use of the table for a run repeats it from the folder.

Apart from that, only folders that the same ``Lake`` object made are deleted or overwritten.
What earlier processes or other tools wrote is named to the caller instead.

What lethe knows about a table is kept in table properties:
``lethe.storage``, ``lethe.primary_key``, ``lethe.generations`` (directories
lethe wrote for the table), ``lethe.previous_location`` (undo target) and
``lethe.last_run``.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"
FILE_STORAGE = ("parquet", "avro")

P_STORAGE = "lethe.storage"
P_KEY = "lethe.primary_key"
P_GENERATIONS = "lethe.generations"
P_PREVIOUS = "lethe.previous_location"
P_LAST_RUN = "lethe.last_run"
P_PARTITION_UNDO = "lethe.partition_undo"
P_PARTITION_PENDING = "lethe.partition_undo_pending"
P_PENDING = "lethe.pending_rewrite"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters Spark escapes in partition directory names.
_PATH_ESCAPES = set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value: str) -> str:
    return "".join(f"%{ord(c):02X}" if (c in _PATH_ESCAPES or ord(c) < 0x20) else c for c in value)


def _sql_str(s: str) -> str:
    return "'" + str(s).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_spec(columns: list[str], values: tuple) -> str:
    return "PARTITION (" + ", ".join(f"`{c}`={'NULL' if v is None else _sql_str(v)}" for c, v in zip(columns, values)) + ")"


@dataclass
class TableInfo:
    name: str
    location: str
    provider: str
    partition_columns: list[str]
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def storage(self) -> str:
        if P_STORAGE in self.properties:
            return self.properties[P_STORAGE]
        return "avro" if "avro" in self.provider.lower() else self.provider.lower()

    @property
    def generations(self) -> list[str]:
        return json.loads(self.properties.get(P_GENERATIONS, "[]"))

    @property
    def primary_key(self) -> list[str]:
        v = self.properties.get(P_KEY)
        return [c for c in v.split(",") if c] if v else []


class Lake:
    """Tables of a catalog plus a root folder where lethe writes generations and run state.

    ``databases`` maps the database names used in policies to catalog
    databases (for example to run the same policy against a staging copy);
    the empty name maps to ``default`` unless given. With ``bytes_as_text``,
    binary columns of tables read as text: some engines store text as bytes
    that are not marked as text. Rewrites keep the stored type.
    """

    def __init__(self, spark: SparkSession, root: str, databases: dict[str, str] | None = None, bytes_as_text: bool = False):
        self.spark = spark
        self.root = self.qualify(root.rstrip("/"))
        self.databases = dict(databases or {})
        self.bytes_as_text = bytes_as_text
        self._made: set[str] = set()

    def qualify(self, location: str) -> str:
        """The one full spelling of a location: `/x`, `file:/x` and `file:///x` are the same folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).makeQualified(path).toString()

    # ------------------------------------------------------------------ folders
    def new_folder(self, parent: str, kind: str) -> str:
        """A folder under ``parent`` that never held anything; this object may delete it later."""
        return self.own(f"{parent}/{kind}-{uuid.uuid4().hex[:12]}")

    def own(self, unused: str) -> str:
        """Note that this object makes a folder, which must not exist yet."""
        self._made.add(self.qualify(unused))
        return self.qualify(unused)

    def discard(self, folder: str, below: str = "") -> bool:
        """Delete a folder that this object made, or only ``below`` in it. Any other folder stays."""
        if folder not in self._made:
            return False
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{below}" if below else folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def subfolders(self, folder: str, depth: int) -> list[str]:
        """Paths, relative to ``folder``, of the folders ``depth`` levels below it; none if it does not exist."""
        root = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [root] if fs.exists(root) else []
        for _ in range(depth):
            found = [s.getPath() for path in found for s in fs.listStatus(path) if s.isDirectory()]
        return [path.toString()[len(folder) + 1 :] for path in found if "=" in path.getName()]

    # ------------------------------------------------------------------ names
    def catalog_db(self, database: str) -> str:
        return self.databases.get(database or "", database or "default")

    def qualified(self, database: str, table: str) -> str:
        return f"`{self.catalog_db(database)}`.`{table}`"

    def table_dir(self, database: str, table: str) -> str:
        return f"{self.root}/tables/{self.catalog_db(database)}/{table}"

    def state_dir(self) -> str:
        return f"{self.root}/_lethe"

    # ------------------------------------------------------------------ reading
    def exists(self, database: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.catalog_db(database)}`.`{table}`")

    def read(self, database: str, table: str) -> DataFrame:
        if not self.exists(database, table):
            raise LookupError(f"table {database + '.' if database else ''}{table} does not exist")
        return self._as_read(self.spark.table(self.qualified(database, table)))

    def _as_read(self, stored: DataFrame) -> DataFrame:
        text = {f.name: F.col(f"`{f.name}`").cast("string") for f in stored.schema if self.bytes_as_text and f.dataType == T.BinaryType()}
        return stored.withColumns(text) if text else stored

    def _as_stored(self, database: str, table: str, rows: DataFrame) -> DataFrame:
        """Rows of ``read`` with text as bytes again where the table stores it so."""
        stored = self.spark.table(self.qualified(database, table)).schema
        raw = {f.name: F.col(f"`{f.name}`").cast("binary") for f in stored if f.dataType == T.BinaryType()}
        return rows.withColumns(raw) if raw else rows

    def schema(self, database: str, table: str) -> T.StructType | None:
        return self.read(database, table).schema if self.exists(database, table) else None

    def info(self, database: str, table: str) -> TableInfo:
        q = self.qualified(database, table)
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {q}").collect()
        meta = {r.col_name: r.data_type for r in rows}
        props = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {q}").collect()}
        names = [r.col_name for r in rows]
        parts = []
        if "# Partition Information" in names:  # a heading follows, then the columns, then an empty line
            first = names.index("# Partition Information") + 2
            parts = names[first : names.index("", first)]
        location = meta.get("Location")
        return TableInfo(q, self.qualify(location) if location else None, meta.get("Provider", ""), parts, props)

    def storage(self, database: str, table: str) -> str:
        return self.info(database, table).storage

    def file_count(self, database: str, table: str) -> int:
        return len(self.read(database, table).inputFiles())

    def location_exists(self, location: str, storage: str) -> bool:
        try:
            self.spark.read.format(self.format_name(storage)).load(location).schema
            return True
        except AnalysisException:
            return False

    # ------------------------------------------------------------------ formats
    def format_name(self, storage: str) -> str:
        if storage != "avro":
            return "parquet"
        return avro_format(self.spark)

    def _writer(self, df: DataFrame, storage: str, partition_by: list[str] | None):
        w = df.write.format(self.format_name(storage))
        if storage == "parquet":
            w = w.option("compression", "snappy")
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w

    def _set_props(self, database: str, table: str, props: dict[str, str]) -> None:
        body = ", ".join(f"{_sql_str(k)}={_sql_str(v)}" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(database, table)} SET TBLPROPERTIES ({body})")

    def _unset_props(self, database: str, table: str, keys: list[str]) -> None:
        body = ", ".join(_sql_str(k) for k in keys)
        self.spark.sql(f"ALTER TABLE {self.qualified(database, table)} UNSET TBLPROPERTIES IF EXISTS ({body})")

    # ------------------------------------------------------------------ creating tables
    def create_file_table(
        self,
        database: str,
        table: str,
        df: DataFrame,
        storage: str = "parquet",
        partition_by: list[str] | None = None,
        max_files: int | None = None,
    ) -> str:
        """Save ``df`` as a lethe-managed file table (first generation), replacing any table of that name."""
        loc = self.new_generation(database, table)
        out = df.repartition(max_files) if max_files else df
        self._writer(out, storage, partition_by).save(loc)
        q = self._free_name(database, table)
        # The frame's own types: a partition `01` or `2026-01-01` of a text column stays text.
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        props = {P_STORAGE: storage, P_GENERATIONS: json.dumps([loc])}
        body = ", ".join(f"{_sql_str(k)}={_sql_str(v)}" for k, v in props.items())
        self.spark.sql(
            f"CREATE TABLE {q} ({columns}) USING {self.format_name(storage)} {parts} LOCATION {_sql_str(loc)} "
            f"TBLPROPERTIES ({body})"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")
        return loc

    def _free_name(self, database: str, table: str) -> str:
        """Drop the catalog's entry of that name, if any, and keep its files; returns the qualified name."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.catalog_db(database)}`")
        q = self.qualified(database, table)
        if self.exists(database, table) and self.spark.catalog.getTable(q).tableType == "MANAGED":
            # Dropping a managed table deletes its location, so that must be an unused one.
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_str(self.new_generation(database, table))}")
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        return q

    def save_table(self, database: str, table: str, df: DataFrame, max_files: int) -> str:
        """Overwrite a catalog table with ``df`` in at most ``max_files`` files."""
        return self.create_file_table(database, table, df, "parquet", max_files=max(1, int(max_files)))

    def create_keyed_table(self, database: str, table: str, df: DataFrame, key: list[str], buckets: int = 10) -> str:
        """Save ``df`` as a keyed table: primary key declared, rows hash-bucketed by it.

        Raises when the key repeats, since a keyed table holds one row per key.
        """
        dup = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise ValueError(f"primary key {key} of {table} is not unique")
        loc = self.new_generation(database, table)
        self._free_name(database, table)
        (
            df.repartition(buckets, *key)
            .write.format("parquet")
            .bucketBy(buckets, *key)
            .sortBy(*key)
            .option("path", loc)
            .saveAsTable(f"{self.catalog_db(database)}.{table}")
        )
        self._set_props(database, table, {P_STORAGE: "kudu", P_KEY: ",".join(key)})
        return loc

    # ------------------------------------------------------------------ generations
    def new_generation(self, database: str, table: str) -> str:
        """A folder that never held anything, for the table's next generation."""
        return self.new_folder(self.table_dir(database, table), "gen")

    def write_generation(self, database: str, table: str, rows: DataFrame, keep_file_count: bool = False) -> str:
        """Write kept rows to a new generation, recorded for the table, without touching the live one."""
        info = self.info(database, table)
        if info.storage not in FILE_STORAGE:
            raise ValueError(f"{info.name} is not a file table")
        loc = self.new_generation(database, table)
        self._record_generations(database, table, info, loc)
        out = self._as_stored(database, table, rows)
        if info.partition_columns:
            out = out.hint("rebalance", *info.partition_columns)
        elif keep_file_count:
            out = out.coalesce(max(1, self.file_count(database, table)))
        self._writer(out, info.storage, info.partition_columns or None).save(loc)
        return loc

    def _record_generations(self, database: str, table: str, info: TableInfo, *new: str) -> None:
        """Add the live location, wherever it came from, and new ones to the table's generations."""
        known = [*dict.fromkeys([*info.generations, info.location, *new])]
        self._set_props(database, table, {P_GENERATIONS: json.dumps(known)})

    def publish(self, database: str, table: str, location: str, run_id: str = "", read: DataFrame | None = None) -> str:
        """Point the table at a new generation; record the previous one for undo.

        ``read`` is the :meth:`snapshot` that the new generation was made from. Files that reached the table since then
        are copied to the new generation, both before and after the switch, so that no arriving row is lost.
        """
        info = self.info(database, table)
        known = self._carry_over(database, table, info, location, {*read.inputFiles()}) if read else set()
        self._record_generations(database, table, info, location)
        self._set_props(database, table, {P_PREVIOUS: info.location})
        q = self.qualified(database, table)
        self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_str(location)}")
        if read:
            self._carry_over(database, table, info, location, known)
        self._set_props(database, table, {P_LAST_RUN: run_id})
        self.spark.catalog.refreshTable(q)
        return info.location

    def snapshot(self, database: str, table: str) -> DataFrame:
        """An unpartitioned file table's rows as they are now: later arrivals stay out, whenever it is computed.

        Other tables are read as always.
        """
        info = self.info(database, table) if self.exists(database, table) else None
        if info is None or info.storage not in FILE_STORAGE or info.partition_columns or not info.location:
            return self.read(database, table)
        return self.read_generation(database, table, info.location)

    def _carry_over(self, database: str, table: str, info: TableInfo, location: str, known: set[str]) -> set[str]:
        """Add the rows of live files that are not ``known`` to the generation at ``location``; returns all live files."""
        files = {*self.read_generation(database, table, info.location).inputFiles()}
        if late := [f"{info.location}/{unquote(f.rsplit('/', 1)[1])}" for f in sorted(files - known)]:
            stored = self.spark.table(info.name).schema
            rows = self.spark.read.format(self.format_name(info.storage)).schema(stored).load(late)
            self._writer(rows, info.storage, None).mode("append").save(location)
        return files

    def before_run(self, database: str, table: str, run_id: str) -> DataFrame:
        """An unpartitioned file table's rows as they were before the run that last changed it."""
        info = self.info(database, table)
        previous = info.properties.get(P_PREVIOUS)
        if not previous or info.properties.get(P_LAST_RUN) != run_id or info.partition_columns:
            raise LookupError(f"{info.name} has no generation from before run {run_id}")
        return self.read_generation(database, table, previous)

    def read_generation(self, database: str, table: str, location: str) -> DataFrame:
        """Rows that one of the table's generations stores, with the table's columns."""
        info = self.info(database, table)
        stored = self.spark.table(info.name).schema
        return self._as_read(self.spark.read.format(self.format_name(info.storage)).schema(stored).load(location))

    def append(self, database: str, table: str, rows: DataFrame) -> None:
        """Add rows to a file table, which is created if it does not exist."""
        if self.exists(database, table):
            columns = self.spark.table(self.qualified(database, table)).columns
            self._as_stored(database, table, rows).select(*columns).write.insertInto(f"{self.catalog_db(database)}.{table}")
        else:
            self.create_file_table(database, table, rows)

    def undo(self, database: str, table: str) -> tuple[bool, str | None]:
        """Point the table back at its recorded previous generation. Reads no data rows."""
        info = self.info(database, table)
        if info.storage not in FILE_STORAGE:
            return False, "keyed tables are changed in place and cannot be undone"
        if info.partition_columns:
            return self._undo_partitions(database, table, info)
        prev = info.properties.get(P_PREVIOUS)
        if not prev:
            return False, "no previous generation recorded"
        if not self.location_exists(prev, info.storage):
            return False, f"previous generation {prev} no longer exists"
        q = self.qualified(database, table)
        self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_str(prev)}")
        self._set_props(database, table, {P_PREVIOUS: info.location, P_LAST_RUN: "undo"})
        self.spark.catalog.refreshTable(q)
        return True, None

    def purge(self, database: str, table: str) -> tuple[bool, str | None]:
        """Leave no removed row in any recorded generation; undo is no longer possible.

        The previous generation is overwritten with the live rows and becomes
        the live one; older ones are overwritten with none. Of a partitioned
        table, every copy of a partition but the live one is deleted.

        If copies exist that this object did not make, nothing changes and the
        error names them: delete them by hand, then purge again.
        """
        info = self.info(database, table)
        if info.storage not in FILE_STORAGE:
            return False, "purge applies to file tables"
        if info.partition_columns:
            return self._purge_partitions(database, table, info)
        old = [g for g in info.generations if g != info.location and self.location_exists(g, info.storage)]
        if error := self._made_elsewhere(old):
            return False, error
        self._unset_props(database, table, [P_PREVIOUS])
        if not old:
            return True, None
        previous = info.properties.get(P_PREVIOUS)
        target = previous if previous in old else old[-1]
        live, q = self._as_stored(database, table, self.read(database, table)), self.qualified(database, table)
        for g in old:
            self._writer(live if g == target else live.limit(0), info.storage, None).mode("overwrite").save(g)
        self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_str(target)}")
        self.spark.catalog.refreshTable(q)
        return True, None

    def _made_elsewhere(self, folders: list[str]) -> str | None:
        others = [f for f in folders if f not in self._made]
        return f"not made in this run, delete by hand: {', '.join(others)}" if others else None

    def _purge_partitions(self, database: str, table: str, info: TableInfo) -> tuple[bool, str | None]:
        live = {self.qualify(unquote(d)) for d in {f.rsplit("/", 1)[0] for f in self.read(database, table).inputFiles()}}
        copies = [(g, p) for g in info.generations for p in self.subfolders(g, len(info.partition_columns))]
        old = [(g, p) for g, p in copies if f"{g}/{p}" not in live]
        if error := self._made_elsewhere([*dict.fromkeys(f"{g}/{p}" if g not in self._made else g for g, p in old)]):
            return False, error
        self._unset_props(database, table, [P_PARTITION_UNDO])
        for g, p in old:
            self.discard(g, p)
        return True, None

    def needs_purge(self, database: str, table: str) -> bool:
        """Whether the table was changed since its last purge."""
        info = self.info(database, table)
        return info.storage in FILE_STORAGE and bool(info.properties.get(P_PREVIOUS) or info.properties.get(P_PARTITION_UNDO))

    # ------------------------------------------------------------------ partitioned tables
    def publish_partitions(self, database: str, table: str, loc: str, changed: list[tuple[dict, bool]], run_id: str) -> None:
        """Repoint the ``changed`` partitions at their kept rows in ``loc``, and drop emptied ones.

        ``changed`` lists partitions that lost rows: their spec (column ->
        value as text, or None) and whether rows are left. The old locations
        are recorded first; each partition is then repointed by a statement of
        its own, so a stop in between leaves every partition either as it was
        or as it should be.
        """
        info = self.info(database, table)
        cols = info.partition_columns
        old = self._partition_dirs(database, table, [spec for spec, _ in changed])
        specs = [(tuple(spec[c] for c in cols), left) for spec, left in changed]
        # A run that is finished after a stop adds to its record.
        path = f"{self.state_dir()}/partition_undo/{self.catalog_db(database)}.{table}/{run_id or uuid.uuid4().hex[:12]}"
        self._record_partitions(cols, {k: old.get(k) for k, _ in specs}, path)
        self._set_props(database, table, {P_PARTITION_UNDO: path})
        self._unset_props(database, table, [P_PARTITION_PENDING])
        q = self.qualified(database, table)
        for k, left in specs:
            if left:
                self.spark.sql(f"ALTER TABLE {q} {partition_spec(cols, k)} SET LOCATION {_sql_str(f'{loc}/{self._partition_folder(cols, k)}')}")
        self._drop_partitions(q, cols, [k for k, left in specs if not left])
        self._set_props(database, table, {P_LAST_RUN: run_id})
        self.spark.catalog.refreshTable(q)

    def _partition_dirs(self, database: str, table: str, changed: list[dict]) -> dict[tuple, str]:
        """Current directory of each changed partition, from the table's file listing."""
        cols = self.info(database, table).partition_columns
        df = self.read(database, table)
        if len(cols) == 1:
            values = [s[cols[0]] for s in changed]
            df = df.where(F.col(cols[0]).cast("string").isin([v for v in values if v is not None]) | (F.col(cols[0]).isNull() & F.lit(None in values)))
        out: dict[tuple, str] = {}
        for f in df.inputFiles():
            d = f.rsplit("/", 1)[0]
            parts = d.split("/")[-len(cols):]
            vals = []
            for c, p in zip(cols, parts):
                name, _, v = p.partition("=")
                vals.append(unquote(unquote(v)) if name == c and v != NULL_PARTITION else None)
            out[tuple(vals)] = unquote(d)
        return out

    def _drop_partitions(self, q: str, cols: list[str], specs: list[tuple]) -> None:
        for i in range(0, len(specs), 500):
            body = ", ".join(partition_spec(cols, k) for k in specs[i : i + 500])
            if body:
                self.spark.sql(f"ALTER TABLE {q} DROP IF EXISTS {body}")

    def _add_partitions(self, q: str, cols: list[str], specs: list[tuple[tuple, str]]) -> None:
        for i in range(0, len(specs), 500):
            body = " ".join(
                f"{partition_spec(cols, k)} LOCATION {_sql_str(l)}"
                for k, l in specs[i : i + 500]
            )
            if body:
                self.spark.sql(f"ALTER TABLE {q} ADD IF NOT EXISTS {body}")

    def _record_partitions(self, cols: list[str], locations: dict[tuple, str | None], path: str) -> None:
        """Write down where partitions lie (None: nowhere)."""
        rows = [(json.dumps(dict(zip(cols, k))), location) for k, location in locations.items()]
        self.spark.createDataFrame(rows, "spec string, location string").coalesce(1).write.mode("append").json(path)

    def _undo_partitions(self, database: str, table: str, info: TableInfo) -> tuple[bool, str | None]:
        """Point partitions back at the folders recorded for undo, and record the present ones, so that the next undo redoes.

        Nothing changes unless all these folders exist. An undo that stopped part-way is finished first, and only that.
        """
        q, cols = self.qualified(database, table), info.partition_columns
        pending = json.loads(info.properties.get(P_PARTITION_PENDING, "null"))
        path = pending[0] if pending else info.properties.get(P_PARTITION_UNDO)
        if not path:
            return False, "no previous generation recorded"
        rows = self.spark.read.schema("spec string, location string").json(path).collect()
        target = {tuple(json.loads(r.spec)[c] for c in cols): r.location for r in rows}
        for location in filter(None, target.values()):
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(location)
            if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
                return False, f"previous partition location {location} no longer exists"
        if not pending:
            present = self._partition_dirs(database, table, [dict(zip(cols, k)) for k in target])
            pending = [path, self.new_folder(f"{self.state_dir()}/partition_undo/{self.catalog_db(database)}.{table}", "undone")]
            self._record_partitions(cols, {k: present.get(k) for k in target}, pending[1])
            self._set_props(database, table, {P_PARTITION_PENDING: json.dumps(pending)})
        listed = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {q}").collect()}
        for k in [k for k, location in target.items() if location and self._partition_folder(cols, k) in listed]:
            self.spark.sql(f"ALTER TABLE {q} {partition_spec(cols, k)} SET LOCATION {_sql_str(target[k])}")
        self._add_partitions(q, cols, [(k, location) for k, location in target.items() if location and self._partition_folder(cols, k) not in listed])
        self._drop_partitions(q, cols, [k for k, location in target.items() if not location])
        self._set_props(database, table, {P_PARTITION_UNDO: pending[1], P_LAST_RUN: "undo"})
        self._unset_props(database, table, [P_PARTITION_PENDING])
        self.spark.catalog.refreshTable(q)
        return True, None

    @staticmethod
    def _partition_folder(cols: list[str], values: tuple) -> str:
        return "/".join(f"{c}={NULL_PARTITION if v is None else escape_partition_value(v)}" for c, v in zip(cols, values))

    # ------------------------------------------------------------------ keyed tables
    def delete_by_key(self, database: str, table: str, keys: DataFrame, run_id: str = "") -> tuple[int, int]:
        """Delete rows whose primary key is in ``keys``, in place (location unchanged).

        Returns (rows before, rows after).
        """
        if self.merges(database, table):
            return self.merge_delete(database, table, keys, run_id)
        folder, before, after = self.write_kept_keys(database, table, keys)
        self.publish_kept_keys(database, table, folder, run_id)
        return before, after

    def merges(self, database: str, table: str) -> bool:
        """Whether the table's catalog deletes single rows, so that no rewrite is needed."""
        return self.info(database, table).provider.lower() not in _FILE_PROVIDERS

    def _primary_key(self, database: str, table: str) -> list[str]:
        info = self.info(database, table)
        if not info.primary_key:
            raise ValueError(f"{info.name} has no declared primary key")
        return info.primary_key

    def write_kept_keys(self, database: str, table: str, keys: DataFrame) -> tuple[str, int, int]:
        """Write the rows a delete by key leaves to a folder of their own: (folder, rows before, rows after)."""
        pk = self._primary_key(database, table)
        before, after = Observation("before"), Observation("after")
        current = self.read(database, table).observe(before, F.count(F.lit(1)).alias("n"))
        kept = current.join(keys.select(*pk).distinct(), pk, "left_anti").select(*current.columns)
        folder = self.new_folder(f"{self.state_dir()}/pending", f"{self.catalog_db(database)}.{table}")
        self._as_stored(database, table, kept).observe(after, F.count(F.lit(1)).alias("n")).write.parquet(folder)
        return folder, int(before.get["n"]), int(after.get["n"])

    def publish_kept_keys(self, database: str, table: str, folder: str, run_id: str = "") -> None:
        """Replace a keyed table's rows by those in ``folder``; ``recover`` finishes this after a stop."""
        self._set_props(database, table, {P_PENDING: json.dumps([folder, run_id])})
        self.recover(database, table)

    def recover(self, database: str, table: str) -> bool:
        """Finish what stopped part-way: a keyed table's recorded rewrite, or a partitioned table's undo."""
        properties = self.info(database, table).properties
        if P_PARTITION_PENDING in properties:
            return self.undo(database, table)[0]
        pending = properties.get(P_PENDING)
        if not pending:
            return False
        folder, run_id = json.loads(pending)
        self.spark.read.parquet(folder).write.insertInto(f"{self.catalog_db(database)}.{table}", overwrite=True)
        self._set_props(database, table, {P_LAST_RUN: run_id})
        self._unset_props(database, table, [P_PENDING])
        self.spark.catalog.refreshTable(self.qualified(database, table))
        self.discard(folder)
        return True

    def merge_delete(self, database: str, table: str, keys: DataFrame, run_id: str = "") -> tuple[int, int]:
        """Row-level delete for catalogs whose tables support ``MERGE`` (for example Delta or Iceberg)."""
        pk = self._primary_key(database, table)
        q = self.qualified(database, table)
        view = f"lethe_delete_keys_{uuid.uuid4().hex[:8]}"
        keys.select(*pk).distinct().createOrReplaceTempView(view)
        try:
            before = self.read(database, table).count()
            on = " AND ".join(f"t.`{c}` = k.`{c}`" for c in pk)
            self.spark.sql(f"MERGE INTO {q} t USING {view} k ON {on} WHEN MATCHED THEN DELETE")
            self.spark.catalog.refreshTable(q)
            after = self.read(database, table).count()
        finally:
            self.spark.catalog.dropTempView(view)
        self._set_props(database, table, {P_LAST_RUN: run_id})
        return before, after


# Providers of plain file tables, which do not support row-level deletes.
_FILE_PROVIDERS = ("parquet", "avro", AVRO_CLASS.lower(), "orc", "csv", "json", "text")

_AVRO: dict[int, str] = {}


def avro_format(spark: SparkSession) -> str:
    """Name under which this session reads and writes Avro (short name if registered)."""
    key = id(spark.sparkContext)
    if key not in _AVRO:
        try:
            spark.createDataFrame([], "a int").write.format("avro").mode("overwrite")
            spark.read.format("avro").schema("a int").load([])
            _AVRO[key] = "avro"
        except Exception:
            _AVRO[key] = AVRO_CLASS
    return _AVRO[key]
