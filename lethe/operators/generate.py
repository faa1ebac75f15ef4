"""Distributed generation of linked load-test tables of exact sizes.

Rows come from ``spark.range``, so every executor generates its own slice and
nothing is built on the driver. Keys are MD5 digests of (kind, seed, level,
row index) shaped like UUIDs: the same seed gives the same table, and keys of
different kinds or levels never collide in practice. A child's linked ids
are its parent's ``dimension_id`` values recomputed from the parent's seed and
level, so linking needs neither a shuffle nor a global limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Expiration dates a generated fact row may carry, each with equal chance.
FACT_DATES = ("2016-12-25", "2017-12-25", "2018-12-25")
# Deliberately invalid placeholder date of linked child rows.
LINKED_DATE = "2222-22-22"
COLUMNS = ["id", "payload", "dimension_id", "expiration_date"]


@dataclass(frozen=True)
class TableSpec:
    """Parameters of a generated table; enough to recompute any of its keys."""

    n: int
    payload_bytes: int
    seed: int
    level: int = 0


def uuid_key(kind: str, seed: int, level: int, idx: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(kind), F.lit(str(seed)), F.lit(str(level)), idx.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def payload(seed: int, level: int, idx: Column, nbytes: int) -> Column:
    """Exactly ``nbytes`` hexadecimal characters derived from the row."""
    if nbytes <= 0:
        return F.lit("")
    h = F.sha2(F.concat_ws(":", F.lit("payload"), F.lit(str(seed)), F.lit(str(level)), idx.cast("string")), 256)
    return F.substring(F.repeat(h, nbytes // 64 + 1), 1, nbytes)


def fact_date(seed: int, level: int, idx: Column) -> Column:
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), idx), F.lit(len(FACT_DATES))) + 1
    return F.element_at(F.array(*[F.lit(d) for d in FACT_DATES]), pick.cast("int"))


def _fact_rows(idx_frame: DataFrame, spec: TableSpec) -> DataFrame:
    i = F.col("id")
    return idx_frame.select(
        uuid_key("id", spec.seed, spec.level, i).alias("id"),
        payload(spec.seed, spec.level, i, spec.payload_bytes).alias("payload"),
        uuid_key("dim", spec.seed, spec.level, i).alias("dimension_id"),
        fact_date(spec.seed, spec.level, i).alias("expiration_date"),
    )


def generate_fact(spark: SparkSession, spec: TableSpec, num_partitions: int | None = None) -> DataFrame:
    """``spec.n`` fact rows: fresh unique ids and dimension ids, payload, one of three dates."""
    return _fact_rows(spark.range(0, spec.n, 1, num_partitions), spec)


def generate_child(
    spark: SparkSession, parent: TableSpec, spec: TableSpec, num_partitions: int | None = None
) -> DataFrame:
    """A child of ``parent``: ``min(n, parent.n)`` rows take distinct parent dimension ids as
    their id (dated ``LINKED_DATE``), the rest are unlinked fact-like rows."""
    linked_n = min(spec.n, parent.n)
    i = F.col("id")
    linked = spark.range(0, linked_n, 1, num_partitions).select(
        uuid_key("dim", parent.seed, parent.level, i).alias("id"),
        payload(spec.seed, spec.level, i, spec.payload_bytes).alias("payload"),
        uuid_key("dim", spec.seed, spec.level, i).alias("dimension_id"),
        F.lit(LINKED_DATE).alias("expiration_date"),
    )
    return top_up_child(spark, linked, spec, linked_n, num_partitions)


def top_up_child(
    spark: SparkSession, linked: DataFrame, spec: TableSpec, linked_n: int, num_partitions: int | None = None
) -> DataFrame:
    """Append ``spec.n - linked_n`` unlinked fact-like rows to reach exactly ``spec.n``."""
    if spec.n <= linked_n:
        return linked
    extra = _fact_rows(spark.range(linked_n, spec.n, 1, num_partitions), spec)
    return linked.unionByName(extra)


def summarize(table: DataFrame, parent: DataFrame | None = None) -> DataFrame:
    """Row count, linked rows, distinct keys, payload lengths and dates of a generated table."""
    if parent is not None:
        marks = parent.select(F.col("dimension_id").alias("__pid")).distinct().withColumn("__linked", F.lit(True))
        table = table.join(marks, table["id"] == marks["__pid"], "left")
        linked = F.count_if(F.col("__linked").isNotNull())
    else:
        linked = F.lit(0).cast("bigint")
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        linked.alias("linked_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("dimension_id").alias("distinct_dimension_ids"),
        F.min(F.length("payload")).alias("min_payload_len"),
        F.max(F.length("payload")).alias("max_payload_len"),
        F.array_sort(F.collect_set("expiration_date")).alias("dates"),
    )
