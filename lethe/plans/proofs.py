"""Proofs that a retention run lost and altered no row, and that its tables are still as it left them.

A digest of a set of rows is the sum of two hashes of every row, so it does not depend on their order or files, and the
digests of removed and kept rows add up to the original one. A table has one for each of its PARTS parts; a row's part
follows from its first column. Digests are small and outlive the generations they describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.operators.select import comparable
from lethe.sources.lake import Lake

PARTS = 64
SUMS = ["row_count", "first_sum", "second_sum"]
SCHEMA = "run_id string, table_name string, kind string, part int, row_count bigint, first_sum decimal(38,0), second_sum decimal(38,0)"
#: Null fields and microseconds count too.
WHOLE = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def digests(rows: DataFrame) -> DataFrame:
    """part, row_count and two sums of hashes, for every part that has rows."""
    plain, _ = comparable(rows)
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in plain.columns]), WHOLE)
    part = F.pmod(F.xxhash64(F.col(f"`{plain.columns[0]}`")), F.lit(PARTS)).cast("int").alias("part")
    hashed = plain.select(part, text.alias("text")).select("part", F.xxhash64(F.lit(1), "text").alias("a"), F.xxhash64(F.lit(2), "text").alias("b"))
    return hashed.groupBy("part").agg(F.count("*").alias("row_count"), *[F.sum(F.col(c).cast("decimal(20,0)")).cast("decimal(38,0)").alias(name) for c, name in (("a", "first_sum"), ("b", "second_sum"))])


def _path(lake: Lake) -> str:
    return f"{lake.state_dir()}/proofs"


def record(lake: Lake, run_id: str, table_name: str, kind: str, rows: DataFrame) -> None:
    """Store the digests of a table's original, removed or kept rows in a run."""
    named = digests(rows).select(F.lit(run_id).alias("run_id"), F.lit(table_name).alias("table_name"), F.lit(kind).alias("kind"), "part", *SUMS)
    named.coalesce(1).write.mode("append").parquet(_path(lake))


def check(lake: Lake, run_id: str, tables: dict[str, tuple[str, str]], changed: set[str]) -> DataFrame:
    """What the run's proofs say of each table: counts, complete, intact and `altered_parts`.

    ``tables`` maps reported names to database and table; ``changed`` are those whose selected rows the run did remove.
    Complete: removed and kept rows are exactly the original ones. Intact: the table still holds exactly the kept ones.
    """
    spark = lake.spark
    # A run that was finished after a stop may have recorded a table twice.
    stored = spark.read.schema(SCHEMA).parquet(_path(lake)).where(F.col("run_id") == run_id).drop("run_id").distinct()
    stored = stored.where((F.col("kind") != "removed") | F.col("table_name").isin([*changed]))
    present = [digests(lake.read(*name)).select(F.lit(table).alias("table_name"), F.lit("present").alias("kind"), "part", *SUMS) for table, name in tables.items()]
    for rows in present:
        stored = stored.union(rows)
    sums = {k: [F.sum(F.when(F.col("kind") == k, F.col(c)).otherwise(0)) for c in SUMS] for k in ("original", "removed", "kept", "present")}
    counts = [sums[k][0].alias(f"{k}_count") for k in ("original", "removed", "kept")]
    whole = F.array(*[o == r + k for o, r, k in zip(sums["original"], sums["removed"], sums["kept"])])
    same = F.array(*[p == k for p, k in zip(sums["present"], sums["kept"])])
    parts = stored.groupBy("table_name", "part").agg(*counts, F.forall(whole, lambda x: x).alias("complete"), F.forall(same, lambda x: x).alias("intact"))
    found = parts.groupBy("table_name").agg(
        *[F.sum(f"{k}_count").alias(f"{k}_count") for k in ("original", "removed", "kept")],
        F.bool_and("complete").alias("complete"),
        F.bool_and("intact").alias("intact"),
        F.sort_array(F.collect_list(F.when(~F.col("intact"), F.col("part")))).alias("altered_parts"),
    )
    named = spark.createDataFrame([(t,) for t in tables], "table_name string").join(found, "table_name", "left")  # empty tables have no parts
    return named.fillna(0).fillna(True).withColumn("altered_parts", F.coalesce("altered_parts", F.array().cast("array<int>")))
