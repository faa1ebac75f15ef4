"""Load-test table generation jobs.

The generated fact, dimension and sub-dimension tables stand in for the click
stream, visitors and visitor traits; the source tables' values do not enter
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.operators import generate as G
from lethe.sources.lake import Lake

# Most files written per table: fact, dimension, sub-dimension.
MAX_FILES = (50, 25, 25)


def generate_fact(spark: SparkSession, tables_dir: str, n: int = 100_001, payload_bytes: int = 16, seed: int = 7) -> DataFrame:
    """Summary of a generated fact table of exactly ``n`` rows."""
    fact = G.generate_fact(spark, G.TableSpec(n, payload_bytes, seed, 0))
    return G.summarize(fact).drop("linked_count")


def generate_child(
    spark: SparkSession, tables_dir: str, parent_n: int = 20_000, n: int = 2_000, payload_bytes: int = 8, seed: int = 5
) -> DataFrame:
    """Summary of a child table linked to a generated parent."""
    parent_spec = G.TableSpec(parent_n, payload_bytes, seed, 0)
    parent = G.generate_fact(spark, parent_spec)
    child = G.generate_child(spark, parent_spec, G.TableSpec(n, payload_bytes, seed, 1))
    s = G.summarize(child, parent)
    join_rows = child.join(parent.select("dimension_id"), child["id"] == parent["dimension_id"]).agg(
        F.count(F.lit(1)).alias("join_rows")
    )
    return s.crossJoin(join_rows).select(
        "row_count", "linked_count", "join_rows", "distinct_dimension_ids", "dates"
    )


def top_up_child(
    spark: SparkSession, tables_dir: str, parent_n: int = 5_000, n: int = 8_000, payload_bytes: int = 8, seed: int = 3
) -> DataFrame:
    """A child wanting more rows than its parent has keys: linked plus unlinked rows."""
    parent_spec = G.TableSpec(parent_n, payload_bytes, seed, 0)
    parent = G.generate_fact(spark, parent_spec)
    child = G.generate_child(spark, parent_spec, G.TableSpec(n, payload_bytes, seed, 1))
    s = G.summarize(child, parent)
    return s.select(
        "row_count",
        "linked_count",
        (F.col("row_count") - F.col("linked_count")).alias("unlinked_rows"),
        "distinct_ids",
    ).toDF("total_rows", "linked_rows", "unlinked_rows", "distinct_ids")


def generate_hierarchy(
    lake: Lake,
    database: str,
    names: tuple[str, str, str],
    counts: tuple[int, int, int],
    payload_bytes: int = 16,
    seed: int = 7,
) -> DataFrame:
    """Generate fact, dimension and sub-dimension tables, save them, and summarise each."""
    spark = lake.spark
    specs = [G.TableSpec(c, payload_bytes, seed, lvl) for lvl, c in enumerate(counts)]
    fact = G.generate_fact(spark, specs[0])
    dim = G.generate_child(spark, specs[0], specs[1])
    sub = G.generate_child(spark, specs[1], specs[2])
    for name, df, files in zip(names, (fact, dim, sub), MAX_FILES):
        lake.save_table(database, name, df, files)
    saved = [lake.read(database, n) for n in names]
    labels = ("fact", "dimension", "subdimension")
    out = None
    for i, (label, df) in enumerate(zip(labels, saved)):
        s = G.summarize(df, saved[i - 1] if i else None).select(
            F.lit(label).alias("table_name"),
            "row_count",
            "linked_count",
            "distinct_ids",
            "min_payload_len",
            "max_payload_len",
            "dates",
        )
        out = s if out is None else out.unionByName(s)
    return out
