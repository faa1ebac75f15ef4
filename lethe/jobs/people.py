"""How many people mixes of rules affect, from small stored summaries.

A summary is a theta sketch of the people a rule affects. Sketches of any rules can be united, intersected and
subtracted later, so questions about changes of the policy need no further scan of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.jobs.common import folder_context, union_all
from lethe.plans.selection import Selector
from lethe.sources.workspace import new_folder

#: Binary logarithm of a sketch's size: estimates err by about 0.8 %, and a summary takes 128 KB at most.
SIZE = 14


def summarise(selector: Selector, person: str, path: str) -> None:
    """Store a summary for every rule on a table that has the column `person`: rule_id and people (binary).

    One scan of each table serves all of its rules. Null persons are left out.
    """
    found, spark = [], selector.frame(selector.rule_ids[0]).sparkSession
    for table, rules in selector.tables().items():
        if person not in selector.frame(rules[0]).columns:
            continue
        rows = selector.frame(rules[0])
        for rid in rules:
            rows, flag = selector.flag(rid, rows)
            rows = rows.withColumn(f"affected {rid}", F.when(flag, F.col(person)))
        sketches = rows.agg(*[F.theta_sketch_agg(f"affected {rid}", SIZE).alias(f"people {rid}") for rid in rules])
        listed = F.array(*[F.struct(F.lit(rid).cast("bigint").alias("rule_id"), F.col(f"people {rid}").alias("people")) for rid in rules])
        found.append(sketches.select(F.inline(listed)))
    union_all(found, spark.createDataFrame([], "rule_id bigint, people binary")).write.parquet(path)


def affected(summaries: DataFrame, any_of: list[int], but_not: list[int] = ()) -> float:
    """About how many people at least one of the rules affects and none of the others."""
    some, others = (summaries.where(F.col("rule_id").isin([*rules])).agg(F.theta_union_agg("people", SIZE).alias(name)) for rules, name in ((any_of, "some"), (but_not, "others")))
    return float(some.join(others).select(F.theta_sketch_estimate(F.theta_difference("some", "others"))).first()[0])


def pairs(summaries: DataFrame) -> DataFrame:
    """For every two rules: people that either affects, that both affect and that only the first affects."""
    a, b = summaries.toDF("rule_a", "a"), summaries.toDF("rule_b", "b")
    mixes = {"either": F.theta_union("a", "b", SIZE), "both": F.theta_intersection("a", "b"), "only_a": F.theta_difference("a", "b")}
    both = a.join(b, F.col("rule_a") < F.col("rule_b"))  # one row for each rule on either side
    return both.select("rule_a", "rule_b", *[F.theta_sketch_estimate(mix).cast("double").alias(f"{name}_estimate") for name, mix in mixes.items()])


def people_affected_by_rule_mix(spark: SparkSession, tables_dir: str, as_of=REPORT_DATE) -> DataFrame:
    """For every two valid rules on tables with visitors, how many visitors they affect together; holds are ignored."""
    path = new_folder(spark, "people-by-rule")
    summarise(folder_context(spark, tables_dir).selector(as_of, holds=False), "visitor_id", path)
    return pairs(spark.read.parquet(path))
