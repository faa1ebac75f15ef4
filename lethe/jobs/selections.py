"""Jobs that show which rows single rules select or keep.

Each reads the rule's parameters from the policy table, so the same job runs
unchanged when a rule's column, period or predicates change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.jobs.common import folder_context
from lethe.operators import select as sel
from lethe.operators.cascade import pairs, semi_join_keys


def expired_by_age(spark: SparkSession, tables_dir: str, rule_id: int = 1, as_of=REPORT_DATE) -> DataFrame:
    """Rows of a dated rule's table past retention (click stream after 730 days by default)."""
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    df = ctx.source.read(r.database, r.table)
    return sel.expired_by_age(df, r.expiration_column, r.expiration_days, as_of, r.date_format)


def retained_by_age(
    spark: SparkSession, tables_dir: str, rule_id: int = 1, as_of=REPORT_DATE, strict: bool = False
) -> DataFrame:
    """Rows a dated rule keeps, boundary-day and undated rows included."""
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    df = ctx.source.read(r.database, r.table)
    return sel.retained_by_age(df, r.expiration_column, r.expiration_days, as_of, r.date_format, strict=strict)


def retained_by_age_strict(spark: SparkSession, tables_dir: str, rule_id: int = 21, as_of=REPORT_DATE) -> DataFrame:
    """Rows kept under the original tool's strict rule (inactive visitors by default)."""
    return retained_by_age(spark, tables_dir, rule_id, as_of, strict=True)


def expired_by_predicates(spark: SparkSession, tables_dir: str, rule_id: int = 14) -> DataFrame:
    """Rows matching any SQL predicate of a predicate rule."""
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    return sel.expired_by_predicates(ctx.source.read(r.database, r.table), r.filters)


def retained_by_predicates(
    spark: SparkSession, tables_dir: str, rule_id: int = 14, strict: bool = False
) -> DataFrame:
    """Rows no predicate of the rule positively matches."""
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    return sel.retained_by_predicates(ctx.source.read(r.database, r.table), r.filters, strict=strict)


def retained_by_predicates_strict(spark: SparkSession, tables_dir: str, rule_id: int = 14) -> DataFrame:
    """Rows kept when a null predicate also removes the row (original tool's rule)."""
    return retained_by_predicates(spark, tables_dir, rule_id, strict=True)


def removed_rows_distinct(spark: SparkSession, tables_dir: str, rule_id: int = 14) -> DataFrame:
    """Distinct rows a predicate rule removes.

    Identical rows are either all selected or all kept by a deterministic
    predicate, so the table-minus-kept difference equals the distinct
    selected rows; deduplicating only the selected rows shuffles far less
    than a set difference over the whole table.
    """
    return sel.distinct_rows(expired_by_predicates(spark, tables_dir, rule_id))


def expired_keys(
    spark: SparkSession, tables_dir: str, rule_id: int = 4, primary_key: tuple[str, ...] = ("account_id",)
) -> DataFrame:
    """Primary keys of the rows a rule selects on a keyed table."""
    ctx = folder_context(spark, tables_dir)
    return sel.expired_keys(ctx.selector(holds=False).selected(rule_id), primary_key)


def cascade_expired(spark: SparkSession, tables_dir: str, rule_id: int = 2, as_of=REPORT_DATE) -> DataFrame:
    """Child rows linked to at least one row its parent rule selects."""
    ctx = folder_context(spark, tables_dir)
    return ctx.selector(as_of, holds=False).selected(rule_id)


def cascade_retained(spark: SparkSession, tables_dir: str, rule_id: int = 2, as_of=REPORT_DATE) -> DataFrame:
    """Child rows linked to no selected parent row; orphans and null keys stay."""
    ctx = folder_context(spark, tables_dir)
    s = ctx.selector(as_of, holds=False)
    r = s.rule(rule_id)
    return semi_join_keys(
        s.frame(rule_id), s.keys(rule_id), pairs(r.join_parent, r.join_self), tag=f"r{rule_id}", how="left_anti"
    )


def cascade_composite_key(spark: SparkSession, tables_dir: str, rule_id: int = 3, as_of=REPORT_DATE) -> DataFrame:
    """Cascade over a link of several column pairs (traits of expired visitors)."""
    return cascade_expired(spark, tables_dir, rule_id, as_of)


def shared_dimension_conflicts(
    spark: SparkSession, tables_dir: str, rule_id: int = 2, as_of=REPORT_DATE
) -> DataFrame:
    """Dimension rows removed by the cascade although linked facts are still kept.

    One row per removed dimension row with the number of its facts the parent
    rule keeps. Kept facts are counted per key with partial aggregation, so a
    hot key is combined on the map side before the shuffle.
    """
    ctx = folder_context(spark, tables_dir)
    s = ctx.selector(as_of, holds=False)
    child = s.rule(rule_id)
    parent = s.rule(child.parent_rule_id)
    facts = s.frame(parent.rule_id)
    kept = sel.retained_by_age(facts, parent.expiration_column, parent.expiration_days, as_of, parent.date_format)
    on = pairs(child.join_parent, child.join_self)
    live = (
        kept.where(F.col(on[0][0]).isNotNull())
        .groupBy(*[F.col(p).alias(c) for p, c in on])
        .agg(F.count(F.lit(1)).alias("live_event_count"))
    )
    removed = s.selected(rule_id).select(*[c for _, c in on])
    return removed.join(live, [c for _, c in on], "inner").select(*[c for _, c in on], "live_event_count")


def take_parent_keys(
    spark: SparkSession, tables_dir: str, table: str = "visitors", key: str = "account_id", n: int = 1000
) -> DataFrame:
    """The ``n`` smallest non-null values of a parent's foreign key, repeats included.

    A top-k: each task keeps its own ``n`` smallest and only those are merged.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")
    return df.select(key).where(F.col(key).isNotNull()).orderBy(key).limit(n)


def cascade_tree(spark: SparkSession, tables_dir: str, root_rule_id: int = 4, as_of=REPORT_DATE) -> DataFrame:
    """Carry a root's selection down its whole tree; counts per rule.

    One aggregate per rule over its table: rows selected by the rule (from its
    parent rule's own selection, recursively) and rows kept. Holds are ignored.
    """
    ctx = folder_context(spark, tables_dir)
    s = ctx.selector(as_of, holds=False)
    tree = [r for r in ctx.valid if ctx.policy.root_of(r) == root_rule_id]
    frames = []
    for rid in tree:
        df, flag = s.flag(rid, s.frame(rid))
        r = s.rule(rid)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("expired_count")).select(
                F.lit(rid).cast("bigint").alias("rule_id"),
                F.lit(r.table).alias("table_name"),
                F.lit(ctx.policy.depth(rid)).cast("int").alias("depth"),
                F.col("expired_count"),
                (F.col("n") - F.col("expired_count")).alias("retained_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
