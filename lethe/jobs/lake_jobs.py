"""Retention jobs that change a lake's tables, and the reports they return.

Each function takes a :class:`Lake` and a :class:`Policy`; the policy's
database names are resolved through the lake's database mapping.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lethe.jobs import REPORT_DATE
from lethe.operators.select import comparable
from lethe.plans import runs
from lethe.plans.policy import Policy
from lethe.plans.selection import REMOVED, Selector
from lethe.sources.lake import Lake

RETIRE_COLUMNS = ["table_name", "status", "original_count", "new_count", "records_removed"]


def retire_policy(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Apply every valid rule, publish new contents, report per table."""
    return runs.run_policy(lake, policy, as_of).frame(lake.spark).select(*RETIRE_COLUMNS)


def dry_run_policy(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Per table, what a run would remove; nothing is written but the audit rows."""
    return runs.run_policy(lake, policy, as_of, dry_run=True).frame(lake.spark).select(*RETIRE_COLUMNS)


def retire_isolating_failures(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Retire every valid tree; one status row per rule, failures as error rows."""
    result = runs.run_policy(lake, policy, as_of, rule_status=True)
    rows = [(rid, st, err) for rid, (st, err) in sorted(result.rule_status.items())]
    return lake.spark.createDataFrame(rows, "rule_id bigint, status string, error string")


def undo_policy(lake: Lake, policy: Policy) -> DataFrame:
    """Undo the last retire run of the policy; status and row count per table."""
    rows = runs.undo_last_run(lake, policy)
    return lake.spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def stored_again(lake: Lake, database: str, table: str, removed: DataFrame) -> DataFrame:
    """Rows of ``removed`` that any recorded generation of the table still stores, once for every copy."""
    info = lake.info(database, table)
    stored = [
        lake.read_generation(database, table, g).select(*removed.columns)
        for g in info.generations
        if lake.location_exists(g, info.storage)
    ]
    gone, _ = comparable(removed)
    lost = gone.distinct().select(*[F.col(c).alias(f"lost {c}") for c in gone.columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"lost {c}")) for c in gone.columns])
    copies, _ = comparable(reduce(DataFrame.unionByName, stored, removed.limit(0)))
    return copies.join(lost, same, "left_semi")


def purge_previous_generation(lake: Lake, policy: Policy, removed: dict[str, DataFrame]) -> DataFrame:
    """Purge the last run's file tables and check no stored generation holds removed rows.

    ``removed`` maps table names to the rows the run removed (as selected
    before the run); they are looked up in every recorded generation.
    """
    out = []
    by_name = {policy.rules[r].table_name: policy.rules[r] for r in policy.rules}
    for table, live_count, _, _ in runs.purge_last_run(lake, policy):
        rule = by_name[table]
        stored = stored_again(lake, rule.database, rule.table, removed[table]).count() if table in removed else 0
        out.append((table, live_count, stored))
    return lake.spark.createDataFrame(out, "table_name string, live_count bigint, removed_rows_stored bigint")


def purge_partitions(lake: Lake, policy: Policy, rule_id: int = 1, dates=("2026-07-01", REPORT_DATE)) -> DataFrame:
    """Retire a partitioned table at each date, then purge it once.

    One row per partition that lost rows: how many, how many are live, and how
    many removed ones any stored copy still holds.
    """
    rule, sub = policy.rules[rule_id], policy.subset([rule_id])
    lost = []
    for as_of in dates:
        lost.append(removed_rows(lake, sub, as_of)[rule.table_name])
        runs.run_policy(lake, sub, as_of)
    runs.purge_last_run(lake, sub)
    removed = reduce(DataFrame.unionByName, lost)
    parts = lake.info(rule.database, rule.table).partition_columns

    def per_part(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias(name))
        return counts.select(F.struct(*parts).alias("part"), name)

    live = per_part(lake.read(rule.database, rule.table), "live_count")
    stored = per_part(stored_again(lake, rule.database, rule.table, removed), "removed_rows_stored")
    counts = per_part(removed, "removed_count").join(live, "part", "left").join(stored, "part", "left")
    return counts.fillna(0).select("part.*", "removed_count", "live_count", "removed_rows_stored")


def removed_rows(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> dict[str, DataFrame]:
    """Rows each table would lose, as of now (checkpointed so later runs cannot change them)."""
    problems = policy.problems(lake)
    sel = Selector(lake, policy, policy.valid_ids(problems), as_of, holds=True)
    out = {}
    for table in sel.tables():
        if table in sel.protected_tables():
            continue
        flagged, cols = sel.flagged(table)
        out[table] = flagged.where(F.col(REMOVED)).select(*cols).checkpoint()
    return out


def retire_with_hold(lake: Lake, policy: Policy, rule_ids=(13, 21, 22), as_of=REPORT_DATE) -> DataFrame:
    """Retire a sub-policy in which a held mention protects a table whose parent is retired."""
    result = runs.run_policy(lake, policy.subset(rule_ids), as_of)
    return result.frame(lake.spark).select("table_name", "status", "original_count", "new_count")


def orphans_after_retire(lake: Lake, policy: Policy, rule_ids=(13, 21, 22), as_of=REPORT_DATE) -> DataFrame:
    """After a run with a held child: child rows whose parent row is gone, and why.

    The child and parent tables and the link column come from the child rule
    of ``rule_ids``; cause is 'retired' when the parent row existed before the
    run and 'dangling' when it never existed.
    """
    sub = policy.subset(rule_ids)
    child = next(r for r in sub.rules.values() if r.kind == "child")
    parent = sub.rules[child.parent_rule_id]
    pkey, ckey = child.join_parent[0], child.join_self[0]
    before = lake.read(parent.database, parent.table).select(F.col(pkey).alias("__k")).distinct().checkpoint()
    runs.run_policy(lake, sub, as_of)
    after = lake.read(parent.database, parent.table).select(F.col(pkey).alias("__k")).distinct()
    rows = lake.read(child.database, child.table)
    row_key = rows.columns[0]
    orphans = rows.select(row_key, ckey).join(after, F.col(ckey) == F.col("__k"), "left_anti")
    existed = before.withColumn("__existed", F.lit(True))
    return orphans.join(existed, F.col(ckey) == F.col("__k"), "left").select(
        row_key,
        ckey,
        F.when(F.col("__existed"), F.lit("retired")).otherwise(F.lit("dangling")).alias("cause"),
    )


def retention_audit_report(lake: Lake, policy: Policy, as_of=REPORT_DATE) -> DataFrame:
    """Dry run then retire; the audit table's rows for both runs."""
    dry = runs.run_policy(lake, policy, as_of, dry_run=True)
    real = runs.run_policy(lake, policy, as_of)
    audit = runs.read_audit(lake).where(F.col("run_id").isin(dry.run_id, real.run_id))
    return audit.where(F.col("status") != "failed").select(
        F.col("run_kind"),
        "table_name",
        "status",
        "records_removed",
        "original_count",
        "new_count",
        "original_location",
        F.when(
            (F.col("run_kind") == "retire") & (F.col("status") == "retired"), F.col("new_location")
        ).alias("new_location"),
        "error",
    )


def _pre_run_counts(lake: Lake, policy: Policy, rule_ids, as_of, extra=None):
    """One aggregate over a table before a run: rows, rows per rule, any rule, and extras."""
    sub = policy.subset(rule_ids)
    sel = Selector(lake, sub, sorted(rule_ids), as_of, holds=True)
    (table,) = sel.tables()
    flagged, _ = sel.flagged(table)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(F.col(REMOVED)).alias("removed")]
    aggs += [F.count_if(F.col(f"__lethe_rule_{r}")).alias(f"r{r}") for r in sorted(rule_ids)]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return flagged.agg(*aggs).first()


def erase_requested_accounts(lake: Lake, policy: Policy, rule_ids=(4, 5, 6, 7, 8), as_of=REPORT_DATE) -> DataFrame:
    """Right-to-erasure run over the account tree; held tables keep every row."""
    result = runs.run_policy(lake, policy.subset(rule_ids), as_of)
    rows = []
    for t in result.tables:
        rows.append((t.table_name, t.status, t.original_count, t.original_count - t.new_count, t.new_count))
    return lake.spark.createDataFrame(
        rows, "table_name string, status string, original_count bigint, removed_count bigint, kept_count bigint"
    )


def erasure_policy(lake: Lake, email_suffix: str, database: str = "lake") -> Policy:
    """Policy erasing accounts whose e-mail ends with ``email_suffix`` and everything linked."""
    from lethe.plans.policy import Rule

    suffix = email_suffix.lower().replace("'", "''")

    def storage(table):
        return lake.storage(database, table)

    pred = f"endswith(lower(trim(email)), '{suffix}')"
    rules = [
        Rule(1, database, "accounts", storage("accounts"), filters=(pred,)),
        Rule(2, database, "purchases", storage("purchases"), 1, ("account_id",), ("account_id",)),
        Rule(3, database, "support_tickets", storage("support_tickets"), 1, ("account_id",), ("account_id",)),
        Rule(4, database, "visitors", storage("visitors"), 1, ("account_id",), ("account_id",)),
        Rule(5, database, "web_events", storage("web_events"), 4, ("visitor_id",), ("visitor_id",)),
    ]
    return Policy.from_rules(rules)


def erase_subjects_by_email(lake: Lake, email_suffix: str = "@mail.test", as_of=REPORT_DATE) -> DataFrame:
    """Erase data subjects by e-mail pattern and everything linked to their accounts."""
    result = runs.run_policy(lake, erasure_policy(lake, email_suffix), as_of)
    rows = [
        (t.table_name.split(".")[-1], t.original_count - t.new_count, t.new_count) for t in result.tables
    ]
    return lake.spark.createDataFrame(rows, "table_name string, removed_count bigint, kept_count bigint")


def retire_tree_counts(lake: Lake, policy: Policy, rule_ids=(1, 2, 3), as_of=REPORT_DATE) -> DataFrame:
    """Retire a tree; rows before, removed and kept per table."""
    result = runs.run_policy(lake, policy.subset(rule_ids), as_of)
    rows = [(t.table_name, t.original_count, t.original_count - t.new_count, t.new_count) for t in result.tables]
    return lake.spark.createDataFrame(
        rows, "table_name string, original_count bigint, expired_count bigint, retained_count bigint"
    )


def retire_purchases_by_age(lake: Lake, policy: Policy, rule_id: int = 9, as_of=REPORT_DATE) -> DataFrame:
    """Retire a keyed table by a date column; no write when nothing is old enough."""
    r = policy.rules[rule_id]
    c = _pre_run_counts(lake, policy, [rule_id], as_of, {"nulls": F.count_if(F.col(r.expiration_column).isNull())})
    runs.run_policy(lake, policy.subset([rule_id]), as_of)
    return lake.spark.createDataFrame(
        [(c.removed, c.n - c.removed, c.nulls, c.removed > 0)],
        "expired_count bigint, kept_count bigint, null_date_count bigint, has_expired boolean",
    )


def retire_tickets_by_opened(lake: Lake, policy: Policy, rule_id: int = 10, as_of=REPORT_DATE) -> DataFrame:
    """Retire an Avro table dated by text; undecodable rows are kept and counted."""
    from lethe.functions.dates import DateColumn

    r = policy.rules[rule_id]
    schema = lake.schema(r.database, r.table)
    day = DateColumn.of(schema, r.expiration_column, r.date_format).day()
    c = _pre_run_counts(lake, policy, [rule_id], as_of, {"undecodable": F.count_if(day.isNull())})
    runs.run_policy(lake, policy.subset([rule_id]), as_of)
    return lake.spark.createDataFrame(
        [(c.removed, c.n - c.removed, c.undecodable)],
        "expired_count bigint, kept_count bigint, undecodable_count bigint",
    )


def retire_file_manifests(lake: Lake, policy: Policy, rule_ids=(11, 12), as_of=REPORT_DATE) -> DataFrame:
    """Two dated rules on one table; the table is written once with their union."""
    a, b = rule_ids
    c = _pre_run_counts(lake, policy, list(rule_ids), as_of)
    runs.run_policy(lake, policy.subset(rule_ids), as_of)
    return lake.spark.createDataFrame(
        [(c.n, c[f"r{a}"], c[f"r{b}"], c.removed, c.n - c.removed)],
        "original_count bigint, by_written_day bigint, by_export_epoch bigint, removed_count bigint, "
        "kept_count bigint",
    )


def delete_by_key(lake: Lake, policy: Policy, rule_id: int = 15, as_of=REPORT_DATE) -> DataFrame:
    """Delete selected rows of a keyed table in place by primary key; the table after."""
    runs.run_policy(lake, policy.subset([rule_id]), as_of)
    r = policy.rules[rule_id]
    return lake.read(r.database, r.table).select("account_id", "status")


def partitioned_rows_per_partition(lake: Lake, policy: Policy, rule_id: int = 1, as_of=REPORT_DATE) -> DataFrame:
    """Retire a partitioned table; kept rows per remaining partition."""
    runs.run_policy(lake, policy.subset([rule_id]), as_of)
    r = policy.rules[rule_id]
    info = lake.info(r.database, r.table)
    return lake.read(r.database, r.table).groupBy(*info.partition_columns).agg(F.count(F.lit(1)).alias("row_count"))


def undo_and_redo_partitions(lake: Lake, policy: Policy, rule_id: int = 1, as_of=REPORT_DATE) -> DataFrame:
    """Retire a table partitioned by day, undo that and undo the undo; rows per partition before and after each step."""
    r = policy.rules[rule_id]
    [day] = lake.info(r.database, r.table).partition_columns

    def counted(name: str) -> DataFrame:
        return lake.read(r.database, r.table).groupBy(day).agg(F.count(F.lit(1)).alias(name)).checkpoint()

    steps = [counted("original_count")]
    runs.run_policy(lake, policy.subset([rule_id]), as_of)
    steps.append(counted("retired_count"))
    for name in ("undone_count", "redone_count"):
        done, error = lake.undo(r.database, r.table)
        if not done:
            raise RuntimeError(error)
        steps.append(counted(name))
    return reduce(lambda found, step: found.join(step, day, "left"), steps).fillna(0)


def _kept_rows(lake: Lake, policy: Policy, rule_id: int, as_of) -> DataFrame:
    sel = Selector(lake, policy.subset([rule_id]), [rule_id], as_of, holds=False)
    flagged, cols = sel.flagged(policy.rules[rule_id].table_name)
    return flagged.where(~F.col(REMOVED)).select(*cols)


def rewrite_keep_file_count(lake: Lake, policy: Policy, rule_id: int = 21, as_of=REPORT_DATE) -> DataFrame:
    """Rewrite kept rows without more files than the live generation has."""
    r = policy.rules[rule_id]
    before = lake.file_count(r.database, r.table)
    loc = lake.write_generation(r.database, r.table, _kept_rows(lake, policy, rule_id, as_of), keep_file_count=True)
    written = lake.spark.read.format(lake.format_name(lake.storage(r.database, r.table))).load(loc)
    lake.publish(r.database, r.table, loc)
    return lake.spark.createDataFrame(
        [(written.count(), before, len(written.inputFiles()))], "kept_rows bigint, files_before int, files_after int"
    )


def rewrite_standby(lake: Lake, policy: Policy, rule_id: int, as_of=REPORT_DATE) -> DataFrame:
    """Write a rule's kept rows to the table's standby generation; the rows read back from it."""
    r = policy.rules[rule_id]
    loc = lake.write_generation(r.database, r.table, _kept_rows(lake, policy, rule_id, as_of))
    return lake.spark.read.format(lake.format_name(lake.storage(r.database, r.table))).load(loc)


def publish_rewrite(lake: Lake, policy: Policy, rule_id: int = 21, as_of=REPORT_DATE) -> DataFrame:
    """Rewrite then publish; report what a fresh read sees and whether undo can find the old files."""
    from lethe.sources.lake import P_PREVIOUS

    r = policy.rules[rule_id]
    old = lake.info(r.database, r.table).location
    loc = lake.write_generation(r.database, r.table, _kept_rows(lake, policy, rule_id, as_of))
    lake.publish(r.database, r.table, loc)
    info = lake.info(r.database, r.table)
    n = lake.read(r.database, r.table).count()
    return lake.spark.createDataFrame(
        [(r.table_name, n, info.location != old, info.properties.get(P_PREVIOUS) == old)],
        "table_name string, row_count bigint, location_changed boolean, previous_recorded boolean",
    )


def undo_rewrite(lake: Lake, policy: Policy, rule_id: int = 21, as_of=REPORT_DATE) -> DataFrame:
    """Rewrite, publish, then undo: the table reads its original rows again."""
    r = policy.rules[rule_id]
    loc = lake.write_generation(r.database, r.table, _kept_rows(lake, policy, rule_id, as_of))
    lake.publish(r.database, r.table, loc)
    ok, err = lake.undo(r.database, r.table)
    if not ok:
        raise RuntimeError(err)
    return lake.read(r.database, r.table)


def save_table_report(lake: Lake, source: DataFrame, database: str, table: str, max_files: int = 25) -> DataFrame:
    """Save ``source`` as a catalog table in at most ``max_files`` files and check it."""
    lake.save_table(database, table, source, max_files)
    saved = lake.read(database, table)
    a, _ = comparable(saved)
    b, _ = comparable(source.select(*saved.columns))
    same = a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
    return lake.spark.createDataFrame(
        [(saved.count(), same, len(saved.inputFiles()))], "row_count bigint, same_rows boolean, file_count int"
    )


def save_keyed_table_report(
    lake: Lake, source: DataFrame, database: str, table: str, key: list[str], buckets: int = 10
) -> DataFrame:
    """Save ``source`` as a keyed table bucketed by its key and check it."""
    lake.create_keyed_table(database, table, source, key, buckets)
    saved = lake.read(database, table)
    meta = {r.col_name: r.data_type for r in lake.spark.sql(f"DESCRIBE TABLE EXTENDED {lake.qualified(database, table)}").collect()}
    agg = saved.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(*key).alias("k")).first()
    return lake.spark.createDataFrame(
        [(agg.n, int(meta.get("Num Buckets", 0)), agg.n == agg.k)], "row_count bigint, bucket_count int, key_unique boolean"
    )


def scan_keyed_table(lake: Lake, database: str, table: str, primary_key: list[str]) -> DataFrame:
    """Read a keyed table, checking the declared primary key against the table."""
    df = lake.read(database, table)
    missing = [c for c in primary_key if c not in df.columns]
    if missing:
        raise ValueError(f"primary key column(s) {missing} not in {database}.{table}")
    declared = lake.info(database, table).primary_key
    if declared and declared != list(primary_key):
        raise ValueError(f"{database}.{table} is keyed by {declared}, not {list(primary_key)}")
    return df


def retire_restart_after_stop(lake: Lake, policy: Policy, stop_after: int = 2, as_of=REPORT_DATE) -> DataFrame:
    """Stop a run after ``stop_after`` published tables, rerun it, report final counts."""
    seen = []

    def stop(table):
        seen.append(table)
        if len(seen) >= stop_after:
            raise runs.RunStopped(table)

    try:
        runs.run_policy(lake, policy, as_of, on_published=stop)
    except runs.RunStopped:
        pass
    result = runs.run_policy(lake, policy, as_of)
    return lake.spark.createDataFrame([(t.table_name, t.new_count) for t in result.tables], "table_name string, final_count bigint")
