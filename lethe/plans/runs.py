"""Retention runs over a lake: retire, dry run, undo and purge, with an audit table.

A run goes through four phases.

1. **Check.** The whole policy is validated against table schemas. Invalid
   rules, and every rule below one, take no part; nothing has been written yet.
2. **Plan.** Every child rule's parent key set (the distinct link keys of the
   parent rule's own selection) is computed from the tables as they are before
   the run and written under the run's folder. Later phases read the keys back,
   so tables that feed each other (a table can be a child of a table it is the
   parent of, through other rules) still see their pre-run contents, and a run
   that stopped part-way can be resumed with exactly the same selections.
   Keys that a legal hold keeps from taking effect are stored until the hold
   is lifted: by then the parent rows they came from may be gone.
3. **Write.** Each table's kept rows are written beside it, at most once, with
   the OR of the selections of all rules naming it. No table changes yet. A
   table with nothing to remove is not written. If a table fails, all tables
   linked with it by rules stay as they are, and the others go on. Counts come
   from observations on the write itself.
4. **Publish.** Tables switch to their kept rows, deepest first (children
   before parents).

A run that stopped is finished, at its own date, before the policy's next run.
Run state is an append-only run log next to the audit table, both Parquet
folders under the lake's state folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lethe.functions.dates import to_date
from lethe.operators.select import has_rows, predicate_flag
from lethe.plans import proofs
from lethe.plans.policy import Policy, Rule
from lethe.plans.selection import REMOVED, Selector
from lethe.sources.lake import FILE_STORAGE, P_LAST_RUN, Lake

REPORT_SCHEMA = (
    "table_name string, status string, records_removed boolean, original_count bigint, new_count bigint, "
    "original_location string, new_location string, error string"
)
AUDIT_SCHEMA = "run_id string, run_kind string, as_of date, recorded_at timestamp, " + REPORT_SCHEMA
LOG_SCHEMA = "run_id string, fingerprint string, as_of date, event string, table_name string, recorded_at timestamp, row_count bigint"


@dataclass
class TableReport:
    table_name: str
    status: str
    records_removed: bool = False
    original_count: int | None = None
    new_count: int | None = None
    original_location: str | None = None
    new_location: str | None = None
    error: str | None = None

    def row(self) -> tuple:
        return (
            self.table_name,
            self.status,
            self.records_removed,
            self.original_count,
            self.new_count,
            self.original_location,
            self.new_location,
            self.error,
        )


@dataclass
class RunResult:
    run_id: str
    kind: str
    as_of: _dt.date
    tables: list[TableReport]
    rule_status: dict[int, tuple[str, str | None]] = field(default_factory=dict)

    def frame(self, spark) -> DataFrame:
        return spark.createDataFrame([t.row() for t in self.tables], REPORT_SCHEMA)

    def by_table(self) -> dict[str, TableReport]:
        return {t.table_name: t for t in self.tables}


class RunStopped(RuntimeError):
    """Raised by a progress callback to stop a run between two tables."""


# ---------------------------------------------------------------------------- state
def _log_path(lake: Lake) -> str:
    return f"{lake.state_dir()}/run_log"


def _run_dir(lake: Lake, run_id: str) -> str:
    return f"{lake.state_dir()}/runs/{run_id}"


def audit_path(lake: Lake) -> str:
    return f"{lake.state_dir()}/audit"


def _read(lake: Lake, path: str, schema: str) -> DataFrame:
    try:
        return lake.spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return lake.spark.createDataFrame([], schema)


def read_run_log(lake: Lake) -> DataFrame:
    return _read(lake, _log_path(lake), LOG_SCHEMA)


def read_audit(lake: Lake) -> DataFrame:
    """The audit table: one row per (run, table), appended by every run."""
    return _read(lake, audit_path(lake), AUDIT_SCHEMA)


def _log(lake: Lake, run_id: str, fingerprint: str, as_of, *events: tuple) -> None:
    """Append events to the run log: (event,), (event, table or folder) or (event, table, its rows before the run)."""
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(run_id, fingerprint, as_of, e[0], e[1] if e[1:] else None, now, e[2] if e[2:] else None) for e in events]
    if rows:
        lake.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(lake))


def _append_audit(lake: Lake, result: RunResult) -> None:
    now = _dt.datetime.now(_dt.timezone.utc)
    rows = [(result.run_id, result.kind, result.as_of, now) + t.row() for t in result.tables]
    if rows:
        lake.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path(lake))


def _unfinished(lake: Lake, fingerprint: str) -> list[tuple[_dt.date, str]]:
    """(as_of, run id) of the policy's runs that were planned but stopped before their end, oldest first."""
    log = read_run_log(lake).where((F.col("fingerprint") == fingerprint) & F.col("event").isin("planned", "complete")).collect()
    complete = {r.run_id for r in log if r.event == "complete"}
    return [(r.as_of, r.run_id) for r in sorted(log, key=lambda r: r.recorded_at) if r.run_id not in complete]


def _held_keys(lake: Lake) -> dict[str, list[str]]:
    """Folders of link keys that wait for the end of a hold, per identity of their rule."""
    log = read_run_log(lake).where(F.col("event").isin("keys held", "keys used")).collect()
    used = {r.table_name for r in log if r.event == "keys used"}
    found: dict[str, list[str]] = {}
    for path in sorted({r.table_name for r in log} - used):
        found.setdefault(path.rsplit("/", 1)[-1], []).append(path)
    return found


def last_run(lake: Lake, policy: Policy) -> tuple[str | None, set[str]]:
    """The last completed retire run of ``policy`` and the tables it changed."""
    rows = read_run_log(lake).where(F.col("fingerprint") == run_fingerprint(lake, policy)).collect()
    done = sorted({(r.recorded_at, r.run_id) for r in rows if r.event == "complete"})
    if not done:
        return None, set()
    rid = done[-1][1]
    tables = {e: {r.table_name for r in rows if r.run_id == rid and r.event == e} for e in ("published", "reverted")}
    return rid, tables["published"] - tables["reverted"]


def last_run_date(lake: Lake, policy: Policy) -> tuple[str, _dt.date]:
    """Id and date of the last completed retire run of ``policy``."""
    run_id, _ = last_run(lake, policy)
    if run_id is None:
        raise LookupError("the policy has no completed run")
    return run_id, read_run_log(lake).where(F.col("run_id") == run_id).first().as_of


def stored_keys(lake: Lake, run_id: str, rule_id: int) -> DataFrame:
    """The parent keys by which a child rule selected in a run."""
    return lake.spark.read.parquet(f"{_run_dir(lake, run_id)}/keys/rule_{rule_id}")


def replace_rows(lake: Lake, rule: Rule, rows: DataFrame, kind: str, as_of: _dt.date) -> None:
    """Publish ``rows`` as the new generation of the rule's table, with an audit row."""
    name, run_id = (rule.database, rule.table), f"{kind}-{uuid.uuid4().hex[:12]}"
    old, before = lake.info(*name).location, lake.read(*name).count()
    new = lake.write_generation(*name, rows)
    lake.publish(*name, new, run_id)
    report = TableReport(rule.table_name, kind, False, before, lake.read(*name).count(), old, new)
    _append_audit(lake, RunResult(run_id, kind, as_of, [report]))


# ---------------------------------------------------------------------------- runs
class Snapshots:
    """The lake's tables as they were when a run first read them, whatever arrives meanwhile."""

    def __init__(self, lake: Lake):
        self.lake = lake
        self._frames: dict[tuple[str, str], DataFrame] = {}

    def read(self, database: str, table: str) -> DataFrame:
        if (database, table) not in self._frames:
            self._frames[database, table] = self.lake.snapshot(database, table)
        return self._frames[database, table]


def run_fingerprint(lake: Lake, policy: Policy) -> str:
    """Identifies runs of one policy against one set of catalog databases."""
    dbs = sorted({lake.catalog_db(r.database) for r in policy.rules.values()})
    return policy.fingerprint() + "-" + "-".join(dbs)


def _order(policy: Policy, tables: dict[str, list[int]]) -> list[str]:
    """Tables deepest first, so children are published before their parents."""
    return sorted(tables, key=lambda t: (-max(policy.depth(r) for r in tables[t]), t))


def run_policy(
    lake: Lake,
    policy: Policy,
    as_of,
    dry_run: bool = False,
    on_published: Callable[[str], None] | None = None,
    audit: bool = True,
    rule_status: bool = False,
    prove: bool = False,
) -> RunResult:
    """Retire (or preview) every valid rule of ``policy`` as of ``as_of``.

    With ``prove``, digests of each table's original, removed and kept rows
    are stored with the audit table, for :func:`check_last_run`.

    ``on_published`` is called with each table name after it is published; a
    callback may raise :class:`RunStopped` to stop the run there. The policy's
    next run, whatever its date, first finishes the stopped one.
    """
    as_of = to_date(as_of)
    if dry_run:
        return _run(lake, policy, as_of, None, True, on_published, audit, rule_status, prove)
    for r in sorted({(r.database, r.table) for r in policy.rules.values()}):
        if lake.exists(*r):
            lake.recover(*r)
    stopped = _unfinished(lake, run_fingerprint(lake, policy))
    for date, run_id in stopped:
        result = _run(lake, policy, date, run_id, False, on_published, audit, rule_status, prove)
    if stopped and stopped[-1][0] == as_of:
        return result
    return _run(lake, policy, as_of, None, False, on_published, audit, rule_status, prove)


def _run(
    lake: Lake,
    policy: Policy,
    as_of: _dt.date,
    resumed: str | None,
    dry_run: bool,
    on_published: Callable[[str], None] | None,
    audit: bool,
    rule_status: bool,
    prove: bool,
) -> RunResult:
    """One run; ``resumed`` is the id of a stopped run to finish."""
    spark = lake.spark
    problems = policy.problems(lake)
    broken = {}
    for rid in policy.valid_ids(problems):
        rule = policy.rules[rid]
        if rule.kind == "predicate" and (error := _filter_error(lake, rule)):
            broken[rid] = error
    linked = policy.linked_tables(policy.valid_ids(problems))
    problems |= {rid: [error] for rid, error in broken.items()}
    valid = policy.valid_ids(problems)
    fingerprint = run_fingerprint(lake, policy)
    kind = "dry_run" if dry_run else "retire"
    run_id = resumed or f"{'dry-' if dry_run else ''}{fingerprint}-{as_of.isoformat()}-{uuid.uuid4().hex[:8]}"
    keys_dir = _run_dir(lake, run_id)
    if not resumed:
        lake.own(keys_dir)
    log = read_run_log(lake).where(F.col("run_id") == run_id).collect() if resumed else []
    rows_before = {r.table_name: r.row_count for r in log if r.event == "written"}

    # Plan: key sets of every child rule, from the pre-run tables.
    source = Snapshots(lake)
    waiting = {} if dry_run else _held_keys(lake)
    identity = {rid: f"{policy.link_identity(rid)}-{fingerprint.split('-', 1)[1]}" for rid in valid}
    unheld = Selector(source, policy, valid, as_of, holds=False, materialize=lambda rid, keys: held_keys(rid, keys))
    keys_held: list[tuple] = []

    def with_waiting(rid: int, keys: DataFrame) -> DataFrame:
        """Adds the keys that earlier runs stored while a hold kept the rule from taking effect."""
        for path in waiting.get(identity[rid], []):
            keys = keys.union(spark.read.parquet(path))
        return keys.distinct() if identity[rid] in waiting else keys

    def materialize(rid: int, keys: DataFrame) -> DataFrame:
        if dry_run:
            return keys.checkpoint()
        if not resumed:
            (keys if rid in stopped_by_hold else with_waiting(rid, keys)).write.parquet(f"{keys_dir}/keys/rule_{rid}")
        return stored_keys(lake, run_id, rid)

    def held_keys(rid: int, keys: DataFrame) -> DataFrame:
        if rid not in stopped_by_hold:
            return sel.keys(rid)
        path = f"{keys_dir}/held/{identity[rid]}"
        with_waiting(rid, keys).write.parquet(path)
        keys_held.append(("keys held", path))
        return spark.read.parquet(path)

    sel = Selector(source, policy, valid, as_of, holds=True, materialize=materialize)
    tables = sel.tables()
    protected = sel.protected_tables()
    stopped_by_hold = {rid for rid in valid if policy.rules[rid].table_name in protected or sel.suppressed(rid)}
    children = [rid for rid in valid if policy.rules[rid].kind == "child"]
    for rid in children:
        if rid not in stopped_by_hold:
            sel.keys(rid)
        elif not dry_run and not resumed:
            unheld.keys(rid)

    # Rule status before any table changes: failures, holds, and whether each rule selects anything.
    status: dict[int, tuple[str, str | None]] = {}
    for rid in sorted(policy.rules):
        if rid in problems:
            status[rid] = ("failed", sorted(problems[rid])[0])
        elif rid not in valid:
            status[rid] = ("failed", "invalid_parent")
        elif rid in stopped_by_hold:
            status[rid] = ("held", None)
        elif rule_status and not resumed:
            hit = has_rows(sel.selected(rid)).first()[0]
            status[rid] = ("selected" if hit else "nothing_expired", None)
    if not dry_run and not resumed:
        _log(lake, run_id, fingerprint, as_of, ("planned",), *keys_held)

    # Write: kept rows of every table, beside it.
    reports: dict[str, TableReport] = {}
    switches: dict[str, Callable[[], None]] = {}
    failed: dict[str, str] = {policy.rules[rid].table_name: error for rid, error in broken.items()}
    rules_of = policy.tables([*valid, *(r for r in policy.rules if {r, *policy.ancestors(r)} & {*broken})])
    order = _order(policy, rules_of)
    done = {t for t in order if resumed and lake.info(*_name(policy, rules_of[t])).properties.get(P_LAST_RUN) == run_id}
    for table in order:
        db, name = _name(policy, rules_of[table])
        info = lake.info(db, name)
        if prove and not dry_run and table not in done:
            proofs.record(lake, run_id, table, "original", source.read(db, name))
        if table in protected:
            n = lake.read(db, name).count()
            reports[table] = TableReport(table, "held", False, n, n, info.location)
        elif table in done:
            n = lake.read(db, name).count()
            reports[table] = TableReport(table, "retired", True, rows_before.get(table), n, None, info.location)
        elif linked[table] & failed.keys():
            continue
        elif dry_run:
            flagged, _ = sel.flagged(table)
            agg = flagged.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(REMOVED)).alias("r")).first()
            reports[table] = TableReport(table, "dry_run", False, agg.n, agg.n - agg.r, info.location)
        else:
            try:
                reports[table], switch = _write_kept(lake, sel, table, db, name, run_id)
                if switch:
                    switches[table] = switch
                    if prove:
                        flagged, columns = sel.flagged(table)
                        proofs.record(lake, run_id, table, "removed", flagged.where(F.col(REMOVED)).select(*columns))
            except Exception as error:  # whatever it was, tables without a link to this one go on
                failed[table] = str(error)[:500]

    # Publish: children before parents.
    if not dry_run:
        ready = [t for t in order if t in switches and not linked[t] & failed.keys()]
        _log(lake, run_id, fingerprint, as_of, *[("written", t, reports[t].original_count) for t in ready])
        _log(lake, run_id, fingerprint, as_of, *[("published", t) for t in sorted(done - {r.table_name for r in log if r.event == "published"})])
        for table in ready:
            if linked[table] & failed.keys():
                continue
            try:
                switches[table]()
            except Exception as error:
                failed[table] = str(error)[:500]
                back = [t for t in ready[: ready.index(table)] if t in linked[table] and lake.undo(*_name(policy, rules_of[t]))[0]]
                _log(lake, run_id, fingerprint, as_of, *[("reverted", t) for t in back])
                for t in back:
                    del reports[t]
                continue
            _log(lake, run_id, fingerprint, as_of, ("published", table))
            if on_published is not None:
                on_published(table)
        unused = {t for t in order if t not in reports or linked[t] & failed.keys()}
        used = {p for rid in valid if policy.rules[rid].table_name not in unused for p in waiting.get(identity[rid], [])}
        _log(lake, run_id, fingerprint, as_of, ("complete",), *[("keys used", p) for p in sorted(used) if not p.startswith(keys_dir)])
    for table in order:
        bad = sorted(linked[table] & failed.keys())
        if not bad:
            continue
        switched = table in reports and (reports[table].status == "held" or lake.info(*_name(policy, rules_of[table])).properties.get(P_LAST_RUN) == run_id)
        if not switched:
            db, name = _name(policy, rules_of[table])
            n = lake.read(db, name).count()
            error = failed.get(table) or f"{bad[0]}, which rules link with this table, failed"
            reports[table] = TableReport(table, "failed", False, n, n, lake.info(db, name).location, error=error)

    if prove and not dry_run:
        for table in order:
            proofs.record(lake, run_id, table, "kept", lake.read(*_name(policy, rules_of[table])))
    result = RunResult(run_id, kind, as_of, [reports[t] for t in order], status)
    if audit:
        rules = [
            TableReport(policy.rules[rid].table_name, "failed", False, error=f"rule {rid}: {err}")
            for rid, (st, err) in sorted(status.items())
            if st == "failed" and rule_status
        ]
        _append_audit(lake, RunResult(run_id, kind, as_of, result.tables + rules))
    return result


def check_last_run(lake: Lake, policy: Policy) -> DataFrame:
    """Whether the policy's last run, made with proofs, lost no row, and which tables were changed since; see proofs.check."""
    run_id, changed = last_run(lake, policy)
    rules = policy.tables(policy.rules)
    tables = [r.table_name for r in read_audit(lake).where((F.col("run_id") == run_id) & (F.col("run_kind") == "retire")).select("table_name").distinct().collect()]
    return proofs.check(lake, run_id, {t: _name(policy, rules[t]) for t in tables}, changed)


def _name(policy: Policy, rule_ids: list[int]) -> tuple[str, str]:
    rule = policy.rules[rule_ids[0]]
    return rule.database, rule.table


def _filter_error(lake: Lake, rule: Rule) -> str | None:
    """Why Spark can't evaluate the rule's predicates on its table, if it can't; reads no rows."""
    try:
        lake.read(rule.database, rule.table).where(predicate_flag(rule.filters)).schema
        return None
    except AnalysisException as error:
        return f"invalid_filter: {str(error)[:300]}"


def _write_kept(
    lake: Lake, sel: Selector, table: str, db: str, name: str, run_id: str
) -> tuple[TableReport, Callable[[], None] | None]:
    """Write what a run leaves of one table, without changing it; returns its report and the step that publishes it."""
    info = lake.info(db, name)
    # Cheap first: filters of root rules stop at their first hit, links need a join.
    rules = sorted(sel.tables()[table], key=lambda rid: sel.rule(rid).kind == "child")
    if not any(has_rows(sel.selected(rid)).first()[0] for rid in rules):
        n = lake.read(db, name).count()
        return TableReport(table, "nothing_expired", False, n, n, info.location), None
    flagged, cols = sel.flagged(table)
    if info.storage not in FILE_STORAGE:
        keys = flagged.where(F.col(REMOVED)).select(*info.primary_key)
        if lake.merges(db, name):
            n, gone = lake.read(db, name).count(), keys.count()
            return TableReport(table, "retired", True, n, n - gone, info.location, info.location), lambda: lake.merge_delete(db, name, keys, run_id)
        folder, before, after = lake.write_kept_keys(db, name, keys)
        report = TableReport(table, "retired", after < before, before, after, info.location, info.location)
        return report, lambda: lake.publish_kept_keys(db, name, folder, run_id)
    if info.partition_columns:
        return _write_kept_partitions(lake, table, db, name, flagged, cols, run_id)
    seen = Observation(f"write-{name}")
    observed = flagged.observe(seen, F.count(F.lit(1)).alias("n"), F.count_if(F.col(REMOVED)).alias("r"))
    loc = lake.write_generation(db, name, observed.where(~F.col(REMOVED)).select(*cols), keep_file_count=True)
    n, removed = seen.get["n"], seen.get["r"]
    return TableReport(table, "retired", removed > 0, n, n - removed, info.location, loc), lambda: lake.publish(db, name, loc, run_id, sel.source.read(db, name))


def _write_kept_partitions(
    lake: Lake, table: str, db: str, name: str, flagged: DataFrame, cols: list[str], run_id: str
) -> tuple[TableReport, Callable[[], None]]:
    """Write only the partitions that lose rows; untouched partitions keep their files.

    Per-partition counts come from one aggregate over the table (partial
    aggregation, one row per partition); only the changed partitions are then
    read again and written.
    """
    info = lake.info(db, name)
    pcols = info.partition_columns
    per_part = (
        flagged.groupBy(*pcols)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(REMOVED)).alias("r"))
        .where(F.col("r") > 0)
        .collect()
    )
    before = lake.read(db, name).count()
    removed = sum(r.r for r in per_part)
    changed = [({c: (None if p[c] is None else str(p[c])) for c in pcols}, p.n > p.r) for p in per_part]
    # Changed partitions as a small table: a semi join keeps only their rows (and
    # lets dynamic partition pruning skip the others) without a huge OR filter.
    parts = lake.spark.createDataFrame(
        [tuple(spec[c] for c in pcols) for spec, _ in changed], ", ".join(f"`__p_{c}` string" for c in pcols)
    )
    cond = None
    for c in pcols:
        e = F.col(c).cast("string").eqNullSafe(F.col(f"__p_{c}"))
        cond = e if cond is None else cond & e
    kept = flagged.join(parts, cond, "left_semi").where(~F.col(REMOVED)).select(*cols)
    loc = lake.write_generation(db, name, kept)
    report = TableReport(table, "retired", True, before, before - removed, info.location, loc)
    return report, lambda: lake.publish_partitions(db, name, loc, changed, run_id)


def undo_last_run(lake: Lake, policy: Policy, audit: bool = True) -> list[tuple[str, str, int]]:
    """Undo the last completed retire run of ``policy``.

    Returns (table_name, status, row_count) per table the run reported:
    ``held``, ``undone`` (file tables it changed, repointed at their recorded
    previous generation), ``failed`` (keyed tables it changed, or a previous
    generation that is gone) or ``unchanged``.
    """
    rid, changed = last_run(lake, policy)
    if rid is None:
        return []
    reported = (
        read_audit(lake)
        .where((F.col("run_id") == rid) & (F.col("run_kind") == "retire") & (F.col("status") != "failed"))
        .select("table_name", "status")
        .collect()
    )
    by_name = {policy.rules[r].table_name: policy.rules[r] for r in policy.rules}
    out: list[tuple[str, str, int]] = []
    reports: list[TableReport] = []
    for row in sorted(reported, key=lambda r: r.table_name):
        rule = by_name[row.table_name]
        db, name = rule.database, rule.table
        info = lake.info(db, name)
        if row.status == "held":
            st, err = "held", None
        elif row.table_name in changed:
            if info.storage in FILE_STORAGE and info.properties.get(P_LAST_RUN) == rid:
                ok, err = lake.undo(db, name)
                st = "undone" if ok else "failed"
            else:
                st, err = "failed", "changed in place; deletes by key cannot be undone"
        else:
            st, err = "unchanged", None
        n = lake.read(db, name).count()
        out.append((row.table_name, st, n))
        reports.append(TableReport(row.table_name, st, False, None, n, info.location, lake.info(db, name).location, err))
    if audit:
        _append_audit(lake, RunResult(rid, "undo", _dt.date.today(), reports))
    return out


def purge_last_run(lake: Lake, policy: Policy) -> list[tuple[str, int, bool, str | None]]:
    """Purge every file table changed since its last purge. (table_name, live_count, ok, error).

    If all could be purged, the link keys of finished runs go too: they name
    removed people. Keys that wait for the end of a hold stay.
    """
    by_name = {r.table_name: r for r in policy.rules.values() if lake.exists(r.database, r.table)}
    out = []
    for table, rule in sorted(by_name.items()):
        if not lake.needs_purge(rule.database, rule.table):
            continue
        ok, err = lake.purge(rule.database, rule.table)
        out.append((table, lake.read(rule.database, rule.table).count(), ok, err))
    if all(ok for _, _, ok, _ in out):
        done = read_run_log(lake).where((F.col("fingerprint") == run_fingerprint(lake, policy)) & (F.col("event") == "complete"))
        for row in done.select("run_id").distinct().collect():
            lake.discard(lake.qualify(_run_dir(lake, row.run_id)), "keys")
    return out
