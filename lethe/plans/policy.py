"""The retention policy: rules, their trees, and validation against table schemas.

A policy is a small table of rules (one row per rule). Each rule names a table
and is one of:

* a **dated root**: rows whose expiration column, decoded to a day, is more
  than ``expiration_days`` before the run date are selected;
* a **predicate root**: rows matching any of its SQL ``filters`` are selected;
* a **child**: rows linked by ``join_parent``/``join_self`` column pairs to at
  least one row selected by its parent rule are selected.

Rules are metadata, bounded by the number of rules and not by the data, so the
policy is collected to the driver once per run. Validation reads only table
schemas, never data rows.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lethe.functions.dates import date_kind

STORAGE_TYPES = ("parquet", "avro", "kudu")

# Problem codes reported by validation, in the order they are checked.
PROBLEMS = (
    "unknown_storage",
    "missing_table",
    "both_rule_kinds",
    "missing_column",
    "bad_date_type",
    "bad_days",
    "bad_join",
    "unknown_parent",
    "invalid_parent",
)


@dataclass(frozen=True)
class Rule:
    """One retention rule."""

    rule_id: int
    database: str
    table: str
    storage_type: str
    parent_rule_id: int | None = None
    join_parent: tuple[str, ...] | None = None
    join_self: tuple[str, ...] | None = None
    expiration_column: str | None = None
    expiration_days: int | None = None
    date_format: str | None = None
    filters: tuple[str, ...] | None = None
    hold_active: bool | None = None
    hold_reason: str | None = None
    hold_owner: str | None = None

    @property
    def kind(self) -> str:
        if self.parent_rule_id is not None:
            return "child"
        if self.expiration_column is not None:
            return "dated"
        return "predicate"

    @property
    def table_name(self) -> str:
        """``database.table``, or the bare table name when the database is empty."""
        return f"{self.database}.{self.table}" if self.database else self.table

    @property
    def storage(self) -> str:
        return (self.storage_type or "").strip().lower()

    @property
    def held(self) -> bool:
        return bool(self.hold_active)

    @staticmethod
    def from_mapping(m: Mapping) -> "Rule":
        def tup(v):
            return None if v is None else tuple(str(x) for x in v)

        def opt_int(v):
            return None if v is None else int(v)

        return Rule(
            rule_id=int(m["rule_id"]),
            database=m.get("database_name") or "",
            table=m["table_name"],
            storage_type=m.get("storage_type") or "",
            parent_rule_id=opt_int(m.get("parent_rule_id")),
            join_parent=tup(m.get("join_parent")),
            join_self=tup(m.get("join_self")),
            expiration_column=m.get("expiration_column"),
            expiration_days=opt_int(m.get("expiration_days")),
            date_format=m.get("date_format"),
            filters=tup(m.get("filters")),
            hold_active=m.get("hold_active"),
            hold_reason=m.get("hold_reason"),
            hold_owner=m.get("hold_owner"),
        )


class SchemaSource:
    """Anything that can report a table's schema (None when it does not exist)."""

    def schema(self, database: str, table: str) -> T.StructType | None:
        raise NotImplementedError


@dataclass
class Policy:
    """A set of rules with their parent links."""

    rules: dict[int, Rule]
    _children: dict[int, list[int]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        kids: dict[int, list[int]] = {}
        for r in self.rules.values():
            if r.parent_rule_id is not None:
                kids.setdefault(r.parent_rule_id, []).append(r.rule_id)
        self._children = {k: sorted(v) for k, v in kids.items()}

    @staticmethod
    def from_rules(rules: Iterable[Rule]) -> "Policy":
        return Policy({r.rule_id: r for r in rules})

    @staticmethod
    def from_dataframe(df: DataFrame) -> "Policy":
        """Read a policy table (one row per rule). The policy is small metadata."""
        return Policy.from_rules(Rule.from_mapping(row.asDict()) for row in df.collect())

    def subset(self, rule_ids: Iterable[int]) -> "Policy":
        ids = set(rule_ids)
        return Policy({i: r for i, r in self.rules.items() if i in ids})

    def children(self, rule_id: int) -> list[int]:
        return self._children.get(rule_id, [])

    def parent(self, rule_id: int) -> Rule | None:
        p = self.rules[rule_id].parent_rule_id
        return self.rules.get(p) if p is not None else None

    def ancestors(self, rule_id: int) -> list[int]:
        """Parent, grandparent, ... up to the root (stops on unknown parents or cycles)."""
        out: list[int] = []
        seen = {rule_id}
        cur = self.rules[rule_id].parent_rule_id
        while cur is not None and cur in self.rules and cur not in seen:
            out.append(cur)
            seen.add(cur)
            cur = self.rules[cur].parent_rule_id
        return out

    def root_of(self, rule_id: int) -> int:
        anc = self.ancestors(rule_id)
        return anc[-1] if anc else rule_id

    def depth(self, rule_id: int) -> int:
        return len(self.ancestors(rule_id))

    def path(self, rule_id: int) -> list[int]:
        return list(reversed(self.ancestors(rule_id))) + [rule_id]

    def under_hold(self, rule_id: int) -> bool:
        """True when a proper ancestor carries an active hold."""
        return any(self.rules[a].held for a in self.ancestors(rule_id))

    def fingerprint(self) -> str:
        """Stable hash of the rules, used to recognise a rerun of the same policy."""
        payload = json.dumps(
            [self.rules[i].__dict__ for i in sorted(self.rules)], sort_keys=True, default=str
        )
        return hashlib.sha256(payload.encode()).hexdigest()[:16]

    # ------------------------------------------------------------------ validation
    def problems(self, source: SchemaSource) -> dict[int, list[str]]:
        """Every problem per rule, checked against table schemas only."""
        schemas: dict[tuple[str, str], T.StructType | None] = {}

        def schema_of(r: Rule) -> T.StructType | None:
            key = (r.database, r.table)
            if key not in schemas:
                schemas[key] = source.schema(r.database, r.table)
            return schemas[key]

        own: dict[int, list[str]] = {}
        for rid, r in self.rules.items():
            probs: list[str] = []
            if rid in {self.rules[a].parent_rule_id for a in [rid, *self.ancestors(rid)]}:
                probs.append("parent_cycle")
            if r.storage not in STORAGE_TYPES:
                probs.append("unknown_storage")
            schema = schema_of(r)
            if schema is None:
                probs.append("missing_table")
            if r.expiration_column is not None and r.filters is not None:
                probs.append("both_rule_kinds")
            names = {f.name: f for f in schema.fields} if schema is not None else {}
            missing = False
            if schema is not None:
                if r.expiration_column is not None and r.expiration_column not in names:
                    missing = True
                if r.kind == "child" and r.join_self:
                    missing |= any(c not in names for c in r.join_self)
            parent = self.rules.get(r.parent_rule_id) if r.parent_rule_id is not None else None
            if parent is not None and r.join_parent:
                pschema = schema_of(parent)
                if pschema is not None:
                    pnames = {f.name for f in pschema.fields}
                    missing |= any(c not in pnames for c in r.join_parent)
            if missing:
                probs.append("missing_column")
            if r.expiration_column is not None and r.expiration_column in names:
                if date_kind(names[r.expiration_column].dataType) is None:
                    probs.append("bad_date_type")
            if r.expiration_column is not None and (r.expiration_days is None or r.expiration_days < 0):
                probs.append("bad_days")
            if r.kind == "child":
                jp, js = r.join_parent, r.join_self
                if not jp or not js or len(jp) != len(js):
                    probs.append("bad_join")
                if r.parent_rule_id not in self.rules:
                    probs.append("unknown_parent")
            own[rid] = probs

        out: dict[int, list[str]] = {}
        for rid in self.rules:
            probs = list(own[rid])
            if any(own[a] for a in self.ancestors(rid)):
                probs.append("invalid_parent")
            if probs:
                out[rid] = probs
        return out

    def valid_ids(self, problems: Mapping[int, list[str]]) -> list[int]:
        """Rules with no problem and no problem above them."""
        return sorted(
            rid
            for rid in self.rules
            if rid not in problems and not any(a in problems for a in self.ancestors(rid))
        )

    def tables(self, rule_ids: Iterable[int]) -> dict[str, list[int]]:
        """Table name -> rules naming it, for the given rules."""
        out: dict[str, list[int]] = {}
        for rid in sorted(rule_ids):
            out.setdefault(self.rules[rid].table_name, []).append(rid)
        return out

    def linked_tables(self, rule_ids: Iterable[int]) -> dict[str, set[str]]:
        """Per table of the given rules, every table that links join it with, directly or through others."""
        groups: dict[str, set[str]] = {}
        for rid in sorted(rule_ids):
            ends = {r.table_name for r in (self.rules[rid], self.parent(rid)) if r is not None}
            merged = set().union(*(groups.get(t, {t}) for t in ends))
            groups.update(dict.fromkeys(merged, merged))
        return groups

    def without_holds(self) -> "Policy":
        return Policy.from_rules(replace(r, hold_active=None, hold_reason=None, hold_owner=None) for r in self.rules.values())

    def link_identity(self, rule_id: int) -> str:
        """Hash of a rule and those above it, whatever holds they carry."""
        return self.subset(self.path(rule_id)).without_holds().fingerprint()


def problems_frame(spark, policy: Policy, problems: Mapping[int, list[str]]) -> DataFrame:
    """One row per (rule_id, problem)."""
    rows = [(rid, p) for rid in sorted(problems) for p in sorted(set(problems[rid]))]
    return spark.createDataFrame(rows, "rule_id bigint, problem string")
