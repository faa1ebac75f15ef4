"""Shared setup for jobs: read the policy, validate it, build a selector."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lethe.jobs import POLICY_TABLE, REPORT_DATE
from lethe.plans.policy import Policy
from lethe.plans.selection import Selector
from lethe.sources.folder import FolderTables


@dataclass
class PolicyContext:
    source: object
    policy: Policy
    problems: dict[int, list[str]]
    valid: list[int]

    def selector(self, as_of=REPORT_DATE, holds: bool = True, rule_ids=None, materialize=None) -> Selector:
        ids = self.valid if rule_ids is None else rule_ids
        return Selector(self.source, self.policy, ids, as_of, holds=holds, materialize=materialize)

    def dated(self) -> list[int]:
        return [r for r in self.valid if self.policy.rules[r].kind == "dated"]


def policy_context(source, policy_frame: DataFrame) -> PolicyContext:
    policy = Policy.from_dataframe(policy_frame)
    problems = policy.problems(source)
    return PolicyContext(source, policy, problems, policy.valid_ids(problems))


def folder_context(spark: SparkSession, tables_dir: str) -> PolicyContext:
    source = FolderTables(spark, tables_dir)
    return policy_context(source, source.table(POLICY_TABLE))


def union_all(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return empty if out is None else out
