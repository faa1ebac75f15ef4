"""Erasure across stitched identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lethe.jobs.common import folder_context
from lethe.operators.identity import hops_from, undirected_edges


def cascade_merged_visitors(spark: SparkSession, tables_dir: str, rule_id: int = 4) -> DataFrame:
    """Visitors connected by merge links to visitors of accounts a rule selects, with hop counts."""
    ctx = folder_context(spark, tables_dir)
    accounts = ctx.selector(holds=False).selected(rule_id).select("account_id")
    visitors = ctx.source.table("visitors")
    start = visitors.join(accounts, "account_id", "left_semi").select("visitor_id")
    edges = undirected_edges(visitors, "visitor_id", "merged_into")
    return hops_from(start, edges, "visitor_id")
