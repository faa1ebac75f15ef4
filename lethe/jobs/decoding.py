"""Jobs that show how expiration columns decode, and forecasts built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions import dates as D
from lethe.jobs import REPORT_DATE
from lethe.jobs.common import folder_context
from lethe.operators.select import expired_by_age
from lethe.sources.folder import FolderTables


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return FolderTables(spark, tables_dir).table(name)


def date_from_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest text dates: ``written_day`` (default pattern) and ``modified_local`` (two-digit years)."""
    df = _table(spark, tables_dir, "file_manifests")
    return df.select(
        "file_id",
        D.date_from_string("written_day").alias("written_date"),
        D.date_from_string("modified_local", "yy-MM-dd HH:mm:ss.SSS").alias("modified_date"),
    )


def date_from_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase dates, already of date type."""
    return _table(spark, tables_dir, "purchases").select("purchase_id", D.date_from_date("purchase_date").alias("d"))


def date_from_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC day of each manifest's verification time."""
    return _table(spark, tables_dir, "file_manifests").select(
        "file_id", D.date_from_timestamp("verified_ts").alias("verified_date")
    )


def date_from_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC day an account was closed, from epoch seconds."""
    return _table(spark, tables_dir, "accounts").select(
        "account_id", D.date_from_epoch_seconds("closed_epoch_s").alias("closed_date")
    )


def date_from_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC day of each click, reading ``event_time_ms`` as milliseconds for every row."""
    return _table(spark, tables_dir, "web_events").select(
        "event_uid", "event_time_ms", D.date_from_epoch_millis("event_time_ms").alias("event_date")
    )


def date_from_epoch_micros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC day a visitor trait was observed, from epoch microseconds."""
    return _table(spark, tables_dir, "visitor_traits").select(
        "trait_id", D.date_from_epoch_micros("observed_us").alias("observed_date")
    )


def date_from_epoch_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export day of each manifest, with the epoch unit chosen per row by magnitude."""
    return _table(spark, tables_dir, "file_manifests").select(
        "file_id",
        D.epoch_unit("export_epoch").alias("unit"),
        D.date_from_epoch_auto("export_epoch").alias("export_date"),
    )


def expiry_date(spark: SparkSession, tables_dir: str, rule_id: int = 11, as_of=REPORT_DATE) -> DataFrame:
    """Last day of each row's retention period under a dated rule, and whether it passed."""
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    df = ctx.source.read(r.database, r.table)
    dc = D.DateColumn.of(df.schema, r.expiration_column, r.date_format)
    exp = D.expiry_date(dc.day(), r.expiration_days)
    key = df.columns[0]
    return df.select(key, exp.alias("expiry_date")).withColumn(
        "expired", F.col("expiry_date") < F.lit(D.to_date(as_of))
    )


def upcoming_expiry_by_day(
    spark: SparkSession, tables_dir: str, rule_id: int = 1, as_of=REPORT_DATE, horizon_days: int = 365
) -> DataFrame:
    """Rows reaching the end of retention on each day of the coming period.

    The window is applied to the raw column first (pushed into the scan), then
    rows are counted per expiry day with partial aggregation.
    """
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    df = ctx.source.read(r.database, r.table)
    dc = D.DateColumn.of(df.schema, r.expiration_column, r.date_format)
    start = D.to_date(as_of)
    lo = D.cutoff_date(start, r.expiration_days)
    hi = D.cutoff_date(start, r.expiration_days - horizon_days)
    window = dc.before(hi) & ~dc.expired(lo)
    exp = D.expiry_date(dc.day(), r.expiration_days)
    import datetime as _dt

    last = start + _dt.timedelta(days=horizon_days - 1)
    return (
        df.where(window)
        .select(exp.alias("expiry_date"))
        .where(F.col("expiry_date").between(F.lit(start), F.lit(last)))
        .groupBy("expiry_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def approx_distinct_expired_visitors(
    spark: SparkSession, tables_dir: str, rule_id: int = 1, as_of=REPORT_DATE, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct visitors per site among expired clicks (HyperLogLog++)."""
    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    df = ctx.source.read(r.database, r.table)
    exp = expired_by_age(df, r.expiration_column, r.expiration_days, as_of, r.date_format)
    return (
        exp.where(F.col("visitor_id").isNotNull())
        .groupBy(F.lower("site_code").alias("site_code"))
        .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate"))
    )


def quarantine_undated_rows(
    spark: SparkSession, tables_dir: str, rule_id: int = 10, side_table: str | None = None
) -> DataFrame:
    """Write rows whose expiration value is missing or undecodable to a side table for review.

    The source table is left as it is; the quarantined rows are read back from
    the side table, which is a Parquet folder (by default a new folder under
    the session's checkpoint directory).
    """
    from lethe.sources.workspace import new_folder

    ctx = folder_context(spark, tables_dir)
    r = ctx.policy.rules[rule_id]
    df = ctx.source.read(r.database, r.table)
    dc = D.DateColumn.of(df.schema, r.expiration_column, r.date_format)
    raw = F.col(r.expiration_column)
    key = df.columns[0]
    reason = F.when(raw.isNull(), F.lit("null")).when(dc.day().isNull(), F.lit("unparseable"))
    out = df.select(key, raw.alias(r.expiration_column), reason.alias("reason")).where(F.col("reason").isNotNull())
    path = side_table or new_folder(spark, f"quarantine-{r.table}")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
