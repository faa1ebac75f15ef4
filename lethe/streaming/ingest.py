"""Structured Streaming jobs on the click-stream ingest.

Both read the click stream's Parquet files as a file stream in arrival order
and keep their progress in a checkpoint folder, so a stopped query resumes
where it left off. Output is written per micro-batch into a folder named after
the stream's own id, which its checkpoint keeps, and the batch id. It replaces
that folder if the batch is replayed, which makes every batch idempotent, and a
stream with a new checkpoint never touches what an earlier one stored.
"""

from __future__ import annotations

import datetime as _dt

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.functions.dates import date_from_epoch_auto, date_from_string, to_date
from lethe.sources.folder import FolderTables
from lethe.sources.workspace import new_folder


def file_stream(spark: SparkSession, folder: str, files: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files in ``folder`` that match the glob ``files``, and those in folders that match it."""
    path = f"{folder}/{files}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def batch_folder(batch: DataFrame, folder: str, batch_id: int) -> str:
    """Where one batch's output goes; the same folder if the batch is replayed. For use while the batch runs."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{folder}/stream_id={stream}/batch_id={batch_id}"


def drain(rows: DataFrame, out_dir: str, batch: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Hand everything that has arrived to ``batch``, going on from the progress kept in ``out_dir``."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(batch).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def drop_expired_arrivals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    days: int = 730,
    files: str = "web_events*.parquet",
    max_files: int | None = None,
    before_batch: Callable[[int], None] | None = None,
) -> tuple[str, str]:
    """Run the ingest filter until the stream is drained; returns (kept rows, daily counts) folders.

    A row is dropped when its event day plus ``days`` is before its ingest day.
    A batch takes ``max_files`` files. ``before_batch`` is called with each
    batch's number; if it raises, the stream stops there, and the next call
    with the same ``out_dir`` goes on from that batch.
    """
    kept_dir, counts_dir = f"{out_dir}/retained", f"{out_dir}/arrivals"
    events = file_stream(spark, landing_dir, files, max_files)
    event_day = date_from_epoch_auto("event_time_ms")
    ingest = date_from_string("ingest_day")
    dropped = F.coalesce(F.date_add(event_day, days) < ingest, F.lit(False))

    def batch(df: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        flagged = df.withColumn("__dropped", dropped)
        flagged.where(~F.col("__dropped")).drop("__dropped").write.mode("overwrite").parquet(
            batch_folder(df, kept_dir, batch_id)
        )
        flagged.groupBy("ingest_day").agg(
            F.count(F.lit(1)).alias("arrived_count"), F.count_if(F.col("__dropped")).alias("dropped_count")
        ).write.mode("overwrite").parquet(batch_folder(df, counts_dir, batch_id))

    drain(events, out_dir, batch)
    return kept_dir, counts_dir


def arrivals_per_day(spark: SparkSession, counts_dir: str) -> DataFrame:
    return (
        spark.read.parquet(counts_dir)
        .groupBy("ingest_day")
        .agg(F.sum("arrived_count").alias("arrived_count"), F.sum("dropped_count").alias("dropped_count"))
    )


def stream_drop_expired_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrivals and drops per ingest day of the click stream."""
    out_dir = out_dir or new_folder(spark, "ingest-filter")
    _, counts = drop_expired_arrivals(spark, tables_dir, out_dir)
    return arrivals_per_day(spark, counts)


def retained_clicks_restart(spark: SparkSession, landing_dir: str, days: int = 100, files: str = "*.parquet", max_files: int = 1) -> DataFrame:
    """Stop the ingest filter after its first batch, start it again, and reconcile what it stored, per ingest day.

    A batch takes ``max_files`` files.
    """
    out_dir = new_folder(spark, "ingest-restart")

    def stop(batch_id: int) -> None:
        if batch_id == 1:
            raise InterruptedError("stopped between two batches")

    try:
        drop_expired_arrivals(spark, landing_dir, out_dir, days, files, max_files, stop)
    except StreamingQueryException as error:
        if "stopped between two batches" not in str(error):
            raise
    kept, counts = drop_expired_arrivals(spark, landing_dir, out_dir, days, files, max_files)
    stored = spark.read.parquet(kept).groupBy("ingest_day").agg(F.count(F.lit(1)).alias("retained_count"))
    return arrivals_per_day(spark, counts).join(stored, "ingest_day", "left").fillna(0, ["retained_count"])


def suppress_erased_visitors(
    spark: SparkSession,
    landing_dir: str,
    accounts: DataFrame,
    visitors: DataFrame,
    out_dir: str,
    files: str = "web_events*.parquet",
    max_files: int | None = None,
    before_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Store arriving clicks except those of people who asked for erasure; kept and suppressed rows per erased account.

    A click of an erased account's visitor is suppressed from the day of the
    request on, or always where either day is missing or not a date. Batches
    count per visitor, so a crawler's clicks collapse before they are joined
    with accounts. The next call with the same ``out_dir`` goes on where this one
    ended or stopped, and counts no click twice. ``before_batch`` is called with
    each batch's number.
    """
    erased = accounts.where(F.lower(F.trim("status")) == "erasure_requested").select(
        "account_id", date_from_string("erasure_requested_day").alias("day")
    )
    owners = visitors.select("visitor_id", "account_id").where("visitor_id IS NOT NULL").join(erased, "account_id").distinct().checkpoint()
    # One row per visitor: the first day from which clicks are suppressed, null for always.
    since = owners.groupBy("visitor_id").agg(
        F.when(F.count("day") == F.count(F.lit(1)), F.min("day")).alias("__since"), F.lit(True).alias("__erased")
    ).checkpoint()

    def batch(df: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        arrival = date_from_string("ingest_day")
        suppressed = F.coalesce(F.col("__erased") & F.coalesce(arrival >= F.col("__since"), F.lit(True)), F.lit(False))
        flagged = df.join(since, "visitor_id", "left").withColumn("__suppressed", suppressed)
        flagged.where(~F.col("__suppressed")).select(*df.columns).write.mode("overwrite").parquet(batch_folder(df, f"{out_dir}/retained", batch_id))
        flagged.where("__erased").groupBy("visitor_id").agg(
            F.count_if(~F.col("__suppressed")).alias("kept"), F.count_if(F.col("__suppressed")).alias("suppressed")
        ).write.mode("overwrite").parquet(batch_folder(df, f"{out_dir}/counts", batch_id))

    drain(file_stream(spark, landing_dir, files, max_files), out_dir, batch)
    counts = spark.read.parquet(f"{out_dir}/counts")
    return (
        counts.join(owners.select("visitor_id", "account_id").distinct(), "visitor_id")
        .groupBy("account_id")
        .agg(F.sum("kept").alias("kept_count"), F.sum("suppressed").alias("suppressed_count"))
    )


def stream_suppress_erased_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and suppressed clicks per erased account, for the click stream, accounts and visitors of a folder."""
    tables = FolderTables(spark, tables_dir)
    return suppress_erased_visitors(spark, tables_dir, tables.table("accounts"), tables.table("visitors"), new_folder(spark, "suppress-erased"))


def track_last_activity(
    spark: SparkSession, landing_dir: str, out_dir: str, files: str = "web_events*.parquet"
) -> str:
    """Stateful per-visitor last event day and event count; returns the updates folder.

    Streaming aggregation in update mode: the state store keeps one row per
    visitor across batches and restarts (no watermark, so rows arriving
    hundreds of days late still count), and each batch writes only the
    visitors it changed.
    """
    updates = f"{out_dir}/updates"
    day = date_from_epoch_auto("event_time_ms")
    agg = (
        file_stream(spark, landing_dir, files)
        .select("visitor_id", day.alias("d"))
        .where(F.col("visitor_id").isNotNull() & F.col("d").isNotNull())
        .groupBy("visitor_id")
        .agg(F.max("d").alias("last_event_date"), F.count(F.lit(1)).alias("event_count"))
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    drain(agg, out_dir, batch, "update")
    return updates


def latest_activity(spark: SparkSession, updates: str, as_of: _dt.date, inactive_days: int) -> DataFrame:
    """Each visitor's newest state from the per-batch updates."""
    cutoff = to_date(as_of) - _dt.timedelta(days=inactive_days)
    latest = (
        spark.read.parquet(updates)
        .groupBy("visitor_id")
        .agg(F.max_by(F.struct("last_event_date", "event_count"), F.col("batch_id")).alias("s"))
    )
    return latest.select(
        "visitor_id",
        F.col("s.last_event_date").alias("last_event_date"),
        F.col("s.event_count").alias("event_count"),
        (F.col("s.last_event_date") < F.lit(cutoff)).alias("inactive"),
    )


def stream_visitor_last_activity(
    spark: SparkSession, tables_dir: str, as_of=_dt.date(2027, 1, 1), inactive_days: int = 540, out_dir: str | None = None
) -> DataFrame:
    """Last activity day per visitor from the click stream, and whether it is inactive."""
    out_dir = out_dir or new_folder(spark, "last-activity")
    updates = track_last_activity(spark, tables_dir, out_dir)
    return latest_activity(spark, updates, as_of, inactive_days)
