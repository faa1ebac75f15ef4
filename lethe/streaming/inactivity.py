"""Announce visitors on the day their last activity passes retention, while the click stream goes on.

The ingest day is the clock. Each visitor's state is one small row, with the day on which they are to be announced; that
happens once a later ingest day has arrived, so visitors who never come back are announced too. New clicks postpone the
day, and visitors who return can be announced again. Batches, stops and restarts do not change what is announced.

Every batch joins its clicks to the state that the batch before it stored, for all visitors at once, and stores the next.
A state stays until the second batch after it is done; the last two states of a run stay for the next run.

Files must arrive in order of ingest day; a row whose ingest day is before that of an earlier batch comes too late to
count. Rows without a visitor, an ingest day or an event day count for nobody, but their ingest day moves the clock.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lethe.functions.dates import date_from_epoch_auto, date_from_string
from lethe.sources.workspace import new_folder, remove_folder
from lethe.streaming.ingest import batch_folder, drain, file_stream

#: A visitor from one of their ingest days to the next; days are counted from 1970-01-01. `last` is the latest event day
#: known by `day`, `before` the latest known before it, and `due` the day to announce them, unless clicks arrive until
#: `next_day`. The row without a visitor keeps the clock.
STATE = "visitor_id bigint, day int, last int, before int, next_day int, due int"


def follow(earlier: DataFrame, clicks: DataFrame, clock: int | None, days: int) -> DataFrame:
    """The visitors' next state, and the rows that fell due between two of their ingest days."""
    # Clicks of the clock's own day can still change who is due; of those seen before it, who has no due day was told.
    told = (F.col("day") < clock) & F.coalesce(F.col("due") < clock, F.lit(True))
    known = earlier.select("visitor_id", "day", "last", "before", told.alias("told"))
    fresh = clicks if clock is None else clicks.where(F.col("day") >= clock)
    fresh = fresh.select("visitor_id", "day", F.col("active").alias("last"), F.lit(None).cast("int").alias("before"), F.lit(False).alias("told"))
    daily = known.unionByName(fresh).groupBy("visitor_id", "day").agg(*[F.max(c).alias(c) for c in ("last", "before", "told")])
    visits = Window.partitionBy("visitor_id").orderBy("day")
    rows = daily.withColumn("last", F.max("last").over(visits)).select(
        "visitor_id", "day", "last", F.coalesce(F.lag("last").over(visits), "before").alias("before"), F.lead("day").over(visits).alias("next_day"), "told"
    )
    due = F.greatest("day", F.col("last") + days + 1)
    # Who was inactive on the day before already, and still is, has been announced.
    still = F.coalesce((due == F.col("day")) & (F.col("before") + days < F.col("day") - 1), F.lit(False))
    rows = rows.withColumn("due", F.when(~still & ~F.coalesce("told", F.lit(False)), due)).drop("told")
    return rows.where("next_day IS NULL OR due < next_day")


def announce_inactive(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    days: int = 540,
    files: str = "web_events*.parquet",
    max_files: int | None = None,
    before_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Follow the click stream until it is drained; everyone announced so far: visitor_id, inactive_on, last_activity.

    A visitor is inactive on a day that is more than ``days`` after their last activity. The next call with the same
    ``out_dir`` goes on where this one ended or stopped. ``before_batch`` is called with each batch's number.
    """
    active = F.unix_date(date_from_epoch_auto("event_time_ms"))
    clicks = file_stream(spark, landing_dir, files, max_files).select(
        F.when(active.isNotNull(), F.col("visitor_id")).alias("visitor_id"), F.unix_date(date_from_string("ingest_day")).alias("day"), active.alias("active")
    )
    stored = []

    def batch(df: DataFrame, batch_id: int) -> None:
        if before_batch is not None:
            before_batch(batch_id)
        session, folder = df.sparkSession, batch_folder(df, f"{out_dir}/state", batch_id)
        if batch_id:
            earlier = session.read.schema(STATE).parquet(batch_folder(df, f"{out_dir}/state", batch_id - 1)).where("next_day IS NULL")
        else:
            earlier = session.createDataFrame([], STATE)
        clock = earlier.agg(F.max("day")).first()[0]
        follow(earlier, df.where("day IS NOT NULL"), clock, days).write.mode("overwrite").parquet(folder)
        state = session.read.schema(STATE).parquet(folder)
        now = state.agg(F.max("day")).first()[0]
        told = state.where(F.col("visitor_id").isNotNull() & (F.col("due") < F.coalesce("next_day", F.lit(now))))
        dated = told.select("visitor_id", *[F.date_from_unix_date(c).alias(name) for c, name in (("due", "inactive_on"), ("last", "last_activity"))])
        dated.write.mode("overwrite").parquet(batch_folder(df, f"{out_dir}/inactive", batch_id))
        stored.append(folder)
        if len(stored) > 2:
            remove_folder(session, stored.pop(0))

    drain(clicks, out_dir, batch)
    columns = "visitor_id bigint, inactive_on date, last_activity date"
    return spark.read.schema(columns).parquet(f"{out_dir}/inactive").select("visitor_id", "inactive_on", "last_activity")


def stream_inactive_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors of a folder's click stream and the days on which they became inactive for 540 days."""
    return announce_inactive(spark, tables_dir, new_folder(spark, "inactive-visitors"))
