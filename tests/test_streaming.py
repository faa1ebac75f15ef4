import datetime as dt
import glob
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lethe.streaming import inactivity, ingest

# Made-up click rows: (visitor_id, event_time_ms, ingest_day); one replay and one late arrival.
ROWS = [
    (1, 1_600_000_000_000, "2020-09-14"),
    (1, 1_600_000_000_000, "2023-01-01"),
    (2, 1_700_000_000, "2023-11-15"),
    (None, 1_700_000_000_000, "2023-11-15"),
    (3, None, "2023-11-15"),
]


def _land(spark, folder, rows, name):
    """Drop one Parquet file into the landing folder, as a collector would."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table(
        {
            "visitor_id": pa.array(cols[0], pa.int64()),
            "event_time_ms": pa.array(cols[1], pa.int64()),
            "ingest_day": pa.array(cols[2], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}")


def test_drop_expired_arrivals_and_restart(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, ROWS, "web_events_part1.parquet")
    out = f"{scratch}/out"
    _, counts = ingest.drop_expired_arrivals(spark, landing, out, files="web_events*")
    got = {r.ingest_day: (r.arrived_count, r.dropped_count) for r in ingest.arrivals_per_day(spark, counts).collect()}
    assert got == {"2020-09-14": (1, 0), "2023-01-01": (1, 1), "2023-11-15": (3, 0)}
    # a restart on the same checkpoint reads only new files
    _land(spark, landing, [(4, 1_500_000_000_000, "2024-01-01")], "web_events_part2.parquet")
    ingest.drop_expired_arrivals(spark, landing, out, files="web_events*")
    got = {r.ingest_day: (r.arrived_count, r.dropped_count) for r in ingest.arrivals_per_day(spark, counts).collect()}
    assert got["2023-11-15"] == (3, 0) and got["2024-01-01"] == (1, 1)


def test_last_activity_keeps_state_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, ROWS, "web_events_part1.parquet")
    out = f"{scratch}/state"
    updates = ingest.track_last_activity(spark, landing, out, files="web_events*")
    _land(spark, landing, [(2, 1_262_304_000_000, "2024-02-01")], "web_events_part2.parquet")  # very late row
    ingest.track_last_activity(spark, landing, out, files="web_events*")
    got = {r.visitor_id: (r.last_event_date, r.event_count, r.inactive)
           for r in ingest.latest_activity(spark, updates, dt.date(2027, 1, 1), 540).collect()}
    assert got == {1: (dt.date(2020, 9, 13), 2, True), 2: (dt.date(2023, 11, 14), 2, True)}


def _ms(day):
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _stop_at(number):
    def check(batch_id):
        if batch_id == number:
            raise InterruptedError("stopped on purpose")

    return check


# Made-up clicks, one list for each file: (visitor_id, event time, ingest_day). With 10 days of retention, visitor 1
# becomes inactive, returns and becomes inactive again; 2 is postponed by a late click; 3 is inactive on arrival.
FILES = [
    [(1, _ms("2024-01-01"), "2024-01-01"), (2, _ms("2024-01-01"), "2024-01-01")],
    [(2, _ms("2024-01-05"), "2024-01-06"), (3, _ms("2023-01-01"), "2024-01-06"), (2, _ms("2024-01-06"), "2024-01-08")],
    [(2, _ms("2024-01-07"), "2024-01-08"), (1, _ms("2024-01-14"), "2024-01-15")],
    [(3, _ms("2023-01-02"), "2024-01-20"), (None, _ms("2024-01-20"), "2024-01-26"), (1, None, None)],
]
INACTIVE = {(1, "2024-01-12", "2024-01-01"), (1, "2024-01-25", "2024-01-14"), (2, "2024-01-18", "2024-01-07"), (3, "2024-01-06", "2023-01-01")}


@pytest.mark.parametrize("max_files", [None, 1])
def test_inactive_visitors_are_told_once_whatever_the_batches_and_stops(spark, scratch, max_files):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i, rows in enumerate(FILES):
        _land(spark, landing, rows, f"web_events{i}.parquet")
        os.utime(f"{landing}/web_events{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    if max_files:
        with pytest.raises(StreamingQueryException):
            inactivity.announce_inactive(spark, landing, out, 10, max_files=1, before_batch=_stop_at(2))
    found = inactivity.announce_inactive(spark, landing, out, 10, max_files=max_files).collect()
    assert sorted((r.visitor_id, str(r.inactive_on), str(r.last_activity)) for r in found) == sorted(INACTIVE)
    again = inactivity.announce_inactive(spark, landing, out, 10, max_files=max_files)
    assert again.count() == len(INACTIVE)


def test_many_inactive_visitors_are_told_without_a_call_for_each(spark, scratch):
    clicks = spark.range(300_000).selectExpr("id AS visitor_id", f"{_ms('2024-01-01')} AS event_time_ms", "'2024-01-01' AS ingest_day")
    clicks.union(spark.sql(f"SELECT -1, {_ms('2024-03-01')}, '2024-03-01'")).coalesce(1).write.parquet(f"{scratch}/landing")
    started = time.monotonic()
    found = inactivity.announce_inactive(spark, f"{scratch}/landing", f"{scratch}/out", 10, files="*.parquet")
    assert found.where("inactive_on = DATE'2024-01-12'").count() == found.count() == 300_000
    assert time.monotonic() - started < 60


def test_a_late_click_of_the_latest_day_postpones_who_was_inactive_already(spark, scratch):
    # Made-up clicks: the visitor is inactive on 2024-02-01 still, until the second file of that day brings a new click.
    files = [[(1, _ms("2024-01-01"), "2024-01-01"), (1, _ms("2024-01-01"), "2024-02-01")], [(1, _ms("2024-01-31"), "2024-02-01")], [(None, None, "2024-03-01")], [(None, None, "2024-03-02")]]
    for i, rows in enumerate(files):
        _land(spark, f"{scratch}/landing", rows, f"web_events{i}.parquet")
        os.utime(f"{scratch}/landing/web_events{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    found = inactivity.announce_inactive(spark, f"{scratch}/landing", f"{scratch}/out", 10, max_files=1).collect()
    assert sorted(str(r.inactive_on) for r in found) == ["2024-01-12", "2024-02-11"]
    assert len(glob.glob(f"{scratch}/out/state/*/*")) == 2


def test_suppressed_clicks_count_once_after_a_stop(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    for i in range(3):
        _land(spark, landing, [(1, 1, "2024-01-01"), (1, 1, "2024-03-01"), (2, 1, "2024-03-01")], f"web_events{i}.parquet")
    accounts = spark.createDataFrame([(7, "Erasure_requested", "2024-02-01")], "account_id int, status string, erasure_requested_day string")
    visitors = spark.createDataFrame([(1, 7), (2, 8)], "visitor_id bigint, account_id int")
    with pytest.raises(StreamingQueryException):
        ingest.suppress_erased_visitors(spark, landing, accounts, visitors, out, max_files=1, before_batch=_stop_at(1))
    [row] = ingest.suppress_erased_visitors(spark, landing, accounts, visitors, out, max_files=1).collect()
    assert (row.account_id, row.kept_count, row.suppressed_count) == (7, 3, 3)
    assert spark.read.parquet(f"{out}/retained").count() == 6


def test_a_new_checkpoint_keeps_earlier_output(spark, scratch):
    for name in ("first", "second"):
        _land(spark, f"{scratch}/{name}", [(1, 1_700_000_000_000, "2023-11-15")], "web_events.parquet")
        kept, _ = ingest.drop_expired_arrivals(spark, f"{scratch}/{name}", f"{scratch}/out")
        os.rename(f"{scratch}/out/_checkpoint", f"{scratch}/checkpoint of {name}")
    assert spark.read.parquet(kept).count() == 2
