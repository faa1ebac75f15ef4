import datetime as dt

from pyspark.sql import functions as F

from lethe.functions import dates as D
from lethe.operators import select as S


def test_epoch_auto_bands(spark):
    rows = [(1, None), (2, 999_999_999), (3, 1_735_689_599), (4, 1_735_689_600_000), (5, 1_735_689_600_000_000),
            (6, 10**18), (7, -5), (8, 99_999_999_999), (9, 100_000_000_000)]
    df = spark.createDataFrame(rows, "id int, t bigint")
    got = {r.id: (r.unit, r.d) for r in df.select("id", D.epoch_unit("t").alias("unit"), D.date_from_epoch_auto("t").alias("d")).collect()}
    assert got[1] == (None, None)
    assert got[2] == ("seconds", dt.date(2001, 9, 9))
    assert got[3] == ("seconds", dt.date(2024, 12, 31))
    assert got[4] == ("millis", dt.date(2025, 1, 1))
    assert got[5] == ("micros", dt.date(2025, 1, 1))
    assert got[6] == (None, None)
    assert got[7] == (None, None)
    assert got[8][0] == "seconds" and got[9][0] == "millis"


def test_explicit_units_floor_negative(spark):
    df = spark.createDataFrame([(-1,), (0,), (86_399,), (86_400,)], "s bigint")
    got = [r.d for r in df.select(D.date_from_epoch_seconds("s").alias("d")).collect()]
    assert got == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def test_string_whole_match(spark):
    rows = [("2024-01-05",), ("2024-13-01",), ("2024-01-05 10:00",), (" 2024-01-05",), ("2024/01/05",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.d for r in df.select(D.date_from_string("s").alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None, None, None]
    two = spark.createDataFrame([("24-03-05 10:11:12.123",), ("2024-03-05 10:11:12.123",), ("24-03-05 10:11:12.123 UTC",)], "s string")
    got = [r.d for r in two.select(D.date_from_string("s", "yy-MM-dd HH:mm:ss.SSS").alias("d")).collect()]
    assert got == [dt.date(2024, 3, 5), None, None]


def test_timestamp_day_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    assert df.select(D.date_from_timestamp("ts").alias("d")).first().d == dt.date(2024, 1, 1)


def test_boundary_and_null_rows(spark):
    as_of, days = dt.date(2027, 1, 1), 10
    cutoff = dt.date(2026, 12, 22)
    rows = [(1, cutoff - dt.timedelta(days=1)), (2, cutoff), (3, cutoff + dt.timedelta(days=1)), (4, None), (4, None)]
    df = spark.createDataFrame(rows, "id int, d date")
    exp = sorted(r.id for r in S.expired_by_age(df, "d", days, as_of).collect())
    kept = sorted(r.id for r in S.retained_by_age(df, "d", days, as_of).collect())
    strict = sorted(r.id for r in S.retained_by_age(df, "d", days, as_of, strict=True).collect())
    assert exp == [1]
    assert kept == [2, 3, 4, 4]
    assert strict == [3]
    # expired and kept split the input as a multiset
    assert sorted(exp + kept) == sorted(r.id for r in df.collect())


def test_retention_before_year_one_expires_nothing(spark):
    df = spark.createDataFrame([(1, dt.date(1, 1, 1)), (2, dt.date(2020, 1, 1))], "id int, d date")
    assert D.cutoff_date(dt.date(2027, 1, 1), 10**9) is None
    assert S.expired_by_age(df, "d", 10**9, dt.date(2027, 1, 1)).count() == 0
    assert S.retained_by_age(df, "d", 10**9, dt.date(2027, 1, 1)).count() == 2


def test_epoch_filter_reaches_parquet_scan(spark, scratch):
    path = f"{scratch}/t"
    spark.range(10).select((F.col("id") * 10**12).alias("t")).write.parquet(path)
    df = spark.read.parquet(path)
    plan = S.expired_by_age(df, "t", 730, dt.date(2027, 1, 1))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(t" in plan
