"""Jobs compared with their reference SQL (DuckDB) on the sf0.01 tables."""

import datetime as dt
import math

import duckdb
import pytest

from lethe.jobs import decoding, selections
from lethe.jobs import reference_sql as ref
from lethe.streaming import inactivity

CASES = [
    (selections.expired_by_age, ref.EXPIRED_CLICKS, ["event_uid", "event_time_ms", "ingest_ts"]),
    (selections.retained_by_age, ref.KEPT_CLICKS, ["event_uid", "event_time_ms", "ingest_ts"]),
    (selections.retained_by_age_strict, ref.VISITORS_SEEN_AFTER_CUTOFF, ["visitor_id"]),
    (selections.expired_by_predicates, ref.CLICKS_MATCHING_PREDICATES, ["event_uid", "ingest_ts"]),
    (selections.retained_by_predicates, ref.CLICKS_NOT_MATCHING_PREDICATES, ["event_uid", "ingest_ts"]),
    (selections.retained_by_predicates_strict, ref.CLICKS_WITH_ALL_PREDICATES_FALSE, ["event_uid", "ingest_ts"]),
    (selections.expired_keys, ref.ERASURE_REQUESTED_ACCOUNT_KEYS, ["account_id"]),
    (selections.cascade_expired, ref.VISITORS_OF_EXPIRED_CLICKS_ALL, ["visitor_id"]),
    (selections.cascade_retained, ref.VISITORS_WITHOUT_EXPIRED_CLICKS, ["visitor_id"]),
    (selections.cascade_composite_key, ref.TRAITS_OF_EXPIRED_VISITORS, ["trait_id"]),
    (selections.shared_dimension_conflicts, ref.LIVE_CLICKS_OF_EXPIRED_VISITORS, ["visitor_id", "live_event_count"]),
    (selections.take_parent_keys, ref.SMALLEST_VISITOR_ACCOUNT_KEYS, ["account_id"]),
    (decoding.date_from_date, ref.PURCHASE_DAYS, ["purchase_id", "d"]),
    (decoding.date_from_epoch_seconds, ref.ACCOUNT_CLOSING_DAYS, ["account_id", "closed_date"]),
    (decoding.date_from_epoch_micros, ref.TRAIT_OBSERVATION_DAYS, ["trait_id", "observed_date"]),
    (decoding.date_from_epoch_millis, ref.CLICK_DAYS_AS_MILLIS, ["event_uid", "event_time_ms", "event_date"]),
    (decoding.date_from_timestamp, ref.MANIFEST_VERIFICATION_DAYS, ["file_id", "verified_date"]),
    (decoding.date_from_epoch_auto, ref.MANIFEST_EXPORT_DAYS, ["file_id", "unit", "export_date"]),
    (decoding.upcoming_expiry_by_day, ref.CLICKS_EXPIRING_PER_DAY_2027, ["expiry_date", "row_count"]),
    (decoding.expiry_date, ref.MANIFEST_EXPIRY_DAYS, ["file_id", "expiry_date", "expired"]),
    (inactivity.stream_inactive_visitors, ref.INACTIVE_VISITORS, ["visitor_id", "inactive_on", "last_activity"]),
]


def _duck(sf_dir, sql, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["web_events", "visitors", "visitor_traits", "accounts", "purchases", "support_tickets", "file_manifests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    df = con.execute(sql).df()
    return sorted(tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False))


def _norm(v):
    """Plain Python value for comparison: NaN/NaT to None, pandas and numpy scalars unwrapped."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ in ("NaTType", "NAType"):
        return None
    if type(v).__name__ == "Timestamp":
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _like(want_row, got_row):
    """DuckDB returns DATE columns as datetimes through pandas; compare them as dates."""
    return tuple(
        w.date() if isinstance(w, dt.datetime) and type(g) is dt.date else w for w, g in zip(want_row, got_row)
    )


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql, cols):
    sf = f"{data_dir}/sf0.01"
    got = sorted(tuple(_norm(v) for v in r) for r in job(spark, sf).select(*cols).collect())
    want = _duck(sf, sql, cols)
    if got:
        want = sorted(_like(w, got[0]) for w in want)
    assert got == want
