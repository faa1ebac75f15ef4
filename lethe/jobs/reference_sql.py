"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named after the tables.

Tests run each statement on the same Parquet tables and compare it with the
Spark job. Days are computed here with plain integer arithmetic on the epoch,
independently of the library's column functions.
"""

# UTC day number of an epoch integer whose unit is chosen by magnitude.
_AUTO_DAY = (
    "CASE WHEN {v} >= 0 AND {v} < 100000000000 THEN floor({v} / 86400.0) "
    "WHEN {v} >= 100000000000 AND {v} < 100000000000000 THEN floor({v} / 86400000.0) "
    "WHEN {v} >= 100000000000000 AND {v} < 100000000000000000 THEN floor({v} / 86400000000.0) END"
)


def auto_day(v: str) -> str:
    return _AUTO_DAY.format(v=v)


def auto_date(v: str) -> str:
    return f"(DATE '1970-01-01' + CAST({auto_day(v)} AS INTEGER))"


# Click-stream rows past 730 days as of 2027-01-01 (day 20089 is 2025-01-01).
EXPIRED_CLICK_ROWS = f"SELECT * FROM web_events WHERE {auto_day('event_time_ms')} < 20089"
KEPT_CLICK_ROWS = f"SELECT * FROM web_events WHERE NOT coalesce({auto_day('event_time_ms')} < 20089, false)"
VISITORS_OF_EXPIRED_CLICKS = (
    f"SELECT * FROM visitors WHERE visitor_id IN (SELECT visitor_id FROM ({EXPIRED_CLICK_ROWS}) WHERE visitor_id IS NOT NULL)"
)
EVENT_PREDICATE = "((event_type = 'error' AND site_code = 'app') OR visitor_id = 1)"


EXPIRED_CLICKS = EXPIRED_CLICK_ROWS

KEPT_CLICKS = KEPT_CLICK_ROWS

VISITORS_SEEN_AFTER_CUTOFF = "SELECT * FROM visitors WHERE last_seen_day > DATE '2025-07-10'"

CLICKS_MATCHING_PREDICATES = f"SELECT * FROM web_events WHERE {EVENT_PREDICATE}"

CLICKS_NOT_MATCHING_PREDICATES = f"SELECT * FROM web_events WHERE NOT coalesce({EVENT_PREDICATE}, false)"

CLICKS_WITH_ALL_PREDICATES_FALSE = f"SELECT * FROM web_events WHERE NOT {EVENT_PREDICATE}"

ERASURE_REQUESTED_ACCOUNT_KEYS = "SELECT account_id FROM accounts WHERE lower(trim(status)) = 'erasure_requested'"

VISITORS_OF_EXPIRED_CLICKS_ALL = VISITORS_OF_EXPIRED_CLICKS

VISITORS_WITHOUT_EXPIRED_CLICKS = f"SELECT * FROM visitors EXCEPT ALL {VISITORS_OF_EXPIRED_CLICKS}"

TRAITS_OF_EXPIRED_VISITORS = (
        "SELECT t.* FROM visitor_traits t WHERE EXISTS (SELECT 1 FROM (" + VISITORS_OF_EXPIRED_CLICKS + ") v "
        "WHERE v.visitor_id = t.visitor_id AND v.site_code = t.site_code)"
    )

LIVE_CLICKS_OF_EXPIRED_VISITORS = (
        "SELECT k.visitor_id, count(*) AS live_event_count FROM (" + KEPT_CLICK_ROWS + ") k "
        "WHERE k.visitor_id IN (SELECT visitor_id FROM (" + VISITORS_OF_EXPIRED_CLICKS + ")) GROUP BY k.visitor_id"
    )

SMALLEST_VISITOR_ACCOUNT_KEYS = "SELECT account_id FROM visitors WHERE account_id IS NOT NULL ORDER BY account_id LIMIT 1000"

PURCHASE_DAYS = "SELECT purchase_id, purchase_date AS d FROM purchases"

ACCOUNT_CLOSING_DAYS = (
        "SELECT account_id, DATE '1970-01-01' + CAST(floor(closed_epoch_s / 86400.0) AS INTEGER) AS closed_date "
        "FROM accounts"
    )

TRAIT_OBSERVATION_DAYS = (
        "SELECT trait_id, DATE '1970-01-01' + CAST(floor(observed_us / 86400000000.0) AS INTEGER) AS observed_date "
        "FROM visitor_traits"
    )

CLICK_DAYS_AS_MILLIS = (
        "SELECT event_uid, event_time_ms, DATE '1970-01-01' + CAST(floor(event_time_ms / 86400000.0) AS INTEGER) "
        "AS event_date FROM web_events"
    )

MANIFEST_VERIFICATION_DAYS = "SELECT file_id, CAST(timezone('UTC', verified_ts) AS DATE) AS verified_date FROM file_manifests"

MANIFEST_EXPORT_DAYS = (
        "SELECT file_id, CASE WHEN export_epoch >= 0 AND export_epoch < 100000000000 THEN 'seconds' "
        "WHEN export_epoch >= 100000000000 AND export_epoch < 100000000000000 THEN 'millis' "
        "WHEN export_epoch >= 100000000000000 AND export_epoch < 100000000000000000 THEN 'micros' END AS unit, "
        f"{auto_date('export_epoch')} AS export_date FROM file_manifests"
    )

CLICKS_EXPIRING_PER_DAY_2027 = (
        f"SELECT {auto_date('event_time_ms')} + 730 AS expiry_date, count(*) AS row_count FROM web_events "
        f"WHERE {auto_date('event_time_ms')} + 730 BETWEEN DATE '2027-01-01' AND DATE '2027-12-31' GROUP BY 1"
    )

CLICK_TREE_COUNTS = (
        "SELECT 'lake.web_events' AS table_name, count(*) AS original_count, "
        f"count(*) FILTER (WHERE {auto_day('event_time_ms')} < 20089) AS expired_count, "
        f"count(*) FILTER (WHERE NOT coalesce({auto_day('event_time_ms')} < 20089, false)) AS retained_count "
        "FROM web_events UNION ALL "
        "SELECT 'lake.visitors', count(*), count(*) FILTER (WHERE visitor_id IN (SELECT visitor_id FROM ("
        + EXPIRED_CLICK_ROWS + "))), count(*) FILTER (WHERE visitor_id NOT IN (SELECT visitor_id FROM ("
        + EXPIRED_CLICK_ROWS + ") WHERE visitor_id IS NOT NULL)) FROM visitors UNION ALL "
        "SELECT 'lake.visitor_traits', count(*), count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ("
        + VISITORS_OF_EXPIRED_CLICKS + ") v WHERE v.visitor_id = t.visitor_id AND v.site_code = t.site_code)), "
        "count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM (" + VISITORS_OF_EXPIRED_CLICKS + ") v "
        "WHERE v.visitor_id = t.visitor_id AND v.site_code = t.site_code)) FROM visitor_traits t"
    )

PURCHASES_PAST_TEN_YEARS = (
        "SELECT count(*) FILTER (WHERE purchase_date < DATE '2017-01-03') AS expired_count, "
        "count(*) FILTER (WHERE purchase_date IS NULL OR purchase_date >= DATE '2017-01-03') AS kept_count, "
        "count(*) FILTER (WHERE purchase_date IS NULL) AS null_date_count, "
        "coalesce(bool_or(purchase_date < DATE '2017-01-03'), false) AS has_expired FROM purchases"
    )

ACCOUNTS_NOT_CLOSED_FIVE_YEARS = (
        "SELECT account_id, status FROM accounts WHERE NOT coalesce("
        "DATE '1970-01-01' + CAST(floor(closed_epoch_s / 86400.0) AS INTEGER) < DATE '2022-01-02', false)"
    )

MANIFEST_EXPIRY_DAYS = (
        "SELECT file_id, CASE WHEN regexp_full_match(written_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(written_day, '%Y-%m-%d') AS DATE) + 400 END AS expiry_date, "
        "CASE WHEN regexp_full_match(written_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(written_day, '%Y-%m-%d') AS DATE) + 400 < DATE '2027-01-01' END AS expired "
        "FROM file_manifests"
    )

DISTINCT_VISITORS_OF_EXPIRED_CLICKS = (
        "SELECT lower(site_code) AS site_code, CAST(count(DISTINCT visitor_id) AS DOUBLE) AS visitors_estimate "
        f"FROM ({EXPIRED_CLICK_ROWS}) WHERE visitor_id IS NOT NULL GROUP BY 1"
    )

# Per ingest day that lost clicks: rows removed, live, and removed but still stored somewhere.
CLICKS_PURGED_PER_DAY = (
        "SELECT ingest_day, count(*) FILTER (WHERE gone) AS removed_count, count(*) FILTER (WHERE NOT gone) AS live_count, "
        f"CAST(0 AS BIGINT) AS removed_rows_stored FROM (SELECT ingest_day, coalesce({auto_day('event_time_ms')} < 20089, false) "
        "AS gone FROM web_events) GROUP BY ingest_day HAVING bool_or(gone)"
    )

# Keys left in three linked keyed tables after an erasure of the accounts that asked for it.
KEYS_LEFT_AFTER_ERASURE = """
WITH gone AS (SELECT account_id FROM accounts WHERE lower(trim(status)) = 'erasure_requested'),
  gone_visitors AS (SELECT visitor_id, site_code FROM visitors SEMI JOIN gone USING (account_id))
SELECT 'accounts' AS table_name, CAST(account_id AS VARCHAR) AS row_key FROM accounts ANTI JOIN gone USING (account_id)
UNION ALL SELECT 'visitors', CAST(visitor_id AS VARCHAR) FROM visitors ANTI JOIN gone USING (account_id)
UNION ALL SELECT 'visitor_traits', trait_id FROM visitor_traits ANTI JOIN gone_visitors USING (visitor_id, site_code)
"""

# Per ingest day: clicks before a run, after it, after its undo and after the undo of that.
CLICKS_PER_DAY_UNDONE_AND_REDONE = f"""
SELECT ingest_day, count(*) AS original_count, count(*) FILTER (WHERE NOT gone) AS retired_count, count(*) AS undone_count,
  count(*) FILTER (WHERE NOT gone) AS redone_count
FROM (SELECT ingest_day, coalesce({auto_day('event_time_ms')} < 20089, false) AS gone FROM web_events) GROUP BY ingest_day
"""

# From one counted ingest day of a visitor (d) to the next, the latest event day known (l) stays the same.
INACTIVE_VISITORS = f"""
WITH dated AS (
    SELECT visitor_id, CASE WHEN regexp_full_match(ingest_day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast(ingest_day AS DATE) END AS d,
        {auto_date('event_time_ms')} AS e
    FROM web_events
), daily AS (
    SELECT visitor_id, d, max(e) AS e FROM dated WHERE visitor_id IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL GROUP BY ALL
), known AS (
    SELECT visitor_id, d, max(e) OVER (PARTITION BY visitor_id ORDER BY d) AS l,
        lead(d) OVER (PARTITION BY visitor_id ORDER BY d) AS next_d FROM daily
), due AS (
    SELECT *, greatest(d, l + 541) AS due, lag(l) OVER (PARTITION BY visitor_id ORDER BY d) AS before FROM known
)
SELECT visitor_id, due AS inactive_on, l AS last_activity FROM due
WHERE due < coalesce(next_d, (SELECT max(d) FROM dated)) AND (due > d OR before IS NULL OR before + 540 >= due - 1)
"""

# Day 20688 is 2026-08-23: a run on 2026-12-01 that keeps 100 days, while later clicks arrive.
CLICKS_KEPT_DURING_INGEST = (
    f"SELECT * FROM web_events WHERE ingest_day > '2026-11-30' OR (ingest_day <= '2026-11-30' AND NOT coalesce({auto_day('event_time_ms')} < 20688, false))"
)
