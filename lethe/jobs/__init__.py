"""Named retention jobs of the web shop's lake.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds one Parquet
dataset per table (``<tables_dir>/<table>.parquet``), including the
``retention_policies`` table, and returns a DataFrame. Jobs that change
tables work on a :class:`lethe.sources.lake.Lake` instead.
"""

import datetime as _dt

# Reporting date used by the scheduled jobs unless a caller passes another.
REPORT_DATE = _dt.date(2027, 1, 1)

POLICY_TABLE = "retention_policies"
