"""Normalise expiration columns to calendar days, and build age predicates.

Every function returns a ``Column`` built from Spark's own expressions, so the
work stays inside whole-stage code generation. Days are UTC calendar days:
instants are turned into days with integer arithmetic on the epoch, which does
not depend on the session time zone and cannot overflow a timestamp.

Age predicates compare the *raw* column with a constant wherever the type
allows it (dates, timestamps, epoch integers), so Catalyst can push them into
the Parquet scan as range filters instead of decoding every row first.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"

SECONDS_PER_DAY = 86_400
# Multipliers from each epoch unit to seconds.
UNIT_PER_SECOND = {"seconds": 1, "millis": 1_000, "micros": 1_000_000}
# Magnitude bands used to guess the unit of an integer epoch value:
# [0, 1e11) seconds, [1e11, 1e14) milliseconds, [1e14, 1e17) microseconds.
EPOCH_BANDS = (
    ("seconds", 0, 10**11),
    ("millis", 10**11, 10**14),
    ("micros", 10**14, 10**17),
)
# Unix day numbers of 0001-01-01 and 9999-12-31, the range of Spark's DateType.
MIN_UNIX_DAY = -719_162
MAX_UNIX_DAY = 2_932_896

_EPOCH = _dt.date(1970, 1, 1)


class BadDateType(ValueError):
    """The expiration column has a type that cannot be read as a date."""


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: str | Column, divisor: int) -> Column:
    """Integer division of a long by a positive constant, rounding towards minus infinity."""
    c = _col(c).cast("long")
    d = F.lit(int(divisor)).cast("long")
    # The numerator is an exact multiple of d, so rounding the quotient is exact.
    return F.round((c - F.pmod(c, d)) / d).cast("long")


def date_from_unix_day(day: Column) -> Column:
    """Calendar date from a day number since 1970-01-01; null outside years 1..9999."""
    return F.when(
        day.between(MIN_UNIX_DAY, MAX_UNIX_DAY), F.date_from_unix_date(day.cast("int"))
    )


def date_from_string(c: str | Column, fmt: str | None = DEFAULT_DATE_FORMAT) -> Column:
    """Parse text with a Spark datetime pattern and keep the day.

    The whole string must match the pattern; anything else (trailing text,
    other separators, blanks, impossible values) gives null. ``yy`` reads as
    20yy. No time zone shift is applied to the parsed day.
    """
    fmt = fmt or DEFAULT_DATE_FORMAT
    return F.try_to_date(_col(c), fmt) if _is_date_only(fmt) else F.try_to_timestamp(
        _col(c), F.lit(fmt)
    ).cast("timestamp_ntz").cast("date")


def _is_date_only(fmt: str) -> bool:
    return not any(ch in fmt for ch in "HhKkmsSaAnNVzZOXx")


def date_from_date(c: str | Column) -> Column:
    """A date column as it is."""
    return _col(c)


def date_from_timestamp(c: str | Column, ntz: bool = False) -> Column:
    """UTC calendar day of a timestamp (wall-clock day for TIMESTAMP_NTZ)."""
    c = _col(c)
    if ntz:
        return c.cast("date")
    return date_from_unix_day(floor_div(F.unix_micros(c), SECONDS_PER_DAY * 1_000_000))


def date_from_epoch(c: str | Column, unit: str) -> Column:
    """UTC calendar day of an epoch integer in a given unit (sub-units dropped)."""
    if unit not in UNIT_PER_SECOND:
        raise ValueError(f"unknown epoch unit {unit!r}")
    return date_from_unix_day(floor_div(_col(c), SECONDS_PER_DAY * UNIT_PER_SECOND[unit]))


def date_from_epoch_seconds(c: str | Column) -> Column:
    return date_from_epoch(c, "seconds")


def date_from_epoch_millis(c: str | Column) -> Column:
    return date_from_epoch(c, "millis")


def date_from_epoch_micros(c: str | Column) -> Column:
    return date_from_epoch(c, "micros")


def epoch_unit(c: str | Column) -> Column:
    """Unit guessed per row from the magnitude; null for negative, huge or null values."""
    c = _col(c)
    out = None
    for unit, lo, hi in EPOCH_BANDS:
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        out = F.when(cond, F.lit(unit)) if out is None else out.when(cond, F.lit(unit))
    return out


def date_from_epoch_auto(c: str | Column) -> Column:
    """UTC day of an epoch integer whose unit is chosen per row by magnitude."""
    c = _col(c)
    out = None
    for unit, lo, hi in EPOCH_BANDS:
        cond = (c >= F.lit(lo)) & (c < F.lit(hi))
        val = date_from_epoch(c, unit)
        out = F.when(cond, val) if out is None else out.when(cond, val)
    return out


def expiry_date(d: str | Column, days: int) -> Column:
    """Last day of the retention period: the decoded day plus ``days``."""
    return F.date_add(_col(d), F.lit(int(days)))


def cutoff_date(as_of: _dt.date, days: int) -> _dt.date | None:
    """``as_of - days``, or None when that falls before year 1 (nothing expires)."""
    try:
        return as_of - _dt.timedelta(days=int(days))
    except OverflowError:
        return None


def to_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class DateColumn:
    """How one expiration column turns into a calendar day.

    ``kind`` is one of ``string``, ``date``, ``timestamp``, ``timestamp_ntz``
    or ``epoch``. For ``epoch`` columns ``unit`` may pin the unit; without it
    the unit is chosen per row by magnitude.
    """

    name: str
    kind: str
    fmt: str | None = None
    unit: str | None = None

    @staticmethod
    def of(schema: T.StructType, name: str, fmt: str | None = None, unit: str | None = None) -> "DateColumn":
        """Pick the decoding from the column's type in ``schema``."""
        fields = {f.name: f for f in schema.fields}
        if name not in fields:
            raise KeyError(name)
        kind = date_kind(fields[name].dataType)
        if kind is None:
            raise BadDateType(f"column {name} has type {fields[name].dataType.simpleString()}")
        return DateColumn(name, kind, fmt if kind == "string" else None, unit if kind == "epoch" else None)

    def day(self) -> Column:
        """The decoded calendar day, null where missing or undecodable."""
        c = F.col(self.name)
        if self.kind == "string":
            return date_from_string(c, self.fmt)
        if self.kind == "date":
            return date_from_date(c)
        if self.kind == "timestamp":
            return date_from_timestamp(c)
        if self.kind == "timestamp_ntz":
            return date_from_timestamp(c, ntz=True)
        if self.unit:
            return date_from_epoch(c, self.unit)
        return date_from_epoch_auto(c)

    def before(self, cutoff: _dt.date | None) -> Column:
        """Rows whose day is before ``cutoff``; null or false otherwise.

        Written against the raw column where possible so the comparison is
        pushed into the scan.
        """
        if cutoff is None:
            return F.lit(False)
        c = F.col(self.name)
        if self.kind == "date":
            return c < F.lit(cutoff)
        if self.kind == "timestamp":
            return c < F.lit(_dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=_dt.timezone.utc))
        if self.kind == "timestamp_ntz":
            return c < F.lit(_dt.datetime(cutoff.year, cutoff.month, cutoff.day)).cast("timestamp_ntz")
        if self.kind == "epoch":
            day = (cutoff - _EPOCH).days
            if self.unit:
                return c < F.lit(day * SECONDS_PER_DAY * UNIT_PER_SECOND[self.unit])
            parts = []
            for unit, lo, hi in EPOCH_BANDS:
                top = min(hi, day * SECONDS_PER_DAY * UNIT_PER_SECOND[unit])
                if top > lo:
                    parts.append((c >= F.lit(lo)) & (c < F.lit(top)))
            if not parts:
                return F.lit(False)
            out = parts[0]
            for p in parts[1:]:
                out = out | p
            return out
        return self.day() < F.lit(cutoff)

    def expired(self, cutoff: _dt.date | None) -> Column:
        """Never-null flag: true when the day is before ``cutoff``."""
        return F.coalesce(self.before(cutoff), F.lit(False))

    def retained(self, cutoff: _dt.date | None, strict: bool = False) -> Column:
        """Rows a run keeps.

        Default: not expired, so the boundary day and undecodable rows stay.
        ``strict``: only rows whose day is after ``cutoff``, the rule of the
        original tool, which drops boundary-day and undated rows.
        """
        if cutoff is None:
            return F.lit(True) if not strict else self.day().isNotNull()
        if strict:
            return F.coalesce(self.day() > F.lit(cutoff), F.lit(False))
        return ~self.expired(cutoff)


def date_kind(dtype: T.DataType) -> str | None:
    """Decoding family of a Spark type, or None when it holds no date."""
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp_ntz"
    if isinstance(dtype, T.TimestampType):
        return "timestamp"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "epoch"
    return None
