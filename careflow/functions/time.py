"""UTC calendar helpers that do not depend on the session time zone.

Spark renders timestamps in the session zone; clinical dates here are UTC
calendar dates. These expressions compute them from epoch arithmetic, so the
result is the same whatever ``spark.sql.session.timeZone`` says. All are
built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp (a bucket key)."""
    return _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)


def utc_hour_number(ts) -> Column:
    """Hours since 1970-01-01 00:00 UTC of a timestamp (a bucket key)."""
    return _floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY // 24)


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def date_midnight(d) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def utc_midnight(ts) -> Column:
    """00:00 UTC of the day of a timestamp."""
    return date_midnight(utc_date(ts))


def utc_month_start(ts) -> Column:
    """First instant (00:00 UTC on day 1) of the UTC month of a timestamp."""
    return date_midnight(F.trunc(utc_date(ts), "month"))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floor of each epoch second)."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def micros_between(later, earlier) -> Column:
    """Exact microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def utc_instant(text: str) -> Column:
    """A timestamp literal for a UTC date or date-time ("2018-01-01",
    "2018-01-01 06:30:00"), independent of the session time zone."""
    import datetime as dt
    value = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
