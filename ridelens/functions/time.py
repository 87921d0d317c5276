"""Calendar and clock expressions.

All of them work on epoch microseconds, so they give the same answer whatever
the session time zone is. Local time is the wall clock of ``LOCAL_TZ`` obtained
with ``from_utc_timestamp`` (which shifts by the zone's offset at that instant).

Day-of-week conventions: ``dow_sunday0`` is 0 = Sunday … 6 = Saturday;
``weekday_monday0`` is 0 = Monday … 6 = Sunday.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = datetime(2025, 9, 1, tzinfo=timezone.utc)
LOCAL_TZ = "Africa/Tunis"

US_PER_MINUTE = 60_000_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000
TWO_PI = 2.0 * math.pi


def as_utc(ts) -> datetime:
    """Normalise a reference time to an aware UTC datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def lit_ts(ts) -> Column:
    """A timestamp literal for an instant (session-zone independent)."""
    return F.lit(as_utc(ts))


def ago(as_of, **delta) -> Column:
    """``as_of - timedelta(**delta)`` as a literal."""
    return F.lit(as_utc(as_of) - timedelta(**delta))


def in_window(col, as_of, **delta) -> Column:
    """Half-open window ``[as_of - delta, as_of)`` on a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ago(as_of, **delta)) & (c < lit_ts(as_of))


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(col) -> Column:
    return F.unix_micros(_c(col))


def local_micros(col, tz: str = LOCAL_TZ) -> Column:
    return F.unix_micros(F.from_utc_timestamp(_c(col), tz))


def floor_div(us: Column, unit: int) -> Column:
    """Exact floor division of a bigint by a positive unit."""
    return ((us - F.pmod(us, F.lit(unit))) / F.lit(unit)).cast("long")


def _hour_of(us: Column) -> Column:
    return floor_div(F.pmod(us, F.lit(US_PER_DAY)), US_PER_HOUR).cast("int")


def _dow_sunday0_of(us: Column) -> Column:
    # 1970-01-01 was a Thursday (4 when Sunday is 0)
    return F.pmod(floor_div(us, US_PER_DAY) + 4, F.lit(7)).cast("int")


def utc_hour(col) -> Column:
    return _hour_of(micros(col))


def local_hour(col, tz: str = LOCAL_TZ) -> Column:
    return _hour_of(local_micros(col, tz))


def utc_dow_sunday0(col) -> Column:
    return _dow_sunday0_of(micros(col))


def local_dow_sunday0(col, tz: str = LOCAL_TZ) -> Column:
    return _dow_sunday0_of(local_micros(col, tz))


def weekday_monday0(dow_sunday0: Column) -> Column:
    return F.pmod(dow_sunday0 + 6, F.lit(7)).cast("int")


def utc_date(col) -> Column:
    return F.date_from_unix_date(floor_div(micros(col), US_PER_DAY).cast("int"))


def local_date(col, tz: str = LOCAL_TZ) -> Column:
    return F.date_from_unix_date(floor_div(local_micros(col, tz), US_PER_DAY).cast("int"))


def utc_month(col) -> Column:
    return F.month(utc_date(col)).cast("int")


def local_month(col, tz: str = LOCAL_TZ) -> Column:
    return F.month(local_date(col, tz)).cast("int")


def utc_hour_bucket(col) -> Column:
    """``date_trunc('hour', ts)`` in UTC, as an instant."""
    us = micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def utc_day_bucket(col) -> Column:
    us = micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_DAY)))


def local_hour_slot(col, tz: str = LOCAL_TZ) -> Column:
    """Local wall-clock time truncated to the hour, returned as that UTC instant."""
    us = local_micros(col, tz)
    return F.to_utc_timestamp(F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR))), tz)


def bucket_start(col, minutes: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``minutes`` holding ``col``."""
    us = micros(col)
    unit = minutes * US_PER_MINUTE
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit)))


def minutes_between(later, earlier) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (microseconds kept)."""
    return (micros(later) - micros(earlier)) / F.lit(float(US_PER_MINUTE))


def days_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(US_PER_DAY))


def whole_days_since(col, as_of, missing: int = 999) -> Column:
    """``floor((as_of - t) / 1 day)``, ``missing`` when ``t`` is null."""
    delta = micros(lit_ts(as_of)) - micros(col)
    return F.coalesce(floor_div(delta, US_PER_DAY).cast("int"), F.lit(missing))


def cyclic(col, period: float) -> tuple[Column, Column]:
    """(sin, cos) of ``2π·x/period``."""
    angle = F.lit(TWO_PI) * _c(col).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def is_peak_hour(hour: Column) -> Column:
    return hour.between(7, 9) | hour.between(17, 20)


def period_of_hour(hour: Column) -> Column:
    return (F.when(is_peak_hour(hour), "peak")
            .when(hour < 5, "night")
            .when(hour < 7, "early_morning")
            .otherwise("off_peak"))
