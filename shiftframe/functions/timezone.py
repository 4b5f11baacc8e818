"""Time-zone aware expressions.

The session zone is UTC.  A local day in the business zone has 23, 24 or 25
hours, so day bounds are computed per zone from local midnights, never as
"+24h".  Bounds for a query are computed once on the driver from its
parameters and enter the plan as literals, which lets Parquet skip row groups
by ``event_time`` statistics; the exact local-day test is applied as well.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftframe.schema import BUSINESS_TZ

UTC = dt.timezone.utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Calendar date of an instant in ``tz`` (requires the UTC session zone)."""
    return F.to_date(F.from_utc_timestamp(_col(ts), tz))


def local_wall_clock(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Wall-clock reading of an instant in ``tz`` as TIMESTAMP_NTZ."""
    return F.from_utc_timestamp(_col(ts), tz).cast("timestamp_ntz")


def to_date_value(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def midnight_utc(day: dt.date | str, tz: str) -> dt.datetime:
    """The instant of local midnight starting ``day`` in ``tz`` (naive UTC datetime)."""
    d = to_date_value(day)
    local = dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz))
    return local.astimezone(UTC).replace(tzinfo=None)


def day_range_bounds(start: dt.date | str, end: dt.date | str, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open instant range [start 00:00, (end + 1) 00:00) with both midnights in ``tz``."""
    end_next = to_date_value(end) + dt.timedelta(days=1)
    return midnight_utc(start, tz), midnight_utc(end_next, tz)


def instant_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant given as a naive UTC or an aware datetime.

    Naive values are marked UTC explicitly: PySpark would otherwise read a naive
    datetime in the Python process's local zone.
    """
    aware = value if value.tzinfo else value.replace(tzinfo=UTC)
    return F.lit(aware).cast("timestamp")


def in_instant_range(ts: Column | str, lo: dt.datetime | None, hi: dt.datetime | None) -> Column:
    """``lo <= ts < hi`` with literal bounds (pushed down to the Parquet scan)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (_col(ts) >= instant_literal(lo))
    if hi is not None:
        cond = cond & (_col(ts) < instant_literal(hi))
    return cond


def local_days_filter(ts: Column | str, start, end, tz: str = BUSINESS_TZ) -> Column:
    """Local date of ``ts`` within [start, end]: literal instant bounds, so it prunes the scan."""
    lo, hi = day_range_bounds(start, end, tz)
    return in_instant_range(ts, lo, hi)


def wall_clock_to_instant(wall: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """Instant a local wall clock (TIMESTAMP_NTZ) denotes in ``tz``.

    In the autumn repeated hour the later, standard-time instant is chosen; a wall
    clock inside the spring gap is read with the standard offset (02:30 becomes
    10:30 UTC in Los Angeles).  Spark resolves the repeated hour to the earlier
    instant, so one hour is added whenever that still reads the same wall clock.
    """
    w = _col(wall).cast("timestamp")
    first = F.to_utc_timestamp(w, tz)
    later = first + F.expr("INTERVAL 1 HOUR")
    return F.when(F.from_utc_timestamp(later, tz) == w, later).otherwise(first)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Duration in microseconds as BIGINT."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def week_start(d: Column | str) -> Column:
    """Monday on or before a date."""
    return F.to_date(F.date_trunc("week", _col(d)))
