"""Staffing forecast from the weekly pattern of past punches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.functions.timezone import day_range_bounds, in_instant_range, instant_literal, local_date, to_date_value
from shiftframe.operators.report import hourly_staffing
from shiftframe.schema import BUSINESS_TZ

#: Past weeks that a forecast rests on.  Staffing drifts over the year: on past months more
#: weeks, a mean in place of the median, or a number of weeks learned anew each time had larger errors.
WEEKS = 3


def clock_hours(spark, first: dt.date, last: dt.date, tz: str = BUSINESS_TZ) -> DataFrame:
    """Every clock hour of the local days first..last: 23, 24 or 25 a day."""
    lo, hi = day_range_bounds(first, last, tz)
    hours = F.sequence(instant_literal(lo), instant_literal(hi - dt.timedelta(hours=1)), F.expr("INTERVAL 1 HOUR"))
    return (spark.range(1).select(F.explode(hours).alias("hour_start"))
            .select("hour_start", local_date("hour_start", tz).alias("work_date"),
                    F.hour(F.from_utc_timestamp("hour_start", tz)).alias("hour")))


def staffing_forecast(punches: DataFrame, start, days: int = 14, weeks: int = WEEKS, tz: str = BUSINESS_TZ) -> DataFrame:
    """Expected employees on shift for each clock hour of ``days`` local days from ``start``.

    The median of the last ``weeks`` weeks at the same weekday and local hour, which
    minimises absolute errors and passes over single odd weeks.  Only punches before
    the local midnight of ``start`` count; the last day is left out, as its night
    shifts haven't ended.  Hours without history are expected to be empty.
    """
    start = to_date_value(start)
    last = start - dt.timedelta(days=2)
    first = last - dt.timedelta(days=7 * weeks - 1)
    lo, hi = day_range_bounds(first - dt.timedelta(days=1), last + dt.timedelta(days=1), tz)
    known = punches.filter(in_instant_range("event_time", lo, hi))
    curve = hourly_staffing(known, first, last, tz).select("hour_start", "employees")
    pattern = (clock_hours(punches.sparkSession, first, last, tz).join(curve, "hour_start", "left").fillna(0, ["employees"])
               .groupBy(F.weekday("work_date").alias("day"), "hour").agg(F.median("employees").alias("expected_employees")))
    coming = clock_hours(punches.sparkSession, start, start + dt.timedelta(days=days - 1), tz)
    return (coming.withColumn("day", F.weekday("work_date")).join(F.broadcast(pattern), ["day", "hour"], "left")
            .select("hour_start", "work_date", "hour", F.coalesce("expected_employees", F.lit(0.0)).alias("expected_employees")))
