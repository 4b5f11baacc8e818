"""Reports built on the daily measures: date-range report, payroll totals,
today's totals, headcounts and quantiles.

Inputs are the raw ``punches`` and ``staff`` DataFrames; every function
selects only the columns it needs, so the Parquet scan reads nothing more, and
range parameters become literal bounds on ``event_time`` that reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.functions.timezone import (
    day_range_bounds, in_instant_range, instant_literal, local_date, micros_between,
    to_date_value, week_start,
)
from shiftframe.operators import daily as D
from shiftframe.operators.sequence import with_work_date
from shiftframe.schema import BUSINESS_TZ, DAILY_COLUMNS

EVENT_COLUMNS = ("id", "employee_id", "event_type", "event_time")


def events_in_range(punches: DataFrame, start=None, end=None, range_tz: str = "UTC",
                    tz: str = BUSINESS_TZ) -> DataFrame:
    """Punches with start 00:00 <= event_time < (end + 1) 00:00, midnights in ``range_tz``.

    ``start``/``end`` of None leave that side open (whole history).  The local
    ``work_date`` is always the business-zone date, whatever ``range_tz`` is.
    """
    lo = hi = None
    if start is not None and end is not None:
        lo, hi = day_range_bounds(start, end, range_tz)
    elif start is not None:
        lo, _ = day_range_bounds(start, start, range_tz)
    elif end is not None:
        _, hi = day_range_bounds(end, end, range_tz)
    first_day = None if lo is None else _local_day_of(lo, tz)
    last_day = None if hi is None else _local_day_of(hi - dt.timedelta(microseconds=1), tz)
    ev = prune_partitions(punches, first_day, last_day).select(*EVENT_COLUMNS)
    if lo is not None or hi is not None:
        ev = ev.filter(in_instant_range("event_time", lo, hi))
    return with_work_date(ev, tz)


def _local_day_of(instant: dt.datetime, tz: str) -> dt.date:
    from zoneinfo import ZoneInfo
    return instant.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo(tz)).date()


def prune_partitions(punches: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Restrict a punch store partitioned by ``work_date`` (as the clean load writes it)
    to the local days a query can touch, so whole partitions are skipped.

    Raw tables without the column pass through unchanged; the exact filters on
    ``event_time`` still apply either way.
    """
    if "work_date" not in punches.columns:
        return punches
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col("work_date") >= F.lit(to_date_value(first_day)))
    if last_day is not None:
        cond = cond & (F.col("work_date") <= F.lit(to_date_value(last_day)))
    return punches.filter(cond)


def events_on_local_days(punches: DataFrame, start, end, tz: str = BUSINESS_TZ,
                         columns=EVENT_COLUMNS) -> DataFrame:
    """Punches whose business-zone date lies in [start, end] (whole local days);
    a bound of None leaves that side open."""
    ev = prune_partitions(punches, start, end).select(*columns)
    lo = None if start is None else day_range_bounds(start, start, tz)[0]
    hi = None if end is None else day_range_bounds(end, end, tz)[1]
    if lo is not None or hi is not None:
        ev = ev.filter(in_instant_range("event_time", lo, hi))
    ev = with_work_date(ev, tz)
    if start is not None:
        ev = ev.filter(F.col("work_date") >= F.lit(to_date_value(start)))
    if end is not None:
        ev = ev.filter(F.col("work_date") <= F.lit(to_date_value(end)))
    return ev


def staff_names(staff: DataFrame) -> DataFrame:
    """The employee attributes a report shows, keyed for the join."""
    return staff.select(F.col("id").alias("employee_id"), "employee_code", "full_name")


def with_staff(daily: DataFrame, staff: DataFrame) -> DataFrame:
    """Inner join of per-employee-day rows with staff (inactive employees included).

    The join runs after aggregation, on one row per employee-day.  Spark broadcasts
    the staff side only when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    return daily.join(staff_names(staff), "employee_id", "inner").select(*DAILY_COLUMNS)


def daily_report(punches: DataFrame, staff: DataFrame, start=None, end=None,
                 range_tz: str = "UTC", inclusive_tie: bool = False) -> DataFrame:
    """Per employee and local work day in a date range: first IN, last OUT, gross,
    meal, paid-break count and overage, and net worked time.

    The range is [start 00:00, end + 1 00:00) with midnights in ``range_tz``
    (default UTC), so with a UTC range the first and last local days can be partial.
    """
    ev = events_in_range(punches, start, end, range_tz)
    return with_staff(D.daily_measures(ev, inclusive_tie), staff)


def daily_report_lateral(punches: DataFrame, staff: DataFrame, start=None, end=None,
                         range_tz: str = "UTC") -> DataFrame:
    """Older export variant: an OUT at the same instant as the next IN still closes the pair."""
    return daily_report(punches, staff, start, end, range_tz, inclusive_tie=True)


def all_days_report(punches: DataFrame, staff: DataFrame) -> DataFrame:
    """Daily rows over whole local days for the entire history (the stored totals)."""
    return with_staff(D.daily_measures(events_in_range(punches)), staff)


def _with_code(totals: DataFrame, staff: DataFrame) -> DataFrame:
    """Attach employee_code after summing: the inner join keeps employees in staff,
    as the daily report does, but on far fewer rows."""
    codes = staff.select(F.col("id").alias("employee_id"), "employee_code")
    return totals.join(codes, "employee_id", "inner")


def period_totals(punches: DataFrame, staff: DataFrame, start=None, end=None,
                  range_tz: str = "UTC") -> DataFrame:
    """Payroll totals per employee over a date range (net is the sum of daily nets)."""
    daily = D.daily_measures(events_in_range(punches, start, end, range_tz))
    return _with_code(D.sum_measures(daily, ["employee_id"]), staff).select(
        "employee_id", "employee_code", "days", "gross_us", "meal_us", "paid10_count",
        "paid10_overage_us", "net_us")


def weekly_totals(punches: DataFrame, staff: DataFrame) -> DataFrame:
    """Per employee and Monday-to-Sunday local week, sums of the daily measures."""
    daily = D.daily_measures(events_in_range(punches)).withColumn("week_start", week_start("work_date"))
    return _with_code(D.sum_measures(daily, ["employee_id", "week_start"]), staff).select(
        "employee_id", "employee_code", "week_start", "days", "gross_us", "meal_us",
        "paid10_count", "paid10_overage_us", "net_us")


def touched_days(punches: DataFrame, since: dt.datetime, tz: str = BUSINESS_TZ) -> DataFrame:
    """(employee_id, work_date) of punch rows written at or after ``since``."""
    written = punches.filter(F.col("created_at") >= instant_literal(since))
    return (written.select("employee_id", local_date("event_time", tz).alias("work_date"))
            .distinct())


def refresh_touched_days(punches: DataFrame, staff: DataFrame, since: dt.datetime) -> DataFrame:
    """Daily rows recomputed for the employee-days touched since ``since`` only.

    Punches are reduced to the touched employee-days by a semi-join before the
    window, so only those days are sorted and aggregated.
    """
    keys = touched_days(punches, since)
    if "work_date" in punches.columns:
        # A partitioned store: join on its partition column, so Spark can prune the
        # partitions of untouched days at run time.
        stored = punches.join(keys, ["employee_id", "work_date"], "left_semi")
        ev = with_work_date(stored.select(*EVENT_COLUMNS))
    else:
        ev = with_work_date(punches.select(*EVENT_COLUMNS)).join(keys, ["employee_id", "work_date"], "left_semi")
    return with_staff(D.daily_measures(ev), staff)


def _today(as_of: dt.datetime, tz: str) -> dt.date:
    aware = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    from zoneinfo import ZoneInfo
    return aware.astimezone(ZoneInfo(tz)).date()


def today_events(punches: DataFrame, as_of: dt.datetime, tz: str = BUSINESS_TZ) -> DataFrame:
    """Punches of the whole local day containing ``as_of`` (including later times)."""
    day = _today(as_of, tz)
    return events_on_local_days(punches, day, day, tz)


def today_totals(punches: DataFrame, staff: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Totals so far for every employee (active or not) on the local day of ``as_of``;
    employees without punches get null times and zero durations."""
    daily = D.daily_measures(today_events(punches, as_of))
    everyone = staff.select(F.col("id").alias("employee_id"), "employee_code")
    out = everyone.join(daily, "employee_id", "left")
    return D.zero_filled(out).select("employee_id", "employee_code", "in_time", "out_time",
                                     "gross_us", "meal_us", "paid10_count", "paid10_overage_us", "net_us")


def today_totals_for_code(punches: DataFrame, staff: DataFrame, code: str,
                          as_of: dt.datetime) -> DataFrame:
    """Today's totals for one badge code (exact match): always exactly one row, with
    null times and zeros for an unknown code or a day without punches."""
    who = staff.filter(F.col("employee_code") == F.lit(code)).select(F.col("id").alias("employee_id"))
    ev = today_events(punches, as_of).join(who, "employee_id", "left_semi")
    rows = D.with_row_measures(D.sequence_features(ev))
    return rows.agg(*D.measure_aggregates()).select(
        F.lit(code).alias("employee_code"), *D.MEASURE_COLUMNS)


def daily_headcount(punches: DataFrame) -> DataFrame:
    """Per local day: distinct employees punching, distinct employees with an IN, distinct punches.

    Three grouping levels (punch, employee-day, day), each pre-aggregated before
    its shuffle, so a busy shared badge never lands whole in one task.
    """
    ev = with_work_date(punches.select("id", "employee_id", "event_type", "event_time"))
    per_punch = ev.groupBy("work_date", "employee_id", "id").agg(
        F.max((F.col("event_type") == "IN").cast("int")).alias("is_in"))
    per_emp = per_punch.groupBy("work_date", "employee_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("is_in").alias("has_in"))
    return per_emp.groupBy("work_date").agg(
        F.count(F.lit(1)).cast("long").alias("employees"),
        F.sum("has_in").cast("long").alias("employees_in"),
        F.sum("n").cast("long").alias("punches"))


def daily_headcount_approx(punches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per local day, a HyperLogLog++ estimate of distinct employees punching.

    Sketches merge map-side, so the shuffle carries one small sketch per day and
    partition; repeated rows cannot change the estimate.
    """
    ev = with_work_date(punches.select("employee_id", "event_time"))
    return ev.groupBy("work_date").agg(
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("employees_est"))


def net_time_quantiles(punches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per local day: employee-days and approximate p50 / p90 of daily net time."""
    daily = D.daily_measures(events_in_range(punches))
    q = F.percentile_approx("net_us", [0.5, 0.9], accuracy)
    return (daily.groupBy("work_date")
            .agg(F.count(F.lit(1)).cast("long").alias("employee_days"), q.alias("_q"))
            .select("work_date", "employee_days",
                    F.col("_q")[0].cast("double").alias("p50_net_us"),
                    F.col("_q")[1].cast("double").alias("p90_net_us")))


def night_shifts(punches: DataFrame, start=None, end=None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Days whose last IN/OUT row is an IN while the next local day's first IN/OUT row
    is an OUT, with both rows (``last_io`` and ``first_io``: structs t, id, ty).

    Plain min/max aggregates per employee-day (repeats cannot change them), then
    one equi-join of each day with the following day.
    """
    end_next = None if end is None else to_date_value(end) + dt.timedelta(days=1)
    ev = events_on_local_days(punches, start, end_next, tz).filter(F.col("event_type").isin("IN", "OUT"))
    row = F.struct(F.col("event_time").alias("t"), F.col("id").alias("id"), F.col("event_type").alias("ty"))
    days = ev.groupBy("employee_id", "work_date").agg(F.max(row).alias("last_io"), F.min(row).alias("first_io"))
    opened = days.filter(F.col("last_io.ty") == "IN").select("employee_id", "work_date", "last_io")
    if end is not None:
        opened = opened.filter(F.col("work_date") <= F.lit(to_date_value(end)))
    closed = (days.filter(F.col("first_io.ty") == "OUT")
              .select("employee_id", F.date_sub("work_date", 1).alias("work_date"), "first_io"))
    return opened.join(closed, ["employee_id", "work_date"])


def cross_midnight_shifts(punches: DataFrame, start=None, end=None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Shifts crossing local midnight, which count zero on both days."""
    return night_shifts(punches, start, end, tz).select(
        "employee_id", "work_date",
        F.col("last_io.t").alias("in_time"),
        F.col("first_io.t").alias("out_time"),
        micros_between(F.col("first_io.t"), F.col("last_io.t")).alias("span_us"))


def hourly_staffing(punches: DataFrame, start=None, end=None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Staffing curve: per local day and hour, how many employees were on the clock
    (worked a positive time in that hour) and how much time they worked.

    Worked time is the IN-to-OUT pairs that count toward gross time, and shifts
    across midnight, whose hours count for the day they fall on.  Hours are cut at
    UTC hour boundaries, which are the business zone's hour boundaries too (its
    offsets are whole hours), so every bucket lasts exactly 60 minutes; the
    repeated autumn hour appears as two rows with the same local_hour.  A shift
    ends on the next local day at the latest, so it spans at most 50 buckets.
    """
    from shiftframe.operators.daily import shift_pairs
    # A night shift at either end of the range has a punch on the day outside it.
    first = None if start is None else to_date_value(start) - dt.timedelta(days=1)
    last = None if end is None else to_date_value(end) + dt.timedelta(days=1)
    columns = ["employee_id", "in_time", "out_time"]
    pairs = (shift_pairs(events_on_local_days(punches, first, last, tz)).select(*columns)
             .unionByName(cross_midnight_shifts(punches, first, end, tz).select(*columns)))
    hour = F.expr("INTERVAL 1 HOUR")
    buckets = F.sequence(F.date_trunc("hour", F.col("in_time")),
                         F.date_trunc("hour", F.col("out_time") - F.expr("INTERVAL 1 MICROSECOND")), hour)
    cut = (pairs.filter(F.col("out_time") > F.col("in_time"))
           .select(*columns, F.explode(buckets).alias("hour_start"))
           .withColumn("work_date", local_date("hour_start", tz)))
    if start is not None:
        cut = cut.filter(F.col("work_date") >= F.lit(to_date_value(start)))
    if end is not None:
        cut = cut.filter(F.col("work_date") <= F.lit(to_date_value(end)))
    overlap = micros_between(F.least(F.col("out_time"), F.col("hour_start") + hour),
                             F.greatest(F.col("in_time"), F.col("hour_start")))
    per_employee = (cut.groupBy("work_date", "hour_start", "employee_id")
                    .agg(F.sum(overlap).alias("_us")))
    return (per_employee.groupBy("work_date", "hour_start")
            .agg(F.count(F.lit(1)).cast("long").alias("employees"), F.sum("_us").cast("long").alias("worked_us"))
            .select("work_date", "hour_start",
                    F.hour(F.from_utc_timestamp("hour_start", tz)).alias("local_hour"),
                    "employees", "worked_us"))
