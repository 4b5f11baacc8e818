"""Directory, search and punch-history views for administrators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftframe.functions import meta as M
from shiftframe.functions.formats import employee_label, short_time_label, yes_no
from shiftframe.functions.timezone import in_instant_range, local_date, to_date_value
from shiftframe.operators.report import events_on_local_days
from shiftframe.schema import BUSINESS_TZ, SEARCH_LIMIT

PUBLIC_STAFF = ("id", "employee_code", "full_name", "is_active", "created_at")


def employee_list(staff: DataFrame) -> DataFrame:
    """Public directory: never exposes pin_hash or updated_at; ordered by code (binary)."""
    return (staff.select(*PUBLIC_STAFF,
                         yes_no("is_active").alias("active_label"),
                         employee_label("employee_code", "full_name", "is_active").alias("label"))
            .orderBy("employee_code"))


def like_pattern(fragment: str) -> str:
    """``%fragment%`` as a Spark LIKE pattern.

    ``%`` and ``_`` in the fragment stay wildcards and a backslash makes the next
    character literal.  Spark only accepts the escape before ``%``, ``_`` or a
    backslash, so an escaped ordinary character is written as itself and a
    trailing lone backslash as an escaped backslash.
    """
    out, i = [], 0
    while i < len(fragment):
        c = fragment[i]
        if c == "\\":
            if i + 1 < len(fragment):
                nxt = fragment[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(c)
        i += 1
    return "%" + "".join(out) + "%"


def employee_search(staff: DataFrame, q: str | None) -> DataFrame:
    """Employees whose code or name contains ``q`` case-insensitively (``q`` is a LIKE
    pattern); the first 50 by code.  An empty or blank ``q`` matches nothing."""
    fragment = (q or "").strip()
    cols = staff.select(*PUBLIC_STAFF)
    if not fragment:
        return cols.filter(F.lit(False))
    pattern = like_pattern(fragment)
    match = F.col("employee_code").ilike(pattern) | F.col("full_name").ilike(pattern)
    return cols.filter(match).orderBy("employee_code").limit(SEARCH_LIMIT)


def restrict_ids(df: DataFrame, ids, col: str = "employee_id") -> DataFrame:
    """Keep rows whose ``col`` is in ``ids``: a list (pushed to the scan) or a
    one-column DataFrame of ids (semi-join, for sets too large to list)."""
    if isinstance(ids, DataFrame):
        key = ids.select(F.col(ids.columns[0]).alias(col)).distinct()
        return df.join(key, col, "left_semi")
    values = list(ids or [])
    if not values:
        return df.filter(F.lit(False))
    return df.filter(F.col(col).isin(values))


def employee_events(punches: DataFrame, ids, lo: dt.datetime | None = None,
                    hi: dt.datetime | None = None) -> DataFrame:
    """Distinct punches of a set of employees with lo <= event_time < hi, ordered by
    employee, time, id."""
    ev = punches.select("employee_id", "id", "event_type", "event_time", "meta")
    ev = restrict_ids(ev.filter(in_instant_range("event_time", lo, hi)), ids)
    return ev.distinct().orderBy("employee_id", "event_time", "id")


def local_day_events(punches: DataFrame, day, tz: str = BUSINESS_TZ) -> DataFrame:
    """Distinct punches of one local day (23, 24 or 25 hours) for every employee."""
    cols = ("id", "employee_id", "event_type", "event_time", "kiosk_id")
    ev = events_on_local_days(punches, day, day, tz, columns=cols)
    return ev.distinct().select(*cols, "work_date")


def day_timeline(punches: DataFrame, ids, start=None, end=None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Admin day view: every distinct punch of the employees over local days
    [start, end] with its local ``h:mm AM`` label, ordered by employee, time, id."""
    ev = restrict_ids(events_on_local_days(punches, start, end, tz), ids)
    return (ev.distinct()
            .select("employee_id", "work_date", "id", "event_type", "event_time",
                    short_time_label("event_time", tz).alias("time_label"))
            .orderBy("employee_id", "event_time", "id"))


def admin_fix_audit(punches: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Punches changed or added by administrators (meta ``admin_fix`` is JSON true),
    with the recorded reason and fix time."""
    fixed = punches.filter(M.admin_fix_flag("meta")).distinct()
    return fixed.select(
        "id", "employee_id", "event_type", "event_time",
        local_date("event_time", tz).alias("work_date"),
        M.text_field("meta", "reason").alias("reason"),
        M.instant_field("meta", "fixed_at").alias("fixed_at"),
        "created_at")


def ids_of(staff: DataFrame, condition: Column | None = None) -> DataFrame:
    """A one-column DataFrame of staff ids (optionally filtered), for id-set parameters."""
    rows = staff if condition is None else staff.filter(condition)
    return rows.select(F.col("id").alias("employee_id"))
