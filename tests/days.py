"""Builders for small hand-made punch tables used by the unit tests."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from shiftframe import schema as S

LA = ZoneInfo("America/Los_Angeles")


def la(y, mo, d, h, mi, s=0) -> dt.datetime:
    """A Los Angeles wall clock as a naive UTC datetime."""
    return dt.datetime(y, mo, d, h, mi, s, tzinfo=LA).astimezone(dt.timezone.utc).replace(tzinfo=None)


def measures(day, ties=False):
    """One day's measures, read punch by punch: its IN-to-OUT pairs, and the tuple
    (first IN, last OUT, gross, meal, paid breaks, their overage, net) in microseconds.

    ``day`` is a list of (time, id, type) in that order.  With ``ties`` an OUT at the
    instant of the next IN closes a pair too.
    """
    def micros(later, earlier):
        return (later - earlier) // dt.timedelta(microseconds=1)

    pairs, meal, over = [], 0, 0
    for i, (t, pid, ty) in enumerate(day):
        later = day[i + 1:]
        if ty == "IN":
            out = next((e for e in later if e[2] == "OUT"), None)
            again = next((e for e in later if e[2] == "IN"), None)
            if out and (not again or out[0] < again[0] or ties and out[0] == again[0]):
                pairs.append((pid, t, out[1], out[0]))
        if later and (ty, later[0][2]) == ("MEAL_START", "MEAL_END"):
            meal += micros(later[0][0], t)
        if later and (ty, later[0][2]) == ("PAID10_START", "PAID10_END"):
            over += max(micros(later[0][0], t) - 600_000_000, 0)
    gross = sum(micros(out, t) for _, t, _, out in pairs)
    ins, outs = ([t for t, _, ty in day if ty == x] for x in ("IN", "OUT"))
    return pairs, (min(ins, default=None), max(outs, default=None), gross, meal,
                   sum(ty == "PAID10_END" for _, _, ty in day), over, max(gross - meal - over, 0))


def punches(spark, rows):
    """rows: (id, employee_id, event_type, event_time[, meta[, created_at]])."""
    full = []
    for r in rows:
        pid, emp, ty, t = r[:4]
        meta = r[4] if len(r) > 4 else "{}"
        created = r[5] if len(r) > 5 else t
        full.append((pid, emp, ty, t, None, meta, created))
    return spark.createDataFrame(full, S.PUNCHES)


def staff(spark, rows):
    """rows: (id, code, name, active)."""
    ts = dt.datetime(2023, 1, 1)
    return spark.createDataFrame([(i, c, n, "hash", a, ts, ts) for i, c, n, a in rows], S.STAFF)


def requests(spark, rows):
    """rows: (request_id, received_at, employee_code, event_type[, kiosk_id])."""
    full = [(r[0], r[1], r[1], r[2], r[3], r[4] if len(r) > 4 else None) for r in rows]
    return spark.createDataFrame(full, S.PUNCH_REQUESTS)


def fixes(spark, rows):
    """rows: (request_id, submitted_at, employee_id, event_type, event_time_text, reason)."""
    return spark.createDataFrame(rows, S.FIX_REQUESTS)
