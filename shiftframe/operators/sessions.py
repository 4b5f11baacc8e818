"""Worked intervals: shifts with their breaks cut out.

A shift is an IN and the OUT that ends it, on the same local day or, at night, on
the next.  Between the two the employee has no other IN or OUT, so a break
belongs to the shift whose OUT comes next after it, and lies within it in full.
That makes the subtraction a join by the OUT's id and one ordered pass: each
piece begins where a break ends and lasts until the next one starts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.functions.timezone import micros_between, to_date_value
from shiftframe.operators.report import events_on_local_days, night_shifts
from shiftframe.operators.sequence import KEYS, counts_as_pair, is_break, sequence_features
from shiftframe.schema import BUSINESS_TZ
from shiftframe.session import materialize

BREAKS = (("MEAL_START", "MEAL_END"), ("PAID10_START", "PAID10_END"))


def _point(time: str, punch_id: str):
    return F.struct(F.col(time).alias("t"), F.col(punch_id).alias("id"))


def _breaks(rows: DataFrame) -> DataFrame:
    """Breaks with the first OUT after their start on that day (``out_id``, null if none).

    A break that runs past midnight starts with the day's last punch and ends with
    the next day's first.
    """
    within = rows.filter(is_break(*BREAKS[0]) | is_break(*BREAKS[1])).select(
        *KEYS, _point("event_time", "id").alias("start"), F.col("next_time").alias("end"), F.col("next_out.id").alias("out_id"))
    punch = F.struct(F.col("event_time").alias("t"), "id", F.col("event_type").alias("ty"))
    first = rows.groupBy(*KEYS).agg(F.min(punch).alias("first")).select(
        "employee_id", F.date_sub("work_date", 1).alias("work_date"), "first")
    matches = " OR ".join(f"(event_type = '{a}' AND first.ty = '{b}')" for a, b in BREAKS)
    past_midnight = (rows.filter("next_type IS NULL").join(first, list(KEYS)).filter(matches)
                     .select(*KEYS, _point("event_time", "id").alias("start"), F.col("first.t").alias("end"),
                             F.lit(None).cast("string").alias("out_id")))
    return within.unionByName(past_midnight).filter("end > start.t")


def work_sessions(punches: DataFrame, start=None, end=None, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per employee, the intervals worked in shifts whose IN falls on the local days start..end.

    Shifts are the IN-to-OUT pairs that count toward gross time, and night shifts.
    A break is a start of a meal or paid break whose very next punch ends it; it is
    cut out in full.  Intervals are longer than zero and never overlap.
    """
    last = None if end is None else to_date_value(end) + dt.timedelta(days=1)
    rows = materialize(sequence_features(events_on_local_days(punches, start, last, tz)))
    by_day = rows.filter(counts_as_pair()).select(
        *KEYS, _point("event_time", "id").alias("begin"), F.col("next_out.id").alias("out_id"), F.col("next_out.t").alias("out_time"))
    nights = night_shifts(punches, start, end, tz).select(
        *KEYS, F.struct("last_io.t", "last_io.id").alias("begin"), F.col("first_io.id").alias("out_id"), F.col("first_io.t").alias("out_time"))
    if end is not None:
        by_day = by_day.filter(F.col("work_date") <= F.lit(to_date_value(end)))
    shifts = by_day.unionByName(nights)

    breaks = _breaks(rows)
    # After a day's last IN or OUT only the OUT of a night shift can follow.
    late = (breaks.filter("out_id IS NULL").drop("out_id").join(nights.select(*KEYS, "out_id"), list(KEYS)))
    cuts = (breaks.filter("out_id IS NOT NULL").unionByName(late).select("employee_id", "out_id", "start", "end")
            .join(shifts, ["employee_id", "out_id"]).filter("start > begin"))
    columns = ["employee_id", "work_date", "out_id", "out_time"]
    pieces = (shifts.select(*columns, F.lit(None).cast("timestamp").alias("cut"), F.col("begin.t").alias("session_start"))
              .unionByName(cuts.select(*columns, F.col("start.t").alias("cut"), F.col("end").alias("session_start"))))
    next_cut = F.lead("cut").over(Window.partitionBy("employee_id", "out_id").orderBy(F.col("cut").asc_nulls_first()))
    return (pieces.withColumn("session_end", F.coalesce(next_cut, "out_time"))
            .select("employee_id", "work_date", "session_start", "session_end",
                    micros_between("session_end", "session_start").alias("duration_us"))
            .filter("duration_us > 0"))
