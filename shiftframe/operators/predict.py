"""Learned OUT proposals for days missing one.

Instead of proposing the admin screen's fixed 22:00, learn each employee's
usual end of shift from their complete days and propose that:

* usual_end: the median local wall-clock minute of the day's last OUT on days
  whose last IN/OUT punch is an OUT, per employee (approximate median, merged
  map-side, so a busy shared badge never lands whole in one task);
* usual_length: the median length from the day's last IN to that OUT.

OUTs that an administrator filled in say nothing about usual shifts and are not
learned from.  A day is open when its last IN/OUT punch is an IN, unless that IN
starts a night shift: the next day's first IN/OUT punch is its OUT.

The proposal is the first of these that falls after the last IN and on the same
local day: the usual end, last IN + usual length, the fixed default, the end of
the day.  Administrators' own OUT corrections for those days are held out as the truth
the proposals are scored against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.functions import meta as M
from shiftframe.functions.timezone import micros_between, wall_clock_to_instant
from shiftframe.operators.state import last_of
from shiftframe.schema import BUSINESS_TZ, SUGGESTED_TIMES

KEYS = ("employee_id", "work_date")


def _minute_of_day(ts, tz):
    local = F.from_utc_timestamp(ts, tz)
    return F.hour(local) * 60 + F.minute(local)


def day_shapes(events: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Per employee-day: the first and last IN/OUT punch, the last IN and the last OUT."""
    shift = F.when(F.col("event_type").isin("IN", "OUT"), F.struct("event_time", "id", "event_type"))
    return events.groupBy(*KEYS).agg(
        last_of(("IN", "OUT")).alias("_io"), F.min(shift).alias("_first"),
        F.max_by(M.admin_fix_flag("meta"), shift).alias("_filled"),
        F.max(F.when(F.col("event_type") == "IN", F.col("event_time"))).alias("last_in_time"),
        F.max(F.when(F.col("event_type") == "OUT", F.col("event_time"))).alias("last_out_time"),
    )


def usual_shift(days: DataFrame, tz: str = BUSINESS_TZ, accuracy: int = 1000) -> DataFrame:
    """Per employee, from complete days: median end minute and median last-IN-to-OUT length."""
    complete = days.filter((F.col("_io.ty") == "OUT") & F.col("last_in_time").isNotNull()
                           & (F.col("last_in_time") < F.col("last_out_time")) & ~F.col("_filled"))
    return complete.groupBy("employee_id").agg(
        F.count(F.lit(1)).cast("long").alias("complete_days"),
        F.percentile_approx(_minute_of_day(F.col("last_out_time"), tz), 0.5, accuracy).alias("end_minute"),
        F.percentile_approx(micros_between("last_out_time", "last_in_time"), 0.5, accuracy).alias("length_us"),
    )


def predict_missing_out(events: DataFrame, corrections: DataFrame | None = None,
                        tz: str = BUSINESS_TZ) -> DataFrame:
    """One row per employee-day that misses its OUT: the proposed OUT (local text and
    instant), how it was derived, and, when an administrator later filled that OUT,
    the real correction and the error in minutes."""
    days = day_shapes(events, tz)
    usual = usual_shift(days, tz)
    ended_next_day = days.filter(F.col("_first.event_type") == "OUT").select(
        "employee_id", F.date_sub("work_date", 1).alias("work_date"))
    open_days = (days.filter(F.col("_io.ty") == "IN").join(ended_next_day, list(KEYS), "left_anti")
                 .join(usual, "employee_id", "left"))
    end_clock = F.make_timestamp_ntz(F.year("work_date"), F.month("work_date"), F.dayofmonth("work_date"),
                                     F.floor(F.col("end_minute") / 60).cast("int"),
                                     (F.col("end_minute") % 60).cast("int"), F.lit(0))
    by_end = wall_clock_to_instant(end_clock, tz)
    by_length = F.col("last_in_time") + F.make_dt_interval(secs=F.col("length_us") / F.lit(1_000_000))
    default_h, default_m = (int(x) for x in SUGGESTED_TIMES["OUT"].split(":"))
    default = wall_clock_to_instant(F.make_timestamp_ntz(
        F.year("work_date"), F.month("work_date"), F.dayofmonth("work_date"),
        F.lit(default_h), F.lit(default_m), F.lit(0)), tz)
    midnight = wall_clock_to_instant(F.date_add("work_date", 1).cast("timestamp_ntz"), tz)
    chosen = F.coalesce(*[
        F.when((at > F.col("last_in_time")) & (at < midnight), F.struct(at.alias("at"), F.lit(basis).alias("basis")))
        for basis, at in (("usual_end", by_end), ("usual_length", by_length), ("default", default))],
        F.struct((midnight - F.expr("INTERVAL 1 MICROSECOND")).alias("at"), F.lit("end_of_day").alias("basis")))
    out = open_days.withColumn("_chosen", chosen).select(
        *KEYS, "last_in_time", F.coalesce("complete_days", F.lit(0)).alias("complete_days"),
        F.col("_chosen.basis").alias("basis"), F.col("_chosen.at").alias("proposed_time"))
    out = out.withColumn("proposed_local", F.date_format(F.from_utc_timestamp("proposed_time", tz),
                                                         "yyyy-MM-dd'T'HH:mm"))
    if corrections is None:
        return out.withColumn("actual_time", F.lit(None).cast("timestamp")) \
                  .withColumn("error_minutes", F.lit(None).cast("double"))
    truth = (corrections.filter((F.col("status") == "ok") & (F.col("event_type") == "OUT"))
             .groupBy("employee_id", F.to_date("local_time").alias("work_date"))
             .agg(F.max_by("event_time", F.struct("submitted_at", "request_id")).alias("actual_time")))
    return (out.join(truth, list(KEYS), "left")
            .withColumn("error_minutes",
                        micros_between("proposed_time", "actual_time").cast("double") / F.lit(60_000_000)))


def accuracy_summary(predictions: DataFrame) -> DataFrame:
    """Held-out accuracy per basis: days scored and mean / median absolute error in minutes."""
    scored = predictions.filter(F.col("actual_time").isNotNull())
    return scored.groupBy("basis").agg(
        F.count(F.lit(1)).alias("scored_days"),
        F.avg(F.abs("error_minutes")).alias("mean_abs_error_min"),
        F.percentile_approx(F.abs("error_minutes"), 0.5).alias("median_abs_error_min"))
