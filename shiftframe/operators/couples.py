"""Employees who punch back to back at one kiosk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.functions.timezone import local_date
from shiftframe.schema import BUSINESS_TZ

#: Width of the time slices that a kiosk's punches are ordered in, at least.
SLICE_SECONDS = 600


def buddy_punches(punches: DataFrame, gap: int = 60, min_days: int = 2, tz: str = BUSINESS_TZ) -> DataFrame:
    """Pairs of employees with punches of one type right after each other, on several days.

    Two punches are a couple if nothing lies between them at their kiosk and they are
    at most ``gap`` seconds apart.  Punches without a kiosk are left out; case doesn't
    tell kiosks apart.

    A kiosk may hold a large share of all punches, so its time is cut into slices that
    are ordered by themselves.  Each also gets the first ``gap`` seconds of the next
    one: a couple's later punch can't lie further on.
    """
    width = max(SLICE_SECONDS, gap + 1) * 1_000_000
    at = F.unix_micros("event_time")
    rows = (punches.filter("kiosk_id <> ''")
            .select("id", "employee_id", "event_type", "event_time", F.lower("kiosk_id").alias("kiosk")).distinct()
            .withColumn("own", F.floor(at / F.lit(width))))
    early = at - F.col("own") * F.lit(width) <= F.lit(gap * 1_000_000)
    slices = F.when(early, F.array("own", F.col("own") - 1)).otherwise(F.array("own"))
    in_order = Window.partitionBy("kiosk", "slice").orderBy("event_time", "id")
    following = F.lead(F.struct("employee_id", "event_type", "event_time")).over(in_order)
    couples = (rows.withColumn("slice", F.explode(slices)).withColumn("then", following)
               .filter("slice = own AND then.employee_id <> employee_id AND then.event_type = event_type")
               .filter(F.unix_micros("then.event_time") - at <= F.lit(gap * 1_000_000)))
    by_day = couples.groupBy(F.least("employee_id", "then.employee_id").alias("employee_a"),
                             F.greatest("employee_id", "then.employee_id").alias("employee_b"), local_date("event_time", tz).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    return (by_day.groupBy("employee_a", "employee_b")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("couples"), F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time"))
            .filter(F.col("days") >= min_days))
