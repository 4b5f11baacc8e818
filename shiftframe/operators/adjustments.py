"""What corrections change in paid time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.functions.timezone import local_days_filter, to_date_value
from shiftframe.operators import corrections as C
from shiftframe.operators.daily import daily_measures
from shiftframe.operators.replay import CORRECTION, added_place, stored_place
from shiftframe.operators.report import prune_partitions
from shiftframe.operators.sequence import KEYS, with_work_date
from shiftframe.schema import BUSINESS_TZ
from shiftframe.session import materialize


def payroll_adjustments(punches: DataFrame, intake: DataFrame, staff: DataFrame, start=None, end=None,
                        tz: str = BUSINESS_TZ) -> DataFrame:
    """Employee-days whose net time differs once all valid corrections are applied.

    A correction never moves a punch to another local day, so only the days that
    corrections name are read, corrected and measured, before and after.  Inserted
    punches order after stored ones of the same time, in the order inserted.
    """
    fixes = C.valid_corrections(intake)
    if start is not None:
        fixes = fixes.filter(F.col("work_date") >= F.lit(to_date_value(start)))
    if end is not None:
        fixes = fixes.filter(F.col("work_date") <= F.lit(to_date_value(end)))
    fixes = materialize(fixes)
    first, last = fixes.agg(F.min("work_date"), F.max("work_date")).first()
    stored = prune_partitions(punches, first, last).select(*C.PUNCH_COLUMNS)
    if first is not None:
        stored = stored.filter(local_days_filter("event_time", first, last, tz))
    named = fixes.select(*KEYS).distinct()
    before = materialize(with_work_date(stored, tz).join(named, list(KEYS), "left_semi").distinct()
                         .withColumn("id", stored_place(F.col("id"))))
    after, _ = C.apply_corrections(before.drop("work_date"), fixes.drop("work_date"), "submitted_at", tz,
                                   added_place(F.col("submitted_at"), CORRECTION, F.col("request_id")))
    old = daily_measures(before).select(*KEYS, F.col("net_us").alias("old"))
    new = daily_measures(with_work_date(after, tz)).select(*KEYS, F.col("net_us").alias("new"))
    changed = (new.join(old, list(KEYS), "left")
               .select(*KEYS, F.coalesce("old", F.lit(0)).alias("old_net_us"), F.col("new").alias("new_net_us"))
               .withColumn("change_us", F.col("new_net_us") - F.col("old_net_us")).filter("change_us <> 0"))
    codes = staff.select(F.col("id").alias("employee_id"), "employee_code")
    return changed.join(codes, "employee_id").select("employee_id", "employee_code", "work_date", "old_net_us", "new_net_us", "change_us")
