"""Regular payroll runs that settle earlier days when these change later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.functions.timezone import local_date, to_date_value
from shiftframe.operators.daily import daily_measures
from shiftframe.operators.sequence import KEYS, hot_day_settings, with_work_date
from shiftframe.schema import BUSINESS_TZ
from shiftframe.session import materialize


def payroll_runs(punches: DataFrame, staff: DataFrame, first, days: int = 14, tz: str = BUSINESS_TZ) -> DataFrame:
    """What each run pays each employee: net time of its own dates, and changes of earlier ones.

    Run 0 covers ``days`` local dates from ``first`` on, and so forth.  A run closes at
    the midnight that ends its last date and knows the punches written before that.
    The last run is the first that knows all punches; dates before ``first`` don't count.

    A day is measured once for each run that learned something new about it, which
    for most days is one: a version of a day is a day of its own to the daily
    measures.  A run pays the difference to the version before.  Punches are shuffled
    once, by employee and day, which serves the versions, the measures and the differences.
    """
    first = to_date_value(first)
    run_of = lambda date: F.greatest(F.floor(F.datediff(date, F.lit(first)) / F.lit(days)), F.lit(0)).cast("int")
    written = run_of(local_date("created_at", tz))
    punches = (with_work_date(punches.select("id", "employee_id", "event_type", "event_time", "created_at"), tz)
               .withColumn("run", F.greatest(run_of(F.col("work_date")), written)))
    learned = materialize(punches.groupBy(*KEYS, "run").agg(F.count(F.lit(1)).alias("rows"), F.max(written).alias("written")))
    last_run, most = (learned.groupBy(*KEYS).agg(F.max("written").alias("written"), F.sum("rows").alias("rows"))
                      .agg(F.max("written"), F.max("rows")).first())
    counts = (F.col("work_date") >= F.lit(first)) & (F.col("run") <= F.lit(last_run or 0))
    versions = learned.filter(counts).select(*KEYS, F.col("run").alias("as_of"))
    # Hashing the versions spares a sort of all punches.
    seen = (punches.filter(counts).drop("created_at").join(versions.hint("shuffle_hash"), list(KEYS))
            .filter("run <= as_of").drop("run"))
    hot = (most or 0) > hot_day_settings(punches)[0]
    nets = (daily_measures(seen, hot_day_rows="session" if hot else None, keys=(*KEYS, "as_of"))
            .select(*KEYS, F.col("as_of").alias("run"), "net_us"))
    before = F.lag("net_us", 1, 0).over(Window.partitionBy(*KEYS).orderBy("run"))
    own = F.col("run") == run_of(F.col("work_date"))
    paid = (nets.withColumn("change", F.col("net_us") - before).groupBy("employee_id", "run")
            .agg(F.sum(F.when(own, F.col("change")).otherwise(0)).cast("long").alias("period_us"),
                 F.sum(F.when(own, 0).otherwise(F.col("change"))).cast("long").alias("adjustment_us"))
            .filter("period_us <> 0 OR adjustment_us <> 0"))
    run_start = F.date_add(F.lit(first), F.col("run") * days)
    return (paid.join(staff.select(F.col("id").alias("employee_id"), "employee_code"), "employee_id")
            .select("employee_id", "employee_code", run_start.alias("run_start"), F.date_add(run_start, days - 1).alias("run_end"),
                    "period_us", "adjustment_us", (F.col("period_us") + F.col("adjustment_us")).alias("paid_us")))


def unpaid_runs(runs: DataFrame, paid: DataFrame | None, closed_before: dt.date) -> DataFrame:
    """Rows of the runs that have closed before a local date and aren't in the store of paid runs."""
    due = runs.filter(F.col("run_end") < F.lit(closed_before))
    return due if paid is None else due.join(paid.select("run_start").distinct(), "run_start", "left_anti")
