"""Paid breaks that run past their ten minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.functions.timezone import micros_between
from shiftframe.operators.sequence import sequence_features
from shiftframe.schema import BUSINESS_TZ, PAID_BREAK_ALLOWANCE_US

#: The punches that begin or end a paid break.
BREAK_TYPES = ("PAID10_START", "PAID10_END", "OUT")


def paid_breaks(events: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Every start of a paid break, when its ten minutes are over, and whether it is ``overdue`` then.

    A break ends with the next PAID10_END or OUT of that local day, else at midnight.
    ``events`` are whole employee-days with id, employee_id, event_type, event_time
    and work_date; exact repeats count once.
    """
    ends = F.when(F.col("event_type") == "PAID10_END", "OUT").otherwise(F.col("event_type"))
    rows = events.filter(F.col("event_type").isin(*BREAK_TYPES)).withColumn("event_type", ends)
    midnight = F.to_utc_timestamp(F.date_add("work_date", 1).cast("timestamp"), tz)
    lasted = micros_between(F.coalesce(F.col("next_out.t"), midnight), "event_time")
    return (sequence_features(rows).filter("event_type = 'PAID10_START'")
            .select("id", "employee_id", "work_date", F.col("event_time").alias("start_time"),
                    F.timestamp_micros(F.unix_micros("event_time") + F.lit(PAID_BREAK_ALLOWANCE_US)).alias("alert_time"),
                    (lasted > PAID_BREAK_ALLOWANCE_US).alias("overdue")))
