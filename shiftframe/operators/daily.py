"""Daily worked-time measures per employee and local day.

gross   sum over counted IN rows of (first following OUT - IN)
meal    sum over MEAL_START rows immediately followed by MEAL_END
paid10  number of PAID10_END rows; overage sums max(duration - 10 min, 0) over
        PAID10_START rows immediately followed by PAID10_END, per break
net     max(gross - meal - overage, 0)

Durations are BIGINT microseconds.  The aggregation groups by exactly the
window's partition keys, so it runs in the window's partitions without another
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftframe.functions.timezone import micros_between
from shiftframe.operators.sequence import KEYS, counts_as_pair, is_break, sequence_features
from shiftframe.schema import PAID_BREAK_ALLOWANCE_US

MEASURE_COLUMNS = ("in_time", "out_time", "gross_us", "meal_us", "paid10_count",
                   "paid10_overage_us", "net_us")


def with_row_measures(features: DataFrame, inclusive_tie: bool = False) -> DataFrame:
    """Per-row contributions to gross, meal and paid-break overage."""
    pair_us = micros_between(F.col("next_out.t"), F.col("event_time"))
    next_us = micros_between(F.col("next_time"), F.col("event_time"))
    return (features
            .withColumn("pair_us", F.when(counts_as_pair(inclusive_tie), pair_us))
            .withColumn("meal_part_us", F.when(is_break("MEAL_START", "MEAL_END"), next_us))
            .withColumn("overage_part_us", F.when(
                is_break("PAID10_START", "PAID10_END"),
                F.greatest(next_us - F.lit(PAID_BREAK_ALLOWANCE_US), F.lit(0)))))


def measure_aggregates() -> list[Column]:
    """Aggregate expressions over rows carrying the per-row contributions."""
    gross = F.coalesce(F.sum("pair_us"), F.lit(0)).cast("long")
    meal = F.coalesce(F.sum("meal_part_us"), F.lit(0)).cast("long")
    overage = F.coalesce(F.sum("overage_part_us"), F.lit(0)).cast("long")
    return [
        F.min(F.when(F.col("event_type") == "IN", F.col("event_time"))).alias("in_time"),
        F.max(F.when(F.col("event_type") == "OUT", F.col("event_time"))).alias("out_time"),
        gross.alias("gross_us"),
        meal.alias("meal_us"),
        F.count(F.when(F.col("event_type") == "PAID10_END", 1)).cast("long").alias("paid10_count"),
        overage.alias("paid10_overage_us"),
        F.greatest(gross - meal - overage, F.lit(0)).cast("long").alias("net_us"),
    ]


def daily_measures(events: DataFrame, inclusive_tie: bool = False, hot_day_rows: int | None | str = "session",
                   keys: tuple[str, ...] = KEYS, more: Sequence[Column] = ()) -> DataFrame:
    """One row per (employee_id, work_date) with the day's measures.

    ``events`` needs id, employee_id, event_type, event_time and work_date; exact
    repeats are removed.  ``inclusive_tie`` selects the older export rule where an
    OUT at the same instant as the next IN still closes the pair.  ``hot_day_rows`` and
    ``keys`` are as for :func:`sequence_features`.  ``more`` are further aggregates over a day's
    punches, which save their readers a pass over these.
    """
    rows = with_row_measures(sequence_features(events, hot_day_rows, keys=keys), inclusive_tie)
    return rows.groupBy(*keys).agg(*measure_aggregates(), *more)


def shift_pairs(events: DataFrame) -> DataFrame:
    """Every IN-to-OUT pair that counts toward gross time, with its duration."""
    rows = sequence_features(events).filter(counts_as_pair(False))
    return rows.select(
        "employee_id", "work_date",
        F.col("id").alias("in_event_id"),
        F.col("event_time").alias("in_time"),
        F.col("next_out.id").alias("out_event_id"),
        F.col("next_out.t").alias("out_time"),
        micros_between(F.col("next_out.t"), F.col("event_time")).alias("duration_us"),
    )


def break_pairs(events: DataFrame) -> DataFrame:
    """Every completed meal break and paid break with duration and unpaid overage."""
    feats = sequence_features(events)
    duration = micros_between(F.col("next_time"), F.col("event_time"))
    meal = is_break("MEAL_START", "MEAL_END")
    paid = is_break("PAID10_START", "PAID10_END")
    return (feats.filter(meal | paid).select(
        "employee_id", "work_date",
        F.when(meal, F.lit("MEAL")).otherwise(F.lit("PAID10")).alias("break_type"),
        F.col("id").alias("start_event_id"),
        F.col("event_time").alias("start_time"),
        F.col("next_time").alias("end_time"),
        duration.alias("duration_us"),
        F.when(paid, F.greatest(duration - F.lit(PAID_BREAK_ALLOWANCE_US), F.lit(0)))
         .otherwise(F.lit(0)).cast("long").alias("overage_us"),
    ))


def zero_filled(df: DataFrame) -> DataFrame:
    """Replace null duration and count measures by zero (rows with no punches)."""
    return df.fillna(0, subset=["gross_us", "meal_us", "paid10_count", "paid10_overage_us", "net_us"])


def sum_measures(daily: DataFrame, keys: list[str], carried: list[str] = ()) -> DataFrame:
    """Sum daily rows per ``keys``: number of days and each measure (net sums daily nets).

    ``carried`` columns are determined by the keys (an employee's code); they are
    grouped on too, which keeps the aggregation hash-based.
    """
    aggs = [F.count(F.lit(1)).cast("long").alias("days")]
    aggs += [F.sum(c).cast("long").alias(c) for c in
             ("gross_us", "meal_us", "paid10_count", "paid10_overage_us", "net_us")]
    return daily.groupBy(*keys, *carried).agg(*aggs)
