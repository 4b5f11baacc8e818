"""Tables of employee-days that streams keep current by adding to them.

A batch writes the employee-days it changed into a partition of its own and
rewrites nothing; of each employee-day the rows of its latest batch hold.  A batch
that is redone after a failure replaces its own partition.  So an employee-day that
once had rows must keep at least one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe.operators.report import EVENT_COLUMNS
from shiftframe.operators.sequence import KEYS, MAX_BROADCAST_KEYS, with_work_date
from shiftframe.session import ensure_utc, materialize
from shiftframe.sources.sinks import by_partition
from shiftframe.sources.tables import read_if_present
from shiftframe.streaming.runs import run_stream, table_stream, work_folder


#: The batch number under which a table's state before all batches is stored.
START = -1
#: The punches of such a state.
STORED_PUNCHES = "id string, employee_id string, event_type string, event_time timestamp, kiosk_id string, meta string, " \
                 "created_at timestamp"
#: Of a day with more rows than this, distinct rows are found in several tasks.
ROWS_PER_PIECE = 250_000


def write_days(rows: DataFrame, work: str, name: str, batch: int) -> None:
    """Add a batch's rows, which have a ``work_date``, to a table."""
    _write(by_partition(rows, "work_date"), work, name, batch)


def write_distinct_days(punches: DataFrame, work: str, name: str, batch: int, sizes: DataFrame | None = None) -> None:
    """Add a batch's distinct punches; one shuffle both brings repeats together and deals the rows out by day.

    ``sizes`` has their number per employee-day as ``count``, if that is known; else they are counted here.
    """
    per_day = punches.groupBy("work_date").count() if sizes is None else sizes.groupBy("work_date").agg(F.sum("count").alias("count"))
    most = per_day.agg(F.max("count")).first()[0] or 0
    piece = F.pmod(F.xxhash64("id"), F.lit(most // ROWS_PER_PIECE + 1))
    dealt = punches.withColumn("piece", piece).repartition("work_date", "piece")
    _write(dealt.distinct().drop("piece"), work, name, batch)


def _write(rows: DataFrame, work: str, name: str, batch: int) -> None:
    # Ids are most of a row: zstd halves them, and side by side the rows of an employee
    # take less room when they are shuffled again.
    (rows.withColumn("batch", F.lit(batch)).sortWithinPartitions("work_date", "batch", "employee_id")
     .write.mode("overwrite").option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").partitionBy("work_date", "batch").parquet(os.path.join(work, name)))


def read_days(spark: SparkSession, work: str, name: str, columns: str | None = None) -> DataFrame:
    """All rows written so far; with ``columns``, names and types, also while there are none."""
    reader = spark.read if columns is None else spark.read.schema(f"{columns}, work_date date, batch int")
    return reader.parquet(os.path.join(work, name))


def joinable(days: DataFrame) -> DataFrame:
    """Employee-days computed once; while they are few, a join takes them to the other rows, which then stay in place."""
    days = materialize(days)
    return F.broadcast(days) if days.count() <= MAX_BROADCAST_KEYS else days


def latest(rows: DataFrame, first: int = 0) -> DataFrame:
    """Of each employee-day the rows written last; ``first`` is the table's first batch."""
    later = rows.filter(F.col("batch") > first)
    if later.isEmpty():
        return rows.drop("batch")
    newest = joinable(later.groupBy(*KEYS).agg(F.max("batch").alias("newest")))
    return rows.join(newest, list(KEYS), "left").filter("newest IS NULL OR batch = newest").drop("batch", "newest")


def on_dates_of(days: DataFrame, date: str = "work_date") -> Column:
    """Whether a row is on one of the dates of ``days``; of a table filtered by it only the files of these dates are read."""
    return F.col(date).isin([row[0] for row in days.select(date).distinct().collect()])


def earlier_of_days(rows: DataFrame, days: DataFrame, batch: int) -> DataFrame:
    """What the batches before one wrote of some employee-days; a redone batch doesn't see what came after it."""
    return rows.filter(F.col("batch") < batch).filter(on_dates_of(days)).join(days, list(KEYS), "left_semi")


def of_days(rows: DataFrame, days: DataFrame, batch: int) -> DataFrame:
    """A batch's own rows, and the earlier ones of some employee-days."""
    own = rows.filter(F.col("batch") == batch)
    return own if batch == 0 else own.unionByName(earlier_of_days(rows, days, batch))


def follow_punches(spark: SparkSession, tables_dir: str, name: str, per_day: Callable[[DataFrame], DataFrame],
                   work_dir: str | None, every: str | None, types: tuple[str, ...] | None = None) -> DataFrame:
    """Keep ``per_day`` of all punches current as they arrive; returns its rows at the end.

    ``per_day`` takes whole employee-days of punches.  A batch computes those it has
    punches for, from all that ever arrived, so late ones count for any past day.
    Repeats stay in the log, so ``per_day`` has to count them once.  It gets punches of
    ``types`` only, by default of all.
    """
    ensure_utc(spark)
    work = work_folder(spark, name, work_dir)
    columns = "id string, employee_id string, event_type string, event_time timestamp"

    def handle(batch: DataFrame, number: int) -> None:
        rows = with_work_date(batch.select(*EVENT_COLUMNS)).dropna(subset=list(KEYS))
        write_days(rows if types is None else rows.filter(F.col("event_type").isin(*types)), work, "punches", number)
        log = read_days(spark, work, "punches", columns)
        days = log.filter(F.col("batch") == number).select(*KEYS).distinct()
        arrived = of_days(log, materialize(days) if number else days, number)
        write_days(per_day(arrived.drop("batch")), work, name, number)

    run_stream(table_stream(spark, tables_dir, "punches"), handle, work, every)
    if read_if_present(spark, os.path.join(work, name)) is None:
        return per_day(with_work_date(spark.createDataFrame([], columns)))
    kept = latest(read_days(spark, work, name))
    return kept.select(*KEYS, *[c for c in kept.columns if c not in KEYS])
