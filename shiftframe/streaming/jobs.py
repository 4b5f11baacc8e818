"""Streaming maintenance of the clock's derived tables.

Every job reads its input table as a file stream and handles each micro-batch in
``foreachBatch``: it logs the new rows, recomputes the employee-days they touch with
the batch operators, from everything logged for them, and stores the result.  Late
rows for any past day are therefore applied (no watermark), the result never
depends on arrival order, and a restart from the checkpoint either skips a
committed batch or redoes it with the same outcome.

Jobs that follow the punches, and the store of corrected ones, only add to their tables (see
:mod:`shiftframe.streaming.versions`); other tables of requests replace the rows
of the requests they decided anew in the partitions of those days.

Outputs live under a run folder inside the shared checkpoint directory
(``spark.checkpoint.dir``); pass ``work_dir`` to resume a previous run.

By default a job stops once it has caught up.  With ``every``, such as
"10 seconds", it keeps taking new files at that interval until its query is
stopped (``spark.streams.active``), and then returns the result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe import schema as S
from shiftframe.functions.timezone import instant_literal
from shiftframe.operators import corrections as C
from shiftframe.operators import report as R
from shiftframe.operators import rules as RU
from shiftframe.operators import state as SS
from shiftframe.operators.daily import daily_measures
from shiftframe.operators.overdue import BREAK_TYPES, paid_breaks
from shiftframe.operators.sequence import with_work_date
from shiftframe.session import ensure_utc, materialize
from shiftframe.sources import tables as T
from shiftframe.sources.sinks import by_partition
from shiftframe.streaming.runs import run_stream, table_stream, work_folder
from shiftframe.streaming.versions import (
    START, STORED_PUNCHES, follow_punches, joinable, latest, on_dates_of, read_days, write_days, write_distinct_days,
)


def _exists(spark: SparkSession, path: str) -> bool:
    return T.read_if_present(spark, path) is not None


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows a stream keeps at ``path``; None while there are none.

    A partition whose last row went keeps a row with ``_emptied``, since a write
    replaces only the partitions that it has rows for.
    """
    stored = T.read_if_present(spark, path)
    return None if stored is None else stored.filter("_emptied IS NULL").drop("_emptied")


def _read(spark: SparkSession, path: str, schema_df: DataFrame) -> DataFrame:
    stored = read_store(spark, path)
    return stored if stored is not None else schema_df.limit(0)


def _append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, part: str) -> DataFrame:
    """Append the batch's rows whose key is not stored yet; returns the whole
    (de-duplicated, materialized) batch, whose keys the caller recomputes.

    Only the stored partitions the batch touches are read for the check, so a
    replayed batch appends nothing twice.
    """
    rows = rows.distinct().checkpoint(eager=True)
    stored = T.read_if_present(spark, path)
    fresh = rows
    if stored is not None:
        parts = rows.select(part).distinct()
        known = stored.join(parts, part, "left_semi").select(key)
        fresh = rows.join(known, key, "left_anti")
    by_partition(fresh, part).write.mode("append").partitionBy(part).parquet(path)
    return rows


def _replace_partitions(df: DataFrame, path: str, part: str) -> None:
    """Materialise (the store may be an input of ``df``) and overwrite only its partitions."""
    (by_partition(materialize(df), part).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))


def _replace_keys(spark, fresh: DataFrame, path: str, keys: list[str], part: str,
                  recomputed: DataFrame | None = None) -> None:
    """Rows of ``fresh`` replace the stored rows of the recomputed keys; other rows of
    the touched partitions are carried over unchanged.

    ``recomputed`` (keys plus the partition column) lists every key that was
    recomputed, including keys that now have no row at all; by default it is the
    keys of ``fresh``.
    """
    done = (fresh if recomputed is None else recomputed).select(*keys, part).distinct()
    stored = read_store(spark, path)
    if stored is not None:
        kept = (stored.join(done.select(part).distinct(), part, "left_semi")
                .join(done.select(*keys), keys, "left_anti"))
        fresh = kept.unionByName(fresh.select(*stored.columns))
    fresh = materialize(fresh)
    emptied = (done.select(part).distinct().join(fresh.select(part).distinct(), part, "left_anti")
               .withColumn("_emptied", F.lit(True)))
    rows = fresh.withColumn("_emptied", F.lit(None).cast("boolean"))
    _replace_partitions(rows.unionByName(emptied, allowMissingColumns=True), path, part)


def _with_message(df: DataFrame, reason_col: str, messages: dict) -> DataFrame:
    msg = F.create_map(*[x for k, v in messages.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("message", msg[F.col(reason_col)])


def stream_daily_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Daily totals per employee and local day, maintained as punch rows arrive."""
    return R.with_staff(follow_punches(spark, tables_dir, "daily_totals", daily_measures, work_dir, every),
                        T.read_staff(spark, tables_dir))


def stream_open_items(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      every: str | None = None) -> DataFrame:
    """Open punches per employee and local day, maintained as punch rows arrive."""
    return follow_punches(spark, tables_dir, "open_items", SS.open_items, work_dir, every)


def _board(events: DataFrame) -> DataFrame:
    """Clock status at the end of each employee-day."""
    return SS.end_of_day_state(events).select(
        "employee_id", "work_date", "clocked_in", "meal_active", "paid10_active", "paid10_completed",
        SS.status_label().alias("status"), "last_event_type", "last_event_time")


def stream_today_status(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Each employee's clock status on their latest local day with punches."""
    board = follow_punches(spark, tables_dir, "status", _board, work_dir, every)
    today = board.groupBy("employee_id").agg(F.max("work_date").alias("work_date"))
    return board.join(today, ["employee_id", "work_date"], "left_semi")


def stream_break_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, every: str | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Paid breaks that ran past their ten minutes, maintained as punch rows arrive.

    A break is on record from its start, with the time its alert falls due, so an
    alert needs no further punch: it shows once ``now`` has reached that time (by
    default all time has passed).  A late punch that ended the break in time
    withdraws the alert.
    """
    breaks = follow_punches(spark, tables_dir, "breaks", paid_breaks, work_dir, every, BREAK_TYPES).filter("overdue")
    due = breaks if now is None else breaks.filter(F.col("alert_time") <= instant_literal(now))
    return due.select("id", "employee_id", "start_time", "alert_time")


def stream_validate(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    every: str | None = None) -> DataFrame:
    """Kiosk requests decided continuously; accepted ones land in the punch store once.

    Requests are logged by local day of received_at.  A batch re-decides only the
    badge-days it touched (badge code and local day), from the whole log of each,
    so a request arriving hours late takes its place in received_at order.  The
    decisions, rejects and recorded punches of exactly those requests are then
    replaced; an accepted request that a late one turns into a reject leaves the
    recorded punches.
    """
    ensure_utc(spark)
    work = work_folder(spark, "validate", work_dir)
    log, out, recorded, rejects = (os.path.join(work, p) for p in
                                   ("requests", "decisions", "recorded_punches", "rejects"))
    staff = T.read_staff(spark, tables_dir)
    stored = T.read_punches(spark, tables_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("work_date", F.to_date(F.from_utc_timestamp("received_at", S.BUSINESS_TZ)))
        batch_rows = _append_new(spark, rows, log, "request_id", "work_date")
        touched = batch_rows.select(F.col("employee_code").alias("_code"),
                                    F.col("work_date").alias("_day")).distinct()
        logged = spark.read.parquet(log).join(batch_rows.select("work_date").distinct(), "work_date", "left_semi")
        # Badge codes may be null (such requests fail intake): match them null-safely.
        same_day = logged["employee_code"].eqNullSafe(touched["_code"]) & (logged["work_date"] == touched["_day"])
        day_log = logged.join(touched, same_day, "left_semi")
        redone = day_log.select("request_id", "work_date")
        decided = materialize(RU.validate_events(day_log.drop("work_date"), staff, stored))
        _replace_keys(spark, decided, out, ["request_id"], "work_date", redone)
        _replace_keys(spark, _with_message(decided.filter(~F.col("accepted")), "rule", S.RULE_MESSAGES),
                      rejects, ["request_id"], "work_date", redone)
        punches = RU.record_events(decided, day_log.drop("work_date")).withColumn(
            "work_date", F.to_date(F.from_utc_timestamp("event_time", S.BUSINESS_TZ)))
        _replace_keys(spark, punches, recorded, ["request_id"], "work_date", redone)

    run_stream(table_stream(spark, tables_dir, "punch_requests"), handle, work, every)
    nothing = RU.validate_events(T.read_punch_requests(spark, tables_dir).limit(0), staff, stored)
    return _read(spark, out, nothing).select("request_id", "employee_id", "event_type", "received_at",
                                             "work_date", "accepted", "rule")


def stream_corrections(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       every: str | None = None) -> DataFrame:
    """Corrections applied continuously to a versioned punch store.

    Corrections keep a punch on its local day, so a batch rebuilds only the
    employee-days its corrections name: from the original punches of those days and
    every logged correction for them, in (submitted_at, request_id) order, each
    stamped with its own submitted_at.  Daily totals of those employee-days are
    refreshed as well.
    """
    ensure_utc(spark)
    work = work_folder(spark, "corrections", work_dir)
    log, totals, rejects = (os.path.join(work, p) for p in ("fix_log", "daily_totals", "rejects"))
    staff = T.read_staff(spark, tables_dir)
    if not _exists(spark, os.path.join(work, "punches")):
        write_distinct_days(with_work_date(T.read_punches(spark, tables_dir)), work, "punches", START)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A correction is logged under the local day it names, or where it names none that
        # can be used, under the day it was sent.
        checked = C.correction_intake(batch, staff)
        rows = checked.withColumn("log_date", F.when(F.col("status") == "ok", F.to_date("local_time"))
                                  .otherwise(F.to_date(F.from_utc_timestamp("submitted_at", S.BUSINESS_TZ))))
        batch_rows = _append_new(spark, rows, log, "request_id", "log_date")
        logged = materialize(spark.read.parquet(log).filter(on_dates_of(batch_rows, "log_date")))
        bad = _with_message(logged.filter(F.col("status") != "ok"), "status", S.CORRECTION_MESSAGES)
        _replace_partitions(bad, rejects, "log_date")
        keys = ["employee_id", "work_date"]
        touched = joinable(batch_rows.filter(F.col("status") == "ok")
                           .select("employee_id", F.col("log_date").alias("work_date")).distinct())
        fixes = (logged.filter(F.col("status") == "ok")
                 .join(touched.withColumnRenamed("work_date", "log_date"), ["employee_id", "log_date"], "left_semi")
                 .drop("log_date"))
        day_rows = materialize(read_days(spark, work, "punches", STORED_PUNCHES)
                               .filter((F.col("batch") == START) & on_dates_of(touched))
                               .join(touched, keys, "left_semi").select(*C.PUNCH_COLUMNS))
        table, _ = C.apply_corrections(day_rows, fixes, "submitted_at")
        fresh = materialize(with_work_date(table))
        write_days(fresh, work, "punches", batch_id)
        refreshed = R.with_staff(daily_measures(fresh), staff)
        _replace_keys(spark, refreshed, totals, keys, "work_date", touched)

    run_stream(table_stream(spark, tables_dir, "fix_requests"), handle, work, every)
    return latest(read_days(spark, work, "punches", STORED_PUNCHES), START).select(*C.PUNCH_COLUMNS)
