"""The live clock: kiosk requests and corrections stream into one punch store.

One query reads both streams.  A micro-batch logs its requests, then replays the
employee-days they touch: from the punches stored at the start and everything
logged for those days, in the order it was sent.  So late requests of either kind
take their place, and may turn earlier decisions around.

Its tables hold employee-days by batch (see :mod:`shiftframe.streaming.versions`):

====================  ============================================================
``requests, fixes``   everything received, checked (the log)
``punches``           the punch store
``decisions``         accepted and rejected kiosk requests
``days``              totals, open punches and clock status per employee and day
====================  ============================================================
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe import schema as S
from shiftframe.functions.timezone import local_date
from shiftframe.operators import corrections as C
from shiftframe.operators import report as R
from shiftframe.operators import rules as RU
from shiftframe.operators import state as SS
from shiftframe.operators.daily import daily_measures
from shiftframe.operators.replay import DECISIONS, replay, stored_place
from shiftframe.operators.sequence import KEYS, hot_day_settings, hot_days, hot_key_join_side, with_work_date
from shiftframe.session import ensure_utc, materialize
from shiftframe.sources import tables as T
from shiftframe.streaming.jobs import _with_message
from shiftframe.streaming.runs import run_stream, table_stream, work_folder
from shiftframe.streaming.versions import (
    START, STORED_PUNCHES, earlier_of_days, joinable, latest, on_dates_of, read_days, write_days, write_distinct_days,
)


def _day_rows(events: DataFrame, hot_day_rows: int | None | str) -> DataFrame:
    days = daily_measures(events, hot_day_rows=hot_day_rows, more=[*SS.open_punches(), *SS.clock_state()])
    return (SS.end_of_day_state_by_id(SS.open_items_by_id(days, gathered=True), gathered=True)
            .withColumn("status", SS.status_label()))


def day_rows(store: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """One row per employee-day of the store: daily measures, open punches and clock status.

    All three come from one pass over the punches, after a shuffle that brings each employee-day into one task.
    Hot employee-days are left to the operators, which spread them.  ``sizes`` is as for
    ``write_distinct_days``.
    """
    events = store.select(F.col("place").alias("id"), "employee_id", "event_type", "event_time", "work_date")
    most = hot_day_settings(events)[0]
    hot = hot_key_join_side(hot_days(events, most) if sizes is None else sizes.filter(F.col("count") > most).select(*KEYS))
    if hot is None:
        return _day_rows(events.repartition(*KEYS), None)
    return (_day_rows(events.join(hot, list(KEYS), "left_anti").repartition(*KEYS), None)
            .unionByName(_day_rows(events.join(hot, list(KEYS), "left_semi"), "session")))


def live_totals(spark: SparkSession, work: str, staff: DataFrame) -> DataFrame:
    """Daily totals per employee and local day, as of the last batch."""
    return R.with_staff(latest(read_days(spark, work, "days"), START), staff)


def live_open_items(spark: SparkSession, work: str) -> DataFrame:
    """Employee-days with open punches, as of the last batch."""
    return (latest(read_days(spark, work, "days"), START).filter("missing_out OR missing_meal_end OR missing_paid10_end")
            .select(*KEYS, "missing_out", "missing_meal_end", "missing_paid10_end", "last_in_time", "last_meal_start",
                    "last_paid10_start", "missing_label"))


def live_status(spark: SparkSession, work: str) -> DataFrame:
    """Each employee's clock status on their latest local day with punches."""
    board = latest(read_days(spark, work, "days"), START)
    today = board.groupBy("employee_id").agg(F.max("work_date").alias("work_date"))
    return board.join(today, list(KEYS), "left_semi").select(
        *KEYS, "clocked_in", "meal_active", "paid10_active", "paid10_completed", "status", "last_event_type", "last_event_time")


def live_punches(spark: SparkSession, work: str) -> DataFrame:
    """The punch store as of the last batch."""
    return latest(read_days(spark, work, "punches"), START).select(*C.PUNCH_COLUMNS, "work_date")


def rejected_requests(spark: SparkSession, work: str) -> DataFrame:
    """Kiosk requests that stand rejected, with the reason and its message."""
    log = read_days(spark, work, "requests")
    refused = log.filter("status <> 'ok'").drop("batch").distinct().select(
        "request_id", "employee_id", "event_type", "received_at", "work_date", F.col("status").alias("rule"))
    by_rule = latest(read_days(spark, work, "decisions", DECISIONS.replace(", work_date date", ""))).filter("NOT accepted")
    return _with_message(refused.unionByName(by_rule.select(*refused.columns)), "rule", S.RULE_MESSAGES)


def rejected_fixes(spark: SparkSession, work: str) -> DataFrame:
    """Corrections that can't be applied, with the reason and its message."""
    bad = read_days(spark, work, "fixes").filter("status <> 'ok'").drop("batch").distinct()
    return _with_message(bad, "status", S.CORRECTION_MESSAGES)


def _both_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stream of both kinds; a row has either ``punch`` or ``fix``."""
    punch, fix = (table_stream(spark, tables_dir, name) for name in ("punch_requests", "fix_requests"))
    return (punch.select(F.struct("*").alias("punch"), F.lit(None).cast(S.FIX_REQUESTS).alias("fix"))
            .unionByName(fix.select(F.lit(None).cast(S.PUNCH_REQUESTS).alias("punch"), F.struct("*").alias("fix"))))


def stream_live_clock(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      every: str | None = None) -> DataFrame:
    """Run the clock on both request streams; returns the daily totals of the final store.

    ``work_dir`` resumes an earlier run.  With ``every``, such as "10 seconds", it
    keeps running until its query is stopped.
    """
    ensure_utc(spark)
    work = work_folder(spark, "live-clock", work_dir)
    staff = T.read_staff(spark, tables_dir)
    if T.read_if_present(spark, os.path.join(work, "days")) is None:
        punches = with_work_date(T.read_punches(spark, tables_dir))
        sizes = materialize(punches.groupBy(*KEYS).count())
        write_distinct_days(punches, work, "punches", START, sizes)
        stored = read_days(spark, work, "punches", STORED_PUNCHES).withColumn("place", stored_place(F.col("id")))
        write_days(day_rows(stored, sizes), work, "days", START)

    def handle(batch: DataFrame, number: int) -> None:
        batch = materialize(batch)
        requests = materialize(RU.intake(batch.filter("punch IS NOT NULL").select("punch.*"), staff)
                               .withColumn("work_date", local_date("received_at")))
        # A correction that names no usable day is logged under the day it was sent.
        fixes = materialize(C.correction_intake(batch.filter("fix IS NOT NULL").select("fix.*"), staff)
                            .withColumn("work_date", F.coalesce(F.to_date("local_time"), local_date("submitted_at"))))
        write_days(requests, work, "requests", number)
        write_days(fixes, work, "fixes", number)
        touched = materialize(requests.filter("status = 'ok'").select(*KEYS)
                              .unionByName(fixes.filter("status = 'ok'").select(*KEYS)).distinct())

        def of_touched_days(name, own):
            if number:  # each batch's rows are distinct
                columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in own.schema if f.name != "work_date")
                earlier = earlier_of_days(read_days(spark, work, name, columns), touched, number).drop("batch")
                own = own.unionByName(earlier).distinct()
            return own.filter("status = 'ok'")

        # Only those touched days that have punches from the start are looked for in the store.
        at_start = (F.col("batch") == START) & on_dates_of(touched)
        began = read_days(spark, work, "days", "employee_id string").filter(at_start).select(*KEYS)
        began = joinable(began.join(touched, list(KEYS), "left_semi"))
        punches = materialize(read_days(spark, work, "punches", STORED_PUNCHES).filter(at_start)
                              .join(began, list(KEYS), "left_semi"))
        sent = [of_touched_days(name, own) for name, own in (("requests", requests), ("fixes", fixes))]
        store, decisions = replay(punches, sent[0].drop("work_date"), sent[1].drop("work_date"))
        store = materialize(store)
        write_days(store, work, "punches", number)
        write_days(decisions, work, "decisions", number)
        write_days(day_rows(store), work, "days", number)

    run_stream(_both_streams(spark, tables_dir), handle, work, every)
    return live_totals(spark, work, staff)
