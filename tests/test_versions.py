"""Tables of employee-days by batch: what is read again, moved and written.  People and punches are made up for the tests."""

import os
import re

from pyspark.sql import functions as F

from shiftframe import streaming as STR
from shiftframe.operators.sequence import with_work_date
from shiftframe.streaming import jobs, live, versions as V
from tests.days import fixes, la, punches, staff
from tests.helpers import spark_rows
from tests.test_streaming import write_tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def two_days(spark):
    return punches(spark, [("p1", "e1", "IN", la(2025, 1, 7, 9, 0)), ("p2", "e1", "OUT", la(2025, 1, 7, 17, 0)),
                           ("p3", "e2", "IN", la(2025, 1, 8, 9, 0))])


def test_a_stores_days_are_read_in_one_shuffle(spark):
    days = live.day_rows(with_work_date(two_days(spark)).withColumn("place", F.concat(F.lit("0"), "id")))
    assert "REPARTITION_BY_COL" in plan(days) and "ENSURE_REQUIREMENTS" not in plan(days)
    assert [(r.employee_id, r.gross_us // 3_600_000_000, r.missing_out) for r in days.orderBy("employee_id").collect()] == [
        ("e1", 8, False), ("e2", 0, True)]


def test_a_stores_days_are_read_in_one_pass(spark):
    store = with_work_date(two_days(spark)).withColumn("place", F.concat(F.lit("0"), "id"))
    assert plan(live.day_rows(store)).count("REPARTITION_BY_COL") == 1


def test_sizes_that_are_known_find_the_same_hot_days(spark, scratch_dir):
    rows = with_work_date(two_days(spark))
    store, sizes = rows.withColumn("place", F.concat(F.lit("0"), "id")), rows.groupBy("employee_id", "work_date").count()
    V.write_distinct_days(rows.unionByName(rows), scratch_dir, "punches", V.START, sizes)
    assert spark_rows(V.read_days(spark, scratch_dir, "punches").select(*rows.columns)) == spark_rows(rows)
    expected = spark_rows(live.day_rows(store))
    spark.conf.set("spark.shiftframe.hotDayRows", "1")
    try:
        days = live.day_rows(store, sizes)
        assert "Union" in plan(days) and spark_rows(days) == expected
    finally:
        spark.conf.unset("spark.shiftframe.hotDayRows")


def test_earlier_rows_come_from_the_files_of_the_days_dates_only(spark, scratch_dir):
    rows = with_work_date(two_days(spark))
    V.write_days(rows, scratch_dir, "punches", 0)
    log, day = V.read_days(spark, scratch_dir, "punches"), rows.filter("id = 'p3'").select("employee_id", "work_date")
    earlier = V.earlier_of_days(log, day, 1)
    assert re.search(r"PartitionFilters: \[[^\]]*\(work_date#\d+ = 2025-01-08\)", plan(earlier))
    assert [r.id for r in earlier.collect()] == ["p3"]
    assert V.earlier_of_days(log, day.limit(0), 1).count() == 0


def test_a_hot_day_reads_like_any_other(spark):
    store = with_work_date(two_days(spark)).withColumn("place", F.concat(F.lit("0"), "id"))
    expected = spark_rows(live.day_rows(store))
    spark.conf.set("spark.shiftframe.hotDayRows", "1")
    try:
        assert spark_rows(live.day_rows(store)) == expected
    finally:
        spark.conf.unset("spark.shiftframe.hotDayRows")


def test_distinct_punches_of_a_day_in_several_pieces(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(V, "ROWS_PER_PIECE", 1)
    rows = with_work_date(two_days(spark))
    V.write_distinct_days(rows.unionByName(rows), scratch_dir, "punches", V.START)
    assert spark_rows(V.read_days(spark, scratch_dir, "punches").select(*rows.columns)) == spark_rows(rows)


def tables(spark, folder, **more):
    return write_tables(os.path.join(folder, "t"), staff(spark, [("e1", "100", "Ann", True), ("e2", "200", "Bo", True)]),
                        punches=[two_days(spark)], **more)


def test_a_first_batch_is_computed_from_its_log_as_it_lies(spark, scratch_dir):
    seen = []

    def count(events):
        seen.append(plan(events))
        return events.groupBy("employee_id", "work_date").count()

    got = V.follow_punches(spark, tables(spark, scratch_dir), "counts", count, os.path.join(scratch_dir, "w"), None)
    assert {r.employee_id: r["count"] for r in got.collect()} == {"e1": 2, "e2": 1}
    assert len(seen) == 1 and "Exchange" not in seen[0]


def test_a_correction_writes_only_its_own_employee_day(spark, scratch_dir):
    sent = fixes(spark, [(1, la(2025, 1, 9, 9, 0), "e2", "OUT", "2025-01-08T17:00", None)])
    folder, work = tables(spark, scratch_dir, fix_requests=[sent]), os.path.join(scratch_dir, "w")
    assert STR.stream_corrections(spark, folder, work).count() == 4
    written = V.read_days(spark, work, "punches").filter("batch = 0")
    assert sorted((r.employee_id, r.event_type) for r in written.collect()) == [("e2", "IN"), ("e2", "OUT")]


def test_a_correction_reads_only_the_stored_punches_of_its_date(spark, scratch_dir, monkeypatch):
    plans, materialize = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df: plans.append(plan(df)) or materialize(df))
    sent = fixes(spark, [(1, la(2025, 1, 9, 9, 0), "e2", "OUT", "2025-01-08T17:00", None)])
    assert STR.stream_corrections(spark, tables(spark, scratch_dir, fix_requests=[sent])).count() == 4
    assert any(re.search(r"PartitionFilters: \[[^\]]*\(work_date#\d+ = 2025-01-08\)", text) for text in plans)


def test_break_alerts_log_only_punches_that_begin_or_end_breaks(spark, scratch_dir):
    work = os.path.join(scratch_dir, "w")
    assert STR.stream_break_alerts(spark, tables(spark, scratch_dir), work).count() == 0
    assert [r.id for r in V.read_days(spark, work, "punches").collect()] == ["p2"]


def test_repeats_in_one_batch_and_in_a_later_one_count_once_on_the_board(spark, scratch_dir):
    folder, work = tables(spark, scratch_dir), os.path.join(scratch_dir, "w")
    rest = punches(spark, [("p4", "e2", "PAID10_START", la(2025, 1, 8, 10, 0)), ("p5", "e2", "PAID10_END", la(2025, 1, 8, 10, 9))])
    for _ in range(2):
        rest.unionByName(rest).coalesce(1).write.mode("append").parquet(os.path.join(folder, "punches.parquet"))
        board = {r.employee_id: (r.status, r.paid10_completed) for r in STR.stream_today_status(spark, folder, work).collect()}
        assert board == {"e1": ("Not clocked in", 0), "e2": ("Clocked in", 1)}
    log = V.read_days(spark, work, "punches")
    assert "Exchange" not in plan(V.of_days(log, log, 0))


def test_rows_of_a_single_batch_are_the_latest_as_they_lie(spark, scratch_dir):
    work = os.path.join(scratch_dir, "w")
    items = STR.stream_open_items(spark, tables(spark, scratch_dir), work)
    assert {r.employee_id: r.missing_label for r in items.collect()} == {"e1": "No missing punches found", "e2": "Missing OUT"}
    assert "Exchange" not in plan(V.latest(V.read_days(spark, work, "open_items")))
