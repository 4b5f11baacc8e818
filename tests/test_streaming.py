"""Streaming jobs end where the batch jobs are, and a restart changes nothing."""

import datetime as dt
import os
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from shiftframe import streaming as STR
from shiftframe.plans import jobs
from tests.days import fixes, la, punches, requests, staff
from tests.helpers import spark_rows


def wait_for(condition, seconds=120):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end, "nothing happened in time"
        time.sleep(0.5)


def write_tables(folder, staff_rows, **tables):
    """A tables folder with one file per DataFrame of each table, to arrive one by one."""
    staff_rows.coalesce(1).write.parquet(os.path.join(folder, "staff.parquet"))
    for name, frames in tables.items():
        for frame in frames:
            frame.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_a_late_request_turns_the_only_reject_of_a_day_around(spark, scratch_dir):
    people = staff(spark, [("e1", "100", "Ann", True)])
    out, clock_in = requests(spark, [(2, la(2025, 1, 3, 17, 0), "100", "OUT")]), requests(spark, [(1, la(2025, 1, 3, 9, 0), "100", "IN")])
    none = punches(spark, [])
    folder, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "v")
    write_tables(folder, people, punches=[none], punch_requests=[out])
    assert [r.accepted for r in STR.stream_validate(spark, folder, work).collect()] == [False]
    assert STR.read_store(spark, os.path.join(work, "rejects")).count() == 1
    clock_in.coalesce(1).write.mode("append").parquet(os.path.join(folder, "punch_requests.parquet"))
    assert [r.accepted for r in STR.stream_validate(spark, folder, work).collect()] == [True, True]
    assert STR.read_store(spark, os.path.join(work, "rejects")).count() == 0
    assert STR.read_store(spark, os.path.join(work, "recorded_punches")).count() == 2


def test_an_inserted_punch_keeps_the_time_it_was_added(spark, scratch_dir):
    first, second = dt.datetime(2025, 1, 3, 20, 0), dt.datetime(2025, 1, 4, 20, 0)
    sent = fixes(spark, [(1, first, "e1", "OUT", "2024-05-06T17:00", None), (2, second, "e1", "OUT", "2024-05-06T18:00", None)])
    stored = punches(spark, [("p1", "e1", "IN", la(2024, 5, 6, 9, 0))])
    folder = write_tables(os.path.join(scratch_dir, "t"), staff(spark, [("e1", "100", "Ann", True)]),
                          punches=[stored], fix_requests=[sent.filter("request_id = 1"), sent.filter("request_id = 2")])
    table = STR.stream_corrections(spark, folder, os.path.join(scratch_dir, "c"))
    added = table.filter("event_type = 'OUT'").collect()
    assert [(r.event_time, r.created_at) for r in added] == [(la(2024, 5, 6, 18, 0), first)]


def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_daily_totals_equal_batch_and_survive_restart(spark, data_root, scratch_dir):
    work = os.path.join(scratch_dir, "totals")
    first = spark_rows(STR.stream_daily_totals(spark, tables(data_root), work))
    assert first == spark_rows(jobs.backfill_daily_totals(spark, tables(data_root)))
    again = spark_rows(STR.stream_daily_totals(spark, tables(data_root), work))
    assert again == first


def test_open_items_equal_batch(spark, data_root, scratch_dir):
    got = STR.stream_open_items(spark, tables(data_root), os.path.join(scratch_dir, "open"))
    assert spark_rows(got) == spark_rows(jobs.open_items(spark, tables(data_root)))


def test_validate_equals_batch_and_records_once(spark, data_root, scratch_dir):
    work = os.path.join(scratch_dir, "validate")
    got = STR.stream_validate(spark, tables(data_root), work)
    assert spark_rows(got) == spark_rows(jobs.validate_events(spark, tables(data_root)))
    STR.stream_validate(spark, tables(data_root), work)
    recorded = STR.read_store(spark, os.path.join(work, "recorded_punches")).drop("work_date")
    expected = jobs.record_events(spark, tables(data_root))
    assert spark_rows(recorded) == spark_rows(expected.select(*recorded.columns))


def test_replay_after_a_crash_between_append_and_rewrite(spark, data_root, scratch_dir):
    """The request log already holds the batch (as if the job stopped right after
    appending it); the replayed batch must still produce every decision."""
    from pyspark.sql import functions as F
    from shiftframe import schema as S
    work = os.path.join(scratch_dir, "v")
    logged = (spark.read.schema(S.PUNCH_REQUESTS).parquet(os.path.join(tables(data_root), "punch_requests.parquet"))
              .withColumn("work_date", F.to_date(F.from_utc_timestamp("received_at", S.BUSINESS_TZ))))
    logged.distinct().write.partitionBy("work_date").parquet(os.path.join(work, "requests"))
    decided = STR.stream_validate(spark, tables(data_root), work)
    assert spark_rows(decided) == spark_rows(jobs.validate_events(spark, tables(data_root)))


def test_a_stream_keeps_running_until_it_is_stopped(spark, data_root, scratch_dir):
    src, folder, work = tables(data_root), os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "o")
    rows = spark.read.parquet(os.path.join(src, "punches.parquet"))
    write_tables(folder, spark.read.parquet(os.path.join(src, "staff.parquet")), punches=[rows.filter("hour(event_time) < 20")])
    with ThreadPoolExecutor() as pool:
        result = pool.submit(STR.stream_open_items, spark, folder, work, "1 second")
        try:
            wait_for(lambda: os.path.exists(os.path.join(work, "_checkpoint", "commits", "0")))
            rows.filter("hour(event_time) >= 20").coalesce(1).write.mode("append").parquet(os.path.join(folder, "punches.parquet"))
            wait_for(lambda: os.path.exists(os.path.join(work, "_checkpoint", "commits", "1")))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert spark_rows(result.result()) == spark_rows(jobs.open_items(spark, src))
