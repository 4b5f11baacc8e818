"""Payroll runs, kiosk couples, overdue breaks and request logs against plain readings."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest

from shiftframe import streaming as STR
from shiftframe.plans import jobs
from shiftframe.sources.logs import load_logs, read_log
from tests.days import la, measures, punches, staff
from tests.helpers import duck, norm_rows, spark_rows
from tests.test_day_readings import local
from tests.test_streaming import write_tables

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def rows(request, data_root):
    """The distinct punches: id, employee, type, time, kiosk, time written."""
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder).sql("select distinct id, employee_id, event_type, timezone('UTC', event_time), kiosk_id, "
                                    "timezone('UTC', created_at) from punches").fetchall()


def days_of(table):
    days = defaultdict(list)
    for pid, who, ty, t, *_ in table:
        days[who, local(t).date()].append((t, pid, ty))
    return {key: sorted(day) for key, day in days.items()}


def paid_by_run(table, codes, first, length):
    nets, run = {}, 0
    while True:
        start, close = first + run * length * DAY, first + (run + 1) * length * DAY
        known = [r for r in table if local(r[5]).date() < close]
        now = {key: measures(day)[1][-1] for key, day in days_of(known).items() if first <= key[1] < close}
        paid = defaultdict(lambda: [0, 0])
        for (who, date), net in now.items():
            paid[who][date < start] += net - (nets.get((who, date), 0) if date < start else 0)
        for who, (own, earlier) in paid.items():
            if own or earlier:
                yield who, codes[who], start, close - DAY, own, earlier, own + earlier
        if len(known) == len(table):
            return
        nets, run = now, run + 1


@pytest.mark.parametrize("first, length", [(dt.date(2024, 1, 1), 14), (dt.date(2024, 5, 20), 45)])
def test_payroll_runs(spark, rows, first, length):
    folder, table = rows
    codes = dict(duck(folder).sql("select id, employee_code from staff").fetchall())
    got = jobs.payroll_runs(spark, folder, first, length)
    assert spark_rows(got) == norm_rows(paid_by_run(table, codes, first, length))


def test_payroll_runs_with_hot_days(spark, rows):
    spark.conf.set("spark.shiftframe.hotDayRows", "5")
    try:
        sliced = spark_rows(jobs.payroll_runs(spark, rows[0]))
    finally:
        spark.conf.unset("spark.shiftframe.hotDayRows")
    assert sliced == spark_rows(jobs.payroll_runs(spark, rows[0]))


def test_payroll_runs_shuffle_punches_once(spark, rows):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for it
    try:
        plan = jobs.payroll_runs(spark, rows[0])._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert sum("event_type#" in columns for columns in shuffled) == 1


def test_payroll_runs_count_repeats_once_and_leave_out_punches_without_time_or_employee(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "t")
    start, end, late = la(2024, 1, 2, 9, 0), la(2024, 1, 2, 10, 0), la(2024, 1, 20, 9, 0)
    worked = [("a", "e1", "IN", start), ("b", "e1", "OUT", end), ("c", "e1", "OUT", la(2024, 1, 2, 9, 30), "{}", late),
              ("d", "e1", "IN", None, "{}", late), ("e", None, "IN", start), ("f", None, "OUT", end)]
    write_tables(folder, staff(spark, [("e1", "100", "Ann", True)]), punches=[punches(spark, worked + worked[:3])])
    assert sorted((r.run_start.day, r.period_us, r.adjustment_us) for r in jobs.payroll_runs(spark, folder).collect()) == [
        (1, 3_600_000_000, 0), (15, 0, -1_800_000_000)]
    nothing = os.path.join(scratch_dir, "n")
    write_tables(nothing, staff(spark, [("e1", "100", "Ann", True)]), punches=[punches(spark, [])])
    assert jobs.payroll_runs(spark, nothing).collect() == []


def test_closed_runs_stay_as_they_were_paid(spark, scratch_dir):
    folder, store = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "runs")
    worked = punches(spark, [("a", "e1", "IN", la(2024, 1, 2, 9, 0)), ("b", "e1", "OUT", la(2024, 1, 2, 10, 0))])
    write_tables(folder, staff(spark, [("e1", "100", "Ann", True)]), punches=[worked])
    jobs.run_payroll(spark, folder, store, dt.date(2024, 1, 15))
    late = punches(spark, [("c", "e1", "IN", la(2024, 1, 3, 9, 0), "{}", la(2024, 1, 20, 9, 0)),
                           ("d", "e1", "OUT", la(2024, 1, 3, 9, 30), "{}", la(2024, 1, 20, 9, 0))])
    late.coalesce(1).write.mode("append").parquet(os.path.join(folder, "punches.parquet"))
    for today in (dt.date(2024, 1, 28), dt.date(2024, 1, 29), dt.date(2024, 1, 29)):
        jobs.run_payroll(spark, folder, store, today)
    assert sorted((r.run_start.day, r.period_us, r.adjustment_us) for r in spark.read.parquet(store).collect()) == [
        (1, 3_600_000_000, 0), (15, 0, 1_800_000_000)]


def couples(table, gap, min_days):
    kiosks, found = defaultdict(list), defaultdict(list)
    for pid, who, ty, t, kiosk, _ in table:
        if kiosk:
            kiosks[kiosk.lower()].append((t, pid, who, ty))
    for line in kiosks.values():
        line.sort()
        for (t, _, a, ty), (then, _, b, other) in zip(line, line[1:]):
            if a != b and ty == other and then - t <= dt.timedelta(seconds=gap):
                found[min(a, b), max(a, b)].append(t)
    for pair, times in found.items():
        dates = {local(t).date() for t in times}
        if len(dates) >= min_days:
            yield *pair, len(dates), len(times), min(times), max(times)


@pytest.mark.parametrize("gap, min_days", [(60, 2), (1800, 3)])
def test_couples_at_kiosks(spark, rows, gap, min_days):
    expected = norm_rows(couples(rows[1], gap, min_days))
    assert spark_rows(jobs.buddy_punches(spark, rows[0], gap, min_days)) == expected
    assert expected or gap == 60


def overdue(days):
    ten = dt.timedelta(minutes=10)
    for (who, date), day in days.items():
        for i, (t, pid, ty) in enumerate(day):
            if ty == "PAID10_START":
                end = next((e[0] for e in day[i + 1:] if e[2] in ("PAID10_END", "OUT")), la(*(date + DAY).timetuple()[:3], 0, 0))
                if end - t > ten:
                    yield pid, who, t, t + ten


def test_overdue_breaks_of_the_tables(spark, rows):
    assert spark_rows(STR.stream_break_alerts(spark, rows[0])) == norm_rows(overdue(days_of(rows[1])))


def test_alerts_fall_due_by_themselves_and_late_punches_withdraw_them(spark, scratch_dir):
    folder, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "w")
    starts = punches(spark, [("a", "e1", "PAID10_START", la(2024, 5, 6, 9, 0)), ("b", "e2", "PAID10_START", la(2024, 5, 6, 9, 5)),
                             ("c", "e3", "PAID10_START", la(2024, 5, 6, 23, 55))])
    write_tables(folder, staff(spark, [("e1", "100", "Ann", True)]), punches=[starts])
    at = lambda minute: [r.id for r in STR.stream_break_alerts(spark, folder, work, now=la(2024, 5, 6, 9, minute)).orderBy("id").collect()]
    assert (at(9), at(10), at(15)) == ([], ["a"], ["a", "b"])
    punches(spark, [("d", "e1", "PAID10_END", la(2024, 5, 6, 9, 10))]).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, "punches.parquet"))
    assert at(59) == ["b"]


def test_unreadable_lines_are_set_aside(spark, scratch_dir):
    good = [{"request_id": 1, "received_at": "2025-01-02T08:00:00.123456Z", "employee_code": ' "a"\n é ', "event_type": ""},
            {"request_id": 2, "received_at": "soon", "kiosk_id": "{}", "other": [1]}, {}]
    bad = ['{"request_id":40', "", "[]", '{"request_id":3} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '"{}"', "null", "{}}"]
    path = os.path.join(scratch_dir, "punch")
    lines = [json.dumps(g) for g in good] + bad
    spark.createDataFrame([(x,) for x in lines + lines[:5]], "value string").write.text(path)
    got = read_log(spark, path, "punch_requests").collect()
    assert sorted(r.line for r in got if r.line is not None) == sorted(bad)
    assert norm_rows(tuple(r)[:-1] for r in got if r.line is None) == norm_rows([
        (1, dt.datetime(2025, 1, 2, 8, 0, 0, 123456), None, ' "a"\n é ', "", None),
        (2, None, None, None, None, "{}"), (None,) * 6])
    out = os.path.join(scratch_dir, "out")
    assert load_logs(spark, {"punch": path}, out).count() == len(lines)
    assert spark.read.parquet(os.path.join(out, "unreadable_lines")).count() == len(bad)
    assert spark.read.parquet(os.path.join(out, "punch_requests")).count() == len(good)
