"""Reports over whole tables against a reading of each employee's days, punch by punch."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from shiftframe.plans import jobs
from tests.days import LA, measures
from tests.helpers import duck, norm_rows, spark_rows

UTC, HOUR = dt.timezone.utc, dt.timedelta(hours=1)


def local(t):
    return t.replace(tzinfo=UTC).astimezone(LA)


class Readings:
    """The tables read with plain Python."""

    def __init__(self, folder):
        con = duck(folder)
        self.staff = {r[0]: r[1:] for r in con.sql("select id, employee_code, full_name from staff").fetchall()}
        rows = con.sql("select distinct id, employee_id, event_type, timezone('UTC', event_time), "
                       "timezone('UTC', created_at) from punches").fetchall()
        self.days, self.written = defaultdict(list), defaultdict(lambda: dt.datetime.min)
        for pid, who, ty, t, created in rows:
            key = who, local(t).date()
            self.days[key].append((t, pid, ty))
            self.written[key] = max(self.written[key], created)
        for day in self.days.values():
            day.sort()

    def report(self, ties=False):
        return [(who, *self.staff[who], date, *measures(day, ties)[1]) for (who, date), day in self.days.items()
                if who in self.staff]

    def totals(self, period):
        sums = defaultdict(lambda: [0] * 6)
        for who, code, _, date, _, _, *numbers in self.report():
            key = (who, code, *period(date))
            sums[key] = [a + b for a, b in zip(sums[key], [1, *numbers])]
        return [(*key, *value) for key, value in sums.items()]

    def shifts(self):
        """Pairs within a day, then those whose IN ends a day and whose OUT starts the next."""
        for (who, date), day in self.days.items():
            for _, start, _, end in measures(day)[0]:
                yield who, start, end
            marks = [e for e in day if e[2] in ("IN", "OUT")]
            after = [e for e in self.days.get((who, date + dt.timedelta(days=1)), ()) if e[2] in ("IN", "OUT")]
            if marks and after and (marks[-1][2], after[0][2]) == ("IN", "OUT"):
                yield who, marks[-1][0], after[0][0]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def read(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Readings(folder)


def same(job, spark, read, expected, **options):
    got = spark_rows(job(spark, read[0], **options))
    assert got == norm_rows(expected)


def test_daily_reports(spark, read):
    same(jobs.daily_report, spark, read, read[1].report())
    same(jobs.backfill_daily_totals, spark, read, read[1].report())
    same(jobs.daily_report_lateral, spark, read, read[1].report(ties=True))


def test_refreshed_days_are_those_written_to(spark, read):
    written = read[1].written
    same(jobs.refresh_touched_days, spark, read,
         [r for r in read[1].report() if written[r[0], r[3]] >= jobs.DEFAULT_SINCE])


def test_totals_of_weeks_and_periods(spark, read):
    same(jobs.period_totals, spark, read, read[1].totals(lambda date: ()))
    same(jobs.weekly_totals, spark, read, read[1].totals(lambda date: (date - dt.timedelta(days=date.weekday()),)))


def test_shift_pairs(spark, read):
    expected = [(who, date, pid, t, out_id, out, (out - t) // dt.timedelta(microseconds=1))
                for (who, date), day in read[1].days.items() for pid, t, out_id, out in measures(day)[0]]
    same(jobs.shift_pairs, spark, read, expected)


def test_totals_of_one_day(spark, read):
    date = local(jobs.DEFAULT_AS_OF).date()
    today = {who: measures(read[1].days.get((who, date), []))[1] for who in read[1].staff}
    same(jobs.today_totals, spark, read, [(who, read[1].staff[who][0], *m) for who, m in today.items()])
    badge = [m for who, m in today.items() if read[1].staff[who][0] == jobs.DEFAULT_CODE] or [measures([])[1]]
    same(jobs.today_totals_for_code, spark, read, [(jobs.DEFAULT_CODE, *badge[0])])


def test_timesheet(spark, read):
    def clock(t):
        return local(t).strftime("%I:%M %p") if t else ""

    def length(us):
        minutes, seconds = divmod(us // 1_000_000, 60)
        return f"{minutes // 60:02d}:{minutes % 60:02d}:{seconds:02d}"

    same(jobs.timesheet_export, spark, read, [
        (code, name, date.isoformat(), clock(first), clock(last), length(gross), length(meal), length(net), n, length(over))
        for _, code, name, date, first, last, gross, meal, n, over, net in read[1].report()])


@pytest.mark.parametrize("start, end", [(None, None), (dt.date(2024, 11, 2), dt.date(2024, 11, 4))])
def test_staffing_curve_with_night_shifts(spark, read, start, end):
    hours = defaultdict(lambda: defaultdict(int))
    for who, begin, stop in read[1].shifts():
        at = begin.replace(minute=0, second=0, microsecond=0)
        while at < stop:
            worked = (min(stop, at + HOUR) - max(begin, at)) // dt.timedelta(microseconds=1)
            if worked and (start is None or start <= local(at).date() <= end):
                hours[at][who] += worked
            at += HOUR
    same(jobs.hourly_staffing, spark, read, [
        (local(at).date(), at, local(at).hour, len(who), sum(who.values())) for at, who in hours.items()],
        start=start, end=end)
