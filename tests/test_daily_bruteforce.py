"""Daily measures against a plain Python reading of the rules on random days."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from shiftframe.operators import report as R
from shiftframe.operators.daily import measure_aggregates, with_row_measures
from shiftframe.operators.sequence import sequence_features
from tests.days import la, measures, punches

TYPES = ("IN", "OUT", "MEAL_START", "MEAL_END", "PAID10_START", "PAID10_END")
LA = ZoneInfo("America/Los_Angeles")


def brute(rows):
    days = {}
    for pid, emp, ty, t in set(rows):
        d = t.replace(tzinfo=dt.timezone.utc).astimezone(LA).date()
        days.setdefault((emp, d), []).append((t, pid, ty))
    return {key: measures(sorted(events))[1] for key, events in days.items()}


@pytest.mark.parametrize("seed", [7, 8])
def test_daily_measures_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for n in range(600):
        emp = rnd.choice(["e1", "e2", "e3"])
        t = la(2024, 11, 2, 20, 0) + dt.timedelta(minutes=rnd.randrange(0, 60 * 30))
        if rnd.random() < 0.2 and rows:
            t = rnd.choice(rows)[3]  # same instant as another punch
        rows.append((f"p{n:04d}", emp, rnd.choice(TYPES), t))
    rows += rnd.sample(rows, 30)  # exact repeats
    expected = brute(rows)
    ev = R.events_in_range(punches(spark, rows))
    for feats in (sequence_features(ev, hot_day_rows=None), sequence_features(ev, hot_day_rows=20, slice_seconds=900)):
        got = with_row_measures(feats).groupBy("employee_id", "work_date").agg(*measure_aggregates()).collect()
        result = {(r.employee_id, r.work_date): tuple(r)[2:] for r in got}
        assert result == expected
