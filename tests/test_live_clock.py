"""The live clock against a reading of all requests one by one.  People and punches are made up for the tests."""

import datetime as dt
import os
import random
from collections import defaultdict
from shiftframe.streaming import live
from tests.days import LA, fixes, la, measures, punches, requests, staff
from tests.helpers import norm_rows, spark_rows
from tests.test_streaming import write_tables

UTC = dt.timezone.utc
TYPES = ["IN", "OUT", "MEAL_START", "MEAL_END", "PAID10_START", "PAID10_END"]


def local_day(t):
    return t.replace(tzinfo=UTC).astimezone(LA).date()


def allowed(ty, day):
    """Whether the clock takes a punch after those of a day, given in order."""
    clocked = meal = paid = False
    breaks = 0
    for past in day:
        if past in ("IN", "OUT"):
            clocked = past == "IN"
        meal = past == "MEAL_START" or meal and past not in ("MEAL_END", "OUT")
        paid = past == "PAID10_START" or paid and past not in ("PAID10_END", "OUT")
        breaks += past == "PAID10_END"
    return {"IN": not clocked, "OUT": clocked and not meal and not paid, "MEAL_START": clocked and not meal and not paid,
            "MEAL_END": meal, "PAID10_START": clocked and not meal and not paid and breaks < 2, "PAID10_END": paid}[ty]


def read_one_by_one(stored, sent, corrected, people):
    """Final days ``{(who, date): [[time, place, type]]}`` and the ids of accepted requests.

    Corrections are (id, sent, who, type, new instant).
    """
    days, accepted = defaultdict(list), set()
    for pid, who, ty, t in set(stored):
        days[who, local_day(t)].append([t, (0, pid), ty])
    acts = [(t, 1, i, people[code], ty, t) for i, t, code, ty in set(sent)]
    acts += [(t, 0, i, who, ty, instant) for i, t, who, ty, instant in set(corrected)]
    for n, (sent_at, kind, i, who, ty, t) in enumerate(sorted(acts)):
        day = days[who, local_day(t)]
        day.sort()
        if kind == 1:
            if not allowed(ty, [p[2] for p in day if p[0] <= t]):
                continue
            accepted.add(i)
        elif same := [p for p in day if p[2] == ty]:
            same[-1][0] = t
            continue
        day.append([t, (1, n), ty])
    return {key: sorted(day) for key, day in days.items() if day}, accepted


def made_up(seed, n, corrections):
    """Three people on two days, with requests and corrections mixed; many at one minute."""
    rng = random.Random(seed)
    people = {"100": "e1", "200": "e2", "300": "e3"}
    at = lambda: la(2025, 1, rng.choice([7, 8]), rng.randint(7, 20), rng.choice([0, 15, 30]))
    stored = [(f"p{i}", rng.choice(["e1", "e2"]), rng.choice(TYPES), at()) for i in range(12)]
    sent = [(i, at(), rng.choice(list(people)), rng.choice(TYPES + ["IN", "OUT"])) for i in range(n)]
    corrected = [(i, at(), rng.choice(["e1", "e2", "e3"]), rng.choice(TYPES), at()) for i in range(corrections)]
    return people, stored, sent, corrected


def as_fixes(spark, corrected):
    """Corrections as administrators send them, with the local wall clock."""
    return fixes(spark, [(i, t, who, ty, at.replace(tzinfo=UTC).astimezone(LA).strftime("%Y-%m-%dT%H:%M") if at else "", None)
                         for i, t, who, ty, at in corrected])


def expected_totals(days, people):
    codes = {who: code for code, who in people.items()}
    return norm_rows((who, codes[who], "N", date, *measures([tuple(p) for p in day])[1]) for (who, date), day in days.items())


def test_requests_of_both_kinds_arrive_late_and_the_job_restarts(spark, scratch_dir):
    people, stored, sent, corrected = made_up(9, 50, 6)
    everyone = staff(spark, [(who, code, "N", True) for code, who in people.items()] + [("e4", "400", "Gone", False)])
    odd = [(900, la(2025, 1, 7, 9, 0), "400", "IN"), (901, la(2025, 1, 7, 9, 0), None, "IN")]
    bad = [(900, la(2025, 1, 7, 9, 0), "e9", "IN", la(2025, 1, 7, 9, 0))]
    folder, work = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "w")
    write_tables(folder, everyone, punches=[punches(spark, stored + stored[:3])],
                 punch_requests=[requests(spark, sent[::2] + odd)], fix_requests=[as_fixes(spark, corrected[1::2] + bad)])
    live.stream_live_clock(spark, folder, work)
    # What comes now was sent between the others, and some of it came before.
    requests(spark, sent[1::2] + sent[:6]).coalesce(1).write.mode("append").parquet(os.path.join(folder, "punch_requests.parquet"))
    as_fixes(spark, corrected[::2] + corrected[:3]).coalesce(1).write.mode("append").parquet(os.path.join(folder, "fix_requests.parquet"))
    totals = spark_rows(live.stream_live_clock(spark, folder, work))
    days, accepted = read_one_by_one(stored, sent, corrected, people)
    assert totals == expected_totals(days, people)
    assert {r.request_id for r in live.rejected_requests(spark, work).collect()} == {r[0] for r in sent + odd} - accepted
    assert [(r.request_id, r.status) for r in live.rejected_fixes(spark, work).collect()] == [(900, "not_found")]
    latest = {who: max(date for w, date in days if w == who) for who, _ in days}
    assert {r.employee_id: (r.work_date, r.last_event_type) for r in live.live_status(spark, work).collect()} == {
        who: (date, days[who, date][-1][2]) for who, date in latest.items()}
    assert live.live_punches(spark, work).count() == sum(map(len, days.values()))
    assert {(r.employee_id, r.work_date) for r in live.live_open_items(spark, work).filter("missing_out").collect()} == {
        key for key, day in days.items() if [ty for _, _, ty in day if ty in ("IN", "OUT")][-1:] == ["IN"]}
