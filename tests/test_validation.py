"""Kiosk validation: each rule, merging with stored punches, and a brute-force fold."""

import datetime as dt
import random

import pytest

from shiftframe.operators import rules as RU
from tests.days import la, punches, requests, staff

TYPES = ("IN", "OUT", "MEAL_START", "MEAL_END", "PAID10_START", "PAID10_END")


def decide(spark, reqs, stored=(), people=(("e1", "001", "Ann", True),), chunk_events=256):
    out = RU.validate_events(requests(spark, reqs), staff(spark, list(people)), punches(spark, list(stored)),
                             chunk_events=chunk_events)
    return {r.request_id: r.rule for r in out.collect()}


def seq(types, start=la(2024, 5, 1, 8, 0), step_min=7):
    return [(i + 1, start + dt.timedelta(minutes=step_min * i), "001", t) for i, t in enumerate(types)]


@pytest.mark.parametrize("types,expected", [
    (["IN", "IN"], [None, "V1"]),
    (["OUT"], ["V2"]),
    (["IN", "MEAL_START", "OUT"], [None, None, "V3"]),
    (["IN", "PAID10_START", "OUT"], [None, None, "V4"]),
    (["MEAL_START"], ["V5"]),
    (["IN", "MEAL_START", "MEAL_START"], [None, None, "V6"]),
    (["IN", "PAID10_START", "MEAL_START"], [None, None, "V7"]),
    (["IN", "MEAL_END"], [None, "V8"]),
    (["PAID10_START"], ["V9"]),
    (["IN", "MEAL_START", "PAID10_START"], [None, None, "V10"]),
    (["IN", "PAID10_START", "PAID10_START"], [None, None, "V11"]),
    (["IN", "PAID10_START", "PAID10_END", "PAID10_START", "PAID10_END", "PAID10_START"],
     [None, None, None, None, None, "V12"]),
    (["IN", "PAID10_END"], [None, "V13"]),
    (["IN", "OUT", "IN", "MEAL_START", "MEAL_END", "OUT"], [None] * 6),
])
def test_each_rule(spark, types, expected):
    got = decide(spark, seq(types))
    assert [got[i + 1] for i in range(len(types))] == expected


def test_intake_statuses_come_first(spark):
    # made-up badge codes and request values for the test
    people = (("e1", "001", "Ann", True), ("e2", "002", "Bob", False))
    reqs = [(1, la(2024, 5, 1, 8, 0), "", "IN"), (2, la(2024, 5, 1, 8, 0), "001", "in"),
            (3, la(2024, 5, 1, 8, 0), "001 ", "IN"), (4, la(2024, 5, 1, 8, 0), "002", "IN"),
            (5, la(2024, 5, 1, 8, 0), "001", None), (6, la(2024, 5, 1, 8, 0), "001", " IN")]
    got = decide(spark, reqs, people=people)
    assert got == {1: "required", 2: "invalid_type", 3: "not_found", 4: "inactive", 5: "required",
                   6: "invalid_type"}


def test_stored_punches_precede_requests_at_equal_times(spark):
    t = la(2024, 5, 1, 8, 0)
    got = decide(spark, [(1, t, "001", "IN"), (2, t + dt.timedelta(hours=1), "001", "OUT")],
                 stored=[("s1", "e1", "IN", t)])
    assert got == {1: "V1", 2: None}


def test_rejected_requests_do_not_change_state(spark):
    got = decide(spark, seq(["OUT", "IN", "MEAL_END", "MEAL_START", "OUT", "MEAL_END", "OUT"]))
    assert [got[i] for i in range(1, 8)] == ["V2", None, "V8", None, "V3", None, None]


def brute_force(reqs, stored, codes):
    """Plain sequential reading of the rules: one employee-day at a time."""
    from zoneinfo import ZoneInfo
    tz = ZoneInfo("America/Los_Angeles")
    day = lambda t: t.replace(tzinfo=dt.timezone.utc).astimezone(tz).date()
    out, events = {}, {}
    for rid, t, code, ty in reqs:
        if code not in codes:
            out[rid] = "not_found"
            continue
        events.setdefault((codes[code], day(t)), []).append((t, 1, "", rid, ty))
    for sid, emp, ty, t in stored:
        if (emp, day(t)) in events:
            events[(emp, day(t))].append((t, 0, sid, 0, ty))
    for evs in events.values():
        c = m = p = False
        k = 0
        for t, kind, sid, rid, ty in sorted(evs):
            rule = None
            if kind == 1:
                if ty == "IN" and c: rule = "V1"
                elif ty == "OUT": rule = "V2" if not c else "V3" if m else "V4" if p else None
                elif ty == "MEAL_START": rule = "V5" if not c else "V6" if m else "V7" if p else None
                elif ty == "MEAL_END" and not m: rule = "V8"
                elif ty == "PAID10_START":
                    rule = "V9" if not c else "V10" if m else "V11" if p else "V12" if k >= 2 else None
                elif ty == "PAID10_END" and not p: rule = "V13"
                out[rid] = rule
            if rule is None:
                if ty == "IN": c = True
                elif ty == "OUT": c = m = p = False
                elif ty == "MEAL_START": m = True
                elif ty == "MEAL_END": m = False
                elif ty == "PAID10_START": p = True
                elif ty == "PAID10_END": p, k = False, k + 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_a_sequential_fold(spark, seed):
    rnd = random.Random(seed)
    people = [(f"e{i}", f"{i:03d}", f"P{i}", True) for i in range(4)]
    codes = {c: i for i, c, _, _ in people}
    base = la(2024, 5, 1, 6, 0)
    reqs, stored = [], []
    for rid in range(1, 400):
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 40), seconds=rnd.choice([0, 0, 30]))
        reqs.append((rid, t, rnd.choice(list(codes) + ["999"]), rnd.choice(TYPES)))
    for n in range(120):
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 40))
        stored.append((f"s{n:03d}", rnd.choice(list(codes.values())), rnd.choice(TYPES), t))
    expected = brute_force(reqs, stored, codes)
    # All days whole, some cut into chunks, and all cut, down to chunks of few events.
    for events in (256, 60, 7, 3, 1):
        assert decide(spark, reqs, stored, people, events) == expected


def test_busy_minutes_are_cut_too(spark):
    rnd = random.Random(7)
    people = [("e1", "001", "Ann", True), ("e2", "002", "Bob", True)]
    start = la(2024, 5, 1, 8, 0)
    reqs = [(i, start + dt.timedelta(seconds=rnd.randrange(90)), "001", rnd.choice(TYPES)) for i in range(1, 500)]
    reqs += [(500, start, "002", "IN"), (501, start, "002", "IN")]
    stored = [(f"s{i:03d}", "e1", rnd.choice(TYPES), start + dt.timedelta(seconds=rnd.randrange(90))) for i in range(100)]
    expected = brute_force(reqs, stored, {"001": "e1", "002": "e2"})
    assert decide(spark, reqs, stored, people, 10) == decide(spark, reqs, stored, people) == expected


def test_record_events_appends_accepted_rows_with_defaults(spark):
    reqs = [(1, la(2024, 5, 1, 8, 0), "001", "IN", ""), (2, la(2024, 5, 1, 8, 5), "001", "IN", "K1"),
            (3, la(2024, 5, 1, 9, 0), "001", "OUT", "K1")]
    r = requests(spark, reqs)
    validated = RU.validate_events(r, staff(spark, [("e1", "001", "Ann", True)]), punches(spark, []))
    rows = {x.request_id: x for x in RU.record_events(validated, r).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1].kiosk_id is None and rows[3].kiosk_id == "K1" and rows[1].meta == "{}"
    assert rows[1].event_time == rows[1].created_at == la(2024, 5, 1, 8, 0)
    assert rows[1].id != rows[3].id


def test_rejection_summary_counts_rejected_requests(spark, data_root):
    import os
    from shiftframe.plans import jobs
    base = os.path.join(data_root, "sf0.01")
    rows = jobs.validate_events(spark, base).collect()
    expected = {}
    for r in rows:
        if not r.accepted:
            expected[(r.work_date, r.rule)] = expected.get((r.work_date, r.rule), 0) + 1
    got = {(r.work_date, r.rule): r.requests for r in jobs.rejection_summary(spark, base).collect()}
    assert got == expected
    assert sum(1 for r in rows if r.accepted) == jobs.record_events(spark, base).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_a_sequential_fold(spark, data_root, scale):
    import os
    from shiftframe.sources.tables import read_punch_requests, read_punches, read_staff
    base = os.path.join(data_root, scale)
    reqs = {tuple(r) for r in read_punch_requests(spark, base).collect()}
    staff_rows = read_staff(spark, base).collect()
    by_code = {r.employee_code: r for r in staff_rows}
    expected, passing = {}, []
    for rid, received, _, code, ty, _ in reqs:
        if not code or not ty:
            expected[rid] = "required"
        elif ty not in TYPES:
            expected[rid] = "invalid_type"
        elif code not in by_code:
            expected[rid] = "not_found"
        elif not by_code[code].is_active:
            expected[rid] = "inactive"
        else:
            passing.append((rid, received, code, ty))
    codes = {c: r.id for c, r in by_code.items()}
    stored = [(r.id, r.employee_id, r.event_type, r.event_time)
              for r in read_punches(spark, base).distinct().collect()]
    expected.update(brute_force(passing, stored, codes))
    got = {r.request_id: r.rule for r in RU.validate_events(
        read_punch_requests(spark, base), read_staff(spark, base), read_punches(spark, base)).collect()}
    assert got == expected
