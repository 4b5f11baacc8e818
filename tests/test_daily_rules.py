"""Hand-checked days for the worked-time rules."""

import datetime as dt

from shiftframe.operators import report as R
from shiftframe.operators.daily import break_pairs, shift_pairs
from tests.days import la, punches, staff

H = 3600 * 1_000_000
MIN = 60 * 1_000_000


def one_day(spark, rows, lateral=False):
    p = punches(spark, rows)
    s = staff(spark, [("e1", "001", "Ann", True)])
    out = R.daily_report(p, s, inclusive_tie=lateral).collect()
    return {r.work_date: r for r in out}


def test_double_in_counts_only_the_later_in(spark):
    day = one_day(spark, [("a", "e1", "IN", la(2024, 5, 1, 8, 0)), ("b", "e1", "IN", la(2024, 5, 1, 9, 0)),
                          ("c", "e1", "OUT", la(2024, 5, 1, 17, 0))])[dt.date(2024, 5, 1)]
    assert day.gross_us == 8 * H
    assert day.in_time == la(2024, 5, 1, 8, 0)


def test_out_at_the_next_in_instant_counts_only_in_the_older_rule(spark):
    rows = [("a", "e1", "IN", la(2024, 5, 1, 8, 0)), ("b", "e1", "OUT", la(2024, 5, 1, 12, 0)),
            ("c", "e1", "IN", la(2024, 5, 1, 12, 0)), ("d", "e1", "OUT", la(2024, 5, 1, 16, 0))]
    assert one_day(spark, rows)[dt.date(2024, 5, 1)].gross_us == 4 * H
    assert one_day(spark, rows, lateral=True)[dt.date(2024, 5, 1)].gross_us == 8 * H


def test_breaks_need_the_end_as_the_very_next_row(spark):
    rows = [("a", "e1", "IN", la(2024, 5, 1, 8, 0)), ("b", "e1", "MEAL_START", la(2024, 5, 1, 12, 0)),
            ("c", "e1", "PAID10_START", la(2024, 5, 1, 12, 10)), ("d", "e1", "MEAL_END", la(2024, 5, 1, 12, 30)),
            ("e", "e1", "MEAL_START", la(2024, 5, 1, 13, 0)), ("f", "e1", "MEAL_END", la(2024, 5, 1, 13, 20)),
            ("g", "e1", "OUT", la(2024, 5, 1, 17, 0))]
    day = one_day(spark, rows)[dt.date(2024, 5, 1)]
    assert day.meal_us == 20 * MIN
    assert day.net_us == 9 * H - 20 * MIN


def test_paid_break_overage_is_floored_per_break(spark):
    rows = [("a", "e1", "IN", la(2024, 5, 1, 8, 0)),
            ("b", "e1", "PAID10_START", la(2024, 5, 1, 10, 0)), ("c", "e1", "PAID10_END", la(2024, 5, 1, 10, 15)),
            ("d", "e1", "PAID10_START", la(2024, 5, 1, 14, 0)), ("e", "e1", "PAID10_END", la(2024, 5, 1, 14, 5)),
            ("f", "e1", "PAID10_END", la(2024, 5, 1, 15, 0)), ("g", "e1", "OUT", la(2024, 5, 1, 16, 0))]
    day = one_day(spark, rows)[dt.date(2024, 5, 1)]
    assert day.paid10_overage_us == 5 * MIN
    assert day.paid10_count == 3
    assert day.net_us == 8 * H - 5 * MIN


def test_exact_repeats_count_once_and_net_is_never_negative(spark):
    rows = [("a", "e1", "IN", la(2024, 5, 1, 8, 0)), ("b", "e1", "OUT", la(2024, 5, 1, 8, 30)),
            ("c", "e1", "MEAL_START", la(2024, 5, 1, 9, 0)), ("d", "e1", "MEAL_END", la(2024, 5, 1, 11, 0)),
            ("e", "e1", "PAID10_END", la(2024, 5, 1, 12, 0)), ("e", "e1", "PAID10_END", la(2024, 5, 1, 12, 0))]
    day = one_day(spark, rows)[dt.date(2024, 5, 1)]
    assert day.paid10_count == 1
    assert day.gross_us == 30 * MIN and day.meal_us == 2 * H and day.net_us == 0


def test_shift_crossing_midnight_counts_zero_and_is_listed(spark):
    rows = [("a", "e1", "IN", la(2024, 5, 1, 22, 0)), ("b", "e1", "OUT", la(2024, 5, 2, 6, 0))]
    days = one_day(spark, rows)
    assert days[dt.date(2024, 5, 1)].gross_us == 0 and days[dt.date(2024, 5, 2)].gross_us == 0
    found = R.cross_midnight_shifts(punches(spark, rows)).collect()
    assert [(r.work_date, r.span_us) for r in found] == [(dt.date(2024, 5, 1), 8 * H)]


def test_work_date_follows_the_25_hour_local_day(spark):
    rows = [("a", "e1", "IN", dt.datetime(2024, 11, 3, 7, 30)),   # 00:30 PDT
            ("b", "e1", "OUT", dt.datetime(2024, 11, 4, 7, 59))]  # 23:59 PST
    days = one_day(spark, rows)
    assert list(days) == [dt.date(2024, 11, 3)]
    assert days[dt.date(2024, 11, 3)].gross_us == (24 * 60 + 29) * MIN


def test_utc_range_cuts_local_days(spark):
    rows = [("a", "e1", "IN", la(2024, 7, 1, 8, 0)), ("b", "e1", "OUT", la(2024, 7, 1, 18, 0))]
    p, s = punches(spark, rows), staff(spark, [("e1", "001", "Ann", True)])
    utc = R.daily_report(p, s, "2024-07-01", "2024-07-01", "UTC").collect()
    local = R.daily_report(p, s, "2024-07-01", "2024-07-01", "America/Los_Angeles").collect()
    assert utc[0].gross_us == 0 and utc[0].out_time is None
    assert local[0].gross_us == 10 * H


def test_pairs_sum_to_the_daily_measures(spark, data_root):
    from shiftframe.sources.tables import read_punches, read_staff
    import os
    base = os.path.join(data_root, "sf0.001")
    p, s = read_punches(spark, base), read_staff(spark, base)
    ev = R.events_in_range(p)
    daily = {(r.employee_id, r.work_date): r for r in R.daily_report(p, s).collect()}
    gross, meal, over = {}, {}, {}
    for r in shift_pairs(ev).collect():
        gross[(r.employee_id, r.work_date)] = gross.get((r.employee_id, r.work_date), 0) + r.duration_us
    for r in break_pairs(ev).collect():
        k = (r.employee_id, r.work_date)
        if r.break_type == "MEAL":
            meal[k] = meal.get(k, 0) + r.duration_us
        over[k] = over.get(k, 0) + r.overage_us
    for k, r in daily.items():
        assert r.gross_us == gross.get(k, 0)
        assert r.meal_us == meal.get(k, 0)
        assert r.paid10_overage_us == over.get(k, 0)


def test_result_does_not_depend_on_partitioning(spark, data_root):
    import os
    from shiftframe.sources.tables import read_punches, read_staff
    from tests.helpers import spark_rows
    base = os.path.join(data_root, "sf0.001")
    p, s = read_punches(spark, base), read_staff(spark, base)
    a = spark_rows(R.daily_report(p, s))
    b = spark_rows(R.daily_report(p.repartition(7).orderBy("created_at"), s))
    assert a == b


def test_today_totals_for_unknown_code_is_one_zero_row(spark):
    p = punches(spark, [("a", "e1", "IN", la(2024, 5, 1, 8, 0))])
    s = staff(spark, [("e1", "001", "Ann", True)])
    rows = R.today_totals_for_code(p, s, "nobody", dt.datetime(2024, 5, 1, 20)).collect()
    assert len(rows) == 1 and rows[0].in_time is None and rows[0].net_us == 0
    rows = R.today_totals_for_code(p, s, "001", dt.datetime(2024, 5, 1, 20)).collect()
    assert rows[0].in_time == la(2024, 5, 1, 8, 0)


def test_hot_day_slicing_gives_the_same_features(spark, data_root):
    import os
    from shiftframe.operators.daily import with_row_measures, measure_aggregates
    from shiftframe.operators.sequence import sequence_features
    from shiftframe.sources.tables import read_punches
    from tests.helpers import spark_rows
    ev = R.events_in_range(read_punches(spark, os.path.join(data_root, "odd")))
    plain = sequence_features(ev, hot_day_rows=None)
    cols = ["id", "employee_id", "work_date", "next_type", "next_time", "next_out", "next_in"]
    for rows, seconds in ((2, 600), (5, 60), (1, 3600 * 3)):
        sliced = sequence_features(ev, hot_day_rows=rows, slice_seconds=seconds)
        assert spark_rows(sliced.select(*cols)) == spark_rows(plain.select(*cols))
    daily = lambda f: with_row_measures(f).groupBy("employee_id", "work_date").agg(*measure_aggregates())
    assert spark_rows(daily(sequence_features(ev, 2, 600))) == spark_rows(daily(plain))


def test_session_setting_splits_hot_days_without_changing_the_report(spark, data_root):
    import os
    from shiftframe.sources.tables import read_punches, read_staff
    from tests.helpers import spark_rows
    base = os.path.join(data_root, "sf0.001")
    p, s = read_punches(spark, base), read_staff(spark, base)
    plain = spark_rows(R.daily_report(p, s))
    spark.conf.set("spark.shiftframe.hotDayRows", "3")
    spark.conf.set("spark.shiftframe.sliceSeconds", "1800")
    try:
        sliced = R.daily_report(p, s)
        assert "_slice" in sliced._jdf.queryExecution().analyzed().toString()
        assert spark_rows(sliced) == plain
    finally:
        spark.conf.unset("spark.shiftframe.hotDayRows")
        spark.conf.unset("spark.shiftframe.sliceSeconds")


def test_disjoint_local_ranges_union_to_the_whole_report(spark, data_root):
    import os
    from shiftframe.sources.tables import read_punches, read_staff
    from tests.helpers import spark_rows
    base = os.path.join(data_root, "sf0.001")
    p, s = read_punches(spark, base), read_staff(spark, base)
    tz = "America/Los_Angeles"
    whole = R.daily_report(p, s, "2024-01-01", "2024-12-31", tz)
    parts = [("2024-01-01", "2024-03-10"), ("2024-03-11", "2024-11-03"), ("2024-11-04", "2024-12-31")]
    union = None
    for a, b in parts:
        part = R.daily_report(p, s, a, b, tz)
        union = part if union is None else union.unionByName(part)
    assert spark_rows(union) == spark_rows(whole)


def test_hourly_staffing_on_the_long_day(spark):
    rows = [("a", "e1", "IN", dt.datetime(2024, 11, 3, 8, 30)),   # 01:30 PDT
            ("b", "e1", "OUT", dt.datetime(2024, 11, 3, 10, 15))]  # 02:15 PST
    got = sorted((r.local_hour, r.worked_us) for r in R.hourly_staffing(punches(spark, rows)).collect())
    assert got == [(1, 30 * MIN), (1, 60 * MIN), (2, 15 * MIN)]


def test_many_hot_days_fall_back_to_a_shuffle_join(spark, data_root, monkeypatch):
    import os
    from shiftframe.operators import sequence as SQ
    from shiftframe.sources.tables import read_punches
    from tests.helpers import spark_rows
    ev = R.events_in_range(read_punches(spark, os.path.join(data_root, "sf0.001")))
    cols = ["id", "next_type", "next_time", "next_out", "next_in"]
    plain = spark_rows(SQ.sequence_features(ev, hot_day_rows=None).select(*cols))
    monkeypatch.setattr(SQ, "MAX_BROADCAST_KEYS", 1)
    assert spark_rows(SQ.sequence_features(ev, hot_day_rows=2, slice_seconds=600).select(*cols)) == plain


def test_one_sided_local_day_ranges(spark):
    rows = [("a", "e1", "IN", la(2024, 5, 1, 8, 0)), ("b", "e1", "IN", la(2024, 5, 2, 8, 0)),
            ("c", "e1", "IN", la(2024, 5, 3, 8, 0))]
    p = punches(spark, rows)
    days = lambda df: sorted({r.work_date.day for r in df.collect()})
    assert days(R.events_on_local_days(p, "2024-05-02", None)) == [2, 3]
    assert days(R.events_on_local_days(p, None, "2024-05-02")) == [1, 2]
    assert days(R.events_on_local_days(p, None, None)) == [1, 2, 3]
