"""Time-zone conversion, display formats, search patterns and meta handling."""

import datetime as dt

from shiftframe.functions import formats
from shiftframe.functions.timezone import day_range_bounds, wall_clock_to_instant
from shiftframe.operators.lookup import employee_search, like_pattern
from tests.days import staff


def test_wall_clock_to_instant_handles_dst(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 11, 3, 1, 30),), (dt.datetime(2024, 3, 10, 2, 30),),
                                (dt.datetime(2024, 7, 1, 12, 0),), (dt.datetime(2024, 1, 1, 0, 0),)],
                               "w timestamp_ntz")
    got = [r[0] for r in df.select(wall_clock_to_instant("w")).collect()]
    assert got == [dt.datetime(2024, 11, 3, 9, 30), dt.datetime(2024, 3, 10, 10, 30),
                   dt.datetime(2024, 7, 1, 19, 0), dt.datetime(2024, 1, 1, 8, 0)]


def test_day_bounds_follow_local_midnights():
    lo, hi = day_range_bounds("2024-11-03", "2024-11-03", "America/Los_Angeles")
    assert (hi - lo) == dt.timedelta(hours=25)
    lo, hi = day_range_bounds("2024-03-10", "2024-03-10", "America/Los_Angeles")
    assert (hi - lo) == dt.timedelta(hours=23)


def test_duration_and_time_labels(spark):
    df = spark.createDataFrame([(125 * 3600 * 10**6 + 59_999_999, dt.datetime(2024, 1, 1, 17, 5)),
                                (None, None)], "us long, t timestamp")
    rows = df.select(formats.hhmmss("us"), formats.local_time_label("t"), formats.short_time_label("t")).collect()
    assert tuple(rows[0]) == ("125:00:59", "09:05 AM", "9:05 AM")
    assert tuple(rows[1]) == ("00:00:00", "", None)


def test_like_pattern_keeps_wildcards_and_escapes():
    assert like_pattern("a%b") == "%a%b%"
    assert like_pattern(r"50\%") == r"%50\%%"
    assert like_pattern(r"a\b") == "%ab%"
    assert like_pattern("x\\") == "%x\\\\%"


def test_search_trims_ignores_case_and_limits(spark):
    rows = [(f"id{i}", f"T{i:07d}", f"Name {i}", True) for i in range(60)] + [("x", "t0000001", "Lower", True),
                                                                            ("y", "OPS_1", "50% Ann", True)]
    s = staff(spark, rows)
    assert employee_search(s, "   ").count() == 0
    found = [r.employee_code for r in employee_search(s, "  t000000 ").collect()]
    assert found[:2] == ["T0000000", "T0000001"] and "t0000001" in found
    assert employee_search(s, "t").count() == 50
    assert [r.id for r in employee_search(s, r"50\%").collect()] == ["y"]
    assert [r.id for r in employee_search(s, "OPS_").collect()] == ["y"]
    assert employee_search(s, "o_s").count() == 1


def test_wall_clock_conversion_matches_zoneinfo_all_year(spark):
    from zoneinfo import ZoneInfo
    la = ZoneInfo("America/Los_Angeles")
    walls = [dt.datetime(2024, 1, 1) + dt.timedelta(minutes=37 * i) for i in range(0, 14500)]
    walls += [dt.datetime(2024, 3, 10, 2, m) for m in range(0, 60, 7)] + \
             [dt.datetime(2024, 11, 3, 1, m) for m in range(0, 60, 7)]
    expected = []
    for w in walls:
        a = w.replace(tzinfo=la, fold=0).astimezone(dt.timezone.utc)
        b = w.replace(tzinfo=la, fold=1).astimezone(dt.timezone.utc)
        expected.append(max(a, b).replace(tzinfo=None))   # repeated or skipped hour: standard time
    df = spark.createDataFrame([(i, w) for i, w in enumerate(walls)], "i int, w timestamp_ntz")
    got = {r.i: r.t for r in df.select("i", wall_clock_to_instant("w").alias("t")).collect()}
    assert [got[i] for i in range(len(walls))] == expected


def test_cluster_conf_sizes_shuffles_to_the_input():
    from shiftframe.session import cluster_conf
    small = cluster_conf(10 * 1024 ** 2)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = cluster_conf(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * 1024 ** 2)
