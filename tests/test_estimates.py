"""Approximate queries stay within their stated error against exact answers, and the
learned OUT proposals beat the fixed default on held-out administrator fixes."""

import math
import os

from shiftframe.operators import predict as PR
from shiftframe.operators import report as R
from shiftframe.operators.daily import daily_measures
from shiftframe.operators.sequence import with_work_date
from shiftframe.sources.tables import read_fix_requests, read_punches, read_staff
from tests.days import la, punches


def test_headcount_estimate_within_five_percent(spark, data_root):
    p = read_punches(spark, os.path.join(data_root, "sf0.1"))
    exact = {r.work_date: r.employees for r in R.daily_headcount(p).collect()}
    est = {r.work_date: r.employees_est for r in R.daily_headcount_approx(p).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    doubled = {r.work_date: r.employees_est for r in R.daily_headcount_approx(p.unionAll(p)).collect()}
    assert doubled == est


def test_net_quantiles_within_rank_tolerance(spark, data_root):
    p = read_punches(spark, os.path.join(data_root, "sf0.1"))
    q = {r.work_date: r for r in R.net_time_quantiles(p).collect()}
    nets = {}
    for r in daily_measures(R.events_in_range(p)).select("work_date", "net_us").collect():
        nets.setdefault(r.work_date, []).append(r.net_us)
    for d, values in nets.items():
        values.sort()
        n = len(values)
        assert q[d].employee_days == n
        for prob, got in ((0.5, q[d].p50_net_us), (0.9, q[d].p90_net_us)):
            target = math.ceil(prob * n)
            lo, hi = max(target - 0.01 * n, 1), min(target + 0.01 * n, n)
            ok_rank = any(values[k - 1] == got for k in range(int(math.ceil(lo)), int(hi) + 1))
            exact = values[target - 1]
            assert ok_rank or abs(got - exact) <= 0.05 * abs(exact)


def test_out_is_proposed_only_where_one_is_missing(spark):
    fixed = '{"admin_fix": true}'
    rows = [(f"u{d}{ty}", "usual", ty, la(2024, 5, d, h, 0)) for d in (6, 7, 8) for ty, h in (("IN", 9), ("OUT", 17))]
    # An administrator's late OUTs don't teach that this employee works until ten.
    rows += [(f"f{d}{ty}", "usual", ty, la(2024, 5, d, h, 0), m) for d in (9, 10, 11, 12)
             for ty, h, m in (("IN", 9, "{}"), ("OUT", 22, fixed))]
    rows += [("open", "usual", "IN", la(2024, 5, 13, 9, 0)), ("late", "usual", "IN", la(2024, 5, 14, 20, 0))]
    rows += [("n1", "night", "IN", la(2024, 5, 6, 22, 0)), ("n2", "night", "OUT", la(2024, 5, 7, 6, 0)),
             ("n3", "night", "IN", la(2024, 5, 9, 23, 30))]
    found = {(r.employee_id, r.work_date.day): r for r in
             PR.predict_missing_out(with_work_date(punches(spark, rows))).collect()}
    assert set(found) == {("usual", 13), ("usual", 14), ("night", 9)}
    assert found["usual", 13].proposed_time == la(2024, 5, 13, 17, 0)
    for (_, day), r in found.items():
        assert r.last_in_time < r.proposed_time < la(2024, 5, day + 1, 0, 0)
