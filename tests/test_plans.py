"""Plan shape: one shuffle for the daily report, filters at the scan, no nested loops."""

import os

from shiftframe.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_report_shuffles_once_and_pushes_the_range(spark, data_root):
    df = jobs.daily_report(spark, os.path.join(data_root, "sf0.01"), "2024-03-01", "2024-03-31")
    df.count()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line
                 and line.strip().startswith("(")]
    assert len(exchanges) == 1, exchanges
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan


def test_no_nested_loop_or_cartesian_joins(spark, data_root):
    names = ["daily_report", "daily_report_lateral", "weekly_totals", "cross_midnight_shifts", "validate_events",
             "apply_corrections", "apply_corrections_session", "today_totals", "open_items_after_corrections"]
    for name in names:
        text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
        assert "NestedLoop" not in text and "Cartesian" not in text, name


def test_partitioned_store_prunes_days(spark, data_root, scratch_dir):
    from shiftframe.plans import jobs as J
    from tests.helpers import spark_rows
    raw = os.path.join(data_root, "sf0.01")
    store = os.path.join(scratch_dir, "tables")
    J.run_load_punches(spark, raw, os.path.join(store, "punches.parquet"), os.path.join(scratch_dir, "quarantine"))
    spark.read.parquet(os.path.join(raw, "staff.parquet")).write.parquet(os.path.join(store, "staff.parquet"))
    stored = J.daily_report(spark, store, "2024-03-09", "2024-03-11", "America/Los_Angeles")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "work_date" in plan and "PartitionFilters" in stored._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    fresh = J.daily_report(spark, raw, "2024-03-09", "2024-03-11", "America/Los_Angeles")
    assert spark_rows(stored) == spark_rows(fresh)
    assert spark_rows(J.open_items(spark, store, "2024-11-02", "2024-11-04")) == \
        spark_rows(J.open_items(spark, raw, "2024-11-02", "2024-11-04"))
    assert spark_rows(J.refresh_touched_days(spark, store)) == spark_rows(J.refresh_touched_days(spark, raw))


def test_histories_come_back_in_employee_time_id_order(spark, data_root):
    from shiftframe.plans import jobs as J
    base = os.path.join(data_root, "sf0.01")
    for df in (J.employee_events(spark, base), J.day_timeline(spark, base)):
        keys = [(r.employee_id, r.event_time, r.id) for r in df.collect()]
        assert keys == sorted(keys) and len(keys) == len(set(keys))
    codes = [r.employee_code for r in J.employee_list(spark, base).collect()]
    assert codes == sorted(codes, key=lambda c: c.encode("utf-8"))
