"""Writes: partitioned stores, reruns without duplicates, exports."""

import csv
import glob
import json
import os

import pytest

from shiftframe.plans import jobs
from tests.helpers import spark_rows


def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_backfill_rerun_and_refresh(spark, data_root, scratch_dir):
    store = os.path.join(scratch_dir, "totals")
    jobs.write_backfill(spark, tables(data_root), store)
    jobs.write_backfill(spark, tables(data_root), store)
    full = spark_rows(jobs.backfill_daily_totals(spark, tables(data_root)))
    stored = spark.read.parquet(store)
    assert spark_rows(stored.select(*jobs.DAILY_COLUMNS)) == full
    jobs.run_refresh(spark, tables(data_root), store)
    jobs.run_refresh(spark, tables(data_root), store)
    assert spark_rows(spark.read.parquet(store).select(*jobs.DAILY_COLUMNS)) == full


def test_report_json_is_ordered(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    jobs.write_daily_report(spark, tables(data_root), out)
    rows = []
    for path in sorted(glob.glob(os.path.join(out, "json", "part-*"))):
        with open(path) as fh:
            rows += [json.loads(line) for line in fh]
    keys = [(r["work_date"], r["employee_code"]) for r in rows]
    assert keys == sorted(keys) and len(rows) == jobs.daily_report(spark, tables(data_root)).count()
    assert os.path.isdir(os.path.join(out, "parquet"))


def test_timesheet_headings(spark, data_root, scratch_dir):
    path = jobs.write_timesheet(spark, tables(data_root), scratch_dir, "2024-03-01", "2024-03-31")
    assert path.endswith("timesheet_2024-03-01_to_2024-03-31")
    first = sorted(glob.glob(os.path.join(path, "part-*.csv")))[0]
    with open(first) as fh:
        header = next(csv.reader(fh))
    assert header == ["Employee Code", "Full Name", "Work Date", "In Time", "Out Time", "Gross Time",
                      "Meal Total", "Net Worked", "Paid 10 Count", "Paid10 Overage (Unpaid)"]


def test_record_events_appends_once(spark, data_root, scratch_dir):
    store = os.path.join(scratch_dir, "punches")
    rejects = os.path.join(scratch_dir, "rejects")
    jobs.run_record_events(spark, tables(data_root), store, rejects)
    jobs.run_record_events(spark, tables(data_root), store, rejects)
    stored = spark.read.parquet(store)
    assert stored.count() == stored.select("id").distinct().count() == jobs.record_events(
        spark, tables(data_root)).count()
    assert "work_date" in stored.columns
    messages = spark.read.parquet(rejects).select("rule", "message").distinct().collect()
    assert all(m.message for m in messages)


def test_versions_and_loads(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "fixed")
    jobs.run_apply_corrections(spark, tables(data_root), out)
    expected = jobs.apply_corrections(spark, tables(data_root))
    assert spark_rows(spark.read.parquet(out).select(*expected.columns)) == spark_rows(expected)
    load = os.path.join(scratch_dir, "store")
    jobs.run_load_punches(spark, tables(data_root), load, os.path.join(scratch_dir, "quarantine"))
    jobs.run_load_punches(spark, tables(data_root), load, os.path.join(scratch_dir, "quarantine"))
    assert spark.read.parquet(load).count() == jobs.load_punches(spark, tables(data_root)).count()
    jobs.run_staff_merge(spark, tables(data_root), os.path.join(scratch_dir, "staff_v2"))
    merged = spark.read.parquet(os.path.join(scratch_dir, "staff_v2"))
    assert merged.count() == merged.select("employee_code").distinct().count()
    assert "pin_hash" in merged.columns


def test_json_requests_and_range_check(spark, scratch_dir):
    import pytest
    from shiftframe.sources.tables import read_json_requests
    path = os.path.join(scratch_dir, "requests.jsonl")
    # made-up kiosk requests for the test
    with open(path, "w") as fh:
        fh.write('{"request_id": 1, "received_at": "2025-01-02T08:00:00Z", "logged_at": "2025-01-02T08:00:01Z", '
                 '"employee_code": "001", "event_type": "IN"}\n')
        fh.write('{"request_id": 2, "received_at": "2025-01-02T09:00:00Z", "logged_at": "2025-01-02T09:00:00Z"}\n')
    rows = read_json_requests(spark, path).orderBy("request_id").collect()
    assert rows[0].employee_code == "001" and rows[0].kiosk_id is None
    assert rows[1].event_type is None
    with pytest.raises(ValueError):
        jobs.check_range("2024-02-01", "2024-01-01")
    with pytest.raises(ValueError):
        jobs.check_range(None, "2024-01-01")


def test_reject_files_carry_messages(spark, data_root, scratch_dir):
    from shiftframe import schema as S
    checked = jobs.run_request_intake(spark, tables(data_root), os.path.join(scratch_dir, "intake_rejects"))
    rejects = spark.read.parquet(os.path.join(scratch_dir, "intake_rejects"))
    assert rejects.count() == checked.filter("status != 'ok'").count()
    assert {r.message for r in rejects.select("message").distinct().collect()} <= set(S.RULE_MESSAGES.values())
    jobs.run_correction_intake(spark, tables(data_root), os.path.join(scratch_dir, "fix_rejects"))
    assert spark.read.parquet(os.path.join(scratch_dir, "fix_rejects")).filter("message is null").count() == 0
    decided = jobs.run_add_employees(spark, tables(data_root), os.path.join(scratch_dir, "staff_hired"))
    hired = spark.read.parquet(os.path.join(scratch_dir, "staff_hired"))
    staff_n = spark.read.parquet(os.path.join(data_root, "sf0.001", "staff.parquet")).count()
    assert hired.count() == staff_n + decided.filter("status = 'created'").count()
    changes = jobs.run_set_active(spark, tables(data_root), os.path.join(scratch_dir, "staff_active"))
    active = {r.id: r.is_active for r in spark.read.parquet(os.path.join(scratch_dir, "staff_active")).collect()}
    assert all(active[c.id] == c.is_active for c in changes.collect())


def test_one_shot_outputs_never_replace_existing_paths(spark, data_root, scratch_dir):
    import pytest
    from pyspark.errors import AnalysisException
    jobs.write_timesheet(spark, tables(data_root), scratch_dir, "2024-03-01", "2024-03-02")
    with pytest.raises(Exception):
        jobs.write_timesheet(spark, tables(data_root), scratch_dir, "2024-03-01", "2024-03-02")


def test_reports_refuse_a_range_that_ends_before_it_starts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (jobs.daily_report, jobs.daily_report_lateral, jobs.period_totals):
        with pytest.raises(ValueError):
            job(spark, folder, "2024-05-02", "2024-05-01")


def test_only_a_store_without_rows_reads_as_absent(spark, scratch_dir):
    from shiftframe.sources.tables import read_if_present
    assert read_if_present(spark, os.path.join(scratch_dir, "none")) is None
    os.makedirs(os.path.join(scratch_dir, "empty"))
    assert read_if_present(spark, os.path.join(scratch_dir, "empty")) is None
    with pytest.raises(Exception):
        read_if_present(spark, "nosuchstore:/punches")
