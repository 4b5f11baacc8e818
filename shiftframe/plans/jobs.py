"""One function per job.

Each query function takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; without parameters it runs over the whole history of the tables in
``tables_dir`` (a folder holding ``<table>.parquet``).  Functions named
``write_*`` / ``run_*`` perform the job's writes: partitioned stores, new table
versions, JSON and CSV exports and reject files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe.functions.formats import hhmmss, local_time_label
from shiftframe.functions.timezone import day_range_bounds, local_date, to_date_value
from shiftframe.operators import adjustments as A
from shiftframe.operators import corrections as C
from shiftframe.operators import couples
from shiftframe.operators import forecast as FC
from shiftframe.operators import habits
from shiftframe.operators import integrity as I
from shiftframe.operators import lookup as L
from shiftframe.operators import payroll as P
from shiftframe.operators import predict as PR
from shiftframe.operators import report as R
from shiftframe.operators import rules as RU
from shiftframe.operators import search_index as SI
from shiftframe.operators import staff as ST
from shiftframe.operators import state as SS
from shiftframe.schema import (ACTIVATION_MESSAGES, CORRECTION_MESSAGES, DAILY_COLUMNS, HIRE_MESSAGES,
                               RULE_MESSAGES)
from shiftframe.operators.sequence import with_work_date
from shiftframe.operators.sessions import work_sessions
from shiftframe.sources import sinks
from shiftframe.session import materialize
from shiftframe.sources import tables as T

# Default parameter values used when a job is run without them.
DEFAULT_AS_OF = dt.datetime(2024, 11, 3, 20, 0)          # a 25-hour local day
DEFAULT_FIX_TIME = dt.datetime(2025, 1, 20, 0, 0)
DEFAULT_SINCE = dt.datetime(2024, 12, 1, 0, 0)
DEFAULT_DAY = dt.date(2024, 11, 3)
DEFAULT_FIRST_RUN = dt.date(2024, 1, 1)
DEFAULT_FORECAST_DAY = dt.date(2024, 12, 1)
DEFAULT_SEARCH = "t00000"
DEFAULT_CODE = "POOL-01"


def check_range(start, end) -> tuple[dt.date, dt.date]:
    """Both dates are required and start must not come after end."""
    if start is None or end is None:
        raise ValueError("start and end are required (YYYY-MM-DD)")
    lo, hi = to_date_value(start), to_date_value(end)
    if lo > hi:
        raise ValueError("start must be on or before end")
    return lo, hi


def _check_order(start, end) -> None:
    """Either date may be left open, but start must not come after end."""
    if start is not None and end is not None:
        check_range(start, end)


def _staff_ids(spark, tables_dir, ids):
    """Every staff id as a one-column DataFrame, unless ids were given."""
    return L.ids_of(T.read_staff(spark, tables_dir)) if ids is None else ids


# --- reports --------------------------------------------------------------------------

def daily_report(spark: SparkSession, tables_dir: str, start=None, end=None, range_tz: str = "UTC") -> DataFrame:
    """Per employee and local work day: first IN, last OUT, gross, meal, paid-break count and overage, net."""
    _check_order(start, end)
    return R.daily_report(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir), start, end, range_tz)


def daily_report_lateral(spark, tables_dir, start=None, end=None, range_tz="UTC") -> DataFrame:
    """The daily report under the older export rule (an OUT at the next IN's instant closes the pair)."""
    _check_order(start, end)
    return R.daily_report_lateral(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir),
                                  start, end, range_tz)


def period_totals(spark, tables_dir, start=None, end=None, range_tz="UTC") -> DataFrame:
    """Payroll sums per employee over the date range (net is the sum of daily nets)."""
    _check_order(start, end)
    return R.period_totals(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir), start, end, range_tz)


def weekly_totals(spark, tables_dir) -> DataFrame:
    """Payroll sums per employee and Monday-to-Sunday local week, over whole local days."""
    return R.weekly_totals(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir))


def shift_pairs(spark, tables_dir, start=None, end=None, range_tz="UTC") -> DataFrame:
    """Every IN-to-OUT pair counted in gross time, with its duration."""
    from shiftframe.operators.daily import shift_pairs as pairs
    return pairs(R.events_in_range(T.read_punches(spark, tables_dir), start, end, range_tz))


def break_pairs(spark, tables_dir, start=None, end=None, range_tz="UTC") -> DataFrame:
    """Every completed meal and paid break, with duration and unpaid overage."""
    from shiftframe.operators.daily import break_pairs as pairs
    return pairs(R.events_in_range(T.read_punches(spark, tables_dir), start, end, range_tz))


def cross_midnight_shifts(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Shifts whose IN ends one local day and whose OUT opens the next (they count zero)."""
    return R.cross_midnight_shifts(T.read_punches(spark, tables_dir), start, end)


def backfill_daily_totals(spark, tables_dir) -> DataFrame:
    """The stored daily totals for the whole history, one row per employee and local day."""
    return R.all_days_report(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir))


def refresh_touched_days(spark, tables_dir, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Daily totals recomputed only for employee-days touched by rows written since ``since``."""
    return R.refresh_touched_days(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir), since)


def today_totals(spark, tables_dir, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Totals so far on the local day of ``as_of`` for every employee, zeros without punches."""
    return R.today_totals(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir), as_of)


def today_totals_for_code(spark, tables_dir, code: str = DEFAULT_CODE, as_of: dt.datetime = DEFAULT_AS_OF):
    """Today's totals for one badge code: always exactly one row."""
    return R.today_totals_for_code(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir), code, as_of)


def hourly_staffing(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Employees on the clock and time worked per local day and hour."""
    return R.hourly_staffing(T.read_punches(spark, tables_dir), start, end)


def daily_headcount(spark, tables_dir) -> DataFrame:
    """Per local day: employees punching, employees with an IN, distinct punches."""
    return R.daily_headcount(T.read_punches(spark, tables_dir))


def daily_headcount_approx(spark, tables_dir) -> DataFrame:
    """Per local day: a HyperLogLog estimate of employees punching."""
    return R.daily_headcount_approx(T.read_punches(spark, tables_dir))


def net_time_quantiles(spark, tables_dir) -> DataFrame:
    """Per local day: employee-days and approximate p50 / p90 of daily net time."""
    return R.net_time_quantiles(T.read_punches(spark, tables_dir))


def employee_day_sessions(spark, tables_dir, start=None, end=None) -> DataFrame:
    """The intervals each employee worked, with meal and paid breaks cut out."""
    return work_sessions(T.read_punches(spark, tables_dir), start, end)


def buddy_punches(spark, tables_dir, gap: int = 60, min_days: int = 2) -> DataFrame:
    """Pairs of employees who repeatedly punch back to back at one kiosk."""
    return couples.buddy_punches(T.read_punches(spark, tables_dir), gap, min_days)


def mistimed_punches(spark, tables_dir) -> DataFrame:
    """Every IN and OUT with a suspicion that its time is wrong, for administrators to check."""
    return habits.mistimed_punches(T.read_punches(spark, tables_dir))


def payroll_runs(spark, tables_dir, first=DEFAULT_FIRST_RUN, days: int = 14) -> DataFrame:
    """What each payroll run pays each employee, with settlements of earlier days that changed."""
    return P.payroll_runs(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir), first, days)


def staffing_forecast(spark, tables_dir, start=DEFAULT_FORECAST_DAY, days: int = 14) -> DataFrame:
    """Employees expected on shift in each hour of the days to come."""
    return FC.staffing_forecast(T.read_punches(spark, tables_dir), start, days)


# --- clock state ----------------------------------------------------------------------

def open_items(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Open punches per employee and local day (missing OUT, MEAL_END, PAID10_END) with last start times."""
    return SS.open_items(R.events_on_local_days(T.read_punches(spark, tables_dir), start, end))


def open_items_by_day(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Per local day: employee-days and how many have each kind of open punch."""
    return SS.open_items_by_day(open_items(spark, tables_dir, start, end))


def suggest_corrections(spark, tables_dir, start=None, end=None) -> DataFrame:
    """One proposed correction per open punch, at the admin screen's default local time."""
    return SS.suggest_corrections(open_items(spark, tables_dir, start, end))


def today_status(spark, tables_dir, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Clock status of every employee on the local day of ``as_of``."""
    return SS.today_status(R.today_events(T.read_punches(spark, tables_dir), as_of), T.read_staff(spark, tables_dir))


def audit_stored_sequences(spark, tables_dir) -> DataFrame:
    """Stored punches the kiosk rules would have rejected, with the rule."""
    return SS.audit_stored_sequences(R.events_in_range(T.read_punches(spark, tables_dir)))


# --- lookups --------------------------------------------------------------------------

def employee_list(spark, tables_dir) -> DataFrame:
    """Public employee directory with display labels, ordered by code."""
    return L.employee_list(T.read_staff(spark, tables_dir))


def employee_search(spark, tables_dir, q: str = DEFAULT_SEARCH) -> DataFrame:
    """Up to 50 employees whose code or name matches the fragment ``q``, ordered by code."""
    return L.employee_search(T.read_staff(spark, tables_dir), q)


def write_search_index(spark, tables_dir, path: str) -> None:
    """Write the search index of the employee table to a new path; make one for each version of the table."""
    sinks.write_version(SI.index_rows(T.read_staff(spark, tables_dir)), path, "part")


def indexed_employee_search(spark, tables_dir, index_path: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    """``employee_search`` through a written index, for tables too large to scan for each search."""
    return SI.indexed_search(spark.read.parquet(index_path), T.read_staff(spark, tables_dir), q)


def employee_events(spark, tables_dir, ids=None, lo=None, hi=None, start=None, end=None,
                    range_tz: str = "UTC") -> DataFrame:
    """Punch history of ``ids`` (default: every employee) over [lo, hi), or over the
    midnights of dates ``start``..``end`` in ``range_tz``; either side may be open."""
    if start is not None:
        lo = day_range_bounds(start, start, range_tz)[0]
    if end is not None:
        hi = day_range_bounds(end, end, range_tz)[1]
    return L.employee_events(T.read_punches(spark, tables_dir), _staff_ids(spark, tables_dir, ids), lo, hi)


def local_day_events(spark, tables_dir, day=DEFAULT_DAY) -> DataFrame:
    """Every distinct punch of one local day (23, 24 or 25 hours)."""
    return L.local_day_events(T.read_punches(spark, tables_dir), day)


def day_timeline(spark, tables_dir, ids=None, start=None, end=None) -> DataFrame:
    """Admin day view: punches of ``ids`` (default every employee) with local h:mm AM labels."""
    return L.day_timeline(T.read_punches(spark, tables_dir), _staff_ids(spark, tables_dir, ids), start, end)


def admin_fix_audit(spark, tables_dir) -> DataFrame:
    """Punches changed or added by administrators, with reason and fix time."""
    return L.admin_fix_audit(T.read_punches(spark, tables_dir))


# --- kiosk requests -------------------------------------------------------------------

def request_intake(spark, tables_dir) -> DataFrame:
    """Intake status of every kiosk request: required, invalid_type, not_found, inactive or ok."""
    return RU.request_intake(T.read_punch_requests(spark, tables_dir), T.read_staff(spark, tables_dir))


def validate_events(spark, tables_dir) -> DataFrame:
    """Accept or reject every kiosk request by the intake checks and rules V1..V13."""
    return RU.validate_events(T.read_punch_requests(spark, tables_dir), T.read_staff(spark, tables_dir),
                              T.read_punches(spark, tables_dir))


def record_events(spark, tables_dir) -> DataFrame:
    """The punch rows accepted requests become, with their defaults."""
    return RU.record_events(validate_events(spark, tables_dir), T.read_punch_requests(spark, tables_dir))


def rejection_summary(spark, tables_dir) -> DataFrame:
    """Rejected kiosk requests per local day and rule."""
    return RU.rejection_summary(validate_events(spark, tables_dir))


# --- corrections ----------------------------------------------------------------------

def correction_intake(spark, tables_dir) -> DataFrame:
    """Every correction request checked and, when valid, its wall clock and instant."""
    return C.correction_intake(T.read_fix_requests(spark, tables_dir), T.read_staff(spark, tables_dir))


def correction_preview(spark, tables_dir) -> DataFrame:
    """Dry run: the punch each valid correction would re-time, or that it would insert."""
    return C.correction_preview(correction_intake(spark, tables_dir), T.read_punches(spark, tables_dir))


def apply_corrections(spark, tables_dir, as_of: dt.datetime = DEFAULT_FIX_TIME) -> DataFrame:
    """The punch table after applying every valid correction (local-day mode)."""
    table, _ = C.apply_corrections(T.read_punches(spark, tables_dir), correction_intake(spark, tables_dir), as_of)
    return table


def apply_corrections_session(spark, tables_dir, as_of: dt.datetime = DEFAULT_FIX_TIME,
                              range_tz: str = "UTC") -> DataFrame:
    """The punch table after applying the corrections the way the admin screen does."""
    table, _ = C.apply_corrections_session(T.read_punches(spark, tables_dir),
                                           correction_intake(spark, tables_dir), as_of, range_tz)
    return table


def open_items_after_corrections(spark, tables_dir, start=None, end=None,
                                 as_of: dt.datetime = DEFAULT_FIX_TIME) -> DataFrame:
    """Open punches left after all corrections, with the corrections per day."""
    intake = correction_intake(spark, tables_dir)
    table, _ = C.apply_corrections(T.read_punches(spark, tables_dir), intake, as_of)
    return C.open_items_after_corrections(table, intake, start, end)


def payroll_adjustments(spark, tables_dir, start=None, end=None) -> DataFrame:
    """Employee-days whose paid time changes once all corrections are applied, and by how much."""
    return A.payroll_adjustments(T.read_punches(spark, tables_dir), correction_intake(spark, tables_dir),
                                 T.read_staff(spark, tables_dir), start, end)


def predict_missing_out(spark, tables_dir) -> DataFrame:
    """Learned OUT proposals for open days, scored against later administrator fixes."""
    events = with_work_date(T.read_punches(spark, tables_dir))
    return PR.predict_missing_out(events, correction_intake(spark, tables_dir))


# --- employee table -------------------------------------------------------------------

def add_employees(spark, tables_dir) -> DataFrame:
    """Decision on every new-employee request: created, required or duplicate_code."""
    return ST.add_employees(T.read_hire_requests(spark, tables_dir), T.read_staff(spark, tables_dir))


def set_active(spark, tables_dir, as_of: dt.datetime = DEFAULT_FIX_TIME) -> DataFrame:
    """Activation value per employee with a valid request, stamped with ``as_of``."""
    return ST.set_active(T.read_activation_requests(spark, tables_dir), T.read_staff(spark, tables_dir), as_of)


def staff_merge(spark, tables_dir, as_of: dt.datetime = DEFAULT_FIX_TIME) -> DataFrame:
    """The next employee table after hires and activation changes (PIN hashes not returned)."""
    merged = ST.staff_merge(T.read_staff(spark, tables_dir), T.read_hire_requests(spark, tables_dir),
                            T.read_activation_requests(spark, tables_dir), as_of)
    return merged.select(*ST.STAFF_OUT)


def cascade_delete(spark, tables_dir, ids=None) -> DataFrame:
    """Punches remaining after deleting ``ids`` (default: every deactivated employee)."""
    staff = T.read_staff(spark, tables_dir)
    doomed = L.ids_of(staff, ~F.col("is_active")) if ids is None else ids
    return ST.cascade_delete(T.read_punches(spark, tables_dir), doomed, staff)


# --- integrity and loading ------------------------------------------------------------

def punch_integrity_check(spark, tables_dir) -> DataFrame:
    """Stored punch ids failing a constraint check, with how many rows carry them."""
    return I.punch_integrity_check(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir))


def staff_integrity_check(spark, tables_dir) -> DataFrame:
    """Employee rows failing a constraint check."""
    return I.staff_integrity_check(T.read_staff(spark, tables_dir))


def load_punches(spark, tables_dir) -> DataFrame:
    """The clean punch store rows (valid, distinct) with their local work date."""
    clean, _ = I.load_punches(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir))
    return clean


# --- writes ---------------------------------------------------------------------------

def write_daily_report(spark, tables_dir, out_dir: str, start=None, end=None, range_tz="UTC") -> None:
    """Report partitioned by work_date, plus JSON rows ordered by work_date, employee_code."""
    report = materialize(daily_report(spark, tables_dir, start, end, range_tz))
    sinks.write_partitioned(report, os.path.join(out_dir, "parquet"), "work_date", ("employee_code",))
    sinks.write_json_ordered(report, os.path.join(out_dir, "json"), ("work_date", "employee_code"))


def timesheet_rows(report: DataFrame) -> DataFrame:
    """Report rows formatted for the timesheet export, columns in the export's order."""
    return report.select(
        F.col("employee_code").alias("Employee Code"), F.col("full_name").alias("Full Name"),
        F.date_format("work_date", "yyyy-MM-dd").alias("Work Date"),
        local_time_label("in_time").alias("In Time"), local_time_label("out_time").alias("Out Time"),
        hhmmss("gross_us").alias("Gross Time"), hhmmss("meal_us").alias("Meal Total"),
        hhmmss("net_us").alias("Net Worked"), F.col("paid10_count").alias("Paid 10 Count"),
        hhmmss("paid10_overage_us").alias("Paid10 Overage (Unpaid)"),
        "work_date", "employee_code")


def timesheet_export(spark, tables_dir, start=None, end=None, range_tz="UTC") -> DataFrame:
    """The payroll timesheet: daily report rows with durations as HH:MM:SS and in/out
    times as local hh:mm AM/PM, columns in the export's order and headings."""
    return timesheet_rows(daily_report(spark, tables_dir, start, end, range_tz)).drop("work_date", "employee_code")


def write_timesheet(spark, tables_dir, out_dir: str, start, end, range_tz="UTC") -> str:
    """CSV timesheet named timesheet_{start}_to_{end}, ordered by work date and code."""
    start, end = check_range(start, end)
    path = os.path.join(out_dir, f"timesheet_{start}_to_{end}")
    rows = timesheet_rows(daily_report(spark, tables_dir, start, end, range_tz))
    (rows.orderBy("work_date", "employee_code").drop("work_date", "employee_code")
     .write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def write_backfill(spark, tables_dir, store_path: str) -> None:
    """Stored daily totals partitioned by work_date; a rerun replaces partitions."""
    sinks.write_partitioned(backfill_daily_totals(spark, tables_dir), store_path, "work_date", ("employee_id",))


def run_refresh(spark, tables_dir, store_path: str, since: dt.datetime = DEFAULT_SINCE) -> None:
    """Replace only the touched employee-days in the stored daily totals.

    Untouched rows of the affected work_date partitions are carried over from the
    store, the new partitions are materialised with a reliable checkpoint (the
    store is both read and rewritten), then written by dynamic partition overwrite.
    """
    fresh = refresh_touched_days(spark, tables_dir, since)
    stored = spark.read.parquet(store_path)
    dates = fresh.select("work_date").distinct()
    kept = (stored.join(dates, "work_date", "left_semi")
            .join(fresh.select("employee_id", "work_date"), ["employee_id", "work_date"], "left_anti"))
    new_parts = materialize(kept.select(*DAILY_COLUMNS).unionByName(fresh.select(*DAILY_COLUMNS)))
    sinks.write_partitioned(new_parts, store_path, "work_date", ("employee_id",))


def run_payroll(spark, tables_dir, store_path: str, today: dt.date, first=DEFAULT_FIRST_RUN, days: int = 14) -> None:
    """Store the payroll runs that have closed before ``today`` and aren't stored yet.

    Stored runs never change, so a rerun after a stop pays nothing twice.
    """
    due = P.unpaid_runs(payroll_runs(spark, tables_dir, first, days), T.read_if_present(spark, store_path), today)
    sinks.write_partitioned(materialize(due), store_path, "run_start", ("employee_id",))


def run_load_punches(spark, tables_dir, store_path: str, quarantine_path: str) -> None:
    """Write the clean store partitioned by work_date and the quarantined rows with reasons."""
    classified = materialize(I.classify_punches(T.read_punches(spark, tables_dir), T.read_staff(spark, tables_dir)))
    clean, quarantine = I.split_punches(classified)
    sinks.write_partitioned(clean, store_path, "work_date", ("employee_id", "event_time"))
    quarantined = quarantine.withColumn("work_date", local_date("event_time"))
    sinks.write_partitioned(quarantined, quarantine_path, "work_date")


def run_request_intake(spark, tables_dir, rejects_path: str) -> DataFrame:
    """Intake of kiosk requests; rejects are written with their message."""
    checked = RU.intake(T.read_punch_requests(spark, tables_dir), T.read_staff(spark, tables_dir))
    sinks.write_rejects(checked.filter(F.col("status") != "ok"), rejects_path, "status", RULE_MESSAGES)
    return checked


def run_validate(spark, tables_dir, rejects_path: str) -> DataFrame:
    """Validation of kiosk requests; rejects are written with their rule and message."""
    validated = validate_events(spark, tables_dir)
    sinks.write_rejects(validated.filter(~F.col("accepted")), rejects_path, "rule", RULE_MESSAGES)
    return validated


def run_record_events(spark, tables_dir, store_path: str, rejects_path: str) -> None:
    """Append accepted requests to the punch store (partitioned by work_date, like the
    clean store); ids are derived from request ids, so a rerun after a stop appends
    each request at most once."""
    validated = materialize(validate_events(spark, tables_dir))
    rows = (RU.record_events(validated, T.read_punch_requests(spark, tables_dir)).drop("request_id")
            .withColumn("work_date", local_date("event_time")))
    sinks.append_rows(rows, store_path, "id", T.read_if_present(spark, store_path), "work_date")
    sinks.write_rejects(validated.filter(~F.col("accepted")), rejects_path, "rule", RULE_MESSAGES, "work_date")


def run_apply_corrections(spark, tables_dir, out_path: str, as_of: dt.datetime = DEFAULT_FIX_TIME,
                          mode: str = "local") -> DataFrame:
    """Write a new version of the punch store (never in place); returns the actions."""
    intake = correction_intake(spark, tables_dir)
    punches = T.read_punches(spark, tables_dir)
    if mode == "local":
        table, actions = C.apply_corrections(punches, intake, as_of)
    else:
        table, actions = C.apply_corrections_session(punches, intake, as_of)
    sinks.write_version(with_work_date(table), out_path, "work_date")
    sinks.write_rejects(intake.filter(F.col("status") != "ok"), out_path + "_rejects", "status",
                        CORRECTION_MESSAGES)
    return actions


def run_correction_intake(spark, tables_dir, rejects_path: str) -> DataFrame:
    """Checked corrections; the rejected ones are written with their status and message."""
    intake = correction_intake(spark, tables_dir)
    sinks.write_rejects(intake.filter(F.col("status") != "ok"), rejects_path, "status", CORRECTION_MESSAGES)
    return intake


def run_add_employees(spark, tables_dir, out_path: str, as_of: dt.datetime = DEFAULT_FIX_TIME) -> DataFrame:
    """New staff version with the created hires appended (PINs only as hashes); rejects
    are written beside it with their message."""
    staff = T.read_staff(spark, tables_dir)
    decided = ST.decide_hires(T.read_hire_requests(spark, tables_dir), staff)
    added = ST.new_employee_rows(decided, as_of)
    sinks.write_version(staff.select(*added.columns).unionByName(added), out_path)
    sinks.write_rejects(decided.filter(F.col("status") != "created").drop("pin"), out_path + "_rejects",
                        "status", HIRE_MESSAGES)
    return decided.drop("pin")


def run_set_active(spark, tables_dir, out_path: str, as_of: dt.datetime = DEFAULT_FIX_TIME) -> DataFrame:
    """New staff version with activation changes applied and stamped; rejects beside it."""
    staff = T.read_staff(spark, tables_dir)
    acts = T.read_activation_requests(spark, tables_dir)
    changes = ST.set_active(acts, staff, as_of)
    sinks.write_version(ST.apply_activation(staff, changes), out_path)
    bad = ST.decide_activations(acts, staff).filter(F.col("status") != "ok")
    sinks.write_rejects(bad, out_path + "_rejects", "status", ACTIVATION_MESSAGES)
    return changes


def run_staff_merge(spark, tables_dir, out_path: str, as_of: dt.datetime = DEFAULT_FIX_TIME) -> None:
    """Write the next employee table and the rejected requests of both kinds."""
    staff = T.read_staff(spark, tables_dir)
    hires = T.read_hire_requests(spark, tables_dir)
    acts = T.read_activation_requests(spark, tables_dir)
    sinks.write_version(ST.staff_merge(staff, hires, acts, as_of), out_path)
    decided = ST.decide_hires(hires, staff).filter(F.col("status") != "created").drop("pin")
    sinks.write_rejects(decided, out_path + "_hire_rejects", "status", HIRE_MESSAGES)
    bad = ST.decide_activations(acts, staff).filter(F.col("status") != "ok")
    sinks.write_rejects(bad, out_path + "_activation_rejects", "status", ACTIVATION_MESSAGES)


def run_cascade_delete(spark, tables_dir, out_dir: str, ids) -> None:
    """Write staff and punch tables without the deleted employees."""
    staff = T.read_staff(spark, tables_dir)
    sinks.write_version(ST.staff_without(staff, ids), os.path.join(out_dir, "staff"))
    sinks.write_version(ST.cascade_delete(T.read_punches(spark, tables_dir), ids, staff),
                        os.path.join(out_dir, "punches"))
