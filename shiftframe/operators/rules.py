"""Kiosk punch requests: intake checks and the clock's ordered rules.

A request is decided by the state of its employee's local day at the moment it
was received: stored punches always change that state, requests only when
accepted.  That is a fold with feedback.  Nearly all employee-days are short and
are folded whole.  A busy one, as on a shared badge, is never gathered in one
array: it is cut into chunks by event count.  The clock has 24 states (clocked,
meal, paid break: 2 x 2 x 2; completed paid breaks: 0, 1, 2+), so the effect of
a chunk is a table of 24 end states.  Following these tables through the day
gives each chunk's start state, from which it is folded like a short day.

All steps are Spark SQL higher-order functions over bounded arrays; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.functions.timezone import local_date, local_days_filter
from shiftframe.schema import BUSINESS_TZ, EVENT_TYPES, PAID_BREAKS_PER_DAY
from shiftframe.session import materialize
from shiftframe.sources.tables import distinct_rows

#: Employee-days with more events than this are cut into chunks of that many.
CHUNK_EVENTS = 2048


def intake(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct requests with their intake status and matched employee id.

    status is the first failing check: 'required' (code or type null or empty),
    'invalid_type' (type not exactly one of the six), 'not_found' (no staff row
    with exactly this code), 'inactive'; otherwise 'ok'.
    """
    reqs = distinct_rows(requests)
    codes = staff.select("employee_code", F.col("id").alias("_staff_id"), F.col("is_active").alias("_active"))
    j = reqs.join(codes, "employee_code", "left")
    blank = lambda c: F.col(c).isNull() | (F.col(c) == "")
    status = (F.when(blank("employee_code") | blank("event_type"), F.lit("required"))
              .when(~F.col("event_type").isin(*EVENT_TYPES), F.lit("invalid_type"))
              .when(F.col("_staff_id").isNull(), F.lit("not_found"))
              .when(~F.col("_active"), F.lit("inactive"))
              .otherwise(F.lit("ok")))
    checked = j.withColumn("status", status)
    employee_id = F.when(F.col("status").isin("ok", "inactive"), F.col("_staff_id"))
    return checked.select(*requests.columns, employee_id.alias("employee_id"), "status")


def request_intake(requests: DataFrame, staff: DataFrame) -> DataFrame:
    return intake(requests, staff).select("request_id", "employee_id", "status")


# --- the clock as a 24-state machine -------------------------------------------------

def _flags(s: Column):
    clocked = s.bitwiseAND(F.lit(1)) == 1
    meal = s.bitwiseAND(F.lit(2)) == 2
    paid = s.bitwiseAND(F.lit(4)) == 4
    done = F.shiftright(s, 3)
    return clocked, meal, paid, done


def _pack(clocked: Column, meal: Column, paid: Column, done: Column) -> Column:
    return (clocked.cast("int") + meal.cast("int") * 2 + paid.cast("int") * 4 + done * 8).cast("int")


def transition(ty: Column, s: Column) -> Column:
    """State after an event takes effect: IN sets clocked; OUT clears clocked, meal and
    paid break; MEAL_START/MEAL_END set/clear meal; PAID10_START sets the paid break;
    PAID10_END clears it and counts one more completed break (counted up to 2)."""
    clocked, meal, paid, done = _flags(s)
    c2 = F.when(ty == "IN", F.lit(True)).when(ty == "OUT", F.lit(False)).otherwise(clocked)
    m2 = F.when(ty == "MEAL_START", F.lit(True)).when(ty.isin("MEAL_END", "OUT"), F.lit(False)).otherwise(meal)
    p2 = F.when(ty == "PAID10_START", F.lit(True)).when(ty.isin("PAID10_END", "OUT"), F.lit(False)).otherwise(paid)
    d2 = F.when(ty == "PAID10_END", F.least(done + 1, F.lit(PAID_BREAKS_PER_DAY))).otherwise(done)
    return _pack(c2, m2, p2, d2)


def violated(ty: Column, s: Column) -> Column:
    """The first rule (V1..V13) a request of type ``ty`` breaks in state ``s``, or null."""
    from shiftframe.operators.state import rule_violated
    clocked, meal, paid, done = _flags(s)
    return rule_violated(ty, clocked, meal, paid, done)


# --- the fold ---------------------------------------------------------------------------

DAY = ("employee_id", "work_date")
EVENT = ("t", "sent", "sid", "request_id", "ty")


def merged_events(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored punches and requests that passed intake, as events of employee-days.

    ``EVENT`` orders them by time, stored ones first at equal times (``sent`` is 0
    for these, 1 for requests), then by stored id or request id.
    """
    sent = requests.select(*DAY, F.col("received_at").alias("t"), F.lit(1).alias("sent"),
                           F.lit(None).cast("string").alias("sid"), "request_id", F.col("event_type").alias("ty"))
    return sent.unionByName(stored.select(
        *DAY, F.col("event_time").alias("t"), F.lit(0).alias("sent"), F.col("id").alias("sid"),
        F.lit(None).cast("long").alias("request_id"), F.col("event_type").alias("ty")))


def step(s: Column, e: Column) -> Column:
    """Apply one event: stored punches always, requests only when no rule is broken."""
    ty = e.getField("ty")
    return F.when((e.getField("sent") == 0) | violated(ty, s).isNull(), transition(ty, s)).otherwise(s)


def gathered(events: DataFrame, *keys: str) -> DataFrame:
    """The events of each key in one array, in order."""
    return events.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*EVENT))).alias("events"))


def decisions(runs: DataFrame, start: Column) -> DataFrame:
    """Fold each row's ``events`` from its state ``start``: one row per request, with the rule it breaks."""
    met = "array<struct<request_id:bigint,received_at:timestamp,event_type:string,s:int>>"
    # Only the states are found in the fold; the rules follow from them row by row.
    folded = F.aggregate(
        "events", F.struct(start.cast("int").alias("s"), F.array().cast(met).alias("met")),
        lambda acc, e: F.struct(
            step(acc.getField("s"), e).alias("s"),
            F.when(e.getField("sent") == 0, acc.getField("met")).otherwise(F.concat(acc.getField("met"), F.array(F.struct(
                e.getField("request_id").alias("request_id"), e.getField("t").alias("received_at"),
                e.getField("ty").alias("event_type"), acc.getField("s").alias("s"))))).alias("met")))
    return (runs.select(*DAY, F.inline(folded.getField("met")))
            .withColumn("rule", violated(F.col("event_type"), F.col("s"))).drop("s"))


def busy_day_decisions(events: DataFrame, chunk_events: int) -> DataFrame:
    """Decisions for employee-days of any length; ``events`` has each day's size as ``n``.

    An event's position in its day is its rank within its minute after the events of
    earlier minutes, so that no task orders a whole day.  Chunks grow with the square
    root of very long days, which keeps the list of a day's chunks as short as a chunk.
    """
    rows = events.withColumn("minute", F.floor(F.unix_micros("t") / F.lit(60_000_000)))
    earlier = Window.partitionBy(*DAY).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*DAY, "minute").agg(F.count(F.lit(1)).alias("m"))
              .select(*DAY, "minute", F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("before")))
    rank = F.row_number().over(Window.partitionBy(*DAY, "minute").orderBy(*EVENT))
    size = F.greatest(F.lit(chunk_events), F.ceil(F.sqrt("n")))
    cut = rows.withColumn("rank", rank).join(before, [*DAY, "minute"]).withColumn(
        "chunk", F.floor((F.col("before") + F.col("rank") - 1) / size))
    table = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda s0: F.aggregate("events", s0, step))
    chunks = materialize(gathered(cut, *DAY, "chunk").withColumn("table", table))

    # Through each day's tables in order, from the empty state.
    follow = F.aggregate(
        F.array_sort(F.collect_list(F.struct("chunk", "table"))),
        F.struct(F.lit(0).alias("s"), F.array().cast("array<struct<chunk:bigint,s:int>>").alias("starts")),
        lambda a, c: F.struct(
            F.element_at(c.getField("table"), a.getField("s") + 1).alias("s"),
            F.concat(a.getField("starts"), F.array(F.struct(c.getField("chunk").alias("chunk"), a.getField("s").alias("s"))))
            .alias("starts")))
    starts = (chunks.groupBy(*DAY).agg(follow.getField("starts").alias("starts"))
              .select(*DAY, F.inline("starts")))
    return decisions(chunks.join(starts, [*DAY, "chunk"]), F.col("s"))


def decide(checked: DataFrame, stored: DataFrame, chunk_events: int = CHUNK_EVENTS) -> DataFrame:
    """One row per request: request_id, employee_id, event_type, received_at, work_date,
    accepted and rule (the intake status for requests that failed intake).

    ``checked`` are requests after intake and ``stored`` the punches of their
    employee-days, both with ``work_date``.
    """
    passed = F.col("status") == "ok"
    events = materialize(merged_events(checked.filter(passed), stored))
    busy = events.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > chunk_events)
    if busy.isEmpty():
        decided = decisions(gathered(events, *DAY), F.lit(0))
    else:
        busy = materialize(busy)
        decided = (decisions(gathered(events.join(busy, list(DAY), "left_anti"), *DAY), F.lit(0))
                   .unionByName(busy_day_decisions(events.join(busy, list(DAY)), chunk_events)))
    failed = checked.filter(~passed).withColumn("rule", F.col("status"))
    columns = ["request_id", "employee_id", "event_type", "received_at", "work_date"]
    return (decided.select(*columns, "rule").unionByName(failed.select(*columns, "rule"))
            .select(*columns, F.col("rule").isNull().alias("accepted"), "rule"))


def stored_on_request_days(punches: DataFrame, checked: DataFrame, requests: DataFrame,
                           tz: str = BUSINESS_TZ) -> DataFrame:
    """Distinct stored punches of the employee-days that have requests passing intake.

    The local-date range of the requests (one column, one small job) is applied
    as literal bounds on event_time, so the scan of the punch store skips
    everything outside it before the semi-join.
    """
    lo, hi = requests.select(local_date("received_at", tz).alias("d")).agg(F.min("d"), F.max("d")).first()
    ev = punches.select("id", "employee_id", "event_type", "event_time")
    if lo is None:
        return ev.withColumn("work_date", F.lit(None).cast("date")).filter(F.lit(False))
    days = checked.filter(F.col("status") == "ok").select("employee_id", "work_date").distinct()
    return (ev.filter(local_days_filter("event_time", lo, hi, tz))
            .withColumn("work_date", local_date("event_time", tz))
            .join(days, ["employee_id", "work_date"], "left_semi")
            .distinct())


def validate_events(requests: DataFrame, staff: DataFrame, punches: DataFrame,
                    tz: str = BUSINESS_TZ, chunk_events: int = CHUNK_EVENTS) -> DataFrame:
    """Accept or reject each distinct request: intake checks first, then rules V1..V13
    per employee and local day of received_at, merged with that day's stored punches."""
    checked = materialize(intake(requests, staff).withColumn("work_date", local_date("received_at", tz)))
    return decide(checked, stored_on_request_days(punches, checked, requests, tz), chunk_events)


def record_events(validated: DataFrame, requests: DataFrame) -> DataFrame:
    """Stored punch rows for accepted requests: deterministic new id, event_time and
    created_at = received_at, empty kiosk id as null, meta '{}'."""
    from shiftframe.operators.staff import stable_uuid
    kiosk = distinct_rows(requests, ["request_id", "kiosk_id"])
    acc = validated.filter(F.col("accepted")).join(kiosk, "request_id", "left")
    return acc.select(
        "request_id", stable_uuid(F.lit("punch"), F.col("request_id")).alias("id"),
        "employee_id", "event_type", F.col("received_at").alias("event_time"),
        F.when(F.col("kiosk_id") == "", F.lit(None).cast("string")).otherwise(F.col("kiosk_id")).alias("kiosk_id"),
        F.lit("{}").alias("meta"), F.col("received_at").alias("created_at"))


def rejection_summary(validated: DataFrame) -> DataFrame:
    """Per local day and rule: number of rejected requests."""
    return (validated.filter(~F.col("accepted")).groupBy("work_date", "rule")
            .agg(F.count(F.lit(1)).cast("long").alias("requests")))
