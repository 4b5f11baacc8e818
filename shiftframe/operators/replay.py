"""Kiosk requests and corrections acting on one punch store, in the order they were sent.

A request is decided by the punches stored when it was received, and an accepted
one becomes a punch that a later correction may move; the moved punch in turn
decides later requests.  Within one employee's day the two kinds therefore take
turns: corrections up to the next request, then requests up to the next
correction.  All days take their turns together, each turn with the operators
that apply many corrections or decide many requests at once.  Few days need more
than one turn, and only those are carried on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.functions.timezone import local_date
from shiftframe.operators import corrections as C
from shiftframe.operators import rules as RU
from shiftframe.operators.sequence import KEYS, with_work_date
from shiftframe.operators.staff import stable_uuid
from shiftframe.schema import BUSINESS_TZ
from shiftframe.session import materialize

STORED, ADDED = "0", "1"
CORRECTION, REQUEST = 0, 1
DIGITS = 20
DECISIONS = ("request_id long, employee_id string, event_type string, received_at timestamp, work_date date, "
             "accepted boolean, rule string")


def stored_place(punch_id: Column) -> Column:
    """Sorts a punch that was stored from the start: by its id, before all added ones."""
    return F.concat(F.lit(STORED), punch_id)


def added_place(sent: Column, kind: int, request_id: Column) -> Column:
    """Sorts an added punch by when the request or correction was sent that added it."""
    return F.concat(F.lit(ADDED), F.lpad(F.unix_micros(sent).cast("string"), DIGITS, "0"), F.lit(str(kind)),
                    F.lpad(request_id.cast("string"), DIGITS, "0"))


def punch_id(place: Column) -> Column:
    """The id of the punch at a place; that of an added punch follows from its request's id."""
    request_id = F.substring(place, DIGITS + 3, DIGITS).try_cast("long")
    made_by = F.when(F.substring(place, DIGITS + 2, 1) == str(CORRECTION), "correction").otherwise("punch")
    return F.when(F.startswith(place, F.lit(STORED)), F.substring(place, 2, 2**31 - 1)).otherwise(stable_uuid(made_by, request_id))


def _with_turns(requests: DataFrame, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the turns of each employee's day, from 0; each has corrections, then requests.

    Days with one kind only have one turn, so only days with both are put in order.
    """
    mixed = (requests.filter("status = 'ok'").select(*KEYS).distinct()
             .join(fixes.select(*KEYS).distinct(), list(KEYS)))
    acts = (fixes.select(*KEYS, F.col("submitted_at").alias("sent"), F.lit(CORRECTION).alias("kind"), "request_id")
            .unionByName(requests.filter("status = 'ok'").select(
                *KEYS, F.col("received_at").alias("sent"), F.lit(REQUEST).alias("kind"), "request_id"))
            .join(mixed, list(KEYS), "left_semi"))
    in_order = Window.partitionBy(*KEYS).orderBy("sent", "kind", "request_id")
    begins = (F.col("kind") == CORRECTION) & (F.lag("kind").over(in_order) == REQUEST)
    turns = (acts.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
             .select("kind", "request_id", F.sum("begins").over(in_order).alias("turn")).filter("turn > 0"))
    turns = materialize(turns)

    def numbered(rows, kind):
        return (rows.join(turns.filter(F.col("kind") == kind).drop("kind"), "request_id", "left")
                .withColumn("turn", F.coalesce("turn", F.lit(0))))

    return numbered(requests, REQUEST), numbered(fixes, CORRECTION)


def replay(punches: DataFrame, requests: DataFrame, fixes: DataFrame,
           tz: str = BUSINESS_TZ) -> tuple[DataFrame, DataFrame]:
    """The punch store after all requests and corrections, and the decision on each request.

    ``punches`` are the distinct punches stored at the start, ``requests`` comes from
    ``rules.intake`` and ``fixes`` from ``corrections.correction_intake``; all three may be
    limited to the employee-days of interest.  Everything acts in the order it was sent
    (``received_at`` or ``submitted_at``; corrections first at equal times, then by
    ``request_id``).  Punches order by ``event_time``, at equal times by ``place``, a column
    of the returned store: stored ones first, by id, then added ones as they were added.
    """
    requests = materialize(requests.withColumn("work_date", local_date("received_at", tz)))
    fixes = materialize(C.valid_corrections(fixes))
    requests, fixes = _with_turns(requests, fixes)
    acts = {r.turn: r for r in requests.select("turn", F.lit(0).alias("fix")).unionByName(fixes.select("turn", F.lit(1).alias("fix")))
            .groupBy("turn").agg(F.sum("fix").alias("fixes"), F.count(F.lit(1)).alias("all")).collect()}
    last_turns = requests.select(*KEYS, "turn").unionByName(fixes.select(*KEYS, "turn")).groupBy(*KEYS).agg(F.max("turn").alias("last"))
    store = with_work_date(punches.select(*C.PUNCH_COLUMNS).withColumn("id", stored_place(F.col("id"))), tz)
    finished, decisions = [], []
    for turn in range(max(acts, default=0) + 1):
        if turn:
            going_on = materialize(last_turns.filter(F.col("last") >= turn).select(*KEYS))
            finished.append(store.join(going_on, list(KEYS), "left_anti"))
            store = store.join(going_on, list(KEYS), "left_semi")
        if turn in acts and acts[turn].fixes:
            added = added_place(F.col("submitted_at"), CORRECTION, F.col("request_id"))
            table, _ = C.apply_corrections(store.drop("work_date"), fixes.filter(F.col("turn") == turn), "submitted_at", tz, added)
            store = materialize(with_work_date(table, tz))
        if turn in acts and acts[turn]["all"] > acts[turn].fixes:
            now = requests.filter(F.col("turn") == turn)
            days = now.filter("status = 'ok'").select(*KEYS).distinct()
            decided = materialize(RU.decide(now, store.join(days, list(KEYS), "left_semi")))
            recorded = RU.record_events(decided, now).withColumn("id", added_place(F.col("event_time"), REQUEST, F.col("request_id")))
            store = store.unionByName(with_work_date(recorded.select(*C.PUNCH_COLUMNS), tz))
            decisions.append(decided)
    store = reduce(DataFrame.unionByName, [*finished, store]).withColumnRenamed("id", "place")
    decisions = decisions or [punches.sparkSession.createDataFrame([], DECISIONS)]
    return (store.select(punch_id(F.col("place")).alias("id"), *C.PUNCH_COLUMNS[1:], "work_date", "place"),
            reduce(DataFrame.unionByName, decisions))
