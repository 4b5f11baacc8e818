"""Ordered event sequences per employee and local day.

Every measure of the clock is defined over one employee's punches of one local
day, in (event_time, id) order.  This module derives, for each punch, the
facts about what follows it: the next row, the first OUT and the first IN
after it.  All of them come from a single window specification, so Spark plans
one hash exchange on (employee_id, work_date) and one sort for all of them, and
the later aggregation by the same keys reuses that partitioning.

The window is ordered *backwards* (latest first): "the first OUT after this
row" then becomes a running minimum over the rows already seen, which Spark
evaluates incrementally.  A frame running to UNBOUNDED FOLLOWING would be
re-evaluated for every row, quadratic in the size of a busy day.

Exact repeats (rows sharing an id) are removed inside the same window: copies
are adjacent in the ordering, so no separate de-duplication shuffle is needed.

Hot employee-days (a shared badge can carry a large share of all punches) are
not sorted in one task.  A cheap count over two columns finds the days with
more than ``hot_day_rows`` rows.  When there are none, the plan is the single
window above.  Otherwise only the hot days are cut into time slices of
``slice_seconds`` and windowed per slice; the facts that cross a slice boundary
(the next slice's first row, the first OUT / IN in any later slice) come from
the first row of each slice, stitched back with a window over at most one
day's slices (300 for a 25-hour day with 5-minute slices).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.functions.timezone import local_date
from shiftframe.schema import BUSINESS_TZ

KEYS = ("employee_id", "work_date")

# Employee-days with more rows than this are split into time slices
# (session setting spark.shiftframe.hotDayRows overrides it).
HOT_DAY_ROWS = 100_000
# Width of a slice of a hot employee-day, at most 300 slices per 25-hour day
# (session setting spark.shiftframe.sliceSeconds overrides it).
SLICE_SECONDS = 300


# Hot-day keys are broadcast to the scan tasks only up to this many keys
# (about 50 bytes each); beyond it Spark joins them with a shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def hot_key_join_side(hot: DataFrame) -> DataFrame | None:
    """The hot keys ready to join: None when there are none, broadcast when their
    counted number is within MAX_BROADCAST_KEYS, otherwise left to a shuffle join.

    When there are hot keys they are computed once more into a small checkpoint,
    since both the cold and the hot branch join them.
    """
    from shiftframe.session import materialize
    n = hot.count()
    if n == 0:
        return None
    hot = materialize(hot)
    return F.broadcast(hot) if n <= MAX_BROADCAST_KEYS else hot


def hot_day_settings(df: DataFrame) -> tuple[int, int]:
    """Threshold and slice width, from the session when set there."""
    conf = df.sparkSession.conf
    return (int(conf.get("spark.shiftframe.hotDayRows", str(HOT_DAY_ROWS))),
            int(conf.get("spark.shiftframe.sliceSeconds", str(SLICE_SECONDS))))


def with_work_date(punches: DataFrame, tz: str = BUSINESS_TZ, col: str = "event_time") -> DataFrame:
    """Add ``work_date``, the local date of ``col`` in the business zone."""
    return punches.withColumn("work_date", local_date(col, tz))


def backward_window(keys=KEYS) -> Window:
    """Rows of one employee-day, latest (event_time, id) first."""
    return Window.partitionBy(*keys).orderBy(F.col("event_time").desc(), F.col("id").desc())


def forward_window(keys=KEYS) -> Window:
    """Rows of one employee-day in (event_time, id) order."""
    return Window.partitionBy(*keys).orderBy(F.col("event_time").asc(), F.col("id").asc())


def drop_repeats(events: DataFrame, window: Window) -> DataFrame:
    """Remove exact repeats of a row (same id) within its employee-day.

    Copies sort next to each other under ``window``; keeping the first of each run
    collapses them without a shuffle of its own.
    """
    neighbour = F.lag("id").over(window)
    return (events.withColumn("_prev_id", neighbour)
            .filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("id")))
            .drop("_prev_id"))


def _first_later(event_type: str, w: Window) -> Column:
    """(event_time, id) of the first row of ``event_type`` strictly after this row."""
    later = w.rowsBetween(Window.unboundedPreceding, -1)
    return F.min(F.when(F.col("event_type") == event_type,
                        F.struct(F.col("event_time").alias("t"), F.col("id").alias("id")))).over(later)


def _features(rows: DataFrame, w: Window) -> DataFrame:
    return rows.select(
        "*",
        F.lag("event_type").over(w).alias("next_type"),
        F.lag("event_time").over(w).alias("next_time"),
        _first_later("OUT", w).alias("next_out"),
        _first_later("IN", w).alias("next_in"),
    )


def hot_days(events: DataFrame, hot_day_rows: int, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """(employee_id, work_date) keys with more than ``hot_day_rows`` rows.

    Counted map-side first, so the shuffle carries one small row per key and task.
    At most (rows / hot_day_rows) keys qualify; they are counted before any
    broadcast (see :func:`hot_key_join_side`).
    """
    counts = events.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > hot_day_rows).select(*keys)


def _whole_days(events: DataFrame, day: tuple[str, ...]) -> DataFrame:
    w = backward_window(day)
    return _features(drop_repeats(events, w), w)


def _sliced_days(events: DataFrame, slice_seconds: int, day: tuple[str, ...]) -> DataFrame:
    """Features for hot days, computed per time slice and stitched across slices."""
    keys = (*day, "_slice")
    parts = events.withColumn(
        "_slice", F.floor(F.unix_micros("event_time") / F.lit(slice_seconds * 1_000_000)).cast("long"))
    w = backward_window(keys)
    feats = (_features(drop_repeats(parts, w), w)
             .withColumn("_last", F.col("next_time").isNull())
             .withColumn("_first", F.lead("id").over(w).isNull()))

    # The first row of each slice describes the slice to the slices before it.
    stamp = F.struct(F.col("event_time").alias("t"), F.col("id").alias("id"))
    summary = feats.filter(F.col("_first")).select(
        *keys,
        F.struct(F.col("event_time").alias("t"), F.col("id").alias("id"),
                 F.col("event_type").alias("ty")).alias("_head"),
        F.when(F.col("event_type") == "OUT", stamp).otherwise(F.col("next_out")).alias("_head_out"),
        F.when(F.col("event_type") == "IN", stamp).otherwise(F.col("next_in")).alias("_head_in"))
    by_slice = Window.partitionBy(*day).orderBy(F.col("_slice").desc())
    later = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    after = summary.select(
        *keys,
        F.lag("_head").over(by_slice).alias("_a_head"),
        F.min("_head_out").over(later).alias("_a_out"),
        F.min("_head_in").over(later).alias("_a_in"))

    joined = feats.join(after, list(keys), "left")
    return joined.select(
        *events.columns,
        F.when(F.col("_last"), F.col("_a_head.ty")).otherwise(F.col("next_type")).alias("next_type"),
        F.when(F.col("_last"), F.col("_a_head.t")).otherwise(F.col("next_time")).alias("next_time"),
        F.coalesce(F.col("next_out"), F.col("_a_out")).alias("next_out"),
        F.coalesce(F.col("next_in"), F.col("_a_in")).alias("next_in"),
    )


def sequence_features(events: DataFrame, hot_day_rows: int | None | str = "session",
                      slice_seconds: int | None = None, keys: tuple[str, ...] = KEYS) -> DataFrame:
    """One row per distinct punch with what follows it within its employee-day.

    Input columns: id, employee_id, event_type, event_time, work_date.
    Added: next_type, next_time (the immediately following row), next_out and
    next_in (structs ``{t, id}`` of the first OUT / IN strictly after the row).

    A small job first checks for hot employee-days (more than ``hot_day_rows``
    rows).  Without any, the plan is a single window over whole days.  Otherwise
    cold days keep that plan and hot days are processed per time slice.
    ``hot_day_rows=None`` skips the check; by default the threshold and the slice
    width come from the session settings (see :func:`hot_day_settings`).
    ``keys`` may have more columns than KEYS, where an employee-day occurs in versions.
    """
    if hot_day_rows is None:
        return _whole_days(events, keys)
    default_rows, default_width = hot_day_settings(events)
    hot_day_rows = default_rows if hot_day_rows == "session" else hot_day_rows
    slice_seconds = default_width if slice_seconds is None else slice_seconds
    hot_keys = hot_key_join_side(hot_days(events, hot_day_rows, keys))
    if hot_keys is None:
        return _whole_days(events, keys)
    cold = _whole_days(events.join(hot_keys, list(keys), "left_anti"), keys)
    warm = _sliced_days(events.join(hot_keys, list(keys), "left_semi"), slice_seconds, keys)
    return cold.unionByName(warm)


def counts_as_pair(inclusive_tie: bool = False) -> Column:
    """An IN row whose first following OUT closes it: that OUT exists and is strictly
    earlier than the next IN after the row (or there is no later IN).  With
    ``inclusive_tie`` an OUT at the same instant as the next IN also counts."""
    out_t, in_t = F.col("next_out.t"), F.col("next_in.t")
    before_next_in = (out_t <= in_t) if inclusive_tie else (out_t < in_t)
    return ((F.col("event_type") == "IN") & F.col("next_out").isNotNull()
            & (F.col("next_in").isNull() | before_next_in))


def is_break(start_type: str, end_type: str) -> Column:
    """A start row whose immediately next row is the matching end."""
    return (F.col("event_type") == start_type) & F.coalesce(F.col("next_type") == end_type, F.lit(False))
