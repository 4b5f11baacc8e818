"""Display formats used by exports and admin views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftframe.functions.timezone import _col
from shiftframe.schema import BUSINESS_TZ


def hhmmss(us: Column | str) -> Column:
    """Duration in microseconds as ``HH:MM:SS``: null becomes 00:00:00, fractions are
    floored, hours keep every digit (they may exceed 24)."""
    total = F.coalesce(F.floor(_col(us) / F.lit(1_000_000)), F.lit(0)).cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(total / 3600).cast("long"),
                           F.floor((total % 3600) / 60).cast("long"), (total % 60).cast("long"))


def local_time_label(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """``hh:mm AM/PM`` in the business zone; empty text for null."""
    return F.coalesce(F.date_format(F.from_utc_timestamp(_col(ts), tz), "hh:mm a"), F.lit(""))


def short_time_label(ts: Column | str, tz: str = BUSINESS_TZ) -> Column:
    """``h:mm AM/PM`` (no leading zero on the hour) in the business zone; null stays null."""
    return F.date_format(F.from_utc_timestamp(_col(ts), tz), "h:mm a")


def employee_label(code: Column | str, name: Column | str, active: Column | str) -> Column:
    """``code — name`` followed by `` (inactive)`` for deactivated employees."""
    return F.concat(_col(code), F.lit(" — "), _col(name),
                    F.when(~_col(active), F.lit(" (inactive)")).otherwise(F.lit("")))


def yes_no(flag: Column | str) -> Column:
    return F.when(_col(flag), F.lit("Yes")).otherwise(F.lit("No"))
