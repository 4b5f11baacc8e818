"""An index for searches in large employee tables: each three-letter piece with the employees that have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftframe.operators.lookup import PUBLIC_STAFF, employee_search, like_pattern

PIECE = 3
#: Folders that the pieces are dealt to by their hash.
PARTS = 128


def _part(piece):
    return F.pmod(F.xxhash64(piece), F.lit(PARTS)).cast("int")


def index_rows(staff: DataFrame) -> DataFrame:
    """The public employee row once for each distinct ``piece`` of its lower-cased code or name, with its ``part``."""
    def pieces(column):
        low = F.lower(F.coalesce(F.col(column), F.lit("")))
        starts = F.sequence(F.lit(1), F.greatest(F.length(low) - PIECE + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(low, i, F.lit(PIECE)))

    both = F.array_distinct(F.concat(pieces("employee_code"), pieces("full_name")))
    return (staff.select(*PUBLIC_STAFF, F.explode(both).alias("piece"))
            .filter(F.length("piece") == PIECE).withColumn("part", _part(F.col("piece"))))


def needed_pieces(q: str) -> list[str]:
    """Pieces that every match of the LIKE pattern ``q`` has.

    Only ASCII letters count, as lower-casing others may depend on what stands next to them.
    """
    runs, pattern, i = [""], like_pattern(q.strip()), 0
    while i < len(pattern):
        wild = pattern[i] in "%_"
        i += pattern[i] == "\\"
        if wild or not pattern[i].isascii():
            runs.append("")
        else:
            runs[-1] += pattern[i].lower()
        i += 1
    return sorted({run[k:k + PIECE] for run in runs for k in range(len(run) - PIECE + 1)})


def indexed_search(index: DataFrame, staff: DataFrame, q: str | None) -> DataFrame:
    """The rows of ``employee_search``, read from the index's rows of the pattern's rarest piece.

    Patterns without three plain characters in a row search the table itself.
    """
    pieces = needed_pieces(q or "")
    if not pieces:
        return employee_search(staff, q)
    spark = index.sparkSession
    # The parts as plain numbers, so that only their folders are listed and read.
    part = {r.piece: r.part for r in spark.createDataFrame([(p,) for p in pieces], "piece string")
            .select("piece", _part(F.col("piece")).alias("part")).collect()}
    known = index.filter(F.col("part").isin(sorted(set(part.values()))) & F.col("piece").isin(pieces))
    rows = {p: 0 for p in pieces} | {r.piece: r["count"] for r in known.groupBy("piece").count().collect()}
    rarest = min(pieces, key=lambda p: (rows[p], p))
    return employee_search(index.filter((F.col("part") == part[rarest]) & (F.col("piece") == rarest)), q)
