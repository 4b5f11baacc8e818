"""Raw request logs: one JSON object per line, some lines unreadable."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftframe import schema as S
from shiftframe.session import ensure_utc, materialize

LOGS = {"punch": "punch_requests", "fix": "fix_requests"}


def readable(line: Column) -> Column:
    """Whether a line is one complete JSON object.

    As the only element of an array it leaves nothing over that a parser might skip.
    """
    kind = F.schema_of_variant(F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))))
    one = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))), "$[1]", "variant").isNull()
    return F.coalesce(kind.startswith("ARRAY<OBJECT") & one & F.try_parse_json(line).isNotNull(), F.lit(False))


def read_log(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The distinct lines of a log with the columns of table ``name``, and ``line``.

    ``line`` holds the text of an unreadable line, whose other columns are null.
    Fields that are left out or can't be read as their column's type are null.
    """
    ensure_utc(spark)
    lines = spark.read.text(path).distinct()
    fields = F.from_json("value", ", ".join(f"{f.name} string" for f in S.TABLES[name]))
    parsed = lines.withColumn("ok", readable(F.col("value"))).withColumn("row", F.when(F.col("ok"), fields))
    return parsed.select(*[F.col(f"row.{f.name}").try_cast(f.dataType).alias(f.name) for f in S.TABLES[name]],
                         F.when(~F.col("ok"), F.col("value")).alias("line"))


def load_logs(spark: SparkSession, paths: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Requests of both logs (``punch`` and ``fix``) in common columns, unreadable lines with their text.

    With ``out_dir``, which must not hold them yet, each log's typed table and one
    table of all unreadable lines (source, line) are written there.
    """
    common = {"punch": ("received_at", "employee_code", "kiosk_id"), "fix": ("submitted_at", "employee_id", "reason")}
    found, bad = None, None
    for source, path in paths.items():
        rows = materialize(read_log(spark, path, LOGS[source]))
        sent, employee, detail = common[source]
        part = rows.select(F.lit(source).alias("source"), "line", "request_id", F.col(sent).alias("sent_at"),
                           F.col(employee).alias("employee"), "event_type", F.col(detail).alias("detail"))
        found = part if found is None else found.unionByName(part)
        if out_dir:
            rows.filter("line IS NULL").drop("line").write.mode("errorifexists").parquet(os.path.join(out_dir, LOGS[source]))
    if out_dir:
        found.filter("line IS NOT NULL").select("source", "line").write.mode("errorifexists").parquet(os.path.join(out_dir, "unreadable_lines"))
    return found
