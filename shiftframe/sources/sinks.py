"""Writers: partitioned Parquet stores, JSON report rows and CSV timesheets.

Rerunnable stores are written by dynamic partition overwrite: a rerun after a
failure replaces exactly the partitions it writes, never duplicating rows and
never touching other partitions.  One-shot outputs (a new version of a table,
an export, a reject file) go to a path that must not exist yet, so nothing a
caller already has there is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Deal rows out by ``partition_col`` for writing: small days share a task and a large
    day is split over several, each about the session's advisory partition size."""
    return df.hint("rebalance", F.col(partition_col))


def write_partitioned(df: DataFrame, path: str, partition_col: str = "work_date",
                      sort_cols: tuple[str, ...] = ()) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions present.

    Within files rows are sorted by ``sort_cols`` for scan locality.
    """
    out = by_partition(df, partition_col)
    if sort_cols:
        out = out.sortWithinPartitions(partition_col, *sort_cols)
    (out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))


def write_version(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write a complete new version of a table at ``path``, which must not exist yet
    (never in place over the input)."""
    if partition_col:
        by_partition(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str, key: str, existing: DataFrame | None = None,
                partition_col: str | None = None) -> None:
    """Append rows whose ``key`` is not yet stored, so a rerun appends each row once.

    With ``partition_col`` the rows go into the store's partitions, and only the
    stored partitions the new rows fall in are read for the check.
    """
    new_rows = df
    if existing is not None:
        stored = existing
        if partition_col:
            stored = stored.join(df.select(partition_col).distinct(), partition_col, "left_semi")
        new_rows = df.join(stored.select(key), key, "left_anti")
    if partition_col:
        by_partition(new_rows, partition_col).write.mode("append").partitionBy(partition_col).parquet(path)
    else:
        new_rows.write.mode("append").parquet(path)


def write_json_ordered(df: DataFrame, path: str, order_cols: tuple[str, ...]) -> None:
    """Write rows as JSON lines in a global order (range-partitioned sort, no single task)
    to a new path; null fields are written too."""
    df.orderBy(*order_cols).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def write_rejects(df: DataFrame, path: str, reason_col: str, messages: dict[str, str],
                  partition_col: str | None = None) -> None:
    """Write rejected rows with their reason and the message text shown for it.

    With ``partition_col`` the file is a rerunnable store (partitions replaced);
    otherwise ``path`` must be new.
    """
    msg = F.create_map(*[x for k, v in messages.items() for x in (F.lit(k), F.lit(v))])
    rows = df.withColumn("message", msg[F.col(reason_col)])
    if partition_col:
        write_partitioned(rows, path, partition_col)
    else:
        rows.write.mode("errorifexists").parquet(path)
