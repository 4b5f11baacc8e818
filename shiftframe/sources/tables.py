"""Read the Parquet tables with their declared schemas.

Schemas are never inferred: each table is read with the schema declared in
:mod:`shiftframe.schema`, so a drifted file fails loudly instead of silently
changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shiftframe import schema as S
from shiftframe.session import ensure_utc


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(S.TABLES[name]).parquet(table_path(base_dir, name))


def read_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staff")


def read_punches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "punches")


def read_punch_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "punch_requests")


def read_fix_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fix_requests")


def read_hire_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hire_requests")


def read_activation_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "activation_requests")


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Collapse exact repeats (rows equal in every column, or in ``columns``).

    A DISTINCT over the projected columns is a hash aggregate without buffers: it
    removes copies map-side before the shuffle, unlike de-duplication on a key
    column, which keeps the other columns in sort-based aggregate buffers.
    """
    return (df if columns is None else df.select(*columns)).distinct()


def read_json_requests(spark: SparkSession, path: str, name: str = "punch_requests") -> DataFrame:
    """Requests delivered as JSON lines (one object per request), read with the
    table's declared schema; fields a request omits read as null."""
    ensure_utc(spark)
    return spark.read.schema(S.TABLES[name]).option("mode", "PERMISSIVE").json(path)


def stream_json_requests(spark: SparkSession, path: str, name: str = "punch_requests") -> DataFrame:
    """The same requests as a file stream of JSON lines."""
    ensure_utc(spark)
    return spark.readStream.schema(S.TABLES[name]).json(path)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    Any other failure to read it is an error: a store must not look empty because of it.
    """
    from pyspark.errors import AnalysisException
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
