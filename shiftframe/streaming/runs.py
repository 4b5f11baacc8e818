"""Starting streams over the tables, and the folders their runs work in."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shiftframe import schema as S
from shiftframe.session import ensure_checkpoint_dir
from shiftframe.sources import tables as T


def work_folder(spark: SparkSession, name: str, work_dir: str | None) -> str:
    """The run folder: ``work_dir`` to resume a run, else a new one in the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return work_dir or os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream over one table (a Parquet folder, or a single file in ``tables_dir``)."""
    path = T.table_path(tables_dir, name)
    reader = spark.readStream.schema(S.TABLES[name])
    per_trigger = spark.conf.get("spark.shiftframe.maxFilesPerTrigger", None)
    if per_trigger:
        reader = reader.option("maxFilesPerTrigger", per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], work: str, every: str | None) -> None:
    """Handle what has arrived, or with ``every`` keep running until the query is stopped."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: handler(batch, batch_id))
              .option("checkpointLocation", os.path.join(work, "_checkpoint")))
    query = (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
    query.awaitTermination()
