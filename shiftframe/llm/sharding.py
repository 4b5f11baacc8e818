"""Contiguous shards of nearly equal size, cut from a global prefix sum."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftframe.session import materialize


def balanced_shards(rows: DataFrame, shards: int, size_col: str = "size",
                    order_col: str = "doc_id") -> DataFrame:
    """Deal ``rows`` out to ``shards`` contiguous runs of nearly equal total size.

    Rows are taken in order of ``order_col`` (nulls first).  Each partition of
    the ordered rows gets the sum of all sizes before it, each row the sum
    before it in its partition; a row belongs to the shard in whose equal share
    of the total its middle falls.  So a shard misses its share by no more than
    half of its first and of its last row.  All columns stay, and ``shard`` (from 0) and ``slot``
    (from 0, without gaps in a shard) are added, replacing columns so named.

    Equal and repeated order values are spread over partitions by a row number
    and keep one fixed order.  Sizes must be positive; a null counts as 1.  An
    empty table gives an empty result.  Carry only the columns that are needed:
    rows are sorted and written once in between.
    """
    rows = rows.drop("shard", "slot")
    keep = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    keyed = rows.select(keep.alias("row"), F.col(order_col).alias("key"),
                        F.coalesce(F.col(size_col), F.lit(1)).cast("long").alias("size"),
                        F.monotonically_increasing_id().alias("seq"))
    ordered = materialize(
        keyed.repartitionByRange("key", "seq").withColumn("part", F.spark_partition_id()))

    # One row per partition: their running sums are small whatever the rows are.
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"))

    inside = Window.partitionBy("part").orderBy("key", "seq")
    placed = (ordered.join(F.broadcast(offsets), "part")
              .withColumn("start", F.col("bytes_before") - F.col("size")
                          + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("place", F.col("rows_before") + F.row_number().over(inside) - 1)
              # In decimals: the product may exceed a long.
              .withColumn("shard", F.floor((2 * F.col("start") + F.col("size")).cast("decimal(25,0)") * shards
                                           / (2 * F.col("total"))).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("row.*", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")))
