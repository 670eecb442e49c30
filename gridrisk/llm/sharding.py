"""Contiguous shards of near-equal bytes from global prefix sums.

Documents are range-partitioned by id. The byte and row totals of the partitions, one
small row each, give every partition its offset; a running sum inside the partition then
gives every document its global position, and equal cuts of the total give its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.session import checkpointed


def balanced_shards(docs: DataFrame, shards: int, size: str = "size", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every row with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in the shard).

    Shards hold contiguous ranges of ``order`` (NULL first) and differ in bytes by about
    the largest document. A row falls into the shard that holds the middle of its bytes.
    ``size`` must be positive. Rows equal in all of ``order`` may swap their slots. Further
    columns pass through; an empty table gives an empty table.
    """
    part, spread = "__part", "__spread"
    # The last range key lets many rows with one id be cut into several partitions.
    ranged = checkpointed(
        docs.withColumn(spread, F.pmod(F.monotonically_increasing_id(), F.lit(4096)))
        .repartitionByRange(*order, spread)
        .withColumn(part, F.spark_partition_id())
    )
    # One row per partition, however large the table.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = (
        ranged.groupBy(part).agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
        .select(
            part,
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("__bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("__rows_before"),
            F.sum("bytes").over(whole).alias("__bytes"),
        )
    )
    inside = Window.partitionBy(part).orderBy(*order, spread).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("__bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
    placed = (
        ranged.join(F.broadcast(offsets), part)
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("__bytes")), F.lit(shards - 1)).cast("int"))
        .withColumn("__index", F.col("__rows_before") + F.count("*").over(inside) - 1)
        .drop(part, spread, "__bytes_before", "__rows_before", "__bytes")
    )
    placed = checkpointed(placed)
    first = placed.groupBy("shard").agg(F.min("__index").alias("__first"))
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("__index") - F.col("__first"))
        .drop("__index", "__first")
    )
