"""A join that spreads the rows of busy keys over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task joins, before the key is dealt over several tasks.
ROWS_PER_TASK = 100_000


def spread_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``left`` joined with ``right`` on ``keys``, for a left side with very frequent keys.

    A key with more than ``per_task`` rows gets a number of parts; its left rows are dealt over
    them by content, and its right rows are repeated for each. There are at most
    ``rows / per_task`` such keys, so the list of them is small enough for every task. ``how``
    is ``inner`` or ``left``.
    """
    keys = list(keys)
    parts = F.ceil(F.count("*") / per_task).cast("int")
    busy = F.broadcast(left.groupBy(*keys).agg(parts.alias("_parts")).filter("_parts > 1"))
    part = F.pmod(F.xxhash64(*left.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = left.join(busy, keys, "left").withColumn("_part", part).drop("_parts")
    copies = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    repeated = right.join(busy, keys, "left").withColumn("_part", F.explode(copies)).drop("_parts")
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")
