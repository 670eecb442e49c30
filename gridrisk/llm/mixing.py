"""Mixing sources to target weights by weighted fair queueing.

Every source's documents stand in a shuffled queue. A document's virtual finish time is
the number of its source's words served by then, divided by the source's target. It is
taken at the document's middle, so that the final cut rounds to the nearest document;
a source whose target exceeds its size is queued again, up to ``MAX_EPOCHS`` times. All
queues are merged by finish time and cut where the total budget is reached, so each source
has then been served in proportion to its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.session import checkpointed, written

MAX_EPOCHS = 3
WEIGHT_CYCLE = (5, 2, 1)
# Shuffled queues and finish times are summed in this many equal slices.
SLICES_LOG2 = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    Sources in code point order, NULL last, take the weights in turn and share the total
    size by weight. No target exceeds ``MAX_EPOCHS`` times its source's size; what that
    frees goes to the other sources by weight. Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    cap = F.col("source_size") * MAX_EPOCHS
    # In the order in which a rising common level (words per weight) fills the sources up.
    filling = Window.orderBy("__full_at", F.col("source").asc_nulls_last())
    level = (F.sum("source_size").over(Window.partitionBy())
             - F.coalesce(F.sum("__cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
             ) / F.sum("__weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leveled = (
        sizes.withColumn("__weight", weight).withColumn("__cap", cap)
        .withColumn("__full_at", F.col("__cap") / F.col("__weight"))
        .withColumn("__level", level)
    )
    # The first source that the remaining words do not fill fixes the level for all.
    fits = F.when(F.col("__level") <= F.col("__full_at"), F.col("__full_at"))
    final = F.min_by("__level", fits).over(Window.partitionBy())
    return leveled.select(
        "source", "source_size",
        F.least(F.col("__cap").cast("double"), F.col("__weight") * F.coalesce(final, F.lit(0.0))).alias("target"))


def mix(docs: DataFrame, id_col: str = "doc_id", source: str = "source", size: str = "size", seed: int = 7) -> DataFrame:
    """Every row with ``source_size``, ``target`` and ``copies`` (0 to ``MAX_EPOCHS``) to take.

    ``docs`` has the words of each document in ``size``; a NULL source is a source. The
    queues depend on the seed, ids and sizes alone, so reruns agree. Empty documents are
    never taken. Other columns pass through; an empty table gives an empty table.
    """
    slots = 1 << SLICES_LOG2
    docs = docs.withColumn("__key", F.xxhash64(F.lit(seed), id_col, size))
    slice_ = F.shiftrightunsigned("__key", 64 - SLICES_LOG2).alias("__slice")
    slices = checkpointed(
        docs.groupBy(F.col(source).alias("source"), slice_).agg(F.sum(size).alias("__words")))
    targets = source_targets(slices.groupBy("source").agg(F.sum("__words").alias("source_size")))
    earlier = Window.partitionBy("source").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.withColumn("__before", F.coalesce(F.sum("__words").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")))
        .select(F.col("source").alias("__source"), F.col("__slice").alias("__part"), "__before", "source_size", "target")
    )
    queue = (Window.partitionBy("__source", "__part").orderBy("__key", F.col(id_col))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    queued = checkpointed(
        docs.join(offsets, F.col(source).eqNullSafe(F.col("__source")) & (slice_ == F.col("__part")))
        .withColumn("__served", F.col("__before") + F.sum(size).over(queue) - F.col(size) / 2)
        .drop("__key", "__before", "__source", "__part")
    )
    # Finish time of the copy of epoch e: (e * source size + words served) / target.
    finish = (F.col("__epoch") * F.col("source_size") + F.col("__served")) / F.col("target")
    copies = (
        queued.filter((F.col(size) > 0) & (F.col("target") > 0))
        .select(size, "__served", "source_size", "target", F.explode(F.sequence(F.lit(0), F.lit(MAX_EPOCHS - 1))).alias("__epoch"))
        .select(F.col(size).alias("__size"), finish.alias("__finish"))
        # By time 2 every source has passed its target, so the cut lies before it.
        .filter("__finish <= 2")
        .withColumn("__time", F.floor(F.col("__finish") * slots))
    )
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    running = Window.orderBy("__time").rowsBetween(Window.unboundedPreceding, -1)
    # The slice of time in which the budget runs out, then the exact cut inside it.
    cut_slice = (
        copies.groupBy("__time").agg(F.sum("__size").alias("__words"))
        .withColumn("__before", F.coalesce(F.sum("__words").over(running), F.lit(0)))
        .filter(F.col("__before") <= budget)
        .agg(F.max_by(F.struct("__time", "__before"), "__time").alias("cut"))
        .select("cut.*")
    )
    until = Window.partitionBy("__time").orderBy("__finish").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        copies.join(F.broadcast(cut_slice), "__time")
        .withColumn("__total", F.col("__before") + F.sum("__size").over(until))
        .agg(F.coalesce(F.max(F.when(F.col("__total") <= budget, F.col("__finish"))), F.min("__time") / slots, F.lit(0.0)))
        .first()[0]
    )
    taken = sum(((F.lit(e) * F.col("source_size") + F.col("__served")) / F.col("target") <= last).cast("int")
                for e in range(MAX_EPOCHS))
    return (
        queued
        .withColumn("copies", F.when((F.col(size) > 0) & (F.col("target") > 0), taken).otherwise(0))
        .drop("__served")
    )


def mixed(docs: DataFrame, size: str, id_col: str = "doc_id", source: str = "source", seed: int = 7) -> DataFrame:
    """The mix itself: every row repeated as often as it is taken, columns as in ``docs``.

    Only ids, sources and sizes are sorted. In every epoch a source's queue is served up to one
    place, its end, so the texts are compared with the ends where they lie and not shuffled.
    """
    kept = [c for c in docs.columns if c != size]
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(id_col).alias("doc_id"), F.col(source).alias("source"),
                       F.col(size).alias("size"))
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    place = F.struct(F.shiftrightunsigned(key, 64 - SLICES_LOG2).alias("slice"), key.alias("key"), F.col("doc_id").alias("id"))
    taken = mix(checkpointed(rows.drop("doc")), seed=seed).filter("copies > 0").select(
        "source", place.alias("place"), F.explode(F.sequence(F.lit(1), "copies")).alias("epoch"))
    ends = (
        taken.groupBy("source", "epoch", "place").agg(F.count("*").alias("n"))
        .groupBy("source", "epoch").agg(F.max(F.struct("place", "n")).alias("end"))
        .groupBy(F.col("source").alias("served")).agg(F.collect_list("end").alias("ends"))
    )
    placed = (rows.filter("size > 0").withColumn("place", place)
              .join(written(ends, "queue-ends"), F.col("source").eqNullSafe(F.col("served"))))
    at_end = F.exists("ends", lambda end: end["place"] == F.col("place"))
    # Rows that share an end's place, such as those that repeat an id, may be taken in part.
    order = F.row_number().over(Window.partitionBy("source", "place").orderBy("place"))
    found = placed.filter(~at_end).withColumn("order", F.lit(0)).unionByName(placed.filter(at_end).withColumn("order", order))
    epochs = F.filter("ends", lambda end: (F.col("place") < end["place"]) | (
        (F.col("place") == end["place"]) & (F.col("order") <= end["n"])))
    return found.select("doc", F.explode(epochs)).select("doc.*")
