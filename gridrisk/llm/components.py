"""Connected components of a graph that is held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for all other nodes of ``a``-``b`` edges.

    In each round every edge moves on to the smallest neighbour of its smaller end, and
    what is next to one node is tied to the smallest of it. Paths halve, so the number of
    rounds grows with the logarithm of the longest one. Edges are written out between rounds.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, state = checkpointed(edges.distinct()), None
    while True:
        # Written out, so that the edges of a node with very many of them can be split below.
        up = checkpointed(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")))
        moved = (edges.join(up, F.col("b") == F.col("node"), "left")
                 .select("a", F.coalesce("up", "b").alias("b")).distinct())
        tied = moved.groupBy("a").agg(F.min("b").alias("least"), F.collect_set("b").alias("all"))
        edges = checkpointed(
            tied.select(F.explode(F.transform("all", lambda b: F.struct(
                F.when(b == F.col("least"), F.col("a")).otherwise(b).alias("a"), F.col("least").alias("b")))).alias("edge"))
            .select("edge.*").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
