"""Exact deduplication with a two-pass Bloom filter of repeated hashes.

Pass one sets, for every row, two bits chosen by the hash of its text, and keeps only the
bits that more than one row set. Pass two probes those bits: a row with an unset bit
cannot have a copy and passes straight through. Only the remaining rows are shuffled and
compared by their full digest, so a false positive costs a little work and no accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm import bloom
from gridrisk.llm.text import single_spaced
from gridrisk.session import checkpointed


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text in UTF-8 with white space runs made one space."""
    return F.sha2(F.encode(single_spaced(text), "UTF-8"), 256)


def mark_copies(rows: DataFrame, id_col: str = "doc_id", digest: str = "text_sha256") -> DataFrame:
    """Every row with ``keep_id``, ``group_size`` and ``kept``.

    Rows with one digest form a group; the row with the smallest id stays. NULL ids come
    last, and of rows that also share the smallest id exactly one is kept. Rows need a
    non-NULL digest. All other columns pass through; an empty table gives an empty table.
    """
    row, keeper, maybe = "__row", "__keeper", "__maybe"
    rows = checkpointed(rows.withColumn(row, F.monotonically_increasing_id()))
    probed = bloom.probed(rows, digest, bloom.build(rows, digest, rows.count(), repeated=True), maybe)
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    # Written out, so that both sides of the join below are exchanged and a text that fills
    # a third of the table can be split over many tasks.
    groups = checkpointed(
        probed.filter(maybe).groupBy(F.col(digest).alias("__digest"))
        .agg(F.min(order).alias(keeper), F.count("*").alias("__n"))
        .filter("__n > 1")
    )
    copies = probed.filter(maybe).join(groups, F.col(digest) == F.col("__digest"), "left")
    alone = probed.filter(~F.col(maybe)).withColumns(
        {"__digest": F.lit(None).cast("string"), keeper: F.lit(None).cast(groups.schema[keeper].dataType),
         "__n": F.lit(None).cast("long")})
    single = F.col("__n").isNull()
    return (
        alone.unionByName(copies)
        .withColumn("keep_id", F.when(single, F.col(id_col)).otherwise(F.col(keeper)["id"]))
        .withColumn("group_size", F.coalesce("__n", F.lit(1).cast("long")))
        .withColumn("kept", single | (F.col(keeper)["row"] == F.col(row)))
        .drop(row, maybe, keeper, "__digest", "__n")
    )


def drop_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The documents without exact copies, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), text_digest(F.col(text)).alias("digest"))
    return mark_copies(rows, "id", "digest").filter("kept").select("doc.*")
