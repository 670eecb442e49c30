"""Bloom filters as DataFrames: a table of bit blocks that is built in parallel and broadcast.

A key sets one bit in each half of the filter. The filter has a fixed upper size, so its
broadcast is bounded; on a table too large for it more keys look present than are, which
costs the caller work and never accuracy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.session import checkpointed

# Bits in one row of the filter table, as bitmap_construct_agg makes it.
BLOCK_BITS = 32768
MAX_LOG2_BITS = 30  # 128 MB


@dataclass(frozen=True)
class Bloom:
    blocks: DataFrame
    log2_bits: int


def positions(key: Column, log2_bits: int) -> list[Column]:
    """The key's bit in the lower and in the upper half of the filter."""
    half = 1 << (log2_bits - 1)
    h = F.xxhash64(key)
    return [h.bitwiseAND(F.lit(half - 1)),
            F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(half - 1)) + F.lit(half)]


def build(rows: DataFrame, key: str, count: int, repeated: bool = False) -> Bloom:
    """The filter of the keys of about ``count`` rows, with 16 to 32 bits per row.

    With ``repeated``, a bit counts only if at least two rows set it, so that only keys
    that may occur twice look present.
    """
    log2_bits = max(16, min(MAX_LOG2_BITS, math.ceil(math.log2(max(count, 1))) + 4))
    bits = rows.select(F.explode(F.array(*positions(F.col(key), log2_bits))).alias("position"))
    if repeated:
        bits = bits.groupBy("position").agg(F.count("*").alias("n")).filter("n > 1")
    blocks = bits.groupBy(F.floor(F.col("position") / BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg(F.pmod("position", F.lit(BLOCK_BITS))).alias("bits"))
    return Bloom(checkpointed(blocks), log2_bits)


def is_set(bits: Column, position: Column) -> Column:
    """Whether the bit of a global position is set in its block; false without a block."""
    offset = F.pmod(position, F.lit(BLOCK_BITS)).cast("int")
    byte = F.conv(F.hex(F.substr(bits, F.shiftright(offset, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, offset.bitwiseAND(F.lit(7))) == 1, F.lit(False))


def probed(rows: DataFrame, key: str, bloom: Bloom, flag: str) -> DataFrame:
    """The rows with a boolean ``flag``: false only if the key is surely absent."""
    found = F.lit(True)
    for i, position in enumerate(positions(F.col(key), bloom.log2_bits)):
        block = bloom.blocks.select(F.col("block").alias(f"__block{i}"), F.col("bits").alias(f"__bits{i}"))
        rows = rows.join(F.broadcast(block), F.floor(position / BLOCK_BITS) == F.col(f"__block{i}"), "left")
        found = found & is_set(F.col(f"__bits{i}"), position)
    return rows.withColumn(flag, found).drop("__block0", "__bits0", "__block1", "__bits1")


def without_keys(rows: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not in the column ``key`` of ``dropped``; NULL keys stay.

    Rows that the filter clears pass straight through; only the others are shuffled.
    """
    dropped = checkpointed(dropped.select(F.col(key).alias("__dropped")).distinct())
    flagged = probed(rows, key, build(dropped, "__dropped", dropped.count()), "__maybe")
    checked = flagged.filter("__maybe").join(dropped, F.col(key) == F.col("__dropped"), "left_anti")
    return flagged.filter("not __maybe").unionByName(checked).drop("__maybe")
