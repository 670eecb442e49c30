"""Near-duplicate groups from bottom-k sketches of word shingles.

One hash function turns a text into the set of its hashed shingles; the sketch keeps the
set's ``SKETCH`` smallest hashes. Inverted lists of the kept hashes bring together texts
that may overlap, the sketch of a pair's union estimates its similarity, and the full sets
confirm it. Two devices keep common passages and large groups from producing all pairs:

* A text is listed only under its rarest kept hashes, as many as a similar text cannot
  avoid; a passage that many otherwise different texts share is never rare in them.
* The texts of a list are first compared with one of them, its head. Only texts that are
  not linked to the head meet the others, in blocks of bounded size that return no more
  links than they have texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm import bloom, hashing
from gridrisk.llm.components import connected_components
from gridrisk.operators.joins import spread_join
from gridrisk.session import checkpointed

SHINGLE = 5
SKETCH = 64
# Texts are linked from 75% of common shingles (intersection by union).
PERCENT = 75
# Of the 64 smallest hashes of the union of two such texts, at least 32 are common to both
# but for one pair in 100,000 at exactly 75%, and far fewer above.
SURE_HITS = SKETCH // 2
# Texts on either side of a block that is compared at once, and the shingles of all of them.
BLOCK = 500
BLOCK_SHINGLES = 2_000_000


def hits_needed(length: int) -> int:
    """Common hashes that the sketches of two linked texts have, for a sketch of this length.

    Sketches below ``SKETCH`` are whole sets: the bound is then exact, allowing for a
    partner that is longer than its own sketch.
    """
    if length >= SKETCH:
        return SURE_HITS
    return max(1, math.ceil(min(length * PERCENT / 100, SKETCH - length / 3)))


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    Words are split at ASCII white space and compared without the case of A to Z. A text of
    fewer than ``size`` words has its whole word sequence as one shingle; without words it
    has none.
    """
    codes = hashing.byte_codes(hashing.SPACE_BYTES)
    factors = hashing.mixed(np.arange(1001, 1001 + size, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in hashing.chunks(texts):
        words, at = hashing.word_hashes(data, offsets, codes)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for j in range(size):
            runs += words[j:len(words) - size + 1 + j] * factors[j]
        runs = hashing.mixed(runs).view(np.int64)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                whole = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield hashing.mixed(whole.reshape(1)).view(np.int64)
            else:
                yield np.zeros(0, np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*arrays, np.zeros(0, np.int64)]))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1)))
        # Two sums of scrambled hashes name a set; equal sets have equal names.
        names = [[int(hashing.mixed(s.view(np.uint64) ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                 for salt in (0, 0x5DEECE66D)]
        yield pa.record_batch({
            "id": batch.column(0), "n": pa.array([len(s) for s in sets], pa.int64()),
            "set_a": pa.array(names[0], pa.int64()), "set_b": pa.array(names[1], pa.int64()),
            "sketch": _lists([s[:SKETCH] for s in sets])})


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            yield pa.record_batch({"id": part.column(0), "set": _lists(list(shingle_sets(part.column(1))))})


def with_heads(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Written ``a``-``b`` pairs joined with ``table`` on ``a``, which may be one value in most of them.

    A value with more than a thousandth of the pairs is dealt over several tasks, so at most
    1,000 values are.
    """
    return spread_join(pairs, table, ["a"], per_task=pairs.count() // 1000 + 1)


def likely_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``a``-``b`` pairs whose union sketch has enough common hashes."""
    one, two = (sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"__{c}")) for c in "ab")
    union = F.slice(F.sort_array(F.array_union("__a", "__b")), 1, SKETCH)
    return (
        with_heads(pairs.select("a", "b"), one).join(two, "b")
        .withColumn("__union", union)
        .filter(F.size(F.array_intersect(F.array_intersect("__a", "__b"), "__union")) * SKETCH >= F.size("__union") * SURE_HITS)
        .select("a", "b")
    )


def full_sets(docs: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    """``id`` and whole ``set`` of the texts in question, and of a few others.

    A Bloom filter of the ids keeps all other texts out of the work and the shuffle.
    """
    asked = bloom.probed(docs, "id", bloom.build(ids, "id", count), "__asked").filter("__asked")
    return asked.select("id", "text").mapInArrow(_set_batches, "id long, set array<bigint>")


def confirmed_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``a``-``b`` pairs whose full sets reach the wanted similarity."""
    pairs = checkpointed(pairs)
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), 2 * pairs.count())
    common = F.size(F.array_intersect("__a", "__b"))
    return (
        with_heads(pairs, sets.select(F.col("id").alias("a"), F.col("set").alias("__a")))
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("__b")), "b")
        .filter(100 * common >= PERCENT * (F.size("__a") + F.size("__b") - common))
        .select("a", "b").distinct()
    )


def common_counts(one: list[np.ndarray], two: list[np.ndarray], width: int = 2048) -> np.ndarray:
    """The size of every intersection of a set of ``one`` with a set of ``two``."""
    sizes = np.array([len(s) for s in [*one, *two]])
    hashes, column = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    # Hashes on one side only are in no intersection; the others become matrix columns.
    left = row < len(one)
    both = (np.bincount(column[left], minlength=len(hashes)) > 0) & (np.bincount(column[~left], minlength=len(hashes)) > 0)
    new = np.cumsum(both) - 1
    row, column = row[both[column]], new[column[both[column]]]
    out = np.zeros((len(one), len(two)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(both.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sizes), width), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        out += table[:len(one)] @ table[len(one):].T
    return out


def _linked_in_block(block: pa.Table) -> pa.Table:
    """Links that connect all similar texts of a block, one of them open: at most one per text."""
    order = np.array(block["open"].to_pylist(), bool)
    ids = block["id"].to_numpy()
    sets = [np.asarray(s, np.int64) for s in block["set"].to_numpy()]
    one, two = np.flatnonzero(order), np.flatnonzero(~order)
    if not len(one) or not len(two):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    common = common_counts([sets[i] for i in one], [sets[i] for i in two])
    sizes = np.array([len(s) for s in sets], np.float32)
    linked = 100 * common >= PERCENT * (sizes[one][:, None] + sizes[two][None, :] - common)
    top_one, top_two = ids[one].copy(), ids[two].copy()
    while True:
        new_one = np.minimum(top_one, np.where(linked, top_two[None, :], np.iinfo(np.int64).max).min(1))
        new_two = np.minimum(top_two, np.where(linked, new_one[:, None], np.iinfo(np.int64).max).min(0))
        if (new_one == top_one).all() and (new_two == top_two).all():
            break
        top_one, top_two = new_one, new_two
    a, b = np.concatenate([top_one, top_two]), np.concatenate([ids[one], ids[two]])
    return pa.table({"a": a[a != b], "b": b[a != b]})


def listed(sketches: DataFrame) -> DataFrame:
    """Inverted lists: ``hash``, and ``id`` and set size ``n`` of every text that has it among its rarest."""
    kept = sketches.select("id", "n", F.explode("sketch").alias("hash"))
    shared = checkpointed(kept.groupBy(F.col("hash").alias("shared")).agg(F.count("*").alias("texts")).filter("texts > 1"))
    needed = F.element_at(F.array([F.lit(hits_needed(i)) for i in range(1, SKETCH + 1)]),
                          F.least("n", F.lit(SKETCH)).cast("int"))
    # Hashes that no other text has are the rarest of all and need no list.
    rarest = F.slice(F.sort_array("hashes"), F.lit(1), F.greatest(F.size("hashes") - needed + 1, F.lit(0)))
    return (
        kept.join(shared, F.col("hash") == F.col("shared"))
        .groupBy("id", "n").agg(F.collect_list(F.struct("texts", "hash")).alias("hashes"))
        .select("id", "n", F.explode(rarest).alias("entry"))
        .select("id", "n", F.col("entry.hash").alias("hash"))
    )


def links(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a``-``b`` links that connect all similar texts; ``sketches`` has ``id, n, sketch`` of each distinct set.

    Tables are written out before joins in which a list or a text can have very many rows.
    """
    lists = checkpointed(listed(sketches))
    heads = checkpointed(lists.groupBy(F.col("hash").alias("key")).agg(F.min("id").alias("head"), F.count("*").alias("texts")).filter("texts > 1"))
    headed = lists.join(heads, F.col("hash") == F.col("key")).filter("id <> head")
    first = checkpointed(headed.select(F.col("head").alias("a"), F.col("id").alias("b"), "n").distinct())
    found = checkpointed(confirmed_pairs(likely_pairs(first, sketches), docs))
    # Texts linked to a head need no comparison with each other. Its other texts are open:
    # they are compared with all of the head's texts, in blocks of bounded size.
    pairs = first.join(found.withColumn("closed", F.lit(True)), ["a", "b"], "left").select(
        F.col("a").alias("head"), F.col("b").alias("id"), "n", F.col("closed").isNull().alias("open"))

    def parts(chosen: F.Column) -> F.Column:
        texts, shingles = F.count_if(chosen), F.sum(F.when(chosen, F.col("n")).otherwise(0))
        return F.ceil(F.greatest(texts / BLOCK, shingles / BLOCK_SHINGLES))

    sizes = checkpointed(
        pairs.groupBy(F.col("head").alias("key"))
        .agg(F.count("*").alias("texts"), parts(F.lit(True)).alias("parts"), parts(F.col("open")).alias("open_parts"))
        .filter("texts > 1 and open_parts > 0").drop("texts"))
    split = checkpointed(pairs.join(sizes, F.col("head") == F.col("key")))
    place = F.xxhash64("id")
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    open_parts = F.sequence(F.lit(0).cast("long"), F.col("open_parts") - 1)
    blocks = (
        split.filter("open").select("head", "id", F.lit(True).alias("open"), F.pmod(place, "open_parts").alias("i"), F.explode(all_parts).alias("j"))
        .unionByName(split.select("head", "id", F.lit(False).alias("open"), F.explode(open_parts).alias("i"), F.pmod(place, "parts").alias("j"))))
    sets = full_sets(docs, split.select("id"), split.count())
    late = (blocks.join(sets, "id").select("head", "i", "j", "id", "open", "set")
            .groupBy("head", "i", "j").applyInArrow(_linked_in_block, "a long, b long"))
    return found.unionByName(late)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept``.

    ``kept`` is true where the row's id is its component's. NULL, empty and blank texts are
    linked with nothing. Rows that repeat an id count as one document; rows with a NULL id
    are linked with nothing and kept. An empty table gives an empty table. Ids are integers.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = checkpointed(docs.mapInArrow(
        _sketch_batches, "id long, n long, set_a long, set_b long, sketch array<bigint>"))
    # Texts with one set, such as exact copies, are represented by the smallest id.
    sets = checkpointed(
        sketched.filter("n > 0 and id is not null")
        .groupBy("set_a", "set_b").agg(F.min(F.struct("id", "n", "sketch")).alias("first"), F.min("id").alias("lo"), F.max("id").alias("hi"))
        .select("set_a", "set_b", "first.*", (F.col("lo") != F.col("hi")).alias("several")))
    groups = connected_components(links(docs, sets.select("id", "n", "sketch")))
    target = (
        sets.join(groups, F.col("id") == F.col("node"), "left")
        .filter("several or component is not null")
        .select("set_a", "set_b", F.coalesce("component", "id").alias("group")))
    # The sets of a component, in case rows that repeat an id have different sets.
    target = checkpointed(target.groupBy("set_a", "set_b").agg(F.min("group").alias("group")))
    return (
        sketched.select("id", "n", "set_a", "set_b").join(target, ["set_a", "set_b"], "left")
        .withColumn("group", F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("group")))
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                F.coalesce("group", "id").alias("component_id"),
                F.coalesce(F.coalesce("group", "id") == F.col("id"), F.lit(True)).alias("kept"))
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates of one with a smaller id, columns unchanged."""
    found = near_duplicates(docs, id_col, text).filter("not kept").select(id_col)
    return bloom.without_keys(docs, id_col, found)
