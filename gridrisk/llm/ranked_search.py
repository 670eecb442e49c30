"""Ranked lexical search: the best-scoring documents for each text of a list.

Every task searches its own documents, a block at a time. A block has a posting list per
query term with a sparse table for range maxima, so the highest impact of a term within any
interval of documents takes two look-ups. The sum of these maxima bounds the score of every
document in the interval. The search always opens the intervals with the highest bounds: it
scores the document with the largest impact there exactly and puts back what lies on either
side. It ends when no interval can beat the results so far.

Scores are whole numbers. A term that ``df`` of ``N`` documents hold weighs
``w = floor(1000 ln((2N + 2) / (2df + 1)))``. With ``m = 75 + 25 n N div L`` for a document of
``n`` of all ``L`` terms, ``tf`` occurrences count ``w (10^9 tf div (1000 tf + 12 m))``.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gridrisk.llm import hashing
from gridrisk.llm.shipping import shipped
from gridrisk.llm.text import filled

RESULTS = 20
# Characters of the texts that are searched for together.
ITEM_CHARS = 4_000_000
# A block is searched when it has so many documents or postings.
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 13, 1 << 19
# Intervals opened at a time, the most promising first.
OPENED = 32
# The row of a sparse table that answers for ranges of each width.
LEVELS = np.frexp(np.maximum(np.arange(BLOCK_DOCS + 1), 1))[1] - 1
# Terms consist of ASCII letters and digits and all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def term_counts(texts: pa.Array, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per run of texts: the first row, the terms per text, and the known terms with their counts.

    ``known`` holds sorted term hashes. The known terms come as ``row * len(known) + term``.
    """
    codes = hashing.byte_codes(SEPARATORS)
    for first, data, offsets in hashing.chunks(texts):
        hashes, starts = hashing.word_hashes(data, offsets, codes)
        sizes = np.diff(starts)
        found = np.searchsorted(known, hashes)
        found[found == len(known)] = 0
        hits = np.flatnonzero(known[found] == hashes) if len(known) else np.zeros(0, np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        yield first, sizes, *np.unique(rows[hits] * len(known) + found[hits], return_counts=True)


def statistics(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """How many documents have a term, how many terms there are, and the documents per known term."""
    sent = shipped(docs.sparkSession, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value
        with_term, total, holders = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, sizes, hits, _ in term_counts(batch.column(0), terms):
                with_term += np.count_nonzero(sizes)
                total += sizes.sum()
                holders += np.bincount(hits % max(1, len(terms)), minlength=len(terms))
        seen = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen]), pa.array([with_term, total, *holders[seen]])],
                                         ["term", "docs"])

    sums = dict(docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").sum("docs").collect())
    holders = np.array([sums.get(t, 0) for t in range(len(known))], np.int64)
    return sums.get(-2, 0), sums.get(-1, 0), holders


class Block:
    """Documents with a posting list and its range maxima for every query term."""

    def __init__(self, ids: list, sizes: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 n_terms: int) -> None:
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        self.sorted_ids = [(ids[i] is None, ids[i]) for i in order]
        # Documents of one length lie side by side, which keeps the bounds of intervals tight.
        places = np.lexsort((rank, -sizes))
        place = np.empty(len(ids), np.int64)
        place[places] = np.arange(len(ids))
        self.ranks = rank[places]
        self.earliest = self.maxima(-self.ranks)
        # Postings by term and place; the impact carries the place, the first one winning ties.
        keys = terms * BLOCK_DOCS + place[rows]
        by_key = np.argsort(keys)
        self.keys = np.append(keys[by_key], n_terms * BLOCK_DOCS)
        self.tops = self.maxima(impacts[by_key] * BLOCK_DOCS + (BLOCK_DOCS - 1 - place[rows][by_key]))

    @staticmethod
    def maxima(values: np.ndarray) -> np.ndarray:
        """A sparse table: row ``r`` has the maximum of the ``2**r`` values from each place on."""
        levels = [values]
        for level in range(min(BLOCK_DOCS, len(values)).bit_length() - 1):
            half = 1 << level
            longer = levels[-1].copy()
            np.maximum(longer[:-half], levels[-1][half:], out=longer[:-half])
            levels.append(longer)
        return np.stack(levels)

    @staticmethod
    def highest(table: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The maxima of ranges; 0 for empty ones."""
        width = end - first
        level = LEVELS[width]
        top = np.maximum(table[level, np.minimum(first, table.shape[1] - 1)], table[level, end - (1 << level)])
        return np.where(width > 0, top, 0)

    def search(self, terms: np.ndarray, times: np.ndarray, best: list[tuple], results: int) -> None:
        """Bring ``best``, the sorted results ``(-score, id is None, id)`` so far, up to date."""
        lists = terms * BLOCK_DOCS
        # Open intervals: minus the bound, the rank of the first id, the ends, the place to split at.
        heap: list[tuple[int, int, int, int, int]] = []

        def put(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
            tops = self.highest(self.tops, first, end)
            bounds = (tops // BLOCK_DOCS) @ times
            splits = BLOCK_DOCS - 1 - tops.max(axis=1) % BLOCK_DOCS
            early = -self.highest(self.earliest, starts, ends)
            for interval in zip((-bounds).tolist(), early.tolist(), starts.tolist(), ends.tolist(), splits.tolist()):
                if interval[0] and interval[:2] < limit:
                    heapq.heappush(heap, interval)

        # Only intervals below this limit can change the results.
        limit: tuple[float, int] = (0, 0)
        if len(best) == results:
            limit = best[-1][0], bisect_left(self.sorted_ids, best[-1][1:])
        whole = np.array([0]), np.array([len(self.ranks)])
        put(*whole, *(np.searchsorted(self.keys, lists + edge)[None] for edge in whole))
        while heap and heap[0][:2] < limit:
            opened = [heapq.heappop(heap) for _ in range(min(OPENED, len(heap)))]
            _, _, starts, ends, splits = np.array(opened).T
            wanted = lists + splits[:, None]
            at = np.searchsorted(self.keys, wanted)
            here = self.keys[at] == wanted
            scores = np.where(here, self.tops[0, np.minimum(at, self.tops.shape[1] - 1)] // BLOCK_DOCS, 0) @ times
            for score, rank in zip(scores.tolist(), self.ranks[splits].tolist()):
                if (-score, rank) < limit:
                    insort(best, (-score, *self.sorted_ids[rank]))
            del best[results:]
            if len(best) == results:
                limit = best[-1][0], bisect_left(self.sorted_ids, best[-1][1:])
            put(np.concatenate([starts, splits + 1]), np.concatenate([splits, ends]),
                np.concatenate([np.searchsorted(self.keys, lists + starts[:, None]), at + here]),
                np.concatenate([at, np.searchsorted(self.keys, lists + ends[:, None])]))


def block_results(batches: Iterator[pa.RecordBatch], known: np.ndarray, weights: np.ndarray, n_docs: int, total: int,
                  items: list[tuple[np.ndarray, np.ndarray]], results: int) -> list[list[tuple]]:
    """The best documents of one task for every item."""
    best: list[list[tuple]] = [[] for _ in items]
    ids: list = []
    parts: list[tuple] = []

    def search() -> None:
        if postings:
            block = Block(ids, *map(np.concatenate, zip(*parts)), len(known))
            for found, (terms, times) in zip(best, items):
                if len(terms):
                    block.search(terms, times, found, results)
        ids.clear()
        parts.clear()

    postings = 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        for first, sizes, hits, counts in term_counts(batch.column(1), known):
            rows, terms = np.divmod(hits, max(1, len(known)))
            length = 75 + 25 * sizes * n_docs // max(1, total)
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * length[rows]))
            for start in range(0, len(sizes), BLOCK_DOCS):
                end = min(len(sizes), start + BLOCK_DOCS)
                a, b = np.searchsorted(rows, [start, end])
                if len(ids) + end - start > BLOCK_DOCS or postings + b - a > BLOCK_POSTINGS:
                    search()
                    postings = 0
                parts.append((sizes[start:end], rows[a:b] - start + len(ids), terms[a:b], impacts[a:b]))
                ids += names[first + start:first + end]
                postings += b - a
    search()
    return best


def _batches(items: DataFrame) -> Iterator[list[Row]]:
    """The items in lists of about ``ITEM_CHARS`` characters of text."""
    batch, size = [], 0
    for row in items.select("item_id", filled(F.col("text")).alias("text")).toLocalIterator():
        if batch and size + len(row["text"]) > ITEM_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(row)
        size += len(row["text"]) + 1
    if batch:
        yield batch


def _candidates(docs: DataFrame, items: list[Row], item_type: DataType, results: int) -> DataFrame:
    """The best documents of every task for each of the items, numbered by ``n``."""
    spark, doc_type = docs.sparkSession, docs.schema["doc_id"].dataType
    codes = hashing.byte_codes(SEPARATORS)
    queries = []
    for _, data, offsets in hashing.chunks(pa.array([row["text"] for row in items], pa.string())):
        hashes, starts = hashing.word_hashes(data, offsets, codes)
        queries += np.split(hashes, starts[1:-1])
    known = np.unique(np.concatenate(queries))
    n_docs, total, holders = statistics(docs, known)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries = [np.unique(np.searchsorted(known, hashes), return_counts=True) for hashes in queries]
    sent = shipped(spark, (known, weights, n_docs, total, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            best = block_results(chain([first], batches), *sent.value, results)
            rows = [(n, name, -score) for n, found in enumerate(best) for score, _, name in found]
            columns = zip(*rows) if rows else ([], [], [])
            kinds = pa.int64(), first.schema.field(0).type, pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "doc_id", "score"])

    schema = StructType().add("n", "long").add("doc_id", doc_type).add("score", "long")
    names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(items)],
                                  StructType().add("n", "long").add("item_id", item_type))
    return docs.mapInArrow(search, schema).join(F.broadcast(names), "n")


def searched(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the best documents (``doc_id, text``) for each item.

    ``items`` has a text to search for per row (``item_id, text``). It is read in batches of
    bounded size, each of which takes two passes over the documents. Only documents that
    share a term with the item are returned. Equal scores are ranked by document id, a NULL
    id last. NULL and empty texts have no terms. Items with equal ids are searched apart.
    """
    docs = docs.select("doc_id", filled(F.col("text")).alias("text"))
    item_type = items.schema["item_id"].dataType
    empty = StructType().add("n", "long").add("doc_id", docs.schema["doc_id"].dataType).add("score", "long")
    rows = docs.sparkSession.createDataFrame([], empty.add("item_id", item_type).add("batch", "integer"))
    for number, batch in enumerate(_batches(items)):
        rows = rows.unionByName(_candidates(docs, batch, item_type, results).withColumn("batch", F.lit(number)))
    order = Window.partitionBy("batch", "n").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)
            .select("item_id", "rank", "doc_id", "score"))
