"""Toxic texts by non-negative positive-unlabelled learning.

A linear classifier over hashed words is trained with NumPy from confirmed toxic texts and
unlabelled ones. The risk of the unlabelled texts as negatives is corrected by the share
of toxic texts that they hide, and the corrected part is not allowed to fall below zero,
which is where such a model would begin to learn the unlabelled texts by heart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm import hashing
from gridrisk.llm.text import filled

BUCKETS = 1 << 20
# The most texts of either kind that are used for training, drawn by a hash of their id.
MAX_TRAINING = 6000
# All ASCII characters but letters and digits separate words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct word buckets of every text."""
    codes = hashing.byte_codes(SEPARATORS)
    for _, data, offsets in hashing.chunks(texts):
        words, at = hashing.word_hashes(data, offsets, codes)
        words = (words % np.uint64(BUCKETS)).astype(np.int32)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(words[a:b])


def _bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(word_buckets(batch.column(1)))
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = np.concatenate([*found, np.zeros(0, np.int32)])
        yield pa.record_batch({"toxic": batch.column(0), "words": pa.ListArray.from_arrays(ends, values)})


def training_rows(docs: DataFrame, positives: DataFrame, id_col: str, text: str, limit: int) -> list:
    """Up to ``limit`` confirmed toxic and ``limit`` unlabelled texts as word buckets."""
    def drawn(ids: DataFrame, toxic: int) -> DataFrame:
        ids = ids.select(id_col).distinct().orderBy(F.xxhash64(F.lit(11), id_col), id_col).limit(limit)
        return docs.join(F.broadcast(ids), id_col).select(F.lit(toxic).alias("toxic"), text)

    rows = drawn(positives, 1).unionByName(drawn(docs, 0))
    return rows.mapInArrow(_bucket_batches, "toxic int, words array<int>").collect()


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 400, rate: float = 0.05, decay: float = 2e-3) -> tuple[np.ndarray, np.ndarray, float]:
    """``(buckets, weights, bias)`` of the classifier with the least non-negative PU risk.

    Only words that mark confirmed texts become features: those whose share of the positives
    is at least twice their share of the unlabelled texts, and exceeds it by more deviations
    than chance allows for the number of words tried.
    """
    # A text that was copied many times counts once.
    positive, unlabelled = ([*{words.tobytes(): words for words in side}.values()] for side in (positive, unlabelled))
    in_p = np.bincount(np.concatenate([*positive, np.zeros(0, np.int32)]), minlength=BUCKETS)
    in_u = np.bincount(np.concatenate([*unlabelled, np.zeros(0, np.int32)]), minlength=BUCKETS)
    n_p, n_u = max(len(positive), 1), max(len(unlabelled), 1)
    share = (in_u + in_p + 1) / (n_u + n_p + 2)
    excess = (in_p / n_p - in_u / n_u) / np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    tried = in_p >= 3
    chosen = np.flatnonzero(tried & (in_p / n_p >= 2 * in_u / n_u) & (excess > np.sqrt(2 * np.log(tried.sum() + 2))))
    place = np.full(BUCKETS, -1, np.int64)
    place[chosen] = np.arange(len(chosen))

    def table(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen)), np.float32)
        for i, words in enumerate(texts):
            at = place[words]
            out[i, at[at >= 0]] = 1
        return out

    x_p, x_u = table(positive), table(unlabelled)
    weights = np.log((in_p[chosen] + 0.5) / n_p / ((in_u[chosen] + 0.5) / n_u)).astype(np.float32)
    bias = float(np.log(prior / (1 - prior)))
    m, v = np.zeros(len(chosen) + 1, np.float32), np.zeros(len(chosen) + 1, np.float32)
    for step in range(1, steps + 1):
        s_p = 1 / (1 + np.exp(-(x_p @ weights + bias)))
        s_u = 1 / (1 + np.exp(-(x_u @ weights + bias)))
        # Logistic losses: -log(s) for "toxic", -log(1 - s) for "not toxic".
        negative = -np.log(1 - s_u + 1e-9).mean() + prior * np.log(1 - s_p + 1e-9).mean()
        d_p, d_u = -prior * s_p / n_p, s_u / n_u  # slopes of the corrected negative risk
        if negative < 0:
            d_p, d_u = -d_p, -d_u                 # step back until it is not negative
        else:
            d_p = d_p - prior * (1 - s_p) / n_p
        d_p, d_u = d_p.astype(np.float32), d_u.astype(np.float32)
        slope = np.append(d_p @ x_p + d_u @ x_u + np.float32(decay * prior) * weights, d_p.sum() + d_u.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
        weights, bias = weights - move[:-1].astype(np.float32), bias - float(move[-1])
    return chosen.astype(np.int32), weights, bias


def scored(docs: DataFrame, confirmed: DataFrame, prior: float, id_col: str = "doc_id", text: str = "text",
           unlabelled: DataFrame | None = None, limit: int = MAX_TRAINING) -> DataFrame:
    """Every row's id and ``score`` from 0 to 1, higher for toxic texts.

    ``confirmed`` has the ids of toxic texts, ``prior`` the share of toxic texts among
    ``unlabelled`` (default: all documents). Texts without a telling word, such as empty
    and NULL ones, share the lowest score. Without confirmed texts every score is the prior.
    """
    rows = training_rows(docs if unlabelled is None else unlabelled, confirmed, id_col, text, limit)
    sides = [[np.asarray(r["words"], np.int32) for r in rows if r["toxic"] == side] for side in (1, 0)]
    buckets, weights, bias = fit(*sides, prior=min(max(prior, 1e-3), 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS)
        table[buckets] = weights
        for batch in batches:
            sums = np.array([table[words].sum() for words in word_buckets(batch.column(1))])
            yield pa.record_batch({id_col: batch.column(0), "score": 1 / (1 + np.exp(-(sums + bias)))})

    schema = docs.select(id_col, F.lit(0.0).alias("score")).schema
    return docs.select(id_col, filled(F.col(text)).alias("text")).mapInArrow(score, schema)
