"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad. Its label depends on its own features, on those of the lines
next to it, and on the neighbours' labels. The forward-backward marginals, weighted by the
length of the lines, give the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm import hashing
from gridrisk.llm.text import filled

# The most labelled documents of either label that are used for training, drawn by a hash.
MAX_TRAINING = 2000
KINDS = {  # shares of a line's bytes
    "upper": bytes(range(65, 91)),
    "digit": bytes(range(48, 58)),
    "stop": b".!?",
    "shout": b"!",
    "comma": b",;:",
    "bar": b"|",
    "symbol": b"#*$%&<>=+^~@\\/_{}[]",
    "foreign": bytes(range(128, 256)),
}


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, offsets)``: the lines of some texts and where each text's begin.

    Lengths are in bytes. A text has one line more than line feeds, an empty text one line.
    """
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([feeds + 1, offsets[:-1]]), kind="stable")
    at = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    ends = np.append(starts[1:], len(data))
    # Without the line feed at the end, unless the line ends its text.
    last = np.zeros(len(starts), bool)
    last[at[1:] - 1] = True
    lengths = ends - starts - ~last
    size = np.maximum(lengths, 1)
    columns = []
    for kind in KINDS.values():
        table = np.zeros(256, np.int32)
        table[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(table[data])])
        columns.append((total[ends] - total[starts]) / size)
    words, word_at = hashing.word_hashes(data, np.append(starts, len(data)), hashing.byte_codes(hashing.SPACE_BYTES))
    count = np.maximum(np.diff(word_at), 1)
    same = np.concatenate([[0], np.cumsum(np.concatenate([[0], words[1:] == words[:-1]]))]) if len(words) else np.zeros(1)
    columns += [(same[word_at[1:]] - same[word_at[:-1]]) / count, np.log1p(count) / 5, np.minimum(size / count, 30) / 10,
                (lengths == 0).astype(float)]
    own = np.sqrt(np.clip(np.stack(columns, 1), 0, None))
    # The neighbours' features; a line at an end of its text stands for the missing neighbour.
    first = np.zeros(len(starts), bool)
    first[at[:-1]] = True
    before = np.where(first[:, None], own, np.roll(own, 1, 0))
    after = np.where(last[:, None], own, np.roll(own, -1, 0))
    return np.hstack([own, before, after, np.ones((len(own), 1))]), lengths, at


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


def marginals(scores: np.ndarray, at: np.ndarray, links: np.ndarray, share: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected label pairs of neighbours.

    ``scores`` are the lines' log-odds of good; ``links[y, z]`` scores label y before z;
    ``share`` weighs the texts in the pairs. All texts advance together, a line per step.
    """
    counts = np.diff(at)
    order = np.argsort(-counts, kind="stable")
    alpha, beta = np.zeros((len(scores), 2)), np.zeros((len(scores), 2))
    alpha[:, 1] = scores
    longest = int(counts.max(initial=0))
    active = [order[:np.searchsorted(-counts[order], -step, "left")] for step in range(longest)]
    for step in range(1, longest):
        now = at[active[step]] + step
        before = alpha[now - 1]
        alpha[now, 0] = _add(before[:, 0] + links[0, 0], before[:, 1] + links[1, 0])
        alpha[now, 1] += _add(before[:, 0] + links[0, 1], before[:, 1] + links[1, 1])
        alpha[now] -= alpha[now].max(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for step in range(longest - 1, 0, -1):
        now = at[active[step]] + step
        after = beta[now].copy()
        after[:, 1] += scores[now]
        joint = alpha[now - 1][:, :, None] + links[None] + after[:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        joint /= joint.sum((1, 2), keepdims=True)
        pairs += joint.sum(0) if share is None else np.tensordot(share[active[step]], joint, 1)
        back = np.stack([_add(links[y, 0] + after[:, 0], links[y, 1] + after[:, 1]) for y in (0, 1)], 1)
        beta[now - 1] = back - back.max(1, keepdims=True)
    both = alpha + beta
    return 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500))), pairs


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    links: np.ndarray


def fit(texts: list[str], good: list[int], steps: int = 200, rate: float = 0.1, decay: float = 1e-3) -> Model:
    """Train on texts whose lines all carry the text's label; both labels weigh the same."""
    parts = [line_features(data, offsets) for _, data, offsets in hashing.chunks(pa.array(texts, pa.string()))]
    width = 3 * (len(KINDS) + 4) + 1
    weights, links = np.zeros(width), np.zeros((2, 2))
    if not parts or len(set(good)) < 2:
        weights[-1] = 0.0 if not parts or not good else (3.0 if good[0] else -3.0)
        return Model(weights, links)
    x = np.concatenate([p[0] for p in parts])
    counts = np.concatenate([np.diff(p[2]) for p in parts])
    at = np.concatenate([[0], np.cumsum(counts)])
    label = np.asarray(good, float)
    y = np.repeat(label, counts)
    # Both labels weigh the same, in the lines as in the pairs of neighbouring lines.
    lines = np.array([counts[label == 0].sum(), counts[label == 1].sum()])
    share = 0.5 / lines[label.astype(int)]
    line_share = np.repeat(share, counts)
    seen = np.diag([((counts - 1) * share)[label == k].sum() for k in (0, 1)])
    m, v = np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        p, pairs = marginals(x @ weights, at, links, share)
        slope = np.concatenate([x.T @ ((p - y) * line_share) + decay * weights, (pairs - seen + decay * links).ravel()])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
        weights, links = weights - move[:width], links - move[width:].reshape(2, 2)
    return Model(weights, links)


def document_scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The length-weighted mean of the lines' probabilities of being good, per text."""
    out = [np.zeros(0)]
    for _, data, offsets in hashing.chunks(texts):
        x, lengths, at = line_features(data, offsets)
        p, _ = marginals(x @ model.weights, at, model.links)
        weight = lengths + 1e-3  # so that empty texts have a score as well
        out.append(np.add.reduceat(p * weight, at[:-1]) / np.add.reduceat(weight, at[:-1]))
    return np.clip(np.concatenate(out), 0, 1)


def scored(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", limit: int = MAX_TRAINING) -> DataFrame:
    """Every row's id and ``score`` from 0 (bad) to 1 (good).

    ``labels`` has ids and ``good`` (0 or 1) of training documents. Empty and NULL texts are
    one empty line. Without labels every score is 0.5.
    """
    order = F.xxhash64(F.lit(5), id_col)
    chosen = labels.filter("good = 0").orderBy(order, id_col).limit(limit).unionByName(
        labels.filter("good = 1").orderBy(order, id_col).limit(limit)).select(id_col, "good")
    rows = docs.join(F.broadcast(chosen), id_col).select(filled(F.col(text)), "good").collect()
    model = fit([r[0] for r in rows], [r[1] for r in rows])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({id_col: batch.column(0), "score": document_scores(batch.column(1), model)})

    schema = docs.select(id_col, F.lit(0.0).alias("score")).schema
    return docs.select(id_col, filled(F.col(text)).alias("text")).mapInArrow(score, schema)
