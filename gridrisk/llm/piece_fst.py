"""SentencePiece encoding and decoding with weighted finite-state transducers.

Three machines are compiled from a model file: the normaliser (a word separator in front of
the text and in place of each space), the pieces (character sequences to ids) and the byte
fallback (any other character to the ids of its UTF-8 bytes). Composed with an input they
give a lattice whose states are a position and the piece that ends there; the path of
least weight (the tropical semiring: weights add along a path, the least path wins) is the
encoding. In a unigram model an arc weighs minus its piece's score. In a merge model
(BPE) an arc has infinite weight where merging would not have left its two pieces side by
side, which leaves exactly the path that the merges make.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.text import filled

SEPARATOR = "▁"
# Encoded words, and tested pairs, that a worker remembers at most.
REMEMBERED = 500_000
UNKNOWN_WEIGHT = 1e6


@dataclass
class Pieces:
    """The compiled machines of one model."""

    ids: dict[str, int]          # ordinary pieces
    scores: dict[str, float]
    byte_ids: list[int]          # of the bytes 0 to 255; empty without byte fallback
    unknown: int
    merges: bool                 # whether pieces come from merges (BPE) or scores (unigram)
    surfaces: list[bytes] = field(default_factory=list)  # what each id decodes to
    prefix: bool = True          # whether texts get a separator in front

    def __post_init__(self) -> None:
        # States of the piece machine: every beginning of a piece, with its id if it is one.
        self.states = {piece[:n]: -1 for piece in self.ids for n in range(1, len(piece))} | self.ids
        self.names = {i: piece for piece, i in self.ids.items()}
        # Pieces that hold a separator only at their start never span the gap before one.
        inner = any(SEPARATOR in p.lstrip(SEPARATOR) for p in self.ids)
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        self.parts = re.compile(".+" if inner else f"{SEPARATOR}*[^{SEPARATOR}\n]+|{SEPARATOR}+|\n", re.S)
        if "\n" in joined:
            self.parts = re.compile(".+" if inner else f"{SEPARATOR}*[^{SEPARATOR}]+|{SEPARATOR}+", re.S)
        self._words: dict[str, bytes] = {}
        self._pairs: dict[int, bool] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("_words", "_pairs", "states", "names")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def merged(self, text: str) -> list[str]:
        """The pieces that repeated merging of the best-scored neighbours leaves."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in scores if s is not None), default=None)
            if best is None:
                break
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def side_by_side(self, one: int, two: int) -> bool:
        """Whether merging leaves two pieces, given by id, next to each other."""
        a, b = self.names[one], self.names[two]
        known = self.merged(a + b) == [a, b]
        if len(self._pairs) < REMEMBERED:
            self._pairs[one << 32 | two] = known
        return known

    def shortest_path(self, part: str) -> list[int | str]:
        """The ids of pieces, and single unknown characters, on the path of least weight."""
        size = len(part)
        states, pairs, merges = self.states.get, self._pairs.get, self.merges
        weight = [0.0] + [math.inf] * size
        came: list[tuple[int, int | str]] = [(0, "")] * (size + 1)
        for i in range(size):
            here = weight[i]
            if here == math.inf:
                continue
            last = came[i][1]
            if part[i] not in self.ids:  # byte fallback
                total = here + UNKNOWN_WEIGHT
                if total < weight[i + 1]:
                    weight[i + 1], came[i + 1] = total, (i, part[i])
            for j in range(i + 1, size + 1):
                piece = states(part[i:j])
                if piece is None:
                    break
                if piece < 0:
                    continue
                if merges:
                    # One path at most has finite weight, so the first one found stands.
                    if weight[j] < math.inf:
                        continue
                    if last.__class__ is int:
                        fits = pairs(last << 32 | piece)
                        if not (self.side_by_side(last, piece) if fits is None else fits):
                            continue
                    total = here
                else:
                    total = here - self.scores[part[i:j]]
                if total < weight[j]:
                    weight[j], came[j] = total, (i, piece)
        path, at = [], size
        while at:
            at, piece = came[at]
            path.append(piece)
        return path[::-1]

    def encode_part(self, part: str) -> bytes:
        """The ids of a part of a normalised text as 32-bit integers."""
        known = self._words.get(part)
        if known is None:
            ids: list[int] = []
            for piece in self.shortest_path(part):
                if piece.__class__ is int:
                    ids.append(piece)
                else:
                    ids += [self.byte_ids[b] for b in piece.encode()] if self.byte_ids else [self.unknown]
            known = array("i", ids).tobytes()
            # Frequent words come early; once full, the memory keeps them.
            if len(self._words) < REMEMBERED and len(part) <= 32:
                self._words[part] = known
        return known

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.zeros(0, np.int32)
        text = (SEPARATOR if self.prefix else "") + text.replace(" ", SEPARATOR)
        return np.frombuffer(b"".join(map(self.encode_part, self.parts.findall(text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: the inverse machines, without the separator in front."""
        surfaces = self.surfaces
        text = b"".join([surfaces[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def compiled(model_file: str) -> Pieces:
    """Read a SentencePiece model without a normalisation table (``identity``)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = range(model.get_piece_size())
    special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    names = [model.id_to_piece(i) for i in size]
    byte_ids = [i for i in size if model.is_byte(i)]
    scores = {names[i]: model.get_score(i) for i in size if i not in special}
    surfaces = [b"" if i in special else names[i].replace(SEPARATOR, " ").encode() for i in size]
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])
    surfaces[model.unk_id()] = " ⁇ ".encode()
    # Merge models number their scores -0, -1, -2, ... by the order of the merges.
    merges = all(s == int(s) for s in scores.values())
    return Pieces({names[i]: i for i in size if i not in special}, scores, byte_ids, model.unk_id(), merges, surfaces,
                  prefix=model.encode("a", out_type=str)[0].startswith(SEPARATOR))


def encoded(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """The documents with ``token_ids``, ``n_tokens`` and ``decoded`` in place of the text.

    ``decoded`` tells whether the ids decode to the text again; only texts that contain the
    separator character itself do not. NULL and empty texts have no ids. Other columns pass
    through, except that input columns with the names of new ones are replaced.
    """
    new = ("token_ids", "n_tokens", "decoded")
    others = [c for c in docs.columns if c not in (text, *new)]
    machines = docs.sparkSession.sparkContext.broadcast(pieces)
    schema = docs.select(*others, F.array(F.lit(0)).alias("token_ids"), F.lit(True).alias("decoded")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fst = machines.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(len(others)).to_pylist()
                ids = [fst.encode(t) for t in texts]
                same = [fst.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.int32)]))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, pa.array(same, pa.bool_())],
                                                 [*others, "token_ids", "decoded"])

    return (docs.select(*others, filled(F.col(text)).alias(text)).mapInArrow(encode, schema)
            .withColumn("n_tokens", F.size("token_ids")))
