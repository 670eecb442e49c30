"""Byte-pair encoding with word ends, by dynamic programming over the prefixes of a word.

Merging the pairs of a word in the order of their ranks leaves a sequence of tokens in which
every two neighbours would also stay apart on their own, and no other sequence of tokens has
that property. So for every prefix of a word there is exactly one last token: of the tokens
that end there (an automaton over all tokens finds them in one pass), the one that fits the
last token of the prefix before it. Following these last tokens back from the end of the
word gives the ids, without a single merge and in time linear in the word's length.
"""

from __future__ import annotations

import json
import math
import unicodedata
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.shipping import shipped
from gridrisk.llm.text import filled

# Encoded words, and tested pairs, that a worker remembers at most, and its longest word.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 40
# Texts that are encoded together; bounds the memory of a task.
ROWS = 500
# Added to the last character of a word, so that its two forms are different characters.
WORD_END = 0x10000
# Control characters that str.split takes for white space and the word pattern does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from 256.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """A vocabulary with its merges, compiled for encoding and decoding.

    ``vocabulary`` has the id of each token, ``merges`` the pairs in the order of their
    ranks, ``suffix`` marks tokens that end a word, ``pattern`` finds the words of a
    lower-case text and ``special`` has the ids of strings that are tokens by themselves.
    """

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[tuple[str, str]], suffix: str, pattern: str,
                 special: dict[str, int]) -> None:
        self.source = (vocabulary, merges, suffix, pattern, special)
        self.names = {i: name for name, i in (vocabulary | special).items()}
        self.words = regex.compile(pattern)
        self.special = special
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.known: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        letters = byte_letters()
        self.letters = {b: letters[b] for b in range(256)}
        units = {name: self._units(name, suffix) for name in vocabulary}
        self._compile({units[name]: i for name, i in vocabulary.items()},
                      [(units[a], units[b]) for a, b in merges])

    def __reduce__(self) -> tuple:
        return WordBpe, self.source

    @staticmethod
    def _units(name: str, suffix: str) -> str:
        body = name.removesuffix(suffix)
        return name if body == name else body[:-1] + chr(ord(body[-1]) + WORD_END)

    def _compile(self, ids: dict[str, int], merges: list[tuple[str, str]]) -> None:
        import ahocorasick

        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        # Per token: the parts at its right and left border from the smallest on, each with
        # the rank of the merge that takes it up.
        self.right: dict[int, list[tuple[int, float]]] = {}
        self.left: dict[int, list[tuple[int, float]]] = {}
        self.tokens = ahocorasick.Automaton()
        for unit, i in ids.items():
            if len(unit) == 1:
                self.right[i] = self.left[i] = [(i, math.inf)]
                self.tokens.add_word(unit, (1, i))
        for rank, (a, b) in enumerate(merges):
            one, two, whole = ids[a], ids[b], ids[a + b]
            # A pair that other merges would break up first never becomes a token.
            if whole in self.right or one not in self.right or two not in self.right or not self.fits(one, two, rank):
                continue
            self.right[whole] = [*self.right[two][:-1], (two, rank), (whole, math.inf)]
            self.left[whole] = [*self.left[one][:-1], (one, rank), (whole, math.inf)]
            self.tokens.add_word(a + b, (len(a + b), whole))
        self.tokens.make_automaton()

    def fits(self, one: int, two: int, before: float = math.inf) -> bool:
        """Whether merges of a rank below ``before`` leave two tokens side by side.

        While both tokens grow from their smallest parts, the parts at the border must never
        be a pair that merges before either of them is taken up by its own token.
        """
        right, left, ranks = self.right[one], self.left[two], self.ranks
        i = j = 0
        while True:
            (a, a_goes), (b, b_goes) = right[i], left[j]
            rank = ranks.get((a, b), math.inf)
            # Of equal pairs the one further left merges first.
            if rank < before and rank < a_goes and rank <= b_goes:
                return False
            if a_goes == b_goes == math.inf:
                return True
            if a_goes <= b_goes:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """The ids of one word as 32-bit integers."""
        text = "".join(map(self.letters.__getitem__, word.encode()))
        text = text[:-1] + chr(ord(text[-1]) + WORD_END)
        # Per prefix: its last token and where that token starts. The one before it is the
        # last token of the prefix that ends there.
        last, before = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        pairs = self.pairs
        for end, (size, token) in self.tokens.iter(text):
            if last[end + 1] < 0:
                start = end + 1 - size
                if start:
                    one = last[start]
                    if one < 0:
                        continue
                    fits = pairs.get(one << 32 | token)
                    if fits is None:
                        fits = self.fits(one, token)
                        if len(pairs) < REMEMBERED:
                            pairs[one << 32 | token] = fits
                    if not fits:
                        continue
                last[end + 1], before[end + 1] = token, start
        path, end = [], len(text)
        while end:
            path.append(last[end])
            end = before[end]
        return array("i", path[::-1]).tobytes()

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a stretch of text without white space."""
        known = self.known
        ids = known.get(chunk)
        if ids is None:
            words = self.words.findall(chunk)
            if len(words) == 1 and words[0] == chunk:
                ids = self.encode_word(chunk)
            else:
                ids = b"".join([known.get(word) or self.encode_word(word) for word in words])
            # Frequent words come early; once full, the memory keeps them.
            if len(known) < REMEMBERED and len(chunk) <= REMEMBERED_LENGTH:
                known[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        out = []
        for part in self.cuts.split(text) if self.cuts else [text]:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            part = unicodedata.normalize("NFC", part)
            # Letters are lowered one by one: a sigma at the end of a word is like any other.
            part = part.replace("Σ", "σ").lower()
            chunks = part.split() if SEPARATORS.search(part) is None else self.words.findall(part)
            out += map(self.encode_chunk, chunks)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """The tokens of ids, joined by spaces, as the vocabulary writes them."""
        return " ".join(map(self.names.__getitem__, ids))


def compiled(file: str) -> WordBpe:
    """Read a ``tokenizers`` file of this kind: NFC, lower case, byte letters and word ends."""
    with open(file, encoding="utf-8") as lines:
        spec = json.load(lines)
    model = spec["model"]
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    if (model["type"], bool(model.get("end_of_word_suffix")), spec["decoder"], steps) != (
            "BPE", True, None, ["NFC", "Replace", "Lowercase"]):
        raise ValueError(f"{file} is not a lower-case vocabulary with word ends")
    split = spec["pre_tokenizer"]["pretokenizers"][0]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return WordBpe(model["vocab"], merges, model["end_of_word_suffix"], split["pattern"]["Regex"],
                   {t["content"]: t["id"] for t in spec["added_tokens"]})


def encoded(docs: DataFrame, bpe: WordBpe, text: str = "text") -> DataFrame:
    """The documents with ``token_ids`` in place of the text; NULL and empty texts have none.

    Other columns pass through, but for an input column ``token_ids``, which is replaced.
    """
    others = [c for c in docs.columns if c not in (text, "token_ids")]
    machine = shipped(docs.sparkSession, bpe)
    schema = docs.select(F.struct(*others).alias("row"), F.array(F.lit(0)).alias("token_ids")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = [machine.value.encode(t) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.int32)]))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["row", "token_ids"])

    rows = docs.select(F.struct(*others).alias("row"), filled(F.col(text)).alias("text"))
    return rows.mapInArrow(encode, schema).select("row.*", "token_ids")


def decoded(docs: DataFrame, bpe: WordBpe, ids: str = "token_ids") -> DataFrame:
    """The documents with ``decoded``, the text that their ids stand for; NULL counts as no ids.

    Other columns pass through, but for an input column ``decoded``, which is replaced.
    """
    others = [c for c in docs.columns if c != "decoded"]
    machine = shipped(docs.sparkSession, bpe)
    schema = docs.select(F.struct(*others).alias("row"), F.lit("").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [machine.value.decode(i or ()) for i in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "decoded"])

    return docs.select(F.struct(*others).alias("row"), F.col(ids).alias("ids")).mapInArrow(decode, schema).select(
        "row.*", "decoded")
