"""Spelling variants: words that differ from a far more frequent word by one letter.

Words are compared along sorted lists. While a list is scanned for the partners of a word,
the rows of the edit matrix stay valid for the letters that the next word shares with the
one before it, and only the three cells next to the diagonal matter for a single edit. As
soon as the letters that a range of words shares are more than one edit away, the whole
range is skipped.

No list holds the whole vocabulary. A single edit leaves two thirds of a word as they are,
so words meet only in lists of those that agree in two of their three parts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.text import filled
from gridrisk.session import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words that are rarer or shorter than this are left out.
LEAST, SHORTEST = 5, 6
# A word counts as a variant of one that occurs at least so many times as often.
TIMES = 5
PAIRS = "word string, n long, other string, other_n long"


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of Latin letters, with A to Z in lower case; none for NULL."""
    lower = F.translate(filled(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))


def counted(words: DataFrame, least: int = LEAST, shortest: int = SHORTEST) -> DataFrame:
    """``word`` and ``n``: the words of at least this frequency and length; NULL is no word.

    ``words`` has a row per occurrence. They are counted where they are read, so a frequent
    word is no load for a single task.
    """
    long = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return long.filter(F.col("n") >= least)


def lists(counts: DataFrame) -> DataFrame:
    """Every word under each list it belongs to: ``size, part, key, letters, n``.

    The lists of a size hold the words of that length and those one letter longer. ``part``
    tells where such words may differ (0: first third, 1: second, 2: last), ``key`` has the
    letters that they share, and ``letters`` is the word, from its end if it may differ at
    the beginning.
    """
    word, size = F.col("word"), F.col("size")
    one, two = F.floor(size / 3).cast("int"), F.floor(size * 2 / 3).cast("int")
    ways = F.array(
        F.struct(F.lit(0).alias("part"), F.right(word, size - one).alias("key"), F.reverse(word).alias("letters")),
        F.struct(F.lit(1).alias("part"), F.concat_ws(" ", F.left(word, one), F.right(word, size - two)).alias("key"),
                 word.alias("letters")),
        F.struct(F.lit(2).alias("part"), F.left(word, two).alias("key"), word.alias("letters")))
    sized = counts.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    return sized.select("size", "n", F.explode(ways).alias("way")).select("size", "way.*", "n")


def partners(words: list[str], at: int, size: int) -> Iterator[int]:
    """The later words of a sorted list that are one edit away from the word at ``at``.

    Pairs of two words longer than ``size`` belong to another list.
    """
    word = words[at]
    length = len(word)
    ends = word + "\0\0"
    # Cells of the row of each prefix: the word cut one letter shorter, equally long, longer.
    rows = [(2, 0, 1)] + [(2, 2, 2)] * (length + 2)
    ready, before, i, end = 0, "", at + 1, len(words)
    while i < end:
        other = words[i]
        # Rows of the letters shared with the last word scanned are still right.
        shared, most = 0, min(ready, len(other))
        while shared < most and before[shared] == other[shared]:
            shared += 1
        depth = shared
        short, same, long = rows[depth]
        while depth < len(other) and depth <= length:
            letter = other[depth]
            depth += 1
            short = min(short + (depth < 2 or ends[depth - 2] != letter), same + 1)
            same = min(same + (ends[depth - 1] != letter), short + 1, long + 1) if depth <= length else 2
            long = min(long + (ends[depth] != letter), same + 1) if depth < length else 2
            rows[depth] = short, same, long
            if short > 1 and same > 1 and long > 1:
                break
        ready, before = depth, other
        if short > 1 and same > 1 and long > 1:
            # Everything that starts with these letters is too far away.
            i = bisect_left(words, other[:depth] + "\U0010ffff", i + 1)
            continue
        gap = length - len(other)
        if depth == len(other) and -1 <= gap <= 1 and min(length, len(other)) == size:
            if (short, same, long)[gap + 1] == 1:
                yield i
        i += 1


def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of words one edit apart, both ways round, from sorted lists."""
    found: list[list] = [[], [], [], []]

    def scan(name: tuple, words: list[str], counts: list[int]) -> None:
        size, part, _ = name
        for at in range(len(words) - 1):
            for other in partners(words, at, size):
                a, b = (words[at][::-1], words[other][::-1]) if part == 0 else (words[at], words[other])
                same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), size)
                # A pair may agree in more than two parts; one list reports it.
                if part == (same >= size // 3) + (same >= size * 2 // 3):
                    for row in ((a, counts[at], b, counts[other]), (b, counts[other], a, counts[at])):
                        for column, value in zip(found, row):
                            column.append(value)

    def result() -> pa.RecordBatch:
        columns = [pa.array(values, kind) for values, kind in zip(found, [pa.string(), pa.int64()] * 2)]
        for values in found:
            values.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n", "other", "other_n"])

    name, words, counts = (0, 0, ""), [], []
    for batch in batches:
        for size, part, key, letters, n in zip(*(c.to_pylist() for c in batch.columns)):
            if (size, part, key) != name:
                scan(name, words, counts)
                name, words, counts = (size, part, key), [], []
            words.append(letters)
            counts.append(n)
        yield result()
    scan(name, words, counts)
    yield result()


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by way of ``form``.

    A form is at least ``TIMES`` times as frequent as its variant, so chains are short; every
    round doubles the steps taken.
    """
    state = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(state.join(onward, "root", "left").select("word", "root", "next"))
        state = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return state


def grouped(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """The most frequent near word of each word, if it is ``times`` as frequent, and its root.

    ``counts`` has distinct words and their frequencies ``n``. Returns ``word, form, root, n,
    n_near, form_n``: ``n_near`` counts the words one edit away; of equally frequent ones the
    first in code-point order is the form. Words without a form are their own root.
    """
    counts = checkpointed(counts.select("word", "n"))
    listed = lists(counts).repartition("size", "part", "key").sortWithinPartitions("size", "part", "key", "letters")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = checkpointed(
        listed.mapInArrow(near_pairs, PAIRS).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
        .withColumn("found", -F.col("best.rank") >= times * F.col("n"))
        .select("word", "n_near", F.when(F.col("found"), F.col("best.other")).alias("form"),
                F.when(F.col("found"), -F.col("best.rank")).alias("form_n")))
    return (counts.join(near, "word", "left").join(roots(near.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))


def variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among all words of the documents, as ``grouped`` returns them."""
    return grouped(counted(docs.select(F.explode(letter_runs(F.col(text))).alias("word"))))
