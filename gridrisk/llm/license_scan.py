"""Licence notices and full licence texts found by the Dice coefficient of word bigrams.

A text is reduced to its lower-cased words, over line ends. A notice is the stretch of words
most similar to a template, wherever it begins and ends: a line, a part of one, or many lines.
Only texts with enough of a template's bigrams for the wanted similarity are searched for it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.text import filled

# Short notices by which texts state their licence, by SPDX-style name.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
]
# Full texts, one file per licence.
TEXTS = [(file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
MIN_DICE = 0.8
NEAR = 10  # word pairs; a notice has at least 0.4 common ones among so many at either end


def template_pairs(text: str) -> list[str]:
    """The pairs of neighbouring words (letters and digits, lower-cased)."""
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def least_common(n: int, min_dice: float) -> int:
    """How many of a template's ``n`` pairs a text must have to reach ``min_dice``."""
    return max(1, math.ceil(n * min_dice / (2 - min_dice) - 1e-9))


def needed_words(templates: list[list[str]], min_dice: float) -> list[str]:
    """Words of which every text similar to a template has one.

    The pairs without these words are too few to reach ``min_dice``.
    """
    chosen: set[str] = set()
    for pairs in templates:
        left = [p.split(" ") for p in pairs if chosen.isdisjoint(p.split(" "))]
        while len(left) >= least_common(len(pairs), min_dice):
            counts = Counter(w for p in left for w in set(p))
            # Long words are rare in other texts.
            word = max(counts, key=lambda w: (counts[w] * max(len(w) - 3, 0.1), w))
            chosen.add(word)
            left = [p for p in left if word not in p]
    return sorted(chosen)


def best_of_overlapping(found: Column, reach: Column, *order: str) -> Column:
    """The stretches that no overlapping one surpasses in ``order``; then the first one counts.

    ``found`` is sorted by start. Overlapping stretches are at most ``reach`` places apart in it.
    """
    def key(m: Column) -> Column:
        return F.struct(*[m[c] for c in order], -m["rank"], -m["start"], m["end"])

    return F.filter(found, lambda m, k: ~F.exists(
        F.slice(found, F.greatest(F.lit(1), k + 1 - reach), 2 * reach + 1),
        lambda o: (o["start"] <= m["end"]) & (m["start"] <= o["end"]) & (key(o) > key(m))))


def stretches(pairs: Column, t: Column, min_dice: float) -> Column:
    """The stretches of ``pairs`` similar to template ``t``, of at most ``t.most`` pairs each."""
    def common(start: Column, n: Column) -> Column:
        return F.size(F.array_intersect(F.slice(pairs, start + 1, n), t["pairs"]))

    def is_end(hits: Column, at: Column, k: Column, step: int) -> Column:
        """Whether a stretch can start (``step`` -1) or end (1) with the ``k``-th common pair, at ``at``."""
        inner = F.least(t["least"], F.lit(math.ceil(NEAR * min_dice / 2))) - 1
        # With the next pair also common, a longer stretch is no less similar.
        cut = F.coalesce(F.get(hits, k + step) != at + step, F.lit(True))
        dense = F.coalesce(F.abs(F.get(hits, k - inner * step) - at) < NEAR, F.lit(False))
        first = at if step < 0 else F.greatest(F.lit(0), at - t["most"] + 1)
        rest = common(first, t["most"] if step < 0 else at - first + 1)
        return F.when(cut & dense, rest >= t["least"]).otherwise(False)

    def scored(start: Column, end: Column) -> Column:
        n = end - start + 1
        return F.transform(F.array(common(start, n)), lambda c: F.struct(
            (2 * c / (F.size(F.array_distinct(F.slice(pairs, start + 1, n))) + F.size(t["pairs"]))).alias("dice"),
            end.alias("end"), start.alias("start"), c.alias("common"), t["rank"].alias("rank"), t["license"].alias("license")))[0]

    def best_from(marked: Column, at: Column, k: Column) -> Column:
        """The most similar stretch that starts with the ``k``-th common pair."""
        within = F.filter(F.slice(marked, k + t["least"], t["most"]), lambda e: e["ends"] & (e["at"] - at < t["most"]))
        return F.array_max(F.transform(within, lambda e: scored(at, e["at"])))

    def similar(marked: Column) -> Column:
        best = F.transform(marked, lambda e, k: F.when(e["starts"], best_from(marked, e["at"], k)))
        return F.filter(best, lambda m: F.coalesce(m["dice"] >= min_dice, F.lit(False)))

    def bound(value: Column, fn: Callable[[Column], Column]) -> Column:
        # A lambda's variable is computed once, however often the function uses it.
        return F.transform(F.array(value), fn)[0]

    hits = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(t["pairs"], p), i)), lambda i: i.isNotNull())
    marked = bound(hits, lambda h: F.transform(h, lambda at, k: F.struct(
        at.alias("at"), is_end(h, at, k, -1).alias("starts"), is_end(h, at, k, 1).alias("ends"))))
    return bound(bound(marked, similar), lambda m: best_of_overlapping(m, t["most"], "dice"))


def scan(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
         notices: list[tuple[str, str]] = NOTICES + TEXTS, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per notice or licence text: id, number of its first ``line`` from 0, best
    ``license``, its ``dice`` and, as ``notice``, the lines it stands on.

    A stretch is at most as long as the similarity allows for a text without repeated pairs.
    Of overlapping stretches the one with most in common with its template counts, then the
    more similar one, then the first template by name and text. Texts without a notice, empty
    and NULL ones give no row; repeated rows are reported each time.
    """
    # Repeats count for the length of a stretch, not for its similarity.
    templates = [(name, list(dict.fromkeys(pairs)), math.floor(len(pairs) * (2 - min_dice) / min_dice + 1e-9))
                 for name, notice in sorted(notices) if (pairs := template_pairs(notice))]
    table = docs.sparkSession.createDataFrame(
        [([(i, name, least_common(len(pairs), min_dice), most, pairs) for i, (name, pairs, most) in enumerate(templates)],)],
        "templates array<struct<rank int, license string, least int, most int, pairs array<string>>>")
    needed = "|".join(  # by first letter, which spares most comparisons
        f"{first}(?:{'|'.join(re.escape(w[1:]) for w in words)})"
        for first, words in groupby(needed_words([pairs for _, pairs, _ in templates], min_dice), lambda w: w[0]))
    lines = F.split(filled(F.col(text)), "\n")
    words = F.flatten(F.transform(F.col("lines"), lambda line, i: F.transform(
        F.filter(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    n = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words.word", F.lit(1), n), F.slice("words.word", F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))
    likely = F.filter("templates", lambda t: F.when(
        F.size("pairs") >= t["least"], F.size(F.array_intersect("pairs", t["pairs"])) >= t["least"]).otherwise(False))
    first, last = F.get("words.line", F.col("m.start")), F.get("words.line", F.col("m.end") + 1)
    return (
        docs.filter(F.lower(F.col(text)).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{needed})(?![\p{{L}}\p{{N}}])"))
        .select(F.col(id_col), lines.alias("lines"))
        .withColumn("words", words)
        .withColumn("pairs", pairs)
        # One row, bounded by the given list of notices.
        .crossJoin(F.broadcast(table))
        .withColumn("likely", likely)
        .filter(F.size("likely") > 0)
        .withColumn("found", F.array_sort(F.transform(
            F.flatten(F.transform("likely", lambda t: stretches(F.col("pairs"), t, min_dice))),
            lambda m: F.struct(*[m[c].alias(c) for c in ("start", "end", "common", "dice", "rank", "license")]))))
        # A template has one stretch at most from each start.
        .withColumn("reach", F.size("likely") * (1 + F.coalesce(F.array_max(F.transform("found", lambda m: m["end"] - m["start"])), F.lit(0))))
        .withColumn("m", F.explode(best_of_overlapping(F.col("found"), F.col("reach"), "common", "dice")))
        .select(id_col, first.alias("line"), F.col("m.license").alias("license"), F.col("m.dice").alias("dice"),
                F.array_join(F.slice("lines", first + 1, last - first + 1), "\n").alias("notice"))
    )
