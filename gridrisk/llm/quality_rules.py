"""Quality rules judged per document and per host.

Each document is measured and held against simple limits. The failures are summed by
host, and each host's failure rate is drawn towards the mean of all hosts by a beta prior
that the hosts themselves fit, so a host with few documents is judged mostly by the prior.
A host whose rate stays above the limit is rejected with all its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.text import filled, words
from gridrisk.session import checkpointed

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """What a document and a host may have and still be kept."""

    min_words: int = 50
    max_repeat_share: float = 0.5      # words in repeated 3-word windows, of all words
    max_symbols_per_word: float = 0.25
    max_duplicate_lines: float = 0.5   # lines equal to an earlier one, of all lines with a word
    max_host_failures: float = 0.5     # shrunken failure rate of a host


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their counts; NULL, empty and blank texts count as no words.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: characters of
    ``SYMBOLS``; ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier
    line; ``n_repeat_words``: words inside 3-word windows that occur twice or more.
    """
    before = docs.columns
    lines = F.filter(F.split(filled(F.col(text)), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"__words": words(F.col(text)), "__lines": lines})
    w = F.col("__words")
    n = F.size(w)
    window = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    out = out.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join(w, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(filled(F.col(text)), f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.when(n >= 3, F.slice(window, F.lit(1), n - 2)).otherwise(F.array().cast("array<bigint>")),
    })
    # Sorting the windows with their places sets equal ones side by side; most texts repeat
    # nothing and skip the sort.
    h = F.col("__windows")
    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    none = F.array().cast("array<struct<h:bigint,i:int>>")
    out = out.withColumn("__sorted", F.when(F.size(F.array_distinct(h)) < F.size(h), placed).otherwise(none))
    s = F.col("__sorted")
    twice = F.filter(s, lambda x, k: F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)))
    out = out.withColumn("__starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    p = F.col("__starts")
    # Overlapping windows share words: each start adds the words up to the next one, at most 3.
    new_words = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
    out = out.withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0).cast("long"), lambda a, x: a + x))
    return out.select(*before, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def base_failure(limits: Limits) -> Column:
    """Too short, or too much of it repeated."""
    return ((F.col("n_words") < limits.min_words)
            | (F.col("n_repeat_words") > limits.max_repeat_share * F.col("n_words")))


def host_rates(failures: DataFrame) -> DataFrame:
    """``host`` and its ``failure_rate`` after shrinking, from ``host``, ``n`` and ``failed``.

    The beta prior has the mean of all documents and the spread that host rates show
    beyond chance (method of moments). Without such spread all hosts get the mean.
    """
    rate = F.col("failed") / F.col("n")
    mean, variance, chance = failures.agg(F.sum("failed") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    if mean is None:
        return failures.select("host", F.lit(None).cast("double").alias("failure_rate"))
    noise = mean * (1 - mean)
    extra = variance - noise * chance
    # Documents that the prior counts for; a million stands for "no spread at all".
    strength = min(max((noise - variance) / extra, 1.0), 1e6) if extra > 0 else 1e6
    return failures.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("failure_rate"))


def judged(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Measured documents with ``base_failed``, ``failed``, ``host_rate`` and ``kept``.

    ``failed`` adds the symbol and line rules to ``base_failed``. A document is kept if it
    fails no rule and its host is not rejected. Documents of a NULL host are one host. Other
    columns pass through; an empty table gives an empty table.
    """
    failed = (F.col("base_failed")
              | (F.col("n_symbols") > limits.max_symbols_per_word * F.col("n_words"))
              | (F.col("n_dup_lines") > limits.max_duplicate_lines * F.col("n_lines")))
    docs = checkpointed(docs.withColumn("base_failed", base_failure(limits)).withColumn("failed", failed))
    rates = host_rates(
        docs.groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed")))
    # Written out, so that a host with a third of all documents can be split in the join.
    rates = checkpointed(rates).select(F.col("host").alias("__host"), F.col("failure_rate").alias("host_rate"))
    return (
        docs.join(rates, F.col(host).eqNullSafe(F.col("__host")), "left").drop("__host")
        .withColumn("kept", ~F.col("failed") & (F.col("host_rate") <= limits.max_host_failures))
    )


def keep_good(docs: DataFrame, text: str = "text", host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text).alias("text"), F.col(host).alias("host"))
    return judged(measured(rows).drop("text"), "host", limits).filter("kept").select("doc.*")
