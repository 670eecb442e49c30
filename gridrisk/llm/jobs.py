"""Ready-to-run text jobs: each takes ``(spark, folder)`` and returns its whole result.

The folder holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import (exact_dedup, html_text, license_scan, line_quality, mixing, near_dedup, piece_fst,
                            quality_rules, ranked_search, sharding, toxicity, word_bpe)
from gridrisk.llm.text import filled, words
from gridrisk.session import read_table


# Scores from here on predict label 1.
LABEL_1_FROM = 0.3


def fold(id_col: str, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")), F.lit(folds))


def with_verdict(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Scores with the mark of the fold that was kept from training and the predicted label."""
    return scores.select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LABEL_1_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words taken."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mixing.mix(docs).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the number of copies and the digest of the text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    return exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set, its group of near-copies and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails the base rules, and the final verdict."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return quality_rules.judged(quality_rules.measured(docs).drop("text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "source", "host_rate")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice or licence text in a document, with the licence and the similarity."""
    return license_scan.scan(read_table(spark, folder, "documents"))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24, its place in it, and its size and checksum."""
    text = F.encode(filled(F.col("text")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.balanced_shards(docs, 24, order=("doc_id", "size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how likely it is toxic. A quarter of the ids is kept from training."""
    docs = read_table(spark, folder, "documents")
    known = read_table(spark, folder, "labels").filter(fold("doc_id", 4) != 2).filter("toxic is not null")
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    scores = toxicity.scored(docs, known.filter("toxic = 1"), share, unlabelled=docs.filter(fold("doc_id", 4) != 2))
    return with_verdict(scores, 4, 2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how good its text is. A fifth of the ids is kept from training."""
    labels = (read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0).filter("quality is not null")
              .select("doc_id", F.col("quality").alias("good")))
    return with_verdict(line_quality.scored(read_table(spark, folder, "documents"), labels), 5, 0)


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SentencePiece ids, their number and whether they decode to the text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return piece_fst.encoded(docs, piece_fst.compiled(tokenizer_file()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extracted(read_table(spark, folder, "pages"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best-scoring documents for every benchmark text."""
    return ranked_search.searched(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the number of its lower-case word tokens and digests of their ids and of what they decode to."""
    bpe = word_bpe.compiled(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = word_bpe.encoded(read_table(spark, folder, "documents").select("doc_id", "text"), bpe)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return word_bpe.decoded(ids, bpe).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
