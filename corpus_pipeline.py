"""Training corpus pipeline: from the raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import exact_dedup, jobs, mixing, near_dedup, piece_fst, quality_rules
from gridrisk.llm.text import words
from gridrisk.session import read_table, work_path

# Documents that go to a Python worker at once. Spark's 10,000 rows of long texts take tens of
# megabytes, several times over, on both sides of every worker.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Let the session send at most ``BATCH_ROWS`` rows to a Python worker at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    # Zero or less means no limit.
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of the documents that are equal up to white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its word shingles."""
    use_small_batches(spark)
    return near_dedup.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of the words, repeating or leaving out documents."""
    return mixing.mixed(docs.withColumn("__size", F.size(words(F.col("text"))).cast("long")), size="__size")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the texts by their token ids."""
    use_small_batches(spark)
    return piece_fst.encoded(docs, piece_fst.compiled(jobs.tokenizer_file()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
