"""Station day files: one headerless text file per network and day, ``yyyyMMdd.txt``.

Files are read as one row per file (a binary-file listing or a table with ``path,
modification_time, content``); lines and fields are split with built-in functions, so
every file parses in its own task and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.config import STATION_FIELDS
from gridrisk.functions.temporal import calendar_parts, parse_date_strict

STATION_COLUMNS = ["path", "line_no"] + STATION_FIELDS + ["year", "month", "day"]


def read_station_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``path, modification_time, length, content``."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return df.select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_day(path: Column) -> Column:
    """Day of a station file: its name ends in ``.txt`` and the part before the first dot
    is an 8-digit valid date ``yyyyMMdd``; NULL for any other file."""
    name = file_name(path)
    stem = F.substring_index(name, ".", 1)
    ok = name.endswith(".txt") & stem.rlike(r"^[0-9]{8}$")
    return F.when(ok, parse_date_strict(stem))


def _num(tok: Column, kind: str = "double") -> Column:
    v = tok.try_cast("double")
    v = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    if kind == "bigint":
        return F.when(v == F.floor(v), tok.try_cast("bigint"))
    return v


def station_lines(files: DataFrame, day: Column | None = None) -> DataFrame:
    """One row per non-blank line of every dated station file, fields split on white space.

    Adds ``path, line_no`` (1-based line position), ``day`` (from the file name),
    ``n_fields`` and ``fields``. ``day`` may restrict the files read.
    """
    dated = files.withColumn("day_of_file", file_day(F.col("path"))).filter(
        F.col("day_of_file").isNotNull()
    )
    if day is not None:
        dated = dated.filter(F.col("day_of_file") == day)
    keep = [c for c in ("path", "modification_time") if c in files.columns]
    text = F.decode("content", "ISO-8859-1")
    lines = dated.select(
        *keep, "day_of_file", F.posexplode_outer(F.split(text, "\n")).alias("pos", "line")
    )
    clean = F.trim(F.regexp_replace(F.col("line"), r"[\s]+", " "))
    return lines.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("day_of_file"),
        F.split(clean, " ").alias("fields"),
        clean.alias("_clean"),
    ).filter(F.col("_clean") != "").drop("_clean").withColumn("n_fields", F.size("fields"))


def typed_fields(lines: DataFrame) -> DataFrame:
    """Fields of station lines as typed columns; text that is not a number is NULL."""
    cols = []
    for i, name in enumerate(STATION_FIELDS):
        tok = F.col("fields")[i]
        cols.append(_num(tok, "bigint" if name == "station_id" else "double").alias(name))
    parts = calendar_parts(F.col("day_of_file"))
    keep = [c for c in lines.columns if c not in ("fields", "n_fields", "day_of_file")]
    return lines.select(*keep, *cols, *[v.alias(k) for k, v in parts.items()])


def fail_on_bad_lines(lines: DataFrame, n: int = len(STATION_FIELDS)) -> DataFrame:
    """Fail the job, naming the file, on a line without exactly ``n`` fields."""
    return lines.withColumn(
        "fields",
        F.when(F.col("n_fields") == n, F.col("fields")).otherwise(
            F.raise_error(
                F.concat(F.lit("station file "), F.col("path"), F.lit(" line "),
                         F.col("line_no").cast("string"), F.lit(": expected "),
                         F.lit(str(n)), F.lit(" fields"))
            )
        ),
    )


def dated_station_rows(files: DataFrame) -> DataFrame:
    """All dated station files as typed rows with year, month and day from the file name.

    A line of the wrong field count fails the job naming the file; late copies of a
    day keep their own rows.
    """
    lines = fail_on_bad_lines(station_lines(files))
    return typed_fields(lines).select(*STATION_COLUMNS)


def station_day_rows(files: DataFrame, day: str | None = None) -> DataFrame:
    """The station files of one day ``yyyyMMdd`` found at any depth (default: earliest day)."""
    if day is None:
        row = files.select(F.min(file_day(F.col("path"))).alias("d")).first()
        target = F.lit(row["d"]) if row and row["d"] is not None else F.lit(None).cast("date")
    else:
        target = parse_date_strict(F.lit(day))
    lines = fail_on_bad_lines(station_lines(files, day=target))
    return typed_fields(lines).select(*STATION_COLUMNS[:-3])


def split_by_field_count(files: DataFrame, n: int = len(STATION_FIELDS)) -> tuple[DataFrame, DataFrame]:
    """(typed rows of good lines, quarantined lines with their field count)."""
    lines = station_lines(files)
    good = typed_fields(lines.filter(F.col("n_fields") == n))
    bad = lines.filter(F.col("n_fields") != n).select(
        "path", "line_no", "n_fields", F.concat_ws(" ", "fields").alias("line")
    )
    return good, bad
