"""Satellite fire points (header CSV, every field read as text) and their coercion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRE_POINT_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("satellite", T.StringType()),
        T.StructField("fire_time", T.StringType()),
        T.StructField("lon", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("confidence", T.IntegerType()),
        T.StructField("land_type", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

# NULL is written as \\N, so that it stays apart from an empty text in every column.
NULL_MARK = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def write_text_csv(rows: DataFrame, path: str, parts: Sequence[str] = ()) -> None:
    """Write a header CSV folder that ``read_text_csv`` reads back unchanged.

    A text that starts with a backslash gets another one, so that none looks like NULL.
    With ``parts``, the folder is partitioned by these columns and only the partitions
    of ``rows`` are replaced.
    """
    marked = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c))
              for c in _text_columns(rows.schema) if c not in parts}
    writer = rows.withColumns(marked).write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""')
    if parts:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
    writer.csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType = FIRE_POINT_SCHEMA) -> DataFrame:
    """Read a folder of ``write_text_csv`` with an explicit schema (no inference)."""
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="").csv(path)
    return rows.withColumns({c: F.when(F.col(c).startswith("\\"), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c))
                             for c in _text_columns(schema)})


def parse_fire_time(text: Column) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ; any other text is NULL."""
    pat = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
    parts = [F.regexp_extract(text, pat, i).try_cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*parts)
    return F.when(text.rlike(pat), ts)


def parse_coordinate(text: Column) -> Column:
    """Text with surrounding white space removed, as a finite double; otherwise NULL."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    ok = t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
    return F.when(ok, t.try_cast("double"))


def coerce_points(points: DataFrame) -> DataFrame:
    """Fire points with typed time and coordinates; bad text becomes NULL."""
    return points.withColumns(
        {
            "fire_time": parse_fire_time(F.col("fire_time")),
            "lon": parse_coordinate(F.col("lon")),
            "lat": parse_coordinate(F.col("lat")),
        }
    )
