"""Weekly rasters stored as cell tables: ``file_path, lat, lon, Band1`` per cell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions.temporal import week_interval, week_of_year_file


def read_raster_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder tree of Parquet rasters, tagging each cell with its file path."""
    df = spark.read.option("recursiveFileLookup", "true").parquet(root)
    return df.select(F.col("_metadata.file_path").alias("file_path"), "lat", "lon", "Band1")


def with_week(cells: DataFrame) -> DataFrame:
    """Add ``year``, ``week``, ``start_date`` and ``end_date`` from each file's name."""
    yw = week_of_year_file(F.col("file_path"))
    out = cells.withColumns(yw)
    return out.withColumns(week_interval(F.col("year"), F.col("week")))


def raster_files(cells: DataFrame) -> DataFrame:
    """One row per distinct raster file with its year, week and interval."""
    return with_week(cells.select("file_path").distinct())
