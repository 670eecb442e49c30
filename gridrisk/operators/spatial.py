"""Point-to-raster joins and station-group preparation.

* ``point_week_join`` is an interval join written as an equi-join: a week interval is at
  most 7 days long, so a point on day ``d`` can only match an interval starting in
  7-day bucket ``d div 7`` or the one before; each point is tried against those two
  buckets and the exact interval test is the residual condition.
* ``nearest_cell_sample`` reads each raster's axes as two short arrays and picks the values
  nearest to the point.

Both deal the points of a busy day, raster or cell over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.operators.joins import spread_join
from gridrisk.sources.rasters import raster_files


def point_week_join(points: DataFrame, cells: DataFrame, time_col: str = "fire_time") -> DataFrame:
    """Points matched to every raster file whose week interval contains the point's time.

    ``points`` must carry a parsed TIMESTAMP_NTZ ``time_col``; points without one are
    dropped, as are points in no interval. One row per point row and matching file.
    """
    files = raster_files(cells).filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") < F.col("end_date"))
    ).withColumn("_wk", F.floor(F.unix_date("start_date") / 7))
    d = F.unix_date(F.to_date(F.col(time_col)))
    pts = points.filter(F.col(time_col).isNotNull()).withColumn(
        "_wk", F.explode(F.array(F.floor(d / 7) - 1, F.floor(d / 7)))
    )
    start = F.col("start_date").cast("timestamp_ntz")
    end = F.col("end_date").cast("timestamp_ntz")
    j = spread_join(pts, files, ["_wk"]).filter((F.col(time_col) >= start) & (F.col(time_col) < end))
    return j.drop("_wk")


def raster_axes(cells: DataFrame) -> DataFrame:
    """Per file its distinct latitudes and longitudes as sorted arrays ``lats`` and ``lons``."""
    # Distinct values first, so that a file's cells are not gathered in one place.
    axes = F.explode(F.array(F.struct(F.lit(0).alias("axis"), F.col("lat").alias("v")),
                             F.struct(F.lit(1).alias("axis"), F.col("lon").alias("v")))).alias("a")
    values = cells.select("file_path", axes).select("file_path", "a.*").filter("v is not null").distinct()
    return values.groupBy("file_path").agg(
        *[F.array_sort(F.collect_list(F.when(F.col("axis") == i, F.col("v")))).alias(n) for i, n in enumerate(["lats", "lons"])])


def nearest(axis: str, x: str) -> Column:
    """The value of an array nearest to ``x``; of two equally near ones the larger."""
    near = F.array_min(F.transform(axis, lambda v: F.struct(F.abs(v - F.col(x)).alias("away"), (-v).alias("minus"))))
    return -near["minus"]


def nearest_cell_sample(pairs: DataFrame, cells: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add ``cell_lat``, ``cell_lon`` and ``band_value`` of the nearest cell of each pair's file.

    ``pairs`` are point-file matches with numeric point coordinates; pairs with a NULL
    coordinate are dropped. There is no distance limit: a point beyond an axis takes its end
    value. Repeated raster cells are copies, so one is kept.
    """
    ok = pairs.filter(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    placed = spread_join(ok, raster_axes(cells), ["file_path"]).withColumns(
        {"cell_lat": nearest("lats", lat), "cell_lon": nearest("lons", lon)}).drop("lats", "lons")
    band = cells.select(
        "file_path", F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"),
        F.when(~F.isnan("Band1"), F.col("Band1")).alias("band_value")
    ).dropDuplicates(["file_path", "cell_lat", "cell_lon"])
    return spread_join(placed, band, ["file_path", "cell_lat", "cell_lon"], "left").select(*placed.columns, "band_value")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the row with the smallest ``order`` values.

    A grouped ``min_by`` over a struct keeps partial aggregation map-side (no window, no
    sort of whole groups); NULL keys form their own group.
    """
    cols = [c for c in df.columns]
    packed = F.struct(*[F.col(c) for c in cols])
    ordk = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.min_by(packed, ordk).alias("_r"))
    return agg.select(*[F.col("_r")[c].alias(c) for c in cols])


def complete_groups(df: DataFrame, group: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Keep only the groups in which no row has a NULL in ``required``."""
    group = list(group)
    bad = df.filter(F.greatest(*[F.col(c).isNull() for c in required]) if len(required) > 1
                    else F.col(required[0]).isNull()).select(*group).distinct()
    return df.join(bad, [df[c].eqNullSafe(bad[c]) for c in group], "left_anti")


def distinct_targets(samples: DataFrame,
                     cols: Sequence[str] = ("date", "lon", "lat", "year", "month", "day", "area")) -> DataFrame:
    """Distinct kriging targets with their own attributes."""
    return samples.select(*cols).distinct()
