"""Grid geometry, regional crop and element renaming over long cell tables.

A long cell table has one row per file cell: ``element, issue_date, lead_hours, iy, ix,
value`` plus file attributes. Coordinates are derived from integer indices so that
joins never compare floating-point keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.config import DEFAULT_GRID, GridSpec
from gridrisk.session import bounded, collect_bounded


def lon_of(ix: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    """Longitude of column ``ix`` on an evenly spaced axis that includes both ends."""
    return F.lit(grid.lon0) + ix * F.lit(grid.lon1 - grid.lon0) / F.lit(grid.nlon - 1)


def lat_of(iy: Column, grid: GridSpec = DEFAULT_GRID) -> Column:
    """Latitude of row ``iy`` (row 0 is the southernmost)."""
    return F.lit(grid.lat0) + iy * F.lit(grid.lat1 - grid.lat0) / F.lit(grid.nlat - 1)


def with_coordinates(cells: DataFrame, grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Add ``lon`` and ``lat`` to a cell table from its ``ix`` and ``iy``."""
    return cells.withColumns(
        {"lon": lon_of(F.col("ix"), grid).cast("double"), "lat": lat_of(F.col("iy"), grid).cast("double")}
    )


def box_row_range(boxes: DataFrame, grid: GridSpec = DEFAULT_GRID) -> tuple[int, int]:
    """Smallest range of grid rows that covers every region box (for slicing bodies)."""
    rows = collect_bounded(
        boxes.agg(F.min("lat_min").alias("lo"), F.max("lat_max").alias("hi")), 1, "box extent"
    )
    lo, hi = rows[0]["lo"], rows[0]["hi"]
    if lo is None:
        return (0, -1)
    iy_lo = int((lo - grid.lat0) // grid.dlat)
    iy_hi = int(-((grid.lat0 - hi) // grid.dlat))
    return (max(iy_lo, 0), min(iy_hi, grid.nlat - 1))


def crop_to_regions(cells: DataFrame, boxes: DataFrame, keep: Column | None = None) -> DataFrame:
    """Keep cells inside each region box, edges inclusive, tagged with ``region``.

    A cell inside two boxes gives one row per box. The box table is a small, size-checked
    broadcast, so the crop is a map-side join with no shuffle of the cells. Rows where
    ``keep`` holds pass regardless of position (marker rows).
    """
    b = bounded(
        boxes.select(
            F.col("region"),
            F.col("lon_min").alias("_lon_min"), F.col("lon_max").alias("_lon_max"),
            F.col("lat_min").alias("_lat_min"), F.col("lat_max").alias("_lat_max"),
        ),
        10_000,
        "region boxes",
    )
    inside = (
        F.col("lon").between(F.col("_lon_min"), F.col("_lon_max"))
        & F.col("lat").between(F.col("_lat_min"), F.col("_lat_max"))
    )
    if keep is not None:
        inside = inside | keep
    return cells.join(b, inside, "inner").drop("_lon_min", "_lon_max", "_lat_min", "_lat_max")


def canonical_names(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace file element names by training measure names (``measure`` column).

    Cells already carry ``column_name`` from file matching; this helper covers cell
    tables that only have ``element``.
    """
    if "column_name" in cells.columns:
        return cells.withColumnRenamed("column_name", "measure")
    cat = bounded(catalog.select("element", F.col("column_name").alias("measure")), 10_000,
                  "element catalogue")
    return cells.join(cat, "element", "inner")
