"""Fixed vocabularies and default geometry of the wildfire-risk workload."""

from __future__ import annotations

from dataclasses import dataclass

# The 23 model measures in training-matrix order (train_position 1..23).
MEASURES = [
    "TEM_Max", "TEM_Min", "RHU_Min", "PRE_Time_2020", "WIN_S_Max",
    "yth1", "yth10", "yth100", "yth1000",
    "kb", "erc", "sc", "bi", "p",
    "FFMC", "DMC", "DC", "FWI", "ISI", "BUI", "DSR",
    "FFDI", "ic",
]

# Columns of a labelled training file, in file order.
SAMPLE_KEYS = ["region", "row_index", "date", "lon", "lat", "year", "month", "day", "area", "fire"]
EXTRA_MEASURES = ["fuel_moisture", "soil_moisture", "Snow_Depth", "Alti"]
SAMPLE_COLUMNS = SAMPLE_KEYS + MEASURES + EXTRA_MEASURES

# Measures whose negative values are physically impossible and are clamped to 0.
CLAMPED = ["PRE_Time_2020", "FFDI"]
# The legacy trainer also clamps snow depth.
CLAMPED_LEGACY = ["PRE_Time_2020", "FFDI", "Snow_Depth"]

# Keys kept in front of the measures in the model input: date (epoch), position, calendar.
MODEL_KEYS = ["date", "lon", "lat", "year", "month", "day"]

# Forecast horizon in days (daily leads per element and issue date).
HORIZON_DAYS = 10

# Whitespace-separated fields of a station day file, in file order.
STATION_FIELDS = [
    "station_id", "lon", "lat", "altitude", "TEM_Max", "TEM_Min",
    "RHU_Min", "PRE_Time_2020", "WIN_S_Max", "ic",
]

# Key of a cell of the wide regional forecast table.
CELL_KEY = ["region", "issue_date", "time", "iy", "ix"]


@dataclass(frozen=True)
class GridSpec:
    """Regular lon/lat grid; the first body row is the southernmost, west to east.

    Axes include both ends: lon = lon0 + ix * (lon1 - lon0) / (nlon - 1).
    """

    lon0: float = 70.0
    lon1: float = 140.0
    lat0: float = 0.0
    lat1: float = 60.0
    nlon: int = 71
    nlat: int = 61

    @property
    def n_cells(self) -> int:
        return self.nlon * self.nlat

    @property
    def dlon(self) -> float:
        return (self.lon1 - self.lon0) / (self.nlon - 1)

    @property
    def dlat(self) -> float:
        return (self.lat1 - self.lat0) / (self.nlat - 1)


DEFAULT_GRID = GridSpec()
