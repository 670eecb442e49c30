"""Comparison helpers: DuckDB over the same Parquet tables, and row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["grid_files", "station_files", "fire_points", "raster_cells", "samples",
          "element_catalog", "region_boxes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray | memoryview):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, digits: int = 6) -> list:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got: list, want: list, digits: int = 6) -> None:
    g, w = normalize(got, digits), normalize(want, digits)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"row differs:\n got  {a}\n want {b}"
