"""Published products round-trip; spatial joins and kriging against direct computation."""

import datetime as dt
import math
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridrisk import jobs
from gridrisk.operators import kriging
from gridrisk.operators.joins import spread_join
from gridrisk.plans import forecast as fc
from gridrisk.sources import points as pts
from helpers import assert_same_rows, spark_rows


def test_rasters_match_cells(spark, small):
    rows = jobs.backfill_rows(spark, small).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["region"], r["issue_date"], r["time"]), []).append(r)
    want = []
    for k, cells in groups.items():
        lons = sorted({c["lon"] for c in cells})
        by_lat = {}
        for c in cells:
            by_lat.setdefault(c["lat"], {})[c["lon"]] = c["FFDI"]
        for lat, vals in by_lat.items():
            want.append((*k, lat, lons, [vals.get(x) for x in lons]))
    assert_same_rows(spark_rows(jobs.raster_sink(spark, small)), want)
    assert_same_rows(spark_rows(jobs.cells_to_raster(spark, small)), want)


def _nearest(axis, x):
    # Nearest value on an axis; a tie goes to the larger coordinate.
    return min(axis, key=lambda a: (abs(a - x), -a))


def test_nearest_cell_matches_direct_search(spark, odd):
    got = jobs.nearest_cell_sample(spark, odd)
    cells = pq.read_table(f"{odd}/raster_cells.parquet").to_pylist()
    by_file = {}
    for c in cells:
        by_file.setdefault(c["file_path"], []).append(c)
    pairs = jobs.point_week_join(spark, odd).collect()
    points = {r["point_id"]: r for r in pts.coerce_points(spark.read.parquet(f"{odd}/fire_points.parquet")).collect()}
    want = []
    for p in pairs:
        src = points[p["point_id"]]
        if src["lon"] is None or src["lat"] is None:
            continue
        fc_ = by_file[p["file_path"]]
        la = _nearest(sorted({c["lat"] for c in fc_}), src["lat"])
        lo = _nearest(sorted({c["lon"] for c in fc_}), src["lon"])
        vals = [c["Band1"] for c in fc_ if c["lat"] == la and c["lon"] == lo]
        want.append((p["point_id"], p["fire_time"], src["lon"], src["lat"], p["file_path"], la, lo, vals[0] if vals else None))
    assert_same_rows(spark_rows(got), want)


def test_kriging_is_exact_at_stations_and_matches_a_direct_solve(spark):
    rng = np.random.default_rng(3)
    sx, sy, sz = rng.uniform(0, 5, 12), rng.uniform(0, 5, 12), rng.normal(20, 3, 12)
    tx, ty = np.r_[sx[:3], rng.uniform(0, 5, 4)], np.r_[sy[:3], rng.uniform(0, 5, 4)]
    stations = spark.createDataFrame(
        [("d1", float(a), float(b), float(c)) for a, b, c in zip(sx, sy, sz)], "k string, lon double, lat double, z double")
    targets = spark.createDataFrame(
        [("d1", float(a), float(b), i) for i, (a, b) in enumerate(zip(tx, ty))], "k string, lon double, lat double, t int")
    got = {r["t"]: r["z"] for r in kriging.kriging_join(stations, targets, ["k"], "z", ["k", "lon", "lat", "t"], per_group=2).collect()}
    n = len(sz)
    A = np.ones((n + 1, n + 1))
    A[:n, :n] = np.hypot(sx[:, None] - sx, sy[:, None] - sy)
    A[n, n] = 0.0
    for i, (a, b) in enumerate(zip(tx, ty)):
        rhs = np.r_[np.hypot(sx - a, sy - b), 1.0]
        w = np.linalg.solve(A, rhs)[:n]
        assert got[i] == pytest.approx(float(w @ sz), rel=1e-9, abs=1e-9)
    for i in range(3):
        assert got[i] == pytest.approx(float(sz[i]), abs=1e-9)


def test_singular_group_gives_no_rows(spark):
    # Two stations at one place make the system singular.
    stations = spark.createDataFrame([("d", 1.0, 1.0, 2.0), ("d", 1.0, 1.0, 3.0)], "k string, lon double, lat double, z double")
    targets = spark.createDataFrame([("d", 2.0, 2.0)], "k string, lon double, lat double")
    assert kriging.kriging_join(stations, targets, ["k"], "z", ["k", "lon", "lat"]).count() == 0


def test_variogram_fit_has_the_least_loss():
    rng = np.random.default_rng(5)
    x, y = rng.uniform(0, 9, 40), rng.uniform(0, 9, 40)
    z = x + rng.normal(0, 0.5, 40)
    pairs = [(np.hypot(x[i] - x[j], y[i] - y[j]), (z[i] - z[j]) ** 2 / 2) for i in range(40) for j in range(i)]
    h, g = map(np.array, zip(*pairs))
    edges = np.linspace(h.min(), h.max(), 7)
    bins = [(h >= a) & ((h < b) if b < edges[-1] else (h <= b)) for a, b in zip(edges, edges[1:])]
    lags, means = (np.array([v[m].mean() for m in bins]) for v in (h, g))

    def loss(slope, nugget):
        return (np.sqrt(1 + (slope * lags + nugget - means) ** 2) - 1).sum()

    slope, nugget = kriging.linear_variogram_fit(x, y, z)
    assert slope > 0 and nugget >= 0
    for a, b in [(0.01, 0), (-0.01, 0), (0, 0.01), (0.01, -0.01), (-0.01, 0.01)]:
        assert nugget + b < 0 or loss(slope, nugget) <= loss(slope + a, nugget + b) + 1e-9


def test_busy_keys_are_dealt_over_tasks(spark):
    left = spark.range(1000).select((F.col("id") % 10 * (F.col("id") % 2)).alias("k"), "id")
    right = spark.createDataFrame([(0, "a"), (0, "b"), (3, "c")], "k long, v string")
    for how in ("inner", "left"):
        assert_same_rows(spark_rows(spread_join(left, right, ["k"], how, per_task=50)), spark_rows(left.join(right, "k", how)))


def test_kriging_of_dry_days_and_far_apart_scales():
    x, y = np.array([0.0, 1.0, 0.0]), np.array([0.0, 0.0, 1.0])
    # A day without rain: the fitted variogram is zero everywhere.
    assert kriging.coefficients(x, y, np.zeros(3), 0.0, 0.0).tolist() == [0.0] * 4
    # The level and every station's share do not depend on the variogram's scale.
    z = np.array([1.0, 2.0, 4.0])
    assert kriging.coefficients(x, y, z, 1e13, 0.0) * [1e13, 1e13, 1e13, 1] == pytest.approx(kriging.coefficients(x, y, z, 1.0, 0.0))
    assert kriging.coefficients(np.zeros(3), np.zeros(3), z, 1.0, 0.0) is None
