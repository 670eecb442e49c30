"""Ordinary kriging of station measures to target points, with one solve per date.

Kriging weights differ from target to target, but the estimate can be written the other way
round: as a level plus a sum over stations of a coefficient times the variogram at the
station's distance. The coefficients depend on the stations alone. So each date's system is
solved once, in a grouped function, and every target is then a plain column expression. The
system's size is the number of stations of a date, which the station networks bound.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

from gridrisk.operators.joins import spread_join
from gridrisk.session import written

# Grouped functions of this module are shipped to Python workers by value, so executors
# need NumPy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Targets of a date that one task estimates.
TARGETS_PER_GROUP = 20_000
N_LAGS = 6
MAX_RESIDUAL = 1e-6  # of the largest right-hand side


def linear_variogram_fit(x: np.ndarray, y: np.ndarray, z: np.ndarray, nlags: int = N_LAGS) -> tuple[float, float]:
    """Slope and nugget of a linear semivariogram fitted to one date's stations.

    Pairwise semivariances are averaged in ``nlags`` equal-width distance bins; the
    line ``gamma = slope * h + nugget`` is fitted with a soft-L1 robust loss by
    iteratively reweighted least squares, with both parameters kept non-negative.
    """
    n = len(z)
    if n < 2:
        return (float("nan"), float("nan"))
    iu = np.triu_indices(n, 1)
    d = np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :])[iu]
    g = 0.5 * (z[:, None] - z[None, :])[iu] ** 2
    dmin, dmax = d.min(), d.max()
    dd = (dmax - dmin) / nlags
    lag = np.minimum((d - dmin) // dd, nlags - 1) if dd else np.zeros_like(d)  # the last bin is closed
    lags, sv = [], []
    for k in range(nlags):
        m = lag == k
        if m.any():
            lags.append(d[m].mean())
            sv.append(g[m].mean())
    lags, sv = np.asarray(lags), np.asarray(sv)
    if len(lags) < 2 or np.ptp(lags) == 0:
        return (0.0, float(max(sv.mean() if len(sv) else 0.0, 0.0)))
    A = np.column_stack([lags, np.ones_like(lags)])
    p = np.array([np.ptp(sv) / np.ptp(lags), sv.min()])
    for _ in range(50):
        r = A @ p - sv
        wts = 1.0 / np.sqrt(1.0 + r * r)
        sw = np.sqrt(wts)
        q, *_ = np.linalg.lstsq(A * sw[:, None], sv * sw, rcond=None)
        if q[0] < 0:
            q = np.array([0.0, np.average(sv, weights=wts)])
        if q[1] < 0:
            q = np.array([max(np.sum(wts * lags * sv) / np.sum(wts * lags * lags), 0.0), 0.0])
        if np.allclose(q, p, rtol=1e-10, atol=1e-12):
            p = q
            break
        p = q
    return (float(p[0]), float(p[1]))


def coefficients(sx: np.ndarray, sy: np.ndarray, sz: np.ndarray, slope: float, nugget: float) -> np.ndarray | None:
    """A coefficient per station and the level, or None when the system is singular.

    Stations that all report one value give that value everywhere.
    """
    n = len(sz)
    if np.ptp(sz) == 0:
        return np.append(np.zeros(n), sz[0])
    A = np.ones((n + 1, n + 1))
    A[:n, :n] = slope * np.hypot(sx[:, None] - sx[None, :], sy[:, None] - sy[None, :]) + nugget
    np.fill_diagonal(A, 0.0)
    # Equal rows, as of stations at one place without a nugget, leave the coefficients open.
    if len(np.unique(A, axis=0)) <= n:
        return None
    values = np.append(sz, 0.0)
    try:
        c = np.linalg.solve(A, values)
    except np.linalg.LinAlgError:
        return None
    return c if np.abs(A @ c - values).max() <= MAX_RESIDUAL * np.abs(values).max() else None


def solved(stations: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per group that has a solution: ``key.., slope, nugget, level`` and ``sites`` with ``x, y, c``.

    ``stations`` hold ``key.., lon, lat, z, slope, nugget``.
    """
    key = list(key)
    schema = T.StructType(stations.select(*key).schema.fields)
    for name in ("slope", "nugget", "level"):
        schema = schema.add(name, "double")
    schema = schema.add("sites", T.ArrayType(T.StructType().add("x", "double").add("y", "double").add("c", "double")))

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        x, y, z = (group[c].to_numpy(float) for c in ("lon", "lat", "z"))
        slope, nugget = float(group["slope"].iloc[0]), float(group["nugget"].iloc[0])
        c = coefficients(x, y, z, slope, nugget)
        if c is None:
            return pd.DataFrame({name: pd.Series(dtype="object") for name in schema.names})
        sites = [{"x": a, "y": b, "c": v} for a, b, v in zip(x.tolist(), y.tolist(), c.tolist())]
        return pd.DataFrame([[*group[key].iloc[0], slope, nugget, float(c[-1]), sites]], columns=schema.names)

    return stations.groupBy(*key).applyInPandas(solve, schema)


def kriging_join(
    stations: DataFrame,
    targets: DataFrame,
    key: Sequence[str],
    value: str,
    target_cols: Sequence[str],
    variogram: DataFrame | None = None,
    slope: float = 1.0,
    nugget: float = 0.0,
    per_group: int = TARGETS_PER_GROUP,
) -> DataFrame:
    """Estimate ``value`` at every target of each ``key`` group by ordinary kriging.

    ``stations`` hold ``key.., lon, lat, value`` (complete, deduplicated); ``targets``
    hold ``key.., lon, lat`` and the other ``target_cols``. ``variogram`` (``key.., slope,
    nugget``) gives per-group parameters; otherwise ``slope`` and ``nugget`` are fixed.
    A singular group yields no rows. Output: ``target_cols`` and ``value``. The targets of a
    busy group are spread over several tasks, each with a copy of the solution.
    """
    key = list(key)
    s = stations.select(*key, "lon", "lat", F.col(value).cast("double").alias("z"))
    if variogram is not None:
        s = s.join(variogram.select(*key, "slope", "nugget"), key, "inner")
    else:
        s = s.withColumns({"slope": F.lit(float(slope)), "nugget": F.lit(float(nugget))})
    rows = spread_join(targets, written(solved(s, key), "kriging-solutions"), key, per_task=per_group)

    def share(site: F.Column) -> F.Column:
        away = F.hypot(site["x"] - F.col("lon"), site["y"] - F.col("lat"))
        # At a station itself the variogram is 0, which gives the station's own value.
        return F.when(away == 0, 0.0).otherwise(site["c"] * (F.col("slope") * away + F.col("nugget")))

    estimate = F.aggregate("sites", F.col("level"), lambda total, site: total + share(site))
    return rows.select(*target_cols, estimate.alias(value))


def fit_variograms(stations: DataFrame, key: Sequence[str], value: str, nlags: int = N_LAGS) -> DataFrame:
    """Per group of ``key``: the fitted linear variogram ``slope`` and ``nugget`` and station count."""
    key = list(key)
    schema = T.StructType(
        [f for f in stations.select(*key).schema.fields]
        + [T.StructField("n_stations", T.LongType()), T.StructField("slope", T.DoubleType()),
           T.StructField("nugget", T.DoubleType())]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        slope, nug = linear_variogram_fit(
            pdf["lon"].to_numpy(float), pdf["lat"].to_numpy(float), pdf[value].to_numpy(float), nlags
        )
        row = {k: [pdf[k].iloc[0]] for k in key}
        row.update({"n_stations": [len(pdf)], "slope": [slope], "nugget": [nug]})
        return pd.DataFrame(row)

    return stations.select(*key, "lon", "lat", value).groupBy(*key).applyInPandas(fit, schema)

