"""Row cleaning of labelled training rows: clamps, gaps, outliers, holdouts, projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.config import CLAMPED, MEASURES, MODEL_KEYS
from gridrisk.session import bounded


def clamp_negative(df: DataFrame, columns: Sequence[str] = CLAMPED) -> DataFrame:
    """Set negative values of ``columns`` to 0; NULL stays NULL (unlike ``greatest``)."""
    return df.withColumns(
        {c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in columns if c in df.columns}
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``columns`` (default: every column)."""
    cols = list(columns) if columns is not None else df.columns
    return df.na.drop(how="any", subset=cols)


def sigma_outlier_filter(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("region",),
    k: float = 3.0,
) -> DataFrame:
    """Drop rows with any measure strictly outside mean ± k sample deviations of its group.

    Statistics come from one grouped aggregation (map-side partial aggregates), joined
    back to the rows as a size-checked broadcast keyed by group; NULL is never an
    outlier and a measure with fewer than two values flags nothing.
    """
    by = list(by)
    stats = df.groupBy(*by).agg(
        *[F.avg(m).alias(f"_mu_{m}") for m in measures],
        *[F.stddev_samp(m).alias(f"_sd_{m}") for m in measures],
    )
    joined = df.join(bounded(stats, 1_000_000, "group statistics"), by, "left")
    flags = [
        (F.col(m) < F.col(f"_mu_{m}") - k * F.col(f"_sd_{m}"))
        | (F.col(m) > F.col(f"_mu_{m}") + k * F.col(f"_sd_{m}"))
        for m in measures
    ]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.coalesce(f, F.lit(False))
    keep = [c for c in df.columns]
    return joined.filter(~any_flag).select(*keep)


def calendar_holdout(df: DataFrame, years: Sequence[int] = (2017,), months: Sequence[int] = (4, 5)) -> DataFrame:
    """Remove rows of the held-out years and of the held-out months of every year."""
    return df.filter(~F.col("year").isin(list(years)) & ~F.col("month").isin(list(months)))


def feature_projection(
    df: DataFrame,
    keys: Sequence[str] = ("region",) + tuple(MODEL_KEYS),
    measures: Sequence[str] = MEASURES,
    label: str = "fire",
) -> DataFrame:
    """Select the model inputs in stored order plus the label; a missing column fails naming it."""
    wanted = list(keys) + list(measures) + ([label] if label else [])
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df.select(*wanted)


def default_columns(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Add each absent column of ``columns`` as a constant (0 by default)."""
    absent = [c for c in columns if c not in df.columns]
    return df.withColumns({c: F.lit(value).cast("double") for c in absent}) if absent else df
