"""Properties of the row-level training operators: order, splits, SMOTE, ROC, quartiles."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridrisk import jobs
from gridrisk.config import MEASURES
from helpers import assert_same_rows, duck, spark_rows
from gridrisk.sql import reference_sql

COLS = ["region", "row_index", "date", "lon", "lat", "fire"]


def _rows(spark, folder, parts):
    return spark.read.parquet(f"{folder}/samples.parquet").select(*COLS).repartition(parts)


def test_binned_roc_is_close_to_exact(spark, odd):
    exact = {r["region"]: r["auc"] for r in jobs.roc_curve_auc(spark, odd).select("region", "auc").distinct().collect()}
    binned = jobs.roc_curve_auc_binned(spark, odd)
    for r in binned.select("region", "auc").distinct().collect():
        assert abs(r["auc"] - exact[r["region"]]) <= 0.01
    per = dict(binned.groupBy("region").count().collect())
    assert all(v <= 1001 for v in per.values())


def test_approximate_quartiles_are_within_one_percent_rank(spark, small):
    approx = jobs.describe_columns_approx(spark, small)
    exact = duck(small).sql(reference_sql("describe_columns")).fetchall()
    assert_same_rows(spark_rows(approx.select("region", "column_name", "count", "mean", "std", "min", "max")),
                     [(r[0], r[1], r[2], r[3], r[4], r[5], r[9]) for r in exact])
    values = {}
    for r in spark.read.parquet(f"{small}/samples.parquet").collect():
        for m in MEASURES:
            if r[m] is not None:
                values.setdefault((r["region"], m), []).append(r[m])
    for r in approx.collect():
        v = sorted(values.get((r["region"], r["column_name"]), []))
        if not v:
            continue
        n = len(v)
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            ranks = [i for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= 0.01 * n + 1


def test_one_hot_indicators(spark, odd):
    df = jobs.one_hot(spark, odd)
    areas = sorted(r[0] for r in spark.read.parquet(f"{odd}/samples.parquet").select("area").distinct().collect())
    cols = [f"area_{a}" for a in areas]
    assert [c for c in df.columns if c.startswith("area_")] == cols and "area" not in df.columns
    total = df.select(sum(F.col(c) for c in cols).alias("s")).distinct().collect()
    assert [r["s"] for r in total] == [1]
