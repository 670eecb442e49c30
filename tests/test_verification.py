"""Forecasts compared with reports and station measurements, on made-up rows."""

import datetime as dt
import math

import pytest

from gridrisk import jobs
from gridrisk.config import MEASURES
from gridrisk.plans import forecast as fc
from helpers import spark_rows

ISSUE, DAY = dt.date(2020, 5, 1), dt.date(2020, 5, 3)
NAN = float("nan")


def _wide(spark, cells):
    rows = [("Northeast", issue, DAY, iy, ix, 70.0 + ix, float(iy), *[v] * len(MEASURES)) for issue, iy, ix, v in cells]
    return spark.createDataFrame(rows, fc.WIDE_SCHEMA)


def _reports(spark, rows):
    return spark.createDataFrame(rows, "report_id bigint, fire_time timestamp_ntz, lon double, lat double, burnt_ha double")


def test_verification_jobs_cover_the_archive(spark, small):
    errors = jobs.weather_forecast_verification(spark, small).collect()
    assert errors and all(abs(r["bias"]) <= r["mae"] + 1e-9 <= r["rmse"] + 2e-9 for r in errors)
    assert len(spark_rows(jobs.fire_report_forecasts(spark, small))) > 0


def test_revisions_and_training_rows_of_the_archive(spark, small):
    changes = jobs.forecast_revisions(spark, small).collect()
    assert changes
    for r in changes:
        assert r["previous_issue_date"] < r["issue_date"] <= r["time"] and r["n"] > 0
        assert abs(r["mean_change"]) <= r["mean_abs_change"] + 1e-9 <= r["max_abs_change"] + 2e-9
    rows = jobs.forecast_training_rows(spark, small)
    cells = jobs.backfill_rows(spark, small).select("region", "time", "iy", "ix").distinct().count()
    assert rows.count() == cells == rows.select("region", "date", "lon", "lat").distinct().count()
    assert {r[0] for r in rows.select("fire").distinct().collect()} == {0, 1}
