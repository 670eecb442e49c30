"""Physical plans: no Python in the grid pipeline, few shuffles, pruned and filtered scans."""

import datetime as dt
import re

from gridrisk import jobs
from gridrisk.plans import forecast as fc
from gridrisk.sources.grid_archive import within_dates


def _plan(df) -> str:
    """The executed plan; after a run, only the final adaptive plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_forecast_table_plan_has_no_python_and_two_exchanges(spark, small):
    files, cat, boxes = jobs._grid_inputs(spark, small)
    wide = fc.forecast_table(files, cat, boxes)
    wide.collect()
    plan = _plan(wide)
    assert "Python" not in plan and "ArrowEval" not in plan
    # One exchange spreads file rows over the cores, one aligns the elements per cell.
    shuffles = [line for line in plan.splitlines() if re.search(r"\bExchange hashpartitioning", line)]
    assert len(shuffles) <= 2


def test_grid_scan_reads_only_path_and_content(spark, small):
    files, cat, _ = jobs._grid_inputs(spark, small)
    listing = jobs.forecast_file_select(spark, small)
    scans = [line for line in _plan(listing).splitlines() if "grid_files" in line]
    assert scans and all("ReadSchema: struct<path:string>" in line for line in scans)


def test_run_filter_reaches_the_scan(spark, small):
    files, cat, boxes = jobs._grid_inputs(spark, small)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    for last in (dt.date(2023, 9, 1), dt.date(2033, 9, 1)):
        plan = _plan(within_dates(files, cat, dt.date(2023, 9, 1), last))
        assert "PushedFilters: [Or(" in plan and "GreaterThanOrEqual(path,/archive/" in plan
