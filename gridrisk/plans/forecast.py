"""Forecast-archive jobs: parsed cells, regional cells, wide tables and backfill.

Plan of one run (``forecast_table``): a file scan, a narrow parse that slices each body
to the rows the region boxes need, a broadcast crop, and one shuffle that aligns the 23
elements of each cell and valid day. No Python runs in any task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.config import CELL_KEY, DEFAULT_GRID, HORIZON_DAYS, MEASURES, GridSpec
from gridrisk.operators.align import pivot_measures
from gridrisk.operators.grid import box_row_range, crop_to_regions, with_coordinates
from gridrisk.session import collect_bounded, path_exists, spread, written
from gridrisk.sources.grid_archive import (
    ARCHIVE_ROOT,
    counted_files,
    explode_cells,
    fail_on_problem,
    with_values,
    within_dates,
)

WIDE_COLUMNS = CELL_KEY + ["lon", "lat"] + MEASURES

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("time", T.DateType()),
        T.StructField("iy", T.IntegerType()),
        T.StructField("ix", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

_FILE_COLS = ["path", "element", "column_name", "family", "wrapped", "first_lead",
              "issue_date", "lead_hours", "time"]


def parsed_cells(
    files: DataFrame,
    catalog: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    horizon: int = HORIZON_DAYS,
    wrapped: bool | None = None,
    families: Sequence[str] | None = None,
    root: str = ARCHIVE_ROOT,
    rows: tuple[int, int] | None = None,
) -> DataFrame:
    """Every cell of every counted grid file; a malformed file fails the job naming it.

    ``wrapped`` keeps only one layout; ``families`` only some element families.
    """
    counted = counted_files(files.select("path", "content"), catalog, horizon, root)
    if wrapped is not None:
        counted = counted.filter(F.col("wrapped") == F.lit(wrapped))
    if families is not None:
        counted = counted.filter(F.col("family").isin(list(families)))
    parsed = with_values(spread(counted.select(*_FILE_COLS, "content"), "path"), grid)
    return explode_cells(fail_on_problem(parsed), grid, rows)


def regional_cells(
    files: DataFrame,
    catalog: DataFrame,
    boxes: DataFrame,
    grid: GridSpec = DEFAULT_GRID,
    horizon: int = HORIZON_DAYS,
    families: Sequence[str] | None = None,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """Cells of counted files inside each region box, with ``region``, ``lon``, ``lat``.

    Only the grid rows spanned by the boxes are exploded.
    """
    rows = box_row_range(boxes, grid)
    cells = parsed_cells(files, catalog, grid, horizon, families=families, root=root, rows=rows)
    return crop_to_regions(with_coordinates(cells, grid), boxes)


def wide_from_cells(cells: DataFrame, measures: Sequence[str] = MEASURES,
                    grid: GridSpec = DEFAULT_GRID) -> DataFrame:
    """Regional cells to the wide table: one row per cell and valid day, one column per measure."""
    wide = pivot_measures(cells, measures, CELL_KEY, name_col="column_name")
    return with_coordinates(wide, grid).select(*CELL_KEY, "lon", "lat", *measures)


def settings_mark(catalog: DataFrame, boxes: DataFrame, grid: GridSpec, horizon: int) -> str:
    """A text that changes with anything but the files that a wide table depends on."""
    tables = [sorted(map(repr, collect_bounded(t.select(*sorted(t.columns)), 10_000, what)))
              for t, what in ((catalog, "element catalogue"), (boxes, "region boxes"))]
    return repr((tables, grid, horizon))


def run_report(files: DataFrame, catalog: DataFrame, horizon: int = HORIZON_DAYS,
               root: str = ARCHIVE_ROOT, settings: str = "") -> DataFrame:
    """Per issue date with a counted file: ``missing`` elements and a ``listing`` number.

    Reads no contents. ``listing`` changes when a file of the date arrives, leaves or is
    delivered again, and with ``settings``.
    """
    marks = [c for c in ("path", "modification_time", "length") if c in files.columns]
    counted = counted_files(files.select(*marks), catalog, horizon, root)
    per_date = counted.groupBy("issue_date").agg(
        F.collect_set("element").alias("found"),
        F.sum(F.pmod(F.xxhash64(F.lit(settings), *marks), F.lit(1 << 40))).alias("listing"))
    names = sorted(r["element"] for r in collect_bounded(catalog.select("element"), 10_000, "element catalogue"))
    missing = F.array_except(F.array(*map(F.lit, names)), "found")
    return per_date.select("issue_date", F.array_sort(missing).alias("missing"), "listing")


def complete_run(files: DataFrame, catalog: DataFrame, issue_date: dt.date | None = None,
                 horizon: int = HORIZON_DAYS, root: str = ARCHIVE_ROOT) -> dt.date:
    """The given issue date, or the latest one; fails if the run lacks an element."""
    report = run_report(files, catalog, horizon, root)
    if issue_date is not None:
        report = report.filter(F.col("issue_date") == F.lit(issue_date))
    run = report.orderBy(F.desc("issue_date")).first()
    if run is None:
        raise ValueError(f"the archive holds no counted grid file{f' of {issue_date}' if issue_date else ''}")
    if run["missing"]:
        raise ValueError(f"issue date {run['issue_date']}: no counted file for element(s) {', '.join(run['missing'])}")
    return run["issue_date"]


def forecast_table(
    files: DataFrame,
    catalog: DataFrame,
    boxes: DataFrame,
    issue_date: dt.date | None = None,
    grid: GridSpec = DEFAULT_GRID,
    horizon: int = HORIZON_DAYS,
    root: str = ARCHIVE_ROOT,
) -> DataFrame:
    """The wide regional table of one forecast run (default: the latest issue date).

    One row per cropped cell and valid day that has a counted file; measures are NULL
    where a file is missing or a value is NaN. An element with no counted file fails
    naming it; a body of the wrong size fails naming the file.
    """
    issue_date = complete_run(files, catalog, issue_date, horizon, root)
    run = within_dates(files, catalog, issue_date, issue_date, root)
    cells = regional_cells(run, catalog, boxes, grid, horizon, root=root)
    cells = cells.filter(F.col("issue_date") == F.lit(issue_date))
    return wide_from_cells(cells, MEASURES, grid)


def write_wide(wide: DataFrame, path: str) -> None:
    """Write wide rows partitioned by region and issue date, replacing only those partitions.

    Rows are gathered by partition first, so that a partition gets few files.
    """
    (
        wide.select(*WIDE_COLUMNS).hint("rebalance", "region", "issue_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("region", "issue_date")
        .parquet(path)
    )


def read_wide(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide forecast table written by ``write_wide``, in canonical column order."""
    return spark.read.schema(WIDE_SCHEMA).parquet(path).select(*WIDE_COLUMNS)


def import_archive(files: DataFrame, catalog: DataFrame, boxes: DataFrame, out_path: str,
                   grid: GridSpec = DEFAULT_GRID, horizon: int = HORIZON_DAYS, root: str = ARCHIVE_ROOT) -> DataFrame:
    """The wide table of all usable files, written below ``out_path`` and read back.

    Dates lacking files or elements keep the rows they have, with NULL for what is missing.
    Files with a malformed body go to ``out_path/quarantine`` with path and reason; files that
    fit no layout are skipped.
    """
    counted = counted_files(files.select("path", "content"), catalog, horizon, root)
    parsed = written(with_values(spread(counted.select(*_FILE_COLS, "content"), "path"), grid), "parsed-files")
    parsed.filter("problem is not null").select("path", F.col("problem").alias("reason")).write.mode("overwrite").parquet(
        f"{out_path}/quarantine")
    sound = parsed.filter("problem is null").drop("problem", "n_tokens")
    cells = with_coordinates(explode_cells(sound, grid, box_row_range(boxes, grid)), grid)
    write_wide(wide_from_cells(crop_to_regions(cells, boxes), MEASURES, grid), f"{out_path}/table")
    return read_wide(files.sparkSession, f"{out_path}/table")


RUNS_SCHEMA = T.StructType(
    [
        T.StructField("issue_date", T.DateType()),
        T.StructField("listing", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("regions", T.ArrayType(T.StringType())),
        T.StructField("finished_at", T.TimestampType()),
    ]
)


def build_runs(files: DataFrame, catalog: DataFrame, boxes: DataFrame, report: DataFrame,
               grid: GridSpec = DEFAULT_GRID, horizon: int = HORIZON_DAYS,
               root: str = ARCHIVE_ROOT) -> tuple[DataFrame, DataFrame]:
    """Wide rows of the reported issue dates, and what became of each date.

    ``report`` is a written table with the columns of ``run_report``. All its dates are
    parsed in one job. A date lacking an element or with a malformed file has no rows; the
    second result has ``issue_date, listing, status, reason, regions`` with status ``ok`` or
    ``failed`` and the regions that have rows.
    """
    spark = files.sparkSession
    complete = report.filter(F.size("missing") == 0)
    span = complete.agg(F.min("issue_date"), F.max("issue_date")).first()
    missing = F.when(F.size("missing") > 0, F.concat(F.lit("missing element(s): "), F.array_join("missing", ", ")))
    if span[0] is None:
        return spark.createDataFrame([], WIDE_SCHEMA), report.select(
            "issue_date", "listing", F.lit("failed").alias("status"), missing.alias("reason"),
            F.array().cast("array<string>").alias("regions"))
    counted = counted_files(within_dates(files, catalog, *span, root).select("path", "content"), catalog, horizon, root)
    counted = counted.join(complete.select("issue_date"), "issue_date", "left_semi")
    parsed = with_values(spread(counted.select(*_FILE_COLS, "content"), "path"), grid)
    cells = with_coordinates(explode_cells(parsed, grid, box_row_range(boxes, grid)), grid)
    wide = pivot_measures(crop_to_regions(cells, boxes, keep=F.col("iy") < 0), MEASURES, CELL_KEY,
                          name_col="column_name", extra=[F.min("problem").alias("problem")])
    staged = written(with_coordinates(wide, grid).select(*WIDE_COLUMNS, "problem"), "forecast-rows")
    found = staged.groupBy("issue_date").agg(
        F.min(F.when(F.col("iy") < 0, F.col("problem"))).alias("problem"),
        F.array_sort(F.collect_set(F.when(F.col("iy") >= 0, F.col("region")))).alias("regions"))
    reason = F.coalesce(missing, "problem")
    runs = written(report.join(found, "issue_date", "left").select(
        "issue_date", "listing", F.when(reason.isNull(), "ok").otherwise("failed").alias("status"),
        reason.alias("reason"), F.coalesce("regions", F.array().cast("array<string>")).alias("regions")), "forecast-runs")
    sound = runs.filter("status = 'ok'").select("issue_date")
    return staged.filter(F.col("iy") >= 0).join(sound, "issue_date", "left_semi").select(*WIDE_COLUMNS), runs


def forecast_rows(files: DataFrame, catalog: DataFrame, boxes: DataFrame, grid: GridSpec = DEFAULT_GRID,
                  horizon: int = HORIZON_DAYS, root: str = ARCHIVE_ROOT) -> tuple[DataFrame, DataFrame]:
    """``build_runs`` for every issue date of the archive, without keeping a table."""
    report = written(run_report(files, catalog, horizon, root), "run-report")
    return build_runs(files, catalog, boxes, report, grid, horizon, root)


def forecast_backfill(
    spark: SparkSession,
    files: DataFrame,
    catalog: DataFrame,
    boxes: DataFrame,
    out_path: str,
    grid: GridSpec = DEFAULT_GRID,
    horizon: int = HORIZON_DAYS,
    root: str = ARCHIVE_ROOT,
    redo: Sequence[dt.date] = (),
) -> DataFrame:
    """Bring the wide table below ``out_path`` up to date with the archive.

    Dates that were built from the files now in the archive, with the same catalogue, boxes,
    grid and horizon, are skipped; new, changed and failed ones, and those in ``redo``, are
    built in one job that replaces exactly their partitions. Returns the latest attempt at each issue date of the archive, with the
    reason if it failed; read the table with ``read_backfill``.
    """
    runs_path = f"{out_path}/_runs"
    settings = settings_mark(catalog, boxes, grid, horizon)
    report = written(run_report(files, catalog, horizon, root, settings), "run-report")
    pending = report
    if path_exists(spark, runs_path):
        done = latest_attempts(spark, out_path).filter(F.col("status") == "ok")
        if redo:
            done = done.filter(~F.col("issue_date").isin(list(redo)))
        pending = written(report.join(done, ["issue_date", "listing"], "left_anti"), "pending-runs")
    if not pending.isEmpty():
        rows, runs = build_runs(files, catalog, boxes, pending, grid, horizon, root)
        write_wide(rows, f"{out_path}/table")
        record_runs(runs, out_path)
    elif not path_exists(spark, runs_path):
        return spark.createDataFrame([], RUNS_SCHEMA)
    return latest_attempts(spark, out_path).join(report.select("issue_date"), "issue_date", "left_semi")


def record_runs(runs: DataFrame, out_path: str) -> None:
    """Note what became of issue dates, and which regions their rows are in.

    A run replaces the partitions it writes and leaves others in place. The record tells
    readers which partitions belong to the latest run of a date.
    """
    runs.withColumn("finished_at", F.current_timestamp()).select(*RUNS_SCHEMA.names).coalesce(1).write.mode(
        "append").parquet(f"{out_path}/_runs")


def latest_attempts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest attempt at each issue date that was recorded below ``out_path``."""
    runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{out_path}/_runs")
    latest = runs.groupBy("issue_date").agg(F.max_by(F.struct(*runs.columns), "finished_at").alias("run"))
    return latest.select("run.*")


def current_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """The rows (with ``region`` and ``issue_date``) that the recorded ``runs`` wrote."""
    parts = runs.filter(F.col("status") == "ok").select("issue_date", F.explode("regions").alias("region"))
    return rows.join(parts, ["region", "issue_date"], "left_semi").select(*rows.columns)


def read_backfill(spark: SparkSession, out_path: str, runs: DataFrame | None = None) -> DataFrame:
    """The wide rows of a backfill; a date whose latest attempt failed has none.

    ``runs``, a result of ``forecast_backfill``, limits the rows to the dates it lists.
    """
    runs = latest_attempts(spark, out_path) if runs is None else runs
    if not path_exists(spark, f"{out_path}/table"):
        return spark.createDataFrame([], WIDE_SCHEMA)
    return current_rows(read_wide(spark, f"{out_path}/table"), runs)


def record_run(rows: DataFrame, issue_date: dt.date, out_path: str) -> None:
    """Note that ``rows`` are what was written for an issue date below ``out_path``."""
    regions = rows.agg(F.array_sort(F.collect_set("region")).alias("regions"))
    record_runs(regions.select(F.lit(issue_date).alias("issue_date"), F.lit(None).cast("long").alias("listing"),
                               F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"), "regions"), out_path)
