"""Ready-to-run jobs over a folder of tables, one function per product.

Each function takes a SparkSession and the folder that holds the Parquet tables
(``grid_files``, ``station_files``, ``fire_points``, ``raster_cells``, ``samples``,
``element_catalog``, ``region_boxes``) and returns a DataFrame. Jobs that write
lasting products take an output folder ``out`` (default: one in the session's
warehouse); work tables go below the shared folder ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.config import MEASURES, SAMPLE_COLUMNS, STATION_FIELDS
from gridrisk.functions.temporal import calendar_parts as calendar_cols
from gridrisk.functions.temporal import epoch_seconds, parse_date_strict
from gridrisk.operators import cleaning, features, kriging, sampling, smote, spatial, stats, verification
from gridrisk.operators.raster import cells_to_raster as pivot_raster
from gridrisk.operators.align import pivot_measures
from gridrisk.operators.grid import with_coordinates
from gridrisk.plans import bundles
from gridrisk.plans import forecast as fc
from gridrisk.plans import legacy
from gridrisk.plans import training as tr
from gridrisk.session import checkpointed, collect_bounded, new_run, read_table, store_path, work_path, written
from gridrisk.sources import grid_archive as ga
from gridrisk.sources import points as pts
from gridrisk.sources import products
from gridrisk.sources import rasters as rs
from gridrisk.sources import stations as st
from gridrisk.streaming import ingest

CELL_OUT = ["element", "issue_date", "lead_hours", "iy", "ix"]


def _grid_inputs(spark: SparkSession, tables: str):
    return (read_table(spark, tables, "grid_files"), read_table(spark, tables, "element_catalog"),
            read_table(spark, tables, "region_boxes"))


# ----------------------------------------------------------------- forecast archive


def forecast_file_select(spark: SparkSession, tables: str) -> DataFrame:
    """Counted grid files with element, issue date, lead and valid day."""
    files, cat, _ = _grid_inputs(spark, tables)
    return ga.counted_files(files.select("path"), cat).select("path", "element", "issue_date", "lead_hours", "time")


def valid_time(spark: SparkSession, tables: str) -> DataFrame:
    """Valid day of every counted grid file."""
    return forecast_file_select(spark, tables).select("path", "issue_date", "lead_hours", "time")


def forecast_run_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per issue date and catalogue element: files found, missing leads and late files.

    Found files are gathered per issue date (at most elements x leads each); the
    catalogue (a small, fixed table) is expanded per date from a literal array, so no
    join of dates against elements is needed.
    """
    files, cat, _ = _grid_inputs(spark, tables)
    counted = ga.counted_files(files.select("path", "modification_time"), cat)
    # Late: delivered after 23:59:59 of the day after the issue date.
    deadline = F.date_add("issue_date", 1).cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    late = F.col("modification_time") > deadline
    per_date = counted.groupBy("issue_date").agg(
        F.collect_list(F.struct("element", "lead_hours", late.alias("late"))).alias("found")
    )
    elems = collect_bounded(cat.select("element", "first_lead"), 10_000, "element catalogue")
    catalogue = F.array(*[F.struct(F.lit(r["element"]).alias("element"), F.lit(r["first_lead"]).alias("first_lead"))
                          for r in sorted(elems, key=lambda r: r["element"])])
    x = per_date.select("issue_date", "found", F.explode(catalogue).alias("e"))
    mine = F.filter("found", lambda f: f["element"] == F.col("e")["element"])
    expected = F.transform(F.sequence(F.lit(0), F.lit(fc.HORIZON_DAYS - 1)),
                           lambda k: F.col("e")["first_lead"] + k * 24)
    have = F.transform(mine, lambda f: f["lead_hours"])
    return x.select(
        "issue_date",
        F.col("e")["element"].alias("element"),
        F.lit(fc.HORIZON_DAYS).alias("expected"),
        F.size(mine).cast("int").alias("found"),
        F.array_sort(F.array_except(expected, have)).alias("missing_leads"),
        F.size(F.filter(mine, lambda f: f["late"])).cast("int").alias("late"),
    )


def grid_file_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every archive file; non-ok files are also written to a quarantine table."""
    files, cat, _ = _grid_inputs(spark, tables)
    status = checkpointed(ga.file_status(files, cat))
    status.filter(F.col("status") != "ok").write.mode("overwrite").parquet(work_path(spark, "grid_quarantine"))
    return status


def grid_text_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of every counted row-per-line grid file."""
    files, cat, _ = _grid_inputs(spark, tables)
    return fc.parsed_cells(files, cat, wrapped=False).select(*CELL_OUT, "value")


def grid_wrapped_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Cells of every counted wrapped-layout grid file, NaN positions kept as NULL."""
    files, cat, _ = _grid_inputs(spark, tables)
    return fc.parsed_cells(files, cat, wrapped=True).select(*CELL_OUT, "value")


def grid_header_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Title bytes, header line and header numbers of every counted grid file."""
    files, cat, _ = _grid_inputs(spark, tables)
    counted = ga.counted_files(files.select("path", "content"), cat)
    h = ga.header_lines(F.col("content"))
    return counted.select("path", h["title"].alias("title"), h["header"].alias("header"),
                          h["header_values"].alias("header_values"))


def grid_to_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Every parsed cell with its longitude and latitude."""
    files, cat, _ = _grid_inputs(spark, tables)
    cells = with_coordinates(fc.parsed_cells(files, cat))
    return cells.select(*CELL_OUT, "lon", "lat", "value")


def region_crop(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed cells inside each region box, tagged with the region."""
    files, cat, boxes = _grid_inputs(spark, tables)
    return fc.regional_cells(files, cat, boxes).select("region", *CELL_OUT, "lon", "lat", "value")


def canonical_names(spark: SparkSession, tables: str) -> DataFrame:
    """Parsed cells with file element names replaced by training measure names."""
    files, cat, _ = _grid_inputs(spark, tables)
    cells = fc.parsed_cells(files, cat)
    return cells.select(F.col("column_name").alias("measure"), "issue_date", "lead_hours", "iy", "ix", "value")


def stack_leads(spark: SparkSession, tables: str) -> DataFrame:
    """Cropped cells of every counted file stacked over the horizon, with the valid day."""
    files, cat, boxes = _grid_inputs(spark, tables)
    return fc.regional_cells(files, cat, boxes).select("region", "element", "issue_date", "time", "iy", "ix", "value")


def align_elements(spark: SparkSession, tables: str, family: str = "canada") -> DataFrame:
    """Full outer alignment of one family's elements: one measure column per element."""
    files, cat, boxes = _grid_inputs(spark, tables)
    names = [r["column_name"] for r in sorted(
        collect_bounded(cat.filter(F.col("family") == family).select("column_name", "train_position"),
                        10_000, "family elements"), key=lambda r: r["train_position"])]
    cells = fc.regional_cells(files, cat, boxes, families=[family])
    return pivot_measures(cells, names, fc.CELL_KEY, name_col="column_name")


def merge_families(spark: SparkSession, tables: str) -> DataFrame:
    """All four families merged into the wide regional table for every issue date.

    The full outer join of the family tables is computed as one conditional
    aggregation over all families' cells (one shuffle), which has the same rows.
    """
    files, cat, boxes = _grid_inputs(spark, tables)
    cells = fc.regional_cells(files, cat, boxes)
    return pivot_measures(cells, MEASURES, fc.CELL_KEY, name_col="column_name")


def forecast_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The wide table of the latest forecast run, written partitioned and read back."""
    files, cat, boxes = _grid_inputs(spark, tables)
    day = fc.complete_run(files, cat)
    out = out or store_path(spark, "forecast_table", tables)
    rows = written(fc.forecast_table(files, cat, boxes, day), "run")
    fc.write_wide(rows, f"{out}/table")
    fc.record_run(rows, day, out)
    return fc.read_backfill(spark, out).filter(F.col("issue_date") == F.lit(day))


def forecast_backfill(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The wide table of every issue date; a rerun builds only dates whose files changed."""
    files, cat, boxes = _grid_inputs(spark, tables)
    out = out or store_path(spark, "forecast_backfill", tables)
    runs = fc.forecast_backfill(spark, files, cat, boxes, out)
    return fc.read_backfill(spark, out, runs)


def backfill_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Wide rows of every complete, well-formed issue date (not written)."""
    files, cat, boxes = _grid_inputs(spark, tables)
    rows, _ = fc.forecast_rows(files, cat, boxes)
    return rows


def forecast_measure_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Cells, missing values, mean, min and max of each measure per region, issue date and day."""
    rows = backfill_rows(spark, tables)
    long = stats.unpivot(rows.select("region", "issue_date", "time", *MEASURES),
                         ["region", "issue_date", "time"], MEASURES).withColumnRenamed("column_name", "measure")
    return long.groupBy("region", "issue_date", "time", "measure").agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"),
    )


def calendar_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast rows with the valid day replaced by date, year, month and day."""
    rows = backfill_rows(spark, tables)
    parts = calendar_cols(F.col("time"))
    return rows.select("region", "issue_date", "iy", "ix", F.col("time").alias("date"),
                       parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"))


def cells_to_raster(spark: SparkSession, tables: str, measure: str = "FFDI") -> DataFrame:
    """FFDI of every region, issue date and valid day as a lat x lon matrix, row per lat."""
    return pivot_raster(backfill_rows(spark, tables), products.RASTER_GROUP, measure)


def csv_sink(spark: SparkSession, tables: str) -> DataFrame:
    """The wide forecast rows written as region/issue-date partitioned CSV and read back."""
    rows = backfill_rows(spark, tables)
    out = work_path(spark, "forecast_csv")
    products.write_forecast_csv(rows, out)
    return products.read_forecast_csv(spark, out, fc.WIDE_SCHEMA)


def raster_sink(spark: SparkSession, tables: str, measure: str = "FFDI") -> DataFrame:
    """FFDI rasters written as Parquet partitioned by region, issue date and day, read back."""
    rows = backfill_rows(spark, tables)
    out = work_path(spark, "forecast_rasters")
    products.write_rasters(rows, measure, out)
    return products.read_rasters(spark, out)


# ----------------------------------------------------------------- stations


def _stations(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "station_files")


def dated_text_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every dated station file as typed rows with year, month and day from its name."""
    return st.dated_station_rows(_stations(spark, tables))


def station_text_scan(spark: SparkSession, tables: str, day: str | None = None) -> DataFrame:
    """The station files of one day (default: the earliest), found at any depth."""
    return st.station_day_rows(_stations(spark, tables), day)


def station_archive_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed station table of the whole archive; lines of the wrong width are quarantined."""
    good, bad = st.split_by_field_count(_stations(spark, tables))
    out = work_path(spark, "station_archive")
    good.select(*st.STATION_COLUMNS).write.mode("overwrite").partitionBy("year").parquet(f"{out}/stations")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/stations").select(*st.STATION_COLUMNS)


STATION_GROUP_COLS = ["path", "line_no", "station_id", "lon", "lat", "TEM_Max", "year", "month", "day"]


def dedup_keep_first(spark: SparkSession, tables: str) -> DataFrame:
    """The first station row (smallest path, then line) per date and station coordinate."""
    rows = st.dated_station_rows(_stations(spark, tables)).select(*STATION_GROUP_COLS)
    return spatial.dedup_keep_first(rows, ["year", "month", "day", "lon", "lat"], ["path", "line_no"])


def complete_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Station rows of the dates where no row lacks a coordinate or TEM_Max."""
    rows = st.dated_station_rows(_stations(spark, tables)).select(*STATION_GROUP_COLS)
    return spatial.complete_groups(rows, ["year", "month", "day"], ["lon", "lat", "TEM_Max"])


TARGET_COLS = ["date", "lon", "lat", "year", "month", "day", "area"]


def distinct_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct kriging targets of the labelled samples."""
    return spatial.distinct_targets(read_table(spark, tables, "samples"), TARGET_COLS)


def _kriging_inputs(spark: SparkSession, tables: str, measure: str):
    rows = st.dated_station_rows(_stations(spark, tables))
    rows = rows.withColumn("kdate", F.make_date("year", "month", "day"))
    first = spatial.dedup_keep_first(rows.select("kdate", "path", "line_no", "lon", "lat", measure),
                                     ["kdate", "lon", "lat"], ["path", "line_no"])
    stations = spatial.complete_groups(first, ["kdate"], ["lon", "lat", measure])
    samples = read_table(spark, tables, "samples")
    targets = spatial.distinct_targets(samples, TARGET_COLS).withColumn(
        "kdate", parse_date_strict(F.col("date"), "yyyy-MM-dd"))
    targets = targets.join(stations.select("kdate").distinct(), "kdate", "left_semi")
    return stations, targets


def kriging_join(spark: SparkSession, tables: str, measure: str = "TEM_Max") -> DataFrame:
    """TEM_Max at every training target of each date by ordinary kriging (linear, slope 1)."""
    stations, targets = _kriging_inputs(spark, tables, measure)
    return kriging.kriging_join(stations, targets, ["kdate"], measure, TARGET_COLS)


def kriging_variogram_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fitted linear variogram slope and nugget per date and station measure."""
    rows = st.dated_station_rows(_stations(spark, tables)).withColumn("kdate", F.make_date("year", "month", "day"))
    measures = [f for f in STATION_FIELDS if f not in ("station_id", "lon", "lat", "altitude")]
    long = rows.unpivot(["kdate", "path", "line_no", "lon", "lat"], measures, "measure", "value")
    first = spatial.dedup_keep_first(long, ["kdate", "measure", "lon", "lat"], ["path", "line_no"])
    complete = spatial.complete_groups(first, ["kdate", "measure"], ["lon", "lat", "value"])
    fit = kriging.fit_variograms(complete, ["kdate", "measure"], "value")
    return fit.withColumnRenamed("kdate", "date")


def station_kriging(spark: SparkSession, tables: str) -> DataFrame:
    """Every station measure kriged to the training targets with a variogram fitted per date."""
    measures = [f for f in STATION_FIELDS if f not in ("station_id", "lon", "lat", "altitude")]
    rows = st.dated_station_rows(_stations(spark, tables)).withColumn("kdate", F.make_date("year", "month", "day"))
    long = rows.unpivot(["kdate", "path", "line_no", "lon", "lat"], measures, "measure", "value")
    first = spatial.dedup_keep_first(long, ["kdate", "measure", "lon", "lat"], ["path", "line_no"])
    stations = spatial.complete_groups(first, ["kdate", "measure"], ["lon", "lat", "value"])
    vario = kriging.fit_variograms(stations, ["kdate", "measure"], "value")
    samples = read_table(spark, tables, "samples")
    targets = spatial.distinct_targets(samples, TARGET_COLS).withColumn(
        "kdate", parse_date_strict(F.col("date"), "yyyy-MM-dd"))
    groups = stations.select(F.col("kdate").alias("_gd"), F.col("measure").alias("_gm")).distinct()
    targets = targets.join(groups, targets["kdate"] == groups["_gd"], "inner").drop("_gd").withColumnRenamed(
        "_gm", "measure")
    return kriging.kriging_join(stations, targets, ["kdate", "measure"], "value", TARGET_COLS + ["measure"],
                                variogram=vario)


# ----------------------------------------------------------------- fire points and rasters


def coerce_types(spark: SparkSession, tables: str) -> DataFrame:
    """Fire points with typed time and coordinates; bad text becomes NULL."""
    return pts.coerce_points(read_table(spark, tables, "fire_points"))


def csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Fire points written as a header CSV folder and read back with the explicit schema."""
    points = read_table(spark, tables, "fire_points")
    out = work_path(spark, "fire_points_csv")
    pts.write_text_csv(points.select(*pts.FIRE_POINT_SCHEMA.fieldNames()), out)
    return pts.read_text_csv(spark, out)


def week_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Year, week and covered date interval of every weekly raster file."""
    return rs.raster_files(read_table(spark, tables, "raster_cells")).select(
        "file_path", "year", "week", "start_date", "end_date")


def weekly_raster_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Raster cells with their file's year, week and date interval."""
    cells = read_table(spark, tables, "raster_cells")
    return rs.with_week(cells).select("file_path", "year", "week", "start_date", "end_date", "lat", "lon", "Band1")


def point_week_join(spark: SparkSession, tables: str) -> DataFrame:
    """Fire points matched to the weekly rasters whose week contains their time."""
    points = pts.coerce_points(read_table(spark, tables, "fire_points"))
    j = spatial.point_week_join(points, read_table(spark, tables, "raster_cells"))
    return j.select("point_id", "fire_time", "file_path", "year", "week")


def nearest_cell_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Matched fire points with the value of the nearest cell of their raster."""
    points = pts.coerce_points(read_table(spark, tables, "fire_points"))
    cells = read_table(spark, tables, "raster_cells")
    pairs = spatial.point_week_join(points, cells)
    out = spatial.nearest_cell_sample(pairs, cells)
    return out.select("point_id", "fire_time", "lon", "lat", "file_path", "cell_lat", "cell_lon", "band_value")


def fire_point_raster_sampling(spark: SparkSession, tables: str) -> DataFrame:
    """Every fire point with the nearest-cell value of each raster of its week, written as CSV."""
    points = pts.coerce_points(read_table(spark, tables, "fire_points"))
    points = points.filter(F.col("fire_time").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull())
    cells = read_table(spark, tables, "raster_cells")
    out = spatial.nearest_cell_sample(spatial.point_week_join(points, cells), cells)
    cols = ["point_id", "satellite", "fire_time", "lon", "lat", "confidence", "land_type", "note",
            "file_path", "band_value"]
    path = work_path(spark, "fire_point_samples")
    pts.write_text_csv(out.select(*cols), path)
    return pts.read_text_csv(spark, path, out.select(*cols).schema)


# ----------------------------------------------------------------- training rows


def _samples(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "samples").select(*SAMPLE_COLUMNS)


def clamp_negative(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows with negative precipitation and FFDI set to 0."""
    return cleaning.clamp_negative(_samples(spark, tables))


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows without a missing value in any column."""
    return cleaning.drop_incomplete(_samples(spark, tables))


def sigma_outlier_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows within mean ± 3 sample deviations of their region on every measure."""
    return cleaning.sigma_outlier_filter(_samples(spark, tables))


def calendar_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows outside 2017 and outside April and May."""
    return cleaning.calendar_holdout(_samples(spark, tables))


def feature_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows projected to the model keys, measures and label."""
    return cleaning.feature_projection(_samples(spark, tables))


def epoch_feature(spark: SparkSession, tables: str) -> DataFrame:
    """Each training row's date as epoch seconds at UTC midnight."""
    s = _samples(spark, tables)
    return s.select("region", "row_index", "date", epoch_seconds(F.col("date")).alias("epoch"))


def one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows with the province replaced by one 0/1 column per province."""
    return features.one_hot(_samples(spark, tables), "area")


def standard_scale(spark: SparkSession, tables: str) -> DataFrame:
    """The 23 measures standardised per region (mean, population deviation; 0 counts as 1)."""
    s = _samples(spark, tables)
    scaler = features.fit_standard_scale(s, MEASURES, by=["region"])
    return features.apply_standard_scale(s, scaler, MEASURES, by=["region"]).select(
        "region", "row_index", "date", *MEASURES)


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Per region and measure: count, mean, sample deviation, min, exact quartiles, max."""
    return stats.describe_columns(_samples(spark, tables))


def describe_columns_approx(spark: SparkSession, tables: str) -> DataFrame:
    """As describe_columns with approximate quartiles for very large inputs."""
    return stats.describe_columns(_samples(spark, tables), approx_accuracy=10_000)


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Class counts per region with fixed and balanced weights."""
    return stats.class_weights(_samples(spark, tables))


def biserial_select(spark: SparkSession, tables: str) -> DataFrame:
    """Measures whose |point-biserial r| with the label reaches 0.1, per region."""
    return stats.biserial_select(_samples(spark, tables))


def _ffdi_pred(df: DataFrame) -> DataFrame:
    # A fixed danger threshold on FFDI serves as the classifier being evaluated.
    return df.withColumn("pred", F.when(F.col("FFDI") > 15, 1).otherwise(0))


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 of the FFDI > 15 rule, per region."""
    return stats.confusion_metrics(_ffdi_pred(_samples(spark, tables)), ["region"])


def roc_curve_auc(spark: SparkSession, tables: str) -> DataFrame:
    """ROC points at every distinct FFDI and the trapezoid AUC, per region."""
    return stats.roc_points(_samples(spark, tables), ["region"], "FFDI")


def roc_curve_auc_binned(spark: SparkSession, tables: str) -> DataFrame:
    """ROC curve and AUC per region from at most 1,000 score bins."""
    return stats.roc_points_binned(_samples(spark, tables), ["region"], "FFDI")


def seeded_shuffle(spark: SparkSession, tables: str, seed: int = 0) -> DataFrame:
    """Each region's rows numbered 0..n-1 in a repeatable random order."""
    s = _samples(spark, tables).select("region", "row_index", "date", "lon", "lat", "fire")
    out = sampling.seeded_shuffle(s, ["region"], seed)
    return out.select("region", "pos", "row_index", "date", "lon", "lat", "fire")


def train_test_split(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Each region's rows split 80/20 (test = ceil(0.2 n)) repeatably."""
    s = _samples(spark, tables).select("region", "row_index", "date", "lon", "lat", "fire")
    return sampling.train_test_split(s, ["region"], seed)


def training_features_legacy(spark: SparkSession, tables: str) -> DataFrame:
    """Legacy feature table: clamp (with snow depth), drop gaps, one-hot province, products, holdout."""
    return legacy.feature_table(_samples(spark, tables))


def default_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast rows given the legacy training schema: absent area indicators and Snow_Depth as 0."""
    s = _samples(spark, tables)
    areas = sorted(r[0] for r in collect_bounded(s.select("area").distinct(), 100_000, "area vocabulary"))
    wanted = [f"area_{a}" for a in areas] + ["Snow_Depth"]
    rows = backfill_rows(spark, tables)
    return cleaning.default_columns(rows, wanted)



def training_features(spark: SparkSession, tables: str) -> DataFrame:
    """The 305-column model matrix of every complete training row, with region and label.

    Negative precipitation and FFDI are clamped, rows with a missing value dropped, the
    date becomes epoch seconds, and the measure products are taken from the same row.
    """
    return tr.training_features(_samples(spark, tables))


def pairwise_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Every training row's measures followed by ``feature_0..275``: copies, then products."""
    s = _samples(spark, tables).select("region", "row_index", *MEASURES)
    return features.pairwise_interactions(s, MEASURES)


def smote_oversample(spark: SparkSession, tables: str, approx: bool = False) -> DataFrame:
    """Complete training rows plus synthetic positives up to 30% of negatives, per region."""
    s = cleaning.drop_incomplete(_samples(spark, tables))
    s = s.select("region", "fire", *MEASURES)
    out = smote.smote(s, MEASURES, ["region"], "fire", ratio=0.3, k=5, seed=0, approx=approx)
    return out.select("region", "synthetic", "fire", *MEASURES)


def smote_oversample_approx(spark: SparkSession, tables: str) -> DataFrame:
    """As smote_oversample, with neighbours searched inside random-projection LSH buckets."""
    return smote_oversample(spark, tables, approx=True)


# ----------------------------------------------------------------- models


# Retraining in routine operation. ``tr.FULL_GRID`` is the complete search space.
ROUTINE = tr.TrainConfig.of(tr.ROUTINE_GRID, round_limit=200)


def models_for(spark: SparkSession, tables: str, config: tr.TrainConfig = ROUTINE) -> str:
    """Folder of the regional models of these training rows and settings; trains them if absent.

    They are kept in the session's warehouse, so later sessions only load them.
    """
    store = tr.bundle_root(_samples(spark, tables), store_path(spark, "models", tables), config)
    return tr.ensure_models(spark, _samples(spark, tables), store, config)


def regional_training(spark: SparkSession, tables: str, config: tr.TrainConfig = ROUTINE) -> DataFrame:
    """Train, evaluate and save one classifier per region; metrics per region and split."""
    store = tr.bundle_root(_samples(spark, tables), store_path(spark, "models", tables), config)
    return tr.train_regional_models(_samples(spark, tables), new_run(store), config)


def boosted_train(spark: SparkSession, tables: str) -> DataFrame:
    """A weighted boosted-tree model per region and its AUC on its own training rows."""
    return tr.fit_weighted(_samples(spark, tables))


def early_stopping_curve(spark: SparkSession, tables: str, config: tr.TrainConfig = ROUTINE) -> DataFrame:
    """Train and validation AUC per boosting round per region, up to 50 rounds past the best."""
    data = tr.prepare(tr.raw_rows(_samples(spark, tables)), config, [tr.WITHOUT_VALIDATION])
    return tr.early_stopping(data, {region: tr.Params() for region in data.scalers}, config.round_limit, config.patience)


def model_bundle(spark: SparkSession, tables: str) -> DataFrame:
    """Reload each region's saved bundle and confirm it rescoring its held-out rows."""
    return bundles.check_bundles(spark, models_for(spark, tables))


def batch_score(spark: SparkSession, tables: str) -> DataFrame:
    """Every forecast cell of the archive with its region model's 0/1 fire value."""
    root = models_for(spark, tables)
    scored = bundles.score_forecast(spark, root, backfill_rows(spark, tables))
    return scored.select("region", "issue_date", "time", "iy", "ix", "fire")


def risk_forecast(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Score the latest forecast run with the saved models; publish CSV and fire rasters.

    Only that run is replaced below ``out``. ``_runs`` there lists the regions of each run, so
    that rows of a region no longer forecast are not read again.
    """
    root = models_for(spark, tables)
    files, cat, boxes = _grid_inputs(spark, tables)
    day = fc.complete_run(files, cat)
    scored = written(bundles.score_forecast(spark, root, written(fc.forecast_table(files, cat, boxes, day), "run")), "scores")
    out = out or store_path(spark, "risk_forecast", tables)
    products.write_forecast_csv(scored, f"{out}/csv")
    products.write_rasters(scored, "fire", f"{out}/rasters")
    fc.record_run(scored, day, out)
    back = products.read_forecast_csv(spark, f"{out}/csv", scored.schema).select(*scored.columns)
    return fc.current_rows(back, fc.latest_attempts(spark, out)).filter(F.col("issue_date") == F.lit(day))


def legacy_risk_scoring(spark: SparkSession, tables: str, out: str | None = None, year: int = 2017) -> DataFrame:
    """The held-out year's samples with the 0/1 prediction of the earlier models, also as CSV.

    The CSV lies below ``out`` in one folder per region and day of the run.
    """
    samples = _samples(spark, tables)
    root = legacy.models_path(samples, store_path(spark, "legacy_models", tables))
    if not legacy.is_trained(spark, root):
        legacy.train(samples, root)
    scored = written(legacy.score(samples.filter(F.col("year") == year), root), "legacy-scores")
    products.write_run_csv(scored, out or store_path(spark, "legacy_risk", tables))
    return scored


# ----------------------------------------------------------------- verification


def fire_report_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Every reported fire with the forecast of its cell and day from each run that covers it."""
    return verification.report_forecasts(read_table(spark, tables, "fire_reports"), backfill_rows(spark, tables))


def fire_forecast_verification(spark: SparkSession, tables: str) -> DataFrame:
    """Hits, misses and false alarms of the 0/1 fire forecasts, per region and forecast day."""
    return verification.fire_scores(batch_score(spark, tables), read_table(spark, tables, "fire_reports"))


def weather_forecast_verification(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast errors against station measurements, per region, forecast day and measure."""
    stations = ingest.latest_per_station_day(ingest.station_batch_rows(read_table(spark, tables, "station_days")))
    return verification.weather_errors(stations, backfill_rows(spark, tables))


def forecast_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How far each newly delivered run moved from the run before it, to spot unstable or faulty runs."""
    wide = fc.import_archive(read_table(spark, tables, "grid_deliveries"), read_table(spark, tables, "element_catalog"),
                             read_table(spark, tables, "region_boxes"), work_path(spark, "deliveries"))
    return verification.forecast_changes(wide)


def forecast_training_rows(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Archived forecasts labelled with the reported fires, to retrain models on the data they score.

    Written as one training set per region below ``out``, which must not exist yet.
    """
    rows = verification.labelled_forecasts(backfill_rows(spark, tables), read_table(spark, tables, "fire_reports"))
    out = out or work_path(spark, "forecast-training-rows")
    rows.write.partitionBy("region").parquet(out)
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)
