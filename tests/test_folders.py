"""Reading real folders: encodings of grid files, station files and raster trees."""

from pyspark.sql import functions as F

from gridrisk import jobs
from gridrisk.config import MEASURES
from gridrisk.plans import forecast as fc
from gridrisk.sources import grid_archive, rasters, stations
from helpers import assert_same_rows, spark_rows


def lay_out(rows, root, recode=lambda path, content: content):
    for path, content in rows:
        place = root / path.lstrip("/")
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_bytes(recode(path, bytes(content)))


def test_encodings_change_no_cell(spark, small, tmp_path):
    files, cat, boxes = jobs._grid_inputs(spark, small)
    day = fc.complete_run(files, cat)
    run = files.filter(F.col("path").contains(f"{day:%Y%m%d}08.")).select("path", "content").collect()

    def recode(path, content):
        # Every third file in either byte order, with a title made up for the test.
        text = "\u4e0a\u0a0a title\n" + content.decode("latin-1").split("\n", 1)[1]
        return [content, b"\xff\xfe" + text.encode("utf-16-le"), b"\xfe\xff" + text.encode("utf-16-be")][sum(path.encode()) % 3]

    lay_out(run, tmp_path / "in", recode)
    listing = grid_archive.read_archive(spark, str(tmp_path / "in"))
    assert {r[0] for r in listing.select("path").collect()} == {r["path"] for r in run}
    got = fc.import_archive(listing, cat, boxes, str(tmp_path / "out"))
    assert_same_rows(spark_rows(got), spark_rows(fc.forecast_table(files, cat, boxes, day)))
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 0
    headers = grid_archive.header_lines(F.col("content"))
    assert {r[0] for r in listing.select(F.size(headers["header_values"])).distinct().collect()} == {
        r[0] for r in files.select(F.size(headers["header_values"])).filter(F.col("path").rlike("[0-9]$")).distinct().collect()}


def test_files_cut_short_are_set_aside(spark, small, tmp_path):
    files, cat, boxes = jobs._grid_inputs(spark, small)
    day = fc.complete_run(files, cat)
    run = files.filter(F.col("path").contains(f"{day:%Y%m%d}08.")).select("path", "content").collect()
    broken = next(r["path"] for r in run if "/ffdi/" in r["path"])
    # One UTF-16 file ends in the middle of a character, as if its transfer had stopped.
    lay_out(run, tmp_path / "in", lambda path, content: content if path != broken else
            b"\xff\xfe" + content.decode("latin-1").encode("utf-16-le")[:1001])
    got = fc.import_archive(grid_archive.read_archive(spark, str(tmp_path / "in")), cat, boxes, str(tmp_path / "out"))
    assert [r["path"] for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()] == [broken]
    others = [m for m in MEASURES if m != "FFDI"]
    want = fc.forecast_table(files, cat, boxes, day)
    assert_same_rows(spark_rows(got.select(*fc.CELL_KEY, *others)), spark_rows(want.select(*fc.CELL_KEY, *others)))
    assert got.filter("FFDI is null").count() > want.filter("FFDI is null").count()


def test_station_folder_equals_the_table(spark, small, tmp_path):
    files = spark.read.parquet(f"{small}/station_files.parquet")
    lay_out(files.select("path", "content").collect(), tmp_path)
    columns = [c for c in stations.dated_station_rows(files).columns if c != "path"]
    got = stations.dated_station_rows(stations.read_station_archive(spark, str(tmp_path)))
    assert_same_rows(spark_rows(got.select(*columns)), spark_rows(stations.dated_station_rows(files).select(*columns)))
    day = jobs.station_text_scan(spark, small)
    assert day.count() > 0
    assert_same_rows(spark_rows(stations.station_day_rows(stations.read_station_archive(spark, str(tmp_path))).drop("path")),
                     spark_rows(day.drop("path")))


def test_raster_tree_equals_the_table(spark, small, tmp_path):
    cells = spark.read.parquet(f"{small}/raster_cells.parquet")
    path = cells.select("file_path").distinct().orderBy("file_path").first()[0]
    one = cells.filter(F.col("file_path") == path)
    place = tmp_path / path.lstrip("/")
    place.parent.mkdir(parents=True)
    one.drop("file_path").toPandas().to_parquet(place)
    columns = ["year", "week", "start_date", "end_date", "lat", "lon", "Band1"]
    got = rasters.with_week(rasters.read_raster_tree(spark, str(tmp_path)))
    assert_same_rows(spark_rows(got.select(*columns)), spark_rows(rasters.with_week(one).select(*columns)))
