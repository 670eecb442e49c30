"""Grid archive parsing and the forecast table, checked against a plain-Python parser."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridrisk import jobs
from gridrisk.config import MEASURES
from gridrisk.plans import forecast as fc
from helpers import assert_same_rows, spark_rows

NLON, NLAT = 71, 61


def _catalog(folder):
    return pq.read_table(f"{folder}/element_catalog.parquet").to_pylist()


def _counted(folder):
    """(path, element, column_name, issue_date, lead, first_lead, content) of counted files."""
    out = []
    files = pq.read_table(f"{folder}/grid_files.parquet").to_pylist()
    for f in files:
        for c in _catalog(folder):
            head = c["path_template"].split("{yyyyMMdd}")[0].replace("{el}", c["element"])
            m = re.fullmatch(re.escape("/archive/" + head) + r"(\d{8})08\.(\d{3})", f["path"])
            if not m:
                continue
            try:
                issue = dt.datetime.strptime(m.group(1), "%Y%m%d").date()
            except ValueError:
                continue
            lead = int(m.group(2))
            k, r = divmod(lead - c["first_lead"], 24)
            if r == 0 and 0 <= k <= 9:
                out.append((f["path"], c["element"], c["column_name"], issue, lead, c["first_lead"], f["content"]))
    return out


def _cells(content):
    text = content.decode("latin-1")
    body = text.split("\n", 2)[2] if text.count("\n") >= 2 else ""
    toks = [t for t in re.split(r"[\s,]+", body) if t]
    assert len(toks) == NLON * NLAT
    for k, t in enumerate(toks):
        v = float(t)
        yield k // NLON, k % NLON, (None if v != v else v)


def test_scans_match_plain_parser(spark, small):
    want = []
    for path, el, _, issue, lead, _, content in _counted(small):
        want += [(el, issue, lead, iy, ix, v) for iy, ix, v in _cells(content)]
    got = jobs.grid_text_scan(spark, small).unionByName(jobs.grid_wrapped_scan(spark, small))
    assert_same_rows(spark_rows(got), want)


def test_header_numbers_give_the_grid_size(spark, small):
    h = jobs.grid_header_scan(spark, small)
    hv = F.col("header_values")
    bad = h.filter(~F.coalesce((F.get(hv, 12) == 71) & (F.get(hv, 13) == 61), F.lit(False))).count()
    assert h.count() > 0 and bad == 0


def test_crop_keeps_box_cells_per_file(spark, small):
    per_file = jobs.region_crop(spark, small).groupBy("region", "element", "issue_date", "lead_hours").count()
    counts = {r["region"]: set() for r in per_file.collect()}
    for r in per_file.collect():
        counts[r["region"]].add(r["count"])
    assert counts == {"Northeast": {224}, "Southwest": {210}}


def test_forecast_table_matches_plain_pivot(spark, small):
    files = _counted(small)
    latest = max(f[3] for f in files)
    boxes = pq.read_table(f"{small}/region_boxes.parquet").to_pylist()
    wide = {}
    for path, el, col, issue, lead, first, content in files:
        if issue != latest:
            continue
        day = issue + dt.timedelta(days=(lead - first) // 24)
        for iy, ix, v in _cells(content):
            lon, lat = 70.0 + ix, float(iy)
            for b in boxes:
                if b["lon_min"] <= lon <= b["lon_max"] and b["lat_min"] <= lat <= b["lat_max"]:
                    row = wide.setdefault((b["region"], issue, day, iy, ix), {})
                    row[col] = v
    want = [(*k, 70.0 + k[4], float(k[3]), *[row.get(m) for m in MEASURES]) for k, row in wide.items()]
    got = jobs.forecast_table(spark, small)
    assert got.columns == fc.WIDE_COLUMNS
    assert_same_rows(spark_rows(got), want)


def test_malformed_body_fails_naming_the_file(spark, small):
    cat = spark.read.parquet(f"{small}/element_catalog.parquet")
    # A made-up archive file whose body is two values short.
    body = "title\n1 2 3\n" + " ".join(["1.0"] * (NLON * NLAT - 2)) + "\n"
    files = spark.createDataFrame(
        [("/archive/china/ffdi/2020010108.024", dt.datetime(2020, 1, 1), len(body), bytearray(body.encode()))],
        "path string, modification_time timestamp_ntz, length bigint, content binary")
    with pytest.raises(Exception, match="2020010108.024"):
        fc.parsed_cells(files, cat).count()


def test_backfill_resumes_and_reports(spark, odd):
    import tempfile

    files, cat, boxes = jobs._grid_inputs(spark, odd)
    out = tempfile.mkdtemp(prefix="backfill-")
    first = fc.forecast_backfill(spark, files, cat, boxes, out).collect()
    ok = {r["issue_date"] for r in first if r["status"] == "ok"}
    failed = {r["issue_date"]: r["reason"] for r in first if r["status"] == "failed"}
    assert ok
    assert all(reason for reason in failed.values())
    table = fc.read_backfill(spark, out)
    assert {r[0] for r in table.select("issue_date").distinct().collect()} == ok
    rows, _ = fc.forecast_rows(files, cat, boxes)
    assert_same_rows(spark_rows(table), spark_rows(rows))
    # A restart skips finished dates: no new ok record, same table.
    again = fc.forecast_backfill(spark, files, cat, boxes, out).collect()
    assert sum(1 for r in again if r["status"] == "ok") == len(ok)
    assert_same_rows(spark_rows(fc.read_wide(spark, f"{out}/table")), spark_rows(rows))
    # A forced redo of one date replaces only that date's partitions.
    d = sorted(ok)[0]
    fc.forecast_backfill(spark, files, cat, boxes, out, redo=[d])
    assert_same_rows(spark_rows(fc.read_wide(spark, f"{out}/table")), spark_rows(rows))


def test_station_ingest_quarantines_bad_lines(spark):
    import datetime as dt

    from gridrisk.sources import stations as st

    # Made-up station day file: one good line, one short line, one blank line.
    text = "1 120.5 45.5 100 20 10 30 0 5 ///\n2 121.0 46.0 90 21\n\n"
    files = spark.createDataFrame(
        [("/stations/net001/20200101.txt", dt.datetime(2020, 1, 2), len(text), bytearray(text.encode()))],
        "path string, modification_time timestamp_ntz, length bigint, content binary")
    good, bad = st.split_by_field_count(files)
    g = good.collect()
    assert [(r["station_id"], r["ic"], r["year"], r["month"], r["day"]) for r in g] == [(1, None, 2020, 1, 1)]
    assert [(r["line_no"], r["n_fields"]) for r in bad.collect()] == [(2, 5)]
    with pytest.raises(Exception, match="20200101.txt"):
        st.dated_station_rows(files).collect()


def _regional(folder):
    """(region, element, column, issue, day, iy, ix, value) of every cropped cell."""
    boxes = pq.read_table(f"{folder}/region_boxes.parquet").to_pylist()
    out = []
    for path, el, col, issue, lead, first, content in _counted(folder):
        day = issue + dt.timedelta(days=(lead - first) // 24)
        for iy, ix, v in _cells(content):
            for b in boxes:
                if b["lon_min"] <= 70.0 + ix <= b["lon_max"] and b["lat_min"] <= iy <= b["lat_max"]:
                    out.append((b["region"], el, col, issue, day, iy, ix, v))
    return out


def _pivot(cells, names):
    wide = {}
    for region, _, col, issue, day, iy, ix, v in cells:
        if col in names:
            wide.setdefault((region, issue, day, iy, ix), {})[col] = v
    return [(*k, *[row.get(n) for n in names]) for k, row in wide.items()]


def test_stack_align_and_merge_match_plain_parser(spark, small):
    cells = _regional(small)
    got = jobs.stack_leads(spark, small)
    assert_same_rows(spark_rows(got), [(r, el, i, d, iy, ix, v) for r, el, _, i, d, iy, ix, v in cells])
    canada = ["FFMC", "DMC", "DC", "FWI", "ISI", "BUI", "DSR"]
    assert_same_rows(spark_rows(jobs.align_elements(spark, small)), _pivot(cells, canada))
    assert_same_rows(spark_rows(jobs.merge_families(spark, small)), _pivot(cells, MEASURES))


def test_canonical_names_follow_the_catalogue(spark, small):
    names = {c["element"]: c["column_name"] for c in _catalog(small)}
    want = []
    for path, el, _, issue, lead, _, content in _counted(small):
        want += [(names[el], issue, lead, iy, ix, v) for iy, ix, v in _cells(content)]
    assert_same_rows(spark_rows(jobs.canonical_names(spark, small)), want)


def test_failed_redo_leaves_no_rows(spark, odd, tmp_path):
    files, cat, boxes = jobs._grid_inputs(spark, odd)
    out = str(tmp_path / "backfill")
    first = fc.forecast_backfill(spark, files, cat, boxes, out)
    day = first.filter("status = 'ok'").agg({"issue_date": "min"}).first()[0]
    rows = fc.read_backfill(spark, out).filter(fc.F.col("issue_date") == day).count()
    # One element of the archive is taken away, so the repeated date is incomplete.
    fc.forecast_backfill(spark, files.filter("path not like '%/tmin/%'"), cat, boxes, out, redo=[day])
    assert rows > 0 and fc.read_backfill(spark, out).filter(fc.F.col("issue_date") == day).count() == 0
    fc.forecast_backfill(spark, files, cat, boxes, out)
    assert fc.read_backfill(spark, out).filter(fc.F.col("issue_date") == day).count() == rows


def test_malformed_file_fails_only_its_date(spark, small, tmp_path):
    files, cat, boxes = jobs._grid_inputs(spark, small)
    rows, runs = fc.forecast_rows(files, cat, boxes)
    day = runs.filter("status = 'ok'").agg(F.max("issue_date")).first()[0]
    # One file of that date is cut short for the test.
    broken = F.col("path").contains(f"ffdi/{day:%Y%m%d}08.024")
    cut = files.withColumn("content", F.when(broken, F.substring("content", 1, 2000)).otherwise(F.col("content")))
    left, after = fc.forecast_rows(cut, cat, boxes)
    bad = after.filter(F.col("issue_date") == day).first()
    assert bad["status"] == "failed" and f"ffdi/{day:%Y%m%d}08.024" in bad["reason"]
    assert_same_rows(spark_rows(left), spark_rows(rows.filter(F.col("issue_date") != day)))


def test_a_rerun_leaves_no_rows_of_a_removed_region(spark, small, tmp_path, monkeypatch):
    boxes = jobs.read_table(spark, small, "region_boxes").filter("region = 'Southwest'")
    table = jobs.read_table
    jobs_to_check = [(jobs.forecast_backfill, "backfill"), (jobs.forecast_table, "table")]
    first = {name: job(spark, small, str(tmp_path / name)) for job, name in jobs_to_check}
    assert all(len(rows.select("region").distinct().collect()) == 2 for rows in first.values())
    monkeypatch.setattr(jobs, "read_table", lambda s, folder, name: boxes if name == "region_boxes" else table(s, folder, name))
    for job, name in jobs_to_check:
        again, fresh = job(spark, small, str(tmp_path / name)), job(spark, small, str(tmp_path / f"fresh-{name}"))
        assert_same_rows(spark_rows(again), spark_rows(fresh))
        assert [r[0] for r in again.select("region").distinct().collect()] == ["Southwest"]


def test_backfill_rebuilds_dates_whose_files_changed(spark, small, tmp_path):
    files, cat, boxes = jobs._grid_inputs(spark, small)
    out = str(tmp_path / "backfill")
    day = fc.forecast_backfill(spark, files, cat, boxes, out).filter("status = 'ok'").agg(F.max("issue_date")).first()[0]
    # A made-up later delivery of one date.
    again = F.col("path").contains(f"{day:%Y%m%d}08.")
    later = files.withColumn("modification_time", F.when(again, F.col("modification_time") + F.expr("INTERVAL 9 DAYS"))
                             .otherwise(F.col("modification_time")))
    fc.forecast_backfill(spark, later, cat, boxes, out)
    tries = spark.read.parquet(f"{out}/_runs").groupBy("issue_date").count().filter("count > 1").collect()
    assert day in [r["issue_date"] for r in tries]
    assert_same_rows(spark_rows(fc.read_backfill(spark, out)), spark_rows(fc.forecast_rows(files, cat, boxes)[0]))
