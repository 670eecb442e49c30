"""Fire points through CSV, and edge cases of coercion and feature selection."""

from pyspark.sql import functions as F
from gridrisk.sources import points


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["", None, " padded ", 'a "quoted" one', "two\nlines", "\\N", "\\", "comma, here", '""', "\t"]
    rows = spark.createDataFrame([(i, t, None if i % 2 else i) for i, t in enumerate(texts)], "id long, note string, n int")
    points.write_text_csv(rows, str(tmp_path / "csv"))
    back = points.read_text_csv(spark, str(tmp_path / "csv"), rows.schema)
    assert sorted(back.collect()) == sorted(rows.collect())


def test_only_exact_times_are_read(spark):
    texts = ["2020-01-31 23:59:59", "2020-01-31 23:59:60", "2020-01-31 23:59:59\n", "2020-02-30 00:00:00", "2020/01/31 10:00:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    read = rows.withColumn("t", points.parse_fire_time(F.col("t"))).orderBy("id").collect()
    assert [r.t is not None for r in read] == [True, False, False, False, False]
