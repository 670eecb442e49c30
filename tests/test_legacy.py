"""The earlier regional models: scoring the held-out year."""

from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gridrisk import jobs
from gridrisk.config import MODEL_KEYS, SAMPLE_COLUMNS
from gridrisk.operators import cleaning
from gridrisk.plans import legacy


def test_held_out_year_is_scored_without_its_labels(spark, small, tmp_path):
    samples = jobs._samples(spark, small)
    held = samples.filter("year = 2017")
    scored = jobs.legacy_risk_scoring(spark, small, str(tmp_path / "csv"))
    assert scored.columns == SAMPLE_COLUMNS + ["prediction"]
    assert Counter(map(tuple, scored.drop("prediction").collect())) == Counter(map(tuple, held.collect()))
    incomplete = F.exists(F.array(*legacy.INPUTS), lambda x: x.isNull())
    assert scored.filter(F.col("prediction").isNull() != incomplete).count() == 0
    assert spark.read.option("header", True).option("multiLine", True).csv(str(tmp_path / "csv")).count() == held.count()
    # Other labels, and a province that training never saw, made up for the test.
    root = legacy.models_path(samples, jobs.store_path(spark, "legacy_models", small))
    assert legacy.is_trained(spark, root)
    again = legacy.score(held.withColumn("fire", 1 - F.col("fire")), root)
    assert Counter(r["prediction"] for r in again.collect()) == Counter(r["prediction"] for r in scored.collect())
    assert legacy.score(held.withColumn("area", F.lit("elsewhere")), root).count() == held.count()


def test_every_province_has_its_column(spark, small):
    samples = jobs._samples(spark, small)
    # All rows of one province lie in the held-out year, made up for the test.
    moved = samples.withColumn("area", F.when(F.col("year") == 2017, "held out only").otherwise(F.col("area")))
    table = legacy.feature_table(moved)
    assert "area_held out only" in table.columns
    assert table.filter("year = 2017 or month in (4, 5)").count() == 0


def test_a_model_knows_only_the_provinces_of_its_region(spark, small, tmp_path):
    samples = jobs._samples(spark, small)
    jobs.legacy_risk_scoring(spark, small, str(tmp_path / "csv"))
    root = legacy.models_path(samples, jobs.store_path(spark, "legacy_models", small))
    training = cleaning.calendar_holdout(cleaning.drop_incomplete(samples))
    for region in ("Northeast", "Southwest"):
        own = legacy.provinces(training.filter(F.col("region") == region))
        saved = spark.read.schema(legacy.INPUTS_SCHEMA).json(f"{root}/region_inputs").filter(F.col("region") == region).first()
        assert saved["inputs"] == legacy.INPUTS + [f"area_{a}" for a in own]
        n = len(saved["inputs"])
        scaler = PipelineModel.load(f"{root}/region={region}").stages[0]
        assert len(scaler.mean) == len(MODEL_KEYS) + n + n * (n - 1) // 2
