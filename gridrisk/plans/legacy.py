"""The earlier regional classifiers: provinces as indicators, products of all inputs.

Each region's scaler and trees are one Spark ML pipeline, saved beside the ordered names of
its inputs. A region's model knows only its own provinces: the indicators of all others are 0
in every row it learns from, and no tree can split there. Scoring loads the models and trains
nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.config import CLAMPED_LEGACY, EXTRA_MEASURES, MEASURES, MODEL_KEYS
from gridrisk.functions.temporal import epoch_seconds
from gridrisk.operators import cleaning, features, sampling, smote
from gridrisk.session import collect_bounded, path_exists, written

INPUTS = MEASURES + EXTRA_MEASURES
POSITIVES = 0.4
INPUTS_SCHEMA = "region string, inputs array<string>"


def base_rows(samples: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Samples with clamped measures, the date in seconds and one indicator per province."""
    rows = cleaning.clamp_negative(samples, CLAMPED_LEGACY).withColumn("date", epoch_seconds(F.col("date")))
    return features.one_hot(rows, "area", vocabulary=areas)


def provinces(samples: DataFrame) -> list[str]:
    """The provinces of the samples, in order."""
    found = samples.select("area").filter(F.col("area").isNotNull()).distinct()
    return sorted(r["area"] for r in collect_bounded(found, 100_000, "provinces"))


def feature_table(samples: DataFrame) -> DataFrame:
    """Complete rows outside the held-out dates, with the products of measures and provinces.

    Provinces are taken before the dates are held out, so every one has its column.
    """
    complete = cleaning.drop_incomplete(samples)
    areas = provinces(complete)
    rows = cleaning.calendar_holdout(base_rows(complete, areas)).drop("row_index")
    return features.pairwise_interactions(rows, INPUTS + [f"area_{a}" for a in areas])


def _with_vector(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the vector of keys, inputs and products of two inputs; a missing value counts as 0."""
    x = {c: "coalesce(double(`{}`), 0D)".format(c.replace("`", "``")) for c in [*MODEL_KEYS, *names]}
    products = [f"{x[a]} * {x[b]}" for a, b in combinations(names, 2)]
    return rows.withColumn("inputs", array_to_vector(F.expr(f"array({', '.join([*x.values(), *products])})")))


def models_path(samples: DataFrame, store: str) -> str:
    """The folder below ``store`` for models of these training rows."""
    rows = cleaning.calendar_holdout(cleaning.drop_incomplete(samples))
    mark = rows.agg(F.count("*"), F.sum(F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)))).first()
    return f"{store}/{hashlib.sha256(repr(tuple(mark)).encode()).hexdigest()[:16]}"


def train(samples: DataFrame, root: str, seed: int = 42) -> None:
    """Train and save one model per region below ``root``.

    Four fifths of the rows train; synthetic positives raise their positives to 40% of
    the negatives.
    """
    spark = samples.sparkSession
    complete = cleaning.calendar_holdout(cleaning.drop_incomplete(samples))
    areas = provinces(complete)
    names = INPUTS + [f"area_{a}" for a in areas]
    rows = written(base_rows(complete, areas).select("region", "fire", *MODEL_KEYS, *names), "legacy-rows")
    part = sampling.train_test_split(rows, ["region"], seed).filter("split = 'train'").drop("split")
    balanced = written(smote.smote(part, MODEL_KEYS + names, ["region"], "fire", ratio=POSITIVES, seed=seed).drop(
        "synthetic"), "legacy-balanced")
    pipeline = Pipeline(stages=[
        StandardScaler(inputCol="inputs", outputCol="scaled", withMean=True),
        GBTClassifier(featuresCol="scaled", labelCol="fire", maxDepth=3, maxIter=50, stepSize=0.1, seed=seed)])
    inputs = region_inputs(complete)
    for region, own in inputs.items():
        vectors = _with_vector(balanced.filter(F.col("region") == region), own).select("fire", "inputs")
        pipeline.fit(written(vectors, "legacy-vectors")).write().overwrite().save(f"{root}/region={region}")
    spark.createDataFrame([*inputs.items()], INPUTS_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{root}/region_inputs")


def region_inputs(samples: DataFrame) -> dict[str, list[str]]:
    """The ordered inputs of each region's model: the measures and an indicator per province of the region."""
    found = samples.groupBy("region").agg(F.array_sort(F.collect_set("area")).alias("areas"))
    return {region: INPUTS + [f"area_{a}" for a in areas]
            for region, areas in sorted(collect_bounded(found, 10_000, "regions"))}


def is_trained(spark: SparkSession, root: str) -> bool:
    """Whether ``train`` has finished below ``root``."""
    return path_exists(spark, f"{root}/region_inputs/_SUCCESS")


def score(samples: DataFrame, root: str) -> DataFrame:
    """Every row unchanged, with ``prediction`` 0 or 1 from its region's saved model.

    It is NULL where a measure is missing or the region has no model. Labels play no part.
    """
    spark = samples.sparkSession
    saved = dict(collect_bounded(spark.read.schema(INPUTS_SCHEMA).json(f"{root}/region_inputs"), 10_000, "regions"))
    areas = sorted({name.removeprefix("area_") for names in saved.values() for name in names[len(INPUTS):]})
    raw = F.struct(*samples.columns).alias("raw")
    complete = F.forall(F.array(*INPUTS), lambda x: x.isNotNull())
    rows = base_rows(samples.select("*", raw, complete.alias("complete")), areas)
    modelled = F.coalesce(F.col("region").isin(list(saved)) & F.col("complete"), F.lit(False))
    out = rows.filter(~modelled).select("raw.*", F.lit(None).cast("int").alias("prediction"))
    for region, names in saved.items():
        mine = _with_vector(rows.filter(modelled & (F.col("region") == region)), names)
        scored = PipelineModel.load(f"{root}/region={region}").transform(mine.select("raw", "inputs"))
        out = out.unionByName(scored.select("raw.*", F.col("prediction").cast("int")))
    return out
