"""Turning classifier scores into probabilities, by isotonic regression on rows with known labels."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 1_000  # scores are rounded down to so many steps, which bounds what the regression sorts


def _step(score: str) -> Column:
    return F.floor(F.col(score) * STEPS) / STEPS


def calibration_curves(labelled: DataFrame, tags: list[str]) -> dict[str, tuple[list[float], list[float]]]:
    """For each tag the scores and the probabilities that go with them, both ascending, from rows (Tag, score, label).

    One row with half a label joins each end, so that few rows never make a probability
    certain; a tag without labelled rows gets 0.5 throughout.
    """
    counted = labelled.groupBy("Tag", _step("score").alias("step")).agg(F.avg("label").alias("share"), F.count("*").cast("double").alias("n"))
    ends = labelled.sparkSession.createDataFrame([(tag, end, 0.5, 1.0) for tag in tags for end in (0.0, 1.0)], counted.schema)
    points = counted.union(ends).groupBy("Tag", "step").agg((F.sum(F.expr("share * n")) / F.sum("n")).alias("share"), F.sum("n").alias("n")).persist()
    try:
        curves = {}
        for tag in tags:
            fitted = IsotonicRegression(featuresCol="step", labelCol="share", weightCol="n").fit(points.where(F.col("Tag") == tag))
            curves[tag] = fitted.boundaries.toArray().tolist(), fitted.predictions.toArray().tolist()
        return curves
    finally:
        points.unpersist()


def calibrated(curves: dict[str, tuple[list[float], list[float]]]) -> Column:
    """The probability for the columns `Tag` and `score`: that of the last boundary at or below the score."""
    out = F.lit(None).cast("double")
    for tag, (bounds, shares) in curves.items():
        at = F.greatest(F.size(F.filter(F.lit(bounds), lambda b: b <= _step("score"))), F.lit(1))
        out = F.when(F.col("Tag") == tag, F.element_at(F.lit(shares), at)).otherwise(out)
    return out


def save_curves(spark: SparkSession, curves: dict[str, tuple[list[float], list[float]]], model_dir: str) -> None:
    """Write the curves beside the classifiers in `model_dir`, which must not hold any yet."""
    rows = [(tag, *curve) for tag, curve in curves.items()]
    spark.createDataFrame(rows, "Tag STRING, scores ARRAY<DOUBLE>, probabilities ARRAY<DOUBLE>").coalesce(1).write.parquet(f"{model_dir}/calibration")


def load_curves(spark: SparkSession, model_dir: str) -> dict[str, tuple[list[float], list[float]]]:
    return {r.Tag: (r.scores, r.probabilities) for r in spark.read.parquet(f"{model_dir}/calibration").collect()}
