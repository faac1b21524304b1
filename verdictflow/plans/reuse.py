"""Reusing earlier verdicts for texts that are nearly the same as ones already judged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.replies import verdict_field_text
from verdictflow.operators.copies import most_similar
from verdictflow.operators.profiles import current_profiles
from verdictflow.operators.replies import latest_replies, with_verdict
from verdictflow.plans.context import Tables
from verdictflow.session import run_folder

SIMILARITY = 0.9


def reuse_verdicts(spark: SparkSession, base: str, submissions: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """What the models said before about the current profile most similar to each submission (submission_id, about_me).

    One row per submission and enabled model. A verdict is reused if the model's newest reply
    for that profile holds one and judged its current text; only the others need a call.
    """
    t = Tables(spark, base)
    current = current_profiles(t.profiles.select("profile_id", "about_me", "updated_at"))
    folder = run_folder(spark, "reuse")
    new = submissions.select(F.col("submission_id").alias("id"), F.col("about_me").alias("text"))
    most_similar(new, current.select(F.col("profile_id").alias("id"), F.col("about_me").alias("text")), similarity).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    latest = latest_replies(t.replies.where(F.col("model_name").isin(t.enabled_names)))
    # The replies are read where they are, so that their texts are not shuffled once more to meet the profiles.
    read = with_verdict(latest, t.harmony).select("profile_id", "model_name", "generated_at", F.col("_verdict").isNotNull().alias("found"), verdict_field_text("_verdict", "quality").alias("quality"))
    versions = t.profiles.groupBy("profile_id").agg(F.max("updated_at").alias("updated_at"))
    verdicts = read.join(versions, "profile_id").where("generated_at >= updated_at").select(F.col("profile_id").alias("source_id"), "model_name", "found", "quality")
    models = F.lit(t.enabled_names).cast("array<string>")
    pairs = submissions.select("submission_id", F.explode(models).alias("model_name")).join(sources.withColumnRenamed("id", "submission_id"), "submission_id", "left")
    return pairs.join(verdicts, ["source_id", "model_name"], "left").select(
        "submission_id", "model_name", "source_id", "similarity", F.coalesce("found", F.lit(False)).alias("reused"), "quality")
