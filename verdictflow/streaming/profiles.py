"""Streaming jobs over arriving profile versions: rule screening and model judging."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.replies import enable_verdict_parsing, verdict_field_list, verdict_field_text
from verdictflow.operators import screening as S
from verdictflow.operators.replies import with_verdict
from verdictflow.plans.context import Tables
from verdictflow.session import job_dir
from verdictflow.streaming.common import run_to_end, stream_table


def _folder(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name) if "://" not in out_dir else f"{out_dir.rstrip('/')}/{name}"


def new_versions(profiles: DataFrame) -> DataFrame:
    """Streaming: each (profile_id, updated_at) version once; repeated rows are dropped.

    The seen keys live in checkpointed state, so a restart neither repeats nor
    drops a version.
    """
    return profiles.dropDuplicates(["profile_id", "updated_at"])


def stream_rule_screen_profiles(spark: SparkSession, base: str, out_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Screen profile versions as they arrive with the rule lexicon; append verdicts to a sink."""
    out_dir = out_dir or job_dir(spark, "stream-screen")
    t = Tables(spark, base)
    rules = S.load_rules(t.screen_rules)
    versions = new_versions(stream_table(spark, base, "profiles", max_files=max_files)
                            .select("profile_id", "updated_at", "about_me"))
    screened = S.rule_screen(versions, rules, keep=["profile_id", "updated_at"])
    sink = _folder(out_dir, "screened")
    run_to_end(screened.writeStream.format("parquet").option("path", sink).outputMode("append"),
               _folder(out_dir, "checkpoint"))
    return spark.read.parquet(sink)


def stream_judge_profiles(spark: SparkSession, base: str, backend=None, out_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Judge arriving profile versions with every enabled model; append raw replies and verdicts.

    Versions are de-duplicated once, in checkpointed state. Each micro-batch
    is then judged model by model and written per model as a committed
    attempt, so a batch delivered again after a restart replaces its earlier
    output instead of adding to it, and a model's replies are never asked for
    twice within a batch.
    """
    from verdictflow.plans.judging import default_backend, generate_replies
    from verdictflow.streaming.common import committed, write_batch

    enable_verdict_parsing(spark)
    out_dir = out_dir or job_dir(spark, "stream-judge")
    t = Tables(spark, base)
    backend = backend or default_backend()
    specs = t.enabled
    harmony = t.harmony
    versions = new_versions(stream_table(spark, base, "profiles", max_files=max_files)
                            .select("profile_id", "updated_at", "about_me"))
    judged_dir = _folder(out_dir, "judged")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for i, spec in enumerate(specs):  # numbered folders, as a name may hold any character
                replies = generate_replies(batch.select("profile_id", "about_me", "updated_at"), spec, backend,
                                           keep=["updated_at"])
                write_batch(_verdict_rows(replies, harmony), _folder(judged_dir, f"model-{i}"), batch_id)
        finally:
            batch.unpersist()

    run_to_end(versions.writeStream.foreachBatch(sink), _folder(out_dir, "checkpoint"))
    parts = [committed(spark, _folder(judged_dir, f"model-{i}")) for i in range(len(specs))]
    parts = [p.drop("batch_id") for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], JUDGED_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


JUDGED_SCHEMA = ("profile_id BIGINT, updated_at TIMESTAMP, model_name STRING, raw_output STRING, parsed BOOLEAN, "
                 "quality STRING, reasoning STRING, tags ARRAY<STRING>, improvement_points ARRAY<STRING>")


def _verdict_rows(replies: DataFrame, harmony: list[str]) -> DataFrame:
    v = with_verdict(replies, harmony)
    return v.select(
        "profile_id", "updated_at", "model_name", "raw_output",
        F.col("_verdict").isNotNull().alias("parsed"),
        verdict_field_text("_verdict", "quality").alias("quality"),
        verdict_field_text("_verdict", "reasoning").alias("reasoning"),
        verdict_field_list("_verdict", "tags").alias("tags"),
        verdict_field_list("_verdict", "improvement_points").alias("improvement_points"),
    )
