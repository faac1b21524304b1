"""Streaming jobs over the reply log: hourly counts, live scoring and a keyed verdict table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions.replies import enable_verdict_parsing, verdict_field_list, verdict_field_text
from verdictflow.functions.text import encode_label
from verdictflow.operators.profiles import current_labels, tag_present
from verdictflow.operators.replies import with_verdict
from verdictflow.operators.scoring import compare, empty_metrics, long_frame, predicted, truth
from verdictflow.plans.context import Tables
from verdictflow.session import job_dir, run_folder
from verdictflow.streaming.common import committed, last_batch, run_to_end, stream_table, write_batch

def _folder(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name) if "://" not in out_dir else f"{out_dir.rstrip('/')}/{name}"


def hourly_reply_counts(replies: DataFrame) -> DataFrame:
    """Streaming: distinct replies per model and UTC hour of generation (update mode).

    There is no watermark, so a reply counts however late it arrives or is read.
    The price is state that remembers every reply id.
    """
    return replies.select("reply_id", "model_name", "generated_at").dropDuplicates(["reply_id"]).groupBy(F.window("generated_at", "1 hour").alias("w"), "model_name").agg(
        F.count(F.lit(1)).alias("n_replies"))


def stream_hourly_reply_counts(spark: SparkSession, base: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Count replies per model per hour of generation on the reply stream, late rows included.

    Each micro-batch writes the windows it updated; a window's current count
    is the one from the latest batch that touched it.
    """
    out_dir = out_dir or job_dir(spark, "hourly-counts")
    updates = _folder(out_dir, "updates")
    counts = hourly_reply_counts(stream_table(spark, base, "model_replies", max_files=max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("w.start").alias("window_start"), "model_name", "n_replies"),
                    updates, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), _folder(out_dir, "checkpoint"))
    return hourly_counts_result(spark, updates)


def hourly_counts_result(spark: SparkSession, updates: str) -> DataFrame:
    u = committed(spark, updates)
    if u is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, model_name STRING, n_replies BIGINT")
    return u.groupBy("window_start", "model_name").agg(
        F.max_by("n_replies", "batch_id").cast("bigint").alias("n_replies"))


def _latest_struct():
    return F.struct(F.col("generated_at"), F.col("reply_id"), F.col("raw_output"))


def stream_score_replies(spark: SparkSession, base: str, out_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Keep per-model metrics current while replies stream in.

    A streaming aggregate keeps the newest reply per (profile, model) in
    checkpointed state. Each micro-batch parses only the pairs it changed and
    stores what their verdicts say; the metrics are then counted from these small
    rows and the human labels, which are reduced once per run. A later reply for a pair
    replaces the earlier one because the kept value is a max over (generated_at,
    reply_id), which also makes arrival order, batch sizes and re-delivery irrelevant.
    """
    enable_verdict_parsing(spark)
    out_dir = out_dir or job_dir(spark, "live-scores")
    verdicts_dir, metrics_dir = _folder(out_dir, "verdicts"), _folder(out_dir, "metrics")
    t = Tables(spark, base)
    labels_dir = run_folder(spark, "labels", out_dir)
    current_labels(t.profiles).write.parquet(labels_dir)
    labels = spark.read.parquet(labels_dir)
    src = stream_table(spark, base, "model_replies", max_files=max_files).filter(
        F.col("model_name").isin(t.enabled_names))
    state = src.groupBy("profile_id", "model_name").agg(F.max(_latest_struct()).alias("r"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = with_verdict(batch.select("profile_id", "model_name", "r.*"), t.harmony)
        write_batch(parsed.select("profile_id", "model_name", "generated_at", "reply_id", verdict_field_text("_verdict", "quality").alias("quality"),
                                  verdict_field_list("_verdict", "tags").alias("tags")), verdicts_dir, batch_id)
        write_batch(live_metrics(spark, labels, t.enabled_names, verdicts_dir), metrics_dir, batch_id)

    run_to_end(state.writeStream.outputMode("update").foreachBatch(sink), _folder(out_dir, "checkpoint"))
    last = last_batch(spark, metrics_dir)
    if last is None:
        return live_metrics(spark, labels, t.enabled_names, verdicts_dir)
    return committed(spark, metrics_dir).filter(F.col("batch_id") == last).drop("batch_id")


def live_metrics(spark: SparkSession, labels: DataFrame, models: list[str], verdicts_dir: str) -> DataFrame:
    """Metrics of the newest stored verdict per pair against the human labels; a profile without one has no tag predicted."""
    if not models:
        return empty_metrics(spark)
    stored = committed(spark, verdicts_dir)
    if stored is None:
        stored = spark.createDataFrame([], "profile_id BIGINT, model_name STRING, generated_at TIMESTAMP, reply_id BIGINT, quality STRING, tags ARRAY<STRING>")
    newest = stored.groupBy("profile_id", "model_name").agg(F.max(F.struct("generated_at", "reply_id", "quality", "tags")).alias("v"))
    pairs = labels.select("*", F.explode(F.lit(models)).alias("model_name")).join(newest, ["profile_id", "model_name"], "left")
    tags = tag_present(labels)
    return compare(long_frame(pairs, F.col("model_name"), encode_label("Human_flag"), encode_label("v.quality"),
                              {x: truth(F.col(x)) for x in tags}, {x: predicted(F.col("v.tags"), x) for x in tags}))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str, harmony: list[str]) -> None:
    """Upsert one batch of replies into the verdict table kept under out_dir.

    Replies already seen (by reply_id) in earlier committed batches are
    ignored, so a re-delivered batch changes nothing. The new replies are
    reduced per (profile, model) and merged with the previous committed
    version of the table: the newest reply wins and n_replies adds the new
    distinct replies. Each batch writes a new version; its commit record is
    written last, so a stop in between leaves the previous version current.
    """
    seen_dir, table_dir = _folder(out_dir, "seen"), _folder(out_dir, "verdicts")
    # Rows equal in reply_id are whole copies: a distinct keeps one of each.
    b = batch.select("reply_id", "profile_id", "model_name", "generated_at", "raw_output").distinct()
    prev_id = last_batch(spark, table_dir, before=batch_id)
    if prev_id is not None:
        seen = committed(spark, seen_dir).filter(F.col("batch_id") <= prev_id).select("reply_id")
        b = b.join(seen, "reply_id", "left_anti")
    write_batch(b.select("reply_id", "profile_id", "model_name"), seen_dir, batch_id)
    cut = F.col("model_name").isin(harmony) if harmony else F.lit(False)
    fresh = b.withColumn("raw_output", F.when(cut, _cut("raw_output")).otherwise(F.col("raw_output")))
    upd = fresh.groupBy("profile_id", "model_name").agg(
        F.max(_latest_struct()).alias("r_new"), F.count(F.lit(1)).alias("n_new"))
    if prev_id is None:
        merged = upd.select("profile_id", "model_name", F.col("r_new").alias("r"), F.col("n_new").alias("n_replies"))
    else:
        prev = committed(spark, table_dir).filter(F.col("batch_id") == prev_id).drop("batch_id")
        j = prev.join(upd, ["profile_id", "model_name"], "full_outer")
        merged = j.select(
            "profile_id", "model_name",
            F.when(F.col("r").isNull(), F.col("r_new")).when(F.col("r_new").isNull(), F.col("r"))
            .otherwise(F.greatest("r", "r_new")).alias("r"),
            (F.coalesce("n_replies", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("n_replies"),
        )
    write_batch(merged, table_dir, batch_id)


def _cut(col: str):
    from verdictflow.functions.replies import final_channel

    return final_channel(col)


def verdict_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest committed version of the verdict table, with parsed verdict fields."""
    enable_verdict_parsing(spark)
    table_dir = _folder(out_dir, "verdicts")
    last = last_batch(spark, table_dir)
    if last is None:
        return spark.createDataFrame([], "profile_id BIGINT, model_name STRING, reply_id BIGINT, "
                                         "generated_at TIMESTAMP, parsed BOOLEAN, quality STRING, "
                                         "tags ARRAY<STRING>, n_replies BIGINT")
    v = committed(spark, table_dir).filter(F.col("batch_id") == last)
    flat = v.select("profile_id", "model_name", "r.reply_id", "r.generated_at", "r.raw_output", "n_replies")
    parsed = with_verdict(flat, [])  # harmony replies were cut when merged
    return parsed.select(
        "profile_id", "model_name", "reply_id", "generated_at",
        F.col("_verdict").isNotNull().alias("parsed"),
        verdict_field_text("_verdict", "quality").alias("quality"),
        verdict_field_list("_verdict", "tags").alias("tags"),
        F.col("n_replies").cast("bigint").alias("n_replies"),
    )


def merge_replies_into_verdicts(spark: SparkSession, base: str, out_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Stream the reply log into a verdict table keyed by (profile, model), newest reply kept."""
    enable_verdict_parsing(spark)
    out_dir = out_dir or job_dir(spark, "verdicts")
    harmony = Tables(spark, base).harmony
    src = stream_table(spark, base, "model_replies", max_files=max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, out_dir, harmony)

    run_to_end(src.writeStream.foreachBatch(sink), _folder(out_dir, "checkpoint"))
    return verdict_table(spark, out_dir)
