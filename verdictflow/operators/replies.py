"""Operators over the reply log: dedup, latest reply per pair, typed verdicts, audits.

The reply log is the largest table and is skewed: a canary profile can hold
a tenth of all rows and model shares are uneven. Every reduction here is a
grouped aggregate with map-side partial aggregation (max of a struct, counts),
so a hot key collapses inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.replies import (
    harmony_cut,
    with_parsed_verdict,
    verdict_field_list,
    verdict_field_text,
    verdict_keys,
)
from verdictflow.functions.text import encode_label


def distinct_replies(replies: DataFrame, *cols: str) -> DataFrame:
    """One row per reply_id, with the columns `cols` (reply_id included).

    Rows equal in reply_id are whole copies of one log entry, so a distinct
    over the needed columns is the same as keeping one row per reply_id. It
    plans as a hash aggregate on the columns themselves, deduplicating inside
    each map task before the shuffle, rather than a sort-based aggregate
    carrying text in its buffers.
    """
    cols = cols or tuple(replies.columns)
    if "reply_id" not in cols:
        cols = ("reply_id", *cols)
    return replies.select(*cols).distinct()


def _latest_key(*payload: str):
    """Struct ordered by generated_at, then reply_id, so max() picks the newest reply."""
    return F.struct(F.col("generated_at"), F.col("reply_id"), *[F.col(c) for c in payload])


def latest_replies(replies: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per (profile_id, model_name): the reply with the greatest generated_at,
    ties to the greatest reply_id. Repeated log rows do not change the pick.
    With `with_counts`, n_replies counts the distinct reply_ids of the pair.
    """
    payload = ("run_id", "attempt", "raw_output")
    aggs = [F.max(_latest_key(*payload)).alias("_r")]
    if with_counts:
        aggs.append(F.count_distinct("reply_id").alias("n_replies"))
    out = replies.groupBy("profile_id", "model_name").agg(*aggs)
    cols = ["reply_id", "run_id", "attempt", "generated_at", "raw_output"]
    return out.select(
        "profile_id", "model_name", *[F.col("_r")[c].alias(c) for c in cols],
        *(["n_replies"] if with_counts else []),
    )


def with_verdict(df: DataFrame, harmony_models: list[str], raw_col: str = "raw_output",
                 model_col: str = "model_name") -> DataFrame:
    """Cut harmony replies to their final channel and add the parsed verdict (`_verdict`, internal)."""
    cut = harmony_cut(raw_col, model_col, harmony_models)
    return with_parsed_verdict(df.withColumn(raw_col, cut), raw_col, "_verdict")


def verdict_columns(replies: DataFrame, harmony_models: list[str]) -> DataFrame:
    """One row per distinct reply with its typed verdict.

    raw_output is the reply after the harmony cut (unchanged for other models);
    parsed tells whether a verdict object was found; quality and reasoning are
    text, tags and improvement_points arrays (empty when absent or unparsed).
    """
    base = distinct_replies(replies, "reply_id", "model_name", "raw_output")
    v = with_verdict(base, harmony_models)
    return v.select(
        "reply_id", "model_name", "raw_output",
        F.col("_verdict").isNotNull().alias("parsed"),
        verdict_field_text("_verdict", "quality").alias("quality"),
        verdict_field_text("_verdict", "reasoning").alias("reasoning"),
        verdict_field_list("_verdict", "tags").alias("tags"),
        verdict_field_list("_verdict", "improvement_points").alias("improvement_points"),
    )


def extract_json(replies: DataFrame, harmony_models: list[str]) -> DataFrame:
    """One row per distinct reply: whether a verdict object was recovered and its sorted keys."""
    v = with_verdict(replies.select("reply_id", "model_name", "raw_output"), harmony_models)
    return v.select(
        "reply_id",
        F.col("_verdict").isNotNull().alias("parsed"),
        verdict_keys("_verdict").alias("keys"),
    ).distinct()


def final_channel_replies(replies: DataFrame, harmony_models: list[str]) -> DataFrame:
    """Harmony replies cut to their final channel, one row per distinct reply."""
    from verdictflow.functions.replies import final_channel

    base = distinct_replies(replies.filter(F.col("model_name").isin(harmony_models)),
                            "reply_id", "model_name", "raw_output")
    return base.select("reply_id", "model_name", final_channel("raw_output").alias("final"))


def parse_failure_rates(replies: DataFrame, harmony_models: list[str]) -> DataFrame:
    """Per model: replies, null or empty ones, unparsed ones, parsed ones lacking quality."""
    v = with_verdict(replies.select("reply_id", "model_name", "raw_output"), harmony_models)
    raw = F.col("raw_output")
    flags = v.select(
        "reply_id", "model_name", (raw.isNull() | (raw == "")).alias("empty"), F.col("_verdict").isNotNull().alias("parsed"),
        verdict_field_text("_verdict", "quality").isNull().alias("no_quality")).distinct()
    out = flags.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if("empty").alias("n_null"),
        F.count_if(~F.col("parsed")).alias("n_unparsed"),
        F.count_if(F.col("parsed") & F.col("no_quality")).alias("n_no_quality"),
    )
    return out.withColumn("unparsed_share", F.col("n_unparsed") / F.col("n_replies"))


def unknown_tag_counts(replies: DataFrame, harmony_models: list[str], aliases: list[str]) -> DataFrame:
    """Per model, each tag name outside the four long names, with how many replies hold it."""
    v = with_verdict(replies.select("reply_id", "model_name", "raw_output"), harmony_models)
    names = (
        v.select("reply_id", "model_name", F.explode(verdict_field_list("_verdict", "tags")).alias("tag"))
        .filter(F.col("tag").isNotNull() & ~F.col("tag").isin(*TAGS)).distinct()
    )
    return (
        names.groupBy("model_name", "tag")
        .agg(F.count(F.lit(1)).alias("n_replies"))
        .withColumn("is_alias", F.col("tag").isin(*aliases) if aliases else F.lit(False))
    )


def duplicate_reply_audit(replies: DataFrame) -> DataFrame:
    """Per model: log rows, distinct replies, repeated rows, (profile, run) pairs, extra attempts."""
    per_reply = replies.groupBy("model_name", "reply_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first("profile_id").alias("profile_id"),
        F.first("run_id").alias("run_id"),
    )
    pairs = (
        per_reply.groupBy("model_name", "profile_id", "run_id")
        .agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_replies"))
    )
    return (
        pairs.groupBy("model_name")
        .agg(
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.sum("_replies").cast("bigint").alias("n_distinct"),
            F.count(F.lit(1)).alias("n_pairs"),
        )
        .select(
            "model_name", "n_rows", "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
            "n_pairs",
            (F.col("n_distinct") - F.col("n_pairs")).alias("n_extra_attempts"),
        )
    )


def late_reply_audit(replies: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per model: distinct replies, how many reached the log over an hour late, the largest lag."""
    lag_us = F.unix_micros("logged_at") - F.unix_micros("generated_at")
    d = distinct_replies(replies, "reply_id", "model_name", "generated_at", "logged_at")
    return d.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(lag_us > late_after_s * 1_000_000).alias("n_late"),
        F.floor(F.max(lag_us) / 1_000_000).cast("bigint").alias("max_lag_s"),
    )


def run_throughput(replies: DataFrame) -> DataFrame:
    """Per (run, model): volume, retries, time span, generated tokens and mean latency."""
    d = distinct_replies(replies, "reply_id", "run_id", "model_name", "attempt", "generated_at",
                         "new_tokens", "latency_ms")
    return d.groupBy("run_id", "model_name").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.min("generated_at").alias("first_at"),
        F.max("generated_at").alias("last_at"),
        F.sum("new_tokens").cast("bigint").alias("tokens"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def canary_drift(replies: DataFrame, harmony_models: list[str], share: float = 0.01) -> DataFrame:
    """Per canary profile, model and run: replies and their good / bad / unparsed verdicts.

    Canary profiles hold more than `share` of all distinct replies. The total
    is a scalar subquery evaluated inside the plan, not a driver round trip.
    """
    d = distinct_replies(replies, "reply_id", "profile_id")
    total = d.select(F.count(F.lit(1))).scalar()
    canaries = (
        d.groupBy("profile_id").agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > total * F.lit(share))
        .select("profile_id")
    )
    # At most 1/share profiles can exceed that share of the total, so this side is bounded.
    hot = replies.select("reply_id", "run_id", "model_name", "profile_id", "raw_output").join(
        F.broadcast(canaries), "profile_id", "left_semi")
    v = with_verdict(hot, harmony_models).select(
        "reply_id", "run_id", "model_name", "profile_id",
        encode_label(verdict_field_text("_verdict", "quality")).alias("code")).distinct()
    code = F.col("code")
    return v.groupBy("profile_id", "model_name", "run_id").agg(
        F.count(F.lit(1)).alias("n_replies"),
        F.count_if(code == 1).alias("n_bad"),
        F.count_if(code == 0).alias("n_good"),
        F.count_if(code == -1).alias("n_unparsed"),
    )
