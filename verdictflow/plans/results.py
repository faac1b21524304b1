"""The wide results table: each current profile with five verdict columns per enabled model.

Plan shape (see ``explain``): the profile export is reduced to current
versions by one aggregate keyed on profile_id; the reply log is filtered to
enabled models (pushed into the Parquet scan) and reduced by one aggregate,
also keyed on profile_id, that keeps each model's newest reply as a struct
``max(generated_at, reply_id, raw_output)``. Both sides are therefore hash
partitioned on profile_id and the left join needs no further exchange.
Parsing runs only on the one kept reply per (profile, model), after the
reduction, never on the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.config import ModelSpec, enabled_models
from verdictflow.functions.replies import (
    final_channel,
    with_parsed_verdicts,
    verdict_field_list,
    verdict_field_text,
)
from verdictflow.operators.profiles import current_profiles



def latest_by_profile(replies: DataFrame, models: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per profile_id with, per model, its newest reply as a struct (null if none)."""
    r = replies.filter(F.col("model_name").isin(models))
    aggs = []
    for i, m in enumerate(models):
        key = F.struct(F.col("generated_at"), F.col("reply_id"), F.col("raw_output"),
                       *[F.col(c) for c in extra])
        aggs.append(F.max(F.when(F.col("model_name") == m, key)).alias(f"_latest{i}"))
    return r.groupBy("profile_id").agg(*aggs)


def attach_verdicts(profiles: DataFrame, replies: DataFrame, specs: list[ModelSpec],
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Append m_raw_output, m_quality, m_reasoning, m_tags, m_improvement_points per enabled model.

    Replies of disabled or unknown models and of unknown profiles are ignored;
    a profile without a reply, or whose reply has no verdict, gets null
    scalars and empty arrays. The row count of `profiles` never changes.
    """
    models = enabled_models(specs)
    if not models:
        return profiles
    names = [m.name for m in models]
    latest = latest_by_profile(replies, names, extra)
    joined = profiles.join(latest, "profile_id", "left")
    raw_cols, extra_cols = [], []
    for i, m in enumerate(models):
        raw = F.col(f"_latest{i}.raw_output")
        if m.is_harmony:
            raw = F.when(F.col(f"_latest{i}").isNotNull(), final_channel(raw))
        raw_cols.append(raw.alias(f"_raw{i}"))
        for c in ("generated_at", "reply_id", *extra):
            extra_cols.append(F.col(f"_latest{i}.{c}").alias(f"_{c}{i}"))
    staged = joined.select(*profiles.columns, *raw_cols, *extra_cols)
    staged = with_parsed_verdicts(staged, [(f"_raw{i}", f"_v{i}") for i in range(len(models))])
    out = [F.col(f"`{c}`") for c in profiles.columns]
    for i, m in enumerate(models):
        v = f"_v{i}"
        out += [
            F.col(f"_raw{i}").alias(f"{m.name}_raw_output"),
            verdict_field_text(v, "quality").alias(f"{m.name}_quality"),
            verdict_field_text(v, "reasoning").alias(f"{m.name}_reasoning"),
            verdict_field_list(v, "tags").alias(f"{m.name}_tags"),
            verdict_field_list(v, "improvement_points").alias(f"{m.name}_improvement_points"),
        ]
    hidden = [F.col(f"_{c}{i}") for i in range(len(models)) for c in ("generated_at", "reply_id", *extra)]
    return staged.select(*out, *hidden)


def results_table(profiles: DataFrame, replies: DataFrame, specs: list[ModelSpec],
                  keep_reply_meta: bool = False, current: DataFrame | None = None) -> DataFrame:
    """Current profiles (or `current`, if the caller has reduced them) with the verdict columns of each enabled model's newest reply.

    With `keep_reply_meta`, hidden columns ``_generated_at<i>`` and
    ``_reply_id<i>`` (model i in enabled order) carry the picked reply's
    identity for slicing by time.
    """
    out = attach_verdicts(current_profiles(profiles) if current is None else current, replies, specs)
    if not keep_reply_meta:
        out = out.drop(*[c for c in out.columns if c.startswith("_generated_at") or c.startswith("_reply_id")])
    return out
