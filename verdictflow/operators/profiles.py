"""Operators over the profile export: current versions, validation, label audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.text import encode_label, is_blank


def current_profiles(profiles: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per profile_id: the version with the latest updated_at.

    Rows equal in (profile_id, updated_at) are copies, so the pick is well
    defined. Profiles are hash-partitioned on profile_id before the
    aggregate, into a count set from the input's size (about 32 MB of text
    per task, at least one task per core, at most the configured shuffle
    width). The texts are small in bytes but costly per row downstream
    (regular expressions, JSON, prompts), so the count is fixed explicitly
    rather than left to adaptive coalescing by bytes, which would squeeze the
    text work into a few tasks. No profile_id is hot in this table (versions
    per profile are few), so nothing is lost by skipping map-side
    pre-aggregation.
    With `with_versions`, n_versions counts the distinct updated_at values.
    """
    cols = profiles.columns
    aggs = [F.max_by(F.struct(*cols), F.col("updated_at")).alias("_row")]
    if with_versions:
        aggs.append(F.count_distinct("updated_at").alias("n_versions"))
    from verdictflow.operators.partitioning import text_partitions

    spread = profiles.repartition(text_partitions(profiles), "profile_id")
    out = spread.groupBy("profile_id").agg(*aggs)
    extra = ["n_versions"] if with_versions else []
    return out.select(*[F.col("_row")[c].alias(c) for c in cols], *extra)


def current_labels(profiles: DataFrame, *more: str) -> DataFrame:
    """`current_profiles` with the human labels and the columns `more` only, so that no text is read or shuffled."""
    wanted = {"profile_id", "updated_at", "Human_flag", *TAGS, *more}
    return current_profiles(profiles.select(*[c for c in profiles.columns if c in wanted]))


def distinct_versions(profiles: DataFrame) -> DataFrame:
    """Collapse repeated rows: one row per (profile_id, updated_at).

    Rows equal in (profile_id, updated_at) are whole copies, so a plain
    distinct (a hash aggregate on the row) keeps exactly one of each.
    """
    return profiles.distinct()


def tag_present(profiles: DataFrame) -> list[str]:
    """The issue-tag truth columns this table actually has, in tag order."""
    return [t for t in TAGS if t in profiles.columns]


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Every distinct profile version with the first failing check, or null when fit.

    Checks in order: 'no_text' (about_me null or only white space),
    'bad_label' (the human verdict does not encode to 0 or 1), 'bad_tag'
    (a tag flag other than 0, 1 or null).
    """
    tags = tag_present(profiles)
    bad_tag = F.lit(False)
    for t in tags:
        bad_tag = bad_tag | (F.col(t).isNotNull() & ~F.col(t).isin(0, 1))
    reason = (
        F.when(is_blank("about_me"), F.lit("no_text"))
        .when(encode_label("Human_flag") == -1, F.lit("bad_label"))
        .when(bad_tag, F.lit("bad_tag"))
    )
    return distinct_versions(profiles).withColumn("reason", reason)


def label_quality_audit(current: DataFrame) -> DataFrame:
    """One row summarising how usable the human labels of current profiles are."""
    tags = tag_present(current)
    code = encode_label("Human_flag")
    any_null = F.lit(False)
    any_bad_value = F.lit(False)
    any_one = F.lit(False)
    for t in tags:
        c = F.col(t)
        any_null = any_null | c.isNull()
        any_bad_value = any_bad_value | (c.isNotNull() & ~c.isin(0, 1))
        any_one = any_one | F.coalesce(c == 1, F.lit(False))
    return current.agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.count_if(code == -1).alias("n_unusable_flag"),
        F.count_if(any_null).alias("n_null_tag"),
        F.count_if(any_bad_value).alias("n_bad_tag_value"),
        F.count_if((code == 0) & any_one).alias("n_good_with_tag"),
        F.count_if((code == 1) & ~any_one).alias("n_bad_without_tag"),
    )


def tag_truth(current: DataFrame) -> DataFrame:
    """One row per (profile, tag): the human flag with null read as 0, other values kept."""
    tags = tag_present(current)
    pairs = F.array(*[
        F.struct(F.lit(t).alias("Tag"), F.coalesce(F.col(t), F.lit(0)).cast("int").alias("truth"))
        for t in tags
    ])
    return current.select("profile_id", F.inline(pairs))


def encode_label_counts(profiles: DataFrame) -> DataFrame:
    """Each distinct Human_flag value (null included) with its code and row count."""
    return (
        profiles.groupBy("Human_flag")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("Human_flag", encode_label("Human_flag").alias("code"), "n_rows")
    )
