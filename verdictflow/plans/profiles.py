"""Jobs over the profile export: current versions, label checks, validation, prompt sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions import text as text_fns
from verdictflow.functions.sql import DUCKDB_CURRENT, DUCKDB_WS, duckdb_encode
from verdictflow.functions.text import char_length
from verdictflow.operators import profiles as ops
from verdictflow.plans.context import Tables
from verdictflow.session import run_folder
from verdictflow.sources.tables import read_table


def current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One current version per profile (latest updated_at), with its number of versions."""
    t = Tables(spark, base)
    cur = ops.current_profiles(t.profiles, with_versions=True)
    return cur.select("profile_id", "about_me", "Human_flag", "updated_at", "n_versions")


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """How many rows the profile export holds, how many distinct profiles, and its columns."""
    p = read_table(spark, base, "profiles")
    return p.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("profile_id").alias("n_current"),
    ).withColumn("columns", F.array(*[F.lit(c) for c in p.columns]))


def encode_label(spark: SparkSession, base: str) -> DataFrame:
    """Every human verdict value with its numeric class and how many rows hold it."""
    return ops.encode_label_counts(Tables(spark, base).profiles)


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """Each profile row's text as prompts embed it: null becomes the empty string."""
    p = Tables(spark, base).profiles
    return p.select("profile_id", "updated_at", text_fns.normalize_text(F.col("about_me")).alias("text"))


def tag_truth(spark: SparkSession, base: str) -> DataFrame:
    """Per current profile and tag, the human flag with null read as 0."""
    return ops.tag_truth(ops.current_labels(Tables(spark, base).profiles))


def label_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of unusable verdicts, null or out-of-range tag flags and contradicting labels."""
    return ops.label_quality_audit(ops.current_labels(Tables(spark, base).profiles))


def validate_profiles(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct profile rows into fit rows and a quarantine with the first failing reason.

    Writes the fit rows and the quarantined rows to two Parquet tables and
    returns (profile_id, updated_at, reason) for every distinct row.
    """
    checked = ops.validate_profiles(Tables(spark, base).profiles)
    out_dir = run_folder(spark, "validated", out_dir)
    stored = f"{out_dir.rstrip('/')}/checked"
    checked.write.mode("overwrite").parquet(stored)
    table = spark.read.parquet(stored)
    table.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/profiles_valid")
    table.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{out_dir.rstrip('/')}/profiles_quarantine")
    return table.select("profile_id", "updated_at", "reason")


def prompt_size_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per enabled model: prompts to send (current profiles) and their text lengths.

    Every enabled model receives every current profile, so the sizes are
    computed once and attached to the (bounded) list of enabled models.
    """
    t = Tables(spark, base)
    cur = ops.current_profiles(t.profiles.select("profile_id", "about_me", "updated_at"))
    n = char_length(F.col("about_me"))
    sizes = cur.agg(
        F.count(F.lit(1)).alias("n_prompts"),
        F.sum(n).cast("bigint").alias("text_chars"),
        F.max(n).cast("bigint").alias("max_text_chars"),
    )
    names = F.array(*[F.lit(m) for m in t.enabled_names]) if t.enabled_names else F.array().cast("array<string>")
    return sizes.select(F.explode(names).alias("model_name"), "n_prompts",
                        F.coalesce("text_chars", F.lit(0)).cast("bigint").alias("text_chars"),
                        "max_text_chars")


# Reference SQL (DuckDB, tables as views) for the jobs above, used by the tests.

CURRENT_PROFILES_SQL = f"""
SELECT c.profile_id, c.about_me, c.Human_flag, c.updated_at, v.n_versions
FROM {DUCKDB_CURRENT} c
JOIN (SELECT profile_id, count(DISTINCT updated_at) AS n_versions FROM profiles GROUP BY profile_id) v
  USING (profile_id)
"""

DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM profiles) AS n_rows,
       (SELECT count(DISTINCT profile_id) FROM profiles) AS n_current,
       ['profile_id', 'about_me', 'Human_flag', 'personal_information', 'sensitive_information',
        'inappropriate_information', 'poor_grammar', 'locale', 'submitted_at', 'updated_at'] AS columns
"""

ENCODE_LABEL_SQL = f"""
SELECT Human_flag, {duckdb_encode("Human_flag")} AS code, count(*) AS n_rows
FROM profiles GROUP BY Human_flag
"""

NORMALIZE_TEXT_SQL = """
SELECT profile_id, updated_at, coalesce(about_me, '') AS text FROM profiles
"""

TAG_TRUTH_SQL = f"""
SELECT profile_id, Tag, truth FROM (
  SELECT profile_id, 'personal_information' AS Tag, coalesce(personal_information, 0) AS truth FROM {DUCKDB_CURRENT}
  UNION ALL SELECT profile_id, 'sensitive_information', coalesce(sensitive_information, 0) FROM {DUCKDB_CURRENT}
  UNION ALL SELECT profile_id, 'inappropriate_information', coalesce(inappropriate_information, 0) FROM {DUCKDB_CURRENT}
  UNION ALL SELECT profile_id, 'poor_grammar', coalesce(poor_grammar, 0) FROM {DUCKDB_CURRENT})
"""

LABEL_QUALITY_AUDIT_SQL = f"""
WITH c AS (SELECT *, {duckdb_encode("Human_flag")} AS code FROM {DUCKDB_CURRENT})
SELECT count(*) AS n_profiles,
  count(*) FILTER (WHERE code = -1) AS n_unusable_flag,
  count(*) FILTER (WHERE personal_information IS NULL OR sensitive_information IS NULL
                   OR inappropriate_information IS NULL OR poor_grammar IS NULL) AS n_null_tag,
  count(*) FILTER (WHERE personal_information NOT IN (0, 1) OR sensitive_information NOT IN (0, 1)
                   OR inappropriate_information NOT IN (0, 1) OR poor_grammar NOT IN (0, 1)) AS n_bad_tag_value,
  count(*) FILTER (WHERE code = 0 AND (personal_information = 1 OR sensitive_information = 1
                   OR inappropriate_information = 1 OR poor_grammar = 1)) AS n_good_with_tag,
  count(*) FILTER (WHERE code = 1 AND NOT coalesce(personal_information = 1 OR sensitive_information = 1
                   OR inappropriate_information = 1 OR poor_grammar = 1, false)) AS n_bad_without_tag
FROM c
"""

VALIDATE_PROFILES_SQL = f"""
SELECT DISTINCT profile_id, updated_at,
  CASE WHEN about_me IS NULL OR length(trim(about_me, {DUCKDB_WS})) = 0 THEN 'no_text'
       WHEN {duckdb_encode("Human_flag")} = -1 THEN 'bad_label'
       WHEN personal_information NOT IN (0, 1) OR sensitive_information NOT IN (0, 1)
         OR inappropriate_information NOT IN (0, 1) OR poor_grammar NOT IN (0, 1) THEN 'bad_tag'
  END AS reason
FROM profiles
"""

PROMPT_SIZE_BY_MODEL_SQL = f"""
SELECT m.name AS model_name, s.n_prompts, s.text_chars, s.max_text_chars
FROM model_specs m,
  (SELECT count(*) AS n_prompts, coalesce(sum(length(coalesce(about_me, ''))), 0) AS text_chars,
          max(length(coalesce(about_me, ''))) AS max_text_chars FROM {DUCKDB_CURRENT}) s
WHERE coalesce(m.enabled, true)
"""
