"""Jobs that keep personal details from spreading: redacted texts, and replies of deleted profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.config import WHITESPACE
from verdictflow.operators import screening as S
from verdictflow.operators.profiles import current_profiles
from verdictflow.plans.context import Tables
from verdictflow.session import run_folder
from verdictflow.sources.tables import read_table

REVEALING = ("personal_information", "sensitive_information")
# After a full stop, question or exclamation mark before white space, and after a line feed.
SENTENCE_END = rf"(?<=[.!?])(?=[{WHITESPACE}])|(?<=\n)"
REPLY_TABLES = ("model_replies", "prompt_trials")


def redact_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each current profile's text without the sentences that reveal personal or sensitive details.

    A sentence goes if a rule for these tags hits it, taken by itself. What stays is not
    changed, not even its white space. `items` lists what was revealed.
    """
    t = Tables(spark, base)
    rules = [r for r in S.load_rules(t.screen_rules) if r.tag in REVEALING]
    current = current_profiles(t.profiles.select("profile_id", "updated_at", "about_me"))
    none = F.array().cast("array<string>")

    def judged(sentence):
        hits = [F.when(r.hit(sentence), F.lit(r.item)) for r in rules]
        return F.struct(sentence.alias("text"), (F.array_compact(F.array(*hits)) if hits else none).alias("items"))

    sentences = F.filter(F.split("about_me", SENTENCE_END), lambda s: s != "")
    found = current.select("profile_id", F.transform(sentences, judged).alias("found"))
    return found.select(
        "profile_id", F.expr("array_join(filter(found, f -> size(f.items) = 0).text, '')").alias("about_me"),
        F.expr("bigint(coalesce(size(filter(found, f -> size(f.items) > 0)), 0))").alias("n_removed"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten("found.items"))), none).alias("items"))


def purge_deleted_profiles(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the reply tables anew without replies about profiles that no longer exist, and report what went.

    The new tables lie in the run's own folder under `out_dir`, named as before; the given ones stay.
    """
    folder = run_folder(spark, "purged", out_dir)
    known = read_table(spark, base, "profiles").select("profile_id").distinct()
    for name in REPLY_TABLES:
        replies = read_table(spark, base, name)
        # Deleted profiles are few beside the replies, whose texts then need no shuffle.
        counts = replies.groupBy("model_name", "profile_id").agg(F.count("*").alias("n"))
        counts.join(known.withColumn("kept", F.lit(True)), "profile_id", "left").write.parquet(f"{folder}/counts/table_name={name}")
        deleted = spark.read.parquet(f"{folder}/counts/table_name={name}").where("kept is null").select("profile_id").distinct()
        replies.join(deleted, "profile_id", "left_anti").select(*replies.columns).write.parquet(f"{folder}/{name}.parquet")
    gone = F.col("kept").isNull()
    return spark.read.parquet(f"{folder}/counts").groupBy("table_name", "model_name").agg(
        F.sum(F.when(gone, F.col("n")).otherwise(0)).alias("n_removed"), F.sum(F.when(gone, 0).otherwise(F.col("n"))).alias("n_kept"),
        F.count_distinct(F.when(gone, F.col("profile_id"))).alias("n_profiles"))
