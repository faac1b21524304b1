"""Jobs that help decide which prompt, model, set of models or lexicon release to use."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.config import TAGS, collect_bounded
from verdictflow.functions import sql
from verdictflow.functions.replies import verdict_field_list, verdict_field_text
from verdictflow.functions.text import encode_label, strip_ws
from verdictflow.operators import screening as ops
from verdictflow.operators.profiles import current_labels, current_profiles
from verdictflow.operators.replies import with_verdict
from verdictflow.operators.scoring import OVERALL, binary_metrics, compare_screens, f1_score, predicted, truth
from verdictflow.plans.context import Tables
from verdictflow.plans.results import attach_verdicts, results_table
from verdictflow.plans.scoring import valid_label_pairs
from verdictflow.sources.tables import read_table

MAX_POINTS = 3
MIN_PAIRS = 20
TOP_WORDS = 50


def _truths(table: DataFrame) -> list[Column]:
    """The human labels of `table` as y_<tag> and y_overall."""
    return [*[truth(F.col(t)).alias(f"y_{t}") for t in TAGS if t in table.columns], encode_label("Human_flag").alias(f"y_{OVERALL}")]


def compare_prompt_versions(spark: SparkSession, base: str) -> DataFrame:
    """Per model and two prompt versions: both scored on the current profiles that have a reply under both."""
    t = Tables(spark, base)
    newest = (read_table(spark, base, "prompt_trials").groupBy("model_name", "prompt_version", "profile_id")
              .agg(F.max(F.struct("generated_at", "trial_reply_id", "raw_output")).alias("r"))
              .select("model_name", "prompt_version", "profile_id", "r.raw_output"))
    tags = verdict_field_list("_verdict", "tags")
    judged = with_verdict(newest, t.harmony).select(
        "model_name", "profile_id", F.struct(
            F.col("prompt_version").alias("version"), F.col("_verdict").isNull().alias("unparsed"),
            encode_label(verdict_field_text("_verdict", "quality")).alias(OVERALL),
            *[predicted(tags, tag).alias(tag) for tag in TAGS]).alias("v"))
    # A list holds one small struct per prompt version.
    versions = judged.groupBy("model_name", "profile_id").agg(F.collect_list("v").alias("all"))
    pairs = (versions.select("model_name", "profile_id", "all", F.explode("all").alias("old"))
             .select("model_name", "profile_id", "old", F.explode("all").alias("new")).where("old.version < new.version"))
    labels = current_labels(t.profiles)
    truths = labels.select("profile_id", *_truths(labels))
    names = [c.removeprefix("y_") for c in truths.columns if c.startswith("y_")]
    both = pairs.join(truths, "profile_id").select(
        F.col("model_name").alias("Model"), F.col("old.version").alias("version_before"), F.col("new.version").alias("version_after"),
        F.col("old.unparsed").alias("failed_before"), F.col("new.unparsed").alias("failed_after"), *[f"y_{n}" for n in names],
        *[F.col(f"{side}.{n}").alias(f"{side}_{n}") for side in ("old", "new") for n in names])
    changed = F.col("n_fixed") + F.col("n_broken")
    scored = compare_screens(both, ["Model", "version_before", "version_after"], {
        "unparsed_old": F.count_if("failed_before"), "unparsed_new": F.count_if("failed_after")})
    return scored.select(
        "Model", F.col("version_before").alias("old_version"), F.col("version_after").alias("new_version"), "Tag",
        "n_scored", "F1_old", "F1_new", "n_fixed", "n_broken",
        F.when(changed > 0, F.pow(F.col("n_fixed") - F.col("n_broken"), 2) / changed).otherwise(0.0).alias("chi_square"),
        "unparsed_old", "unparsed_new")


def consensus_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per current profile the majority's quality and tags, and the advice that most models gave."""
    t = Tables(spark, base)
    results = results_table(t.profiles, t.replies, t.specs, current=current_labels(t.profiles))
    votes = [F.struct(F.expr(sql.encode(sql.ident(f"{m}_quality"))).alias("bad"),
                      *[F.expr(sql.predicted(sql.ident(f"{m}_tags"), tag, t.aliases)).alias(tag) for tag in TAGS],
                      F.array_distinct(F.transform(F.col(f"`{m}_improvement_points`"), strip_ws)).alias("points")) for m in t.enabled_names]
    none = F.expr(f"cast(array() as array<struct<bad int, {', '.join(f'{tag} int' for tag in TAGS)}, points array<string>>>)")
    voted = results.select("profile_id", (F.array(*votes) if votes else none).alias("votes")).withColumn(
        "votes", F.expr("filter(votes, v -> v.bad in (0, 1))"))
    counted = voted.selectExpr(
        "profile_id", "votes", "size(filter(votes, v -> v.bad = 1)) as n_bad", "size(filter(votes, v -> v.bad = 0)) as n_good",
        "filter(flatten(transform(filter(votes, v -> v.bad = 1), v -> v.points)), p -> p <> '') as points")
    tags = [F.when(F.expr(f"size(filter(votes, v -> v.{tag} = 1)) * 2 > size(votes)"), F.lit(tag)) for tag in TAGS]
    ranked = "array_sort(transform(array_distinct(points), p -> struct(-size(filter(points, q -> q = p)) as often, p as point)))"
    return counted.select(
        "profile_id", "n_bad", "n_good", F.expr("case when n_bad > n_good then 'bad' when n_good > n_bad then 'good' end").alias("quality"),
        F.array_compact(F.array(*tags)).alias("tags"),
        F.expr(f"if(n_bad > n_good, slice({ranked}, 1, {MAX_POINTS}).point, cast(array() as array<string>))").alias("improvement_points"))


def simulate_model_cascade(spark: SparkSession, base: str) -> DataFrame:
    """Per ordered pair of enabled models: the second is asked only where the first did not say good."""
    t = Tables(spark, base)
    results = attach_verdicts(current_labels(t.profiles), t.replies, t.specs, extra=("latency_ms",))
    answers = [F.when(F.col(f"_reply_id{i}").isNotNull(), F.struct(
        F.lit(m).alias("model"), F.expr(sql.encode(sql.ident(f"{m}_quality"))).alias("code"),
        F.coalesce(F.col(f"_latency_ms{i}"), F.lit(0)).cast("long").alias("ms"))) for i, m in enumerate(t.enabled_names)]
    none = F.expr("cast(array() as array<struct<model string, code int, ms bigint>>)")
    replied = results.select(encode_label("Human_flag").alias("y"), (F.array_compact(F.array(*answers)) if answers else none).alias("all"))
    # The outer form, since the plain one also filters on the array's size, below the parsing, and so parses again.
    pairs = (replied.select("y", "all", F.explode_outer("all").alias("a")).select("y", "a", F.explode_outer("all").alias("b"))
             .where("a.model <> b.model").selectExpr("y", "a", "b", "a.code <> 0 as escalated", "if(a.code <> 0, b.code, 0) as verdict"))
    cells = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}
    counts = pairs.groupBy(F.col("a.model").alias("first_model"), F.col("b.model").alias("second_model")).agg(
        F.count("*").alias("n_profiles"), F.count_if("escalated").alias("n_escalated"),
        *[F.expr(f"count_if(y = {y} and verdict = {p})").alias(k) for k, (y, p) in cells.items()],
        f1_score(*[F.expr(f"count_if(y = {y} and b.code = {p})") for y, p in (cells["TP"], cells["FP"], cells["FN"])]).alias("F1_second"),
        F.expr("sum(a.ms + if(escalated, b.ms, 0))").alias("cascade_ms"), F.sum("b.ms").alias("second_ms"))
    return binary_metrics(counts.withColumn("Tag", F.lit(OVERALL))).select(
        "first_model", "second_model", "n_profiles", "n_escalated", "Support", "Precision", "Recall", "F1_Score", "Accuracy",
        "F1_second", "cascade_ms", "second_ms")


def lexicon_release_impact(spark: SparkSession, base: str) -> DataFrame:
    """Per lexicon release and tag: the rule screen before and after it, scored on all current profiles.

    Each version of a rule is matched once per profile, however many releases hold it.
    """
    t = Tables(spark, base)
    changes = sorted(collect_bounded(read_table(spark, base, "rule_changes"), ops.MAX_RULES, "rule_changes"),
                     key=lambda c: (c["release"], c["change_id"]))
    rules = {c["change_id"]: ops.Rule(c["change_id"], c["tag"], c["item"], c["pattern"], c["exempt"], c["ignore_case"]) for c in changes}
    lexicons, held = {}, {}
    for release, group in itertools.groupby(changes, key=lambda c: c["release"]):
        held = {**held, **{c["rule_id"]: c for c in group}}
        lexicons[release] = [rules[c["change_id"]] for c in held.values() if not c["retired"]]
    wanted = [c for c in t.profiles.columns if c in ("profile_id", "updated_at", "about_me", "Human_flag", *TAGS)]
    current = current_profiles(t.profiles.select(*wanted))
    truths = _truths(current)
    names = [tag for tag in TAGS if tag in current.columns]
    hits = ops.with_rule_hits(current, list(rules.values()))

    def screened(side: str, lexicon: list[ops.Rule]) -> list[Column]:
        flags = {tag: ops.tag_flag(lexicon, tag) for tag in TAGS}
        bad = flags[TAGS[0]]
        for tag in TAGS[1:]:
            bad = bad | flags[tag]
        return [*[flags[n].cast("int").alias(f"{side}_{n}") for n in names], bad.cast("int").alias(f"{side}_{OVERALL}")]

    steps = [F.struct(F.lit(after).cast("int").alias("release"), *screened("old", lexicons[before]), *screened("new", lexicons[after]))
             for before, after in itertools.pairwise(lexicons)]
    if not steps:
        return spark.createDataFrame([], "release INT, Tag STRING, n_scored BIGINT, F1_before DOUBLE, F1_after DOUBLE, n_fixed BIGINT, n_broken BIGINT")
    return (compare_screens(hits.select(*truths, F.inline(F.array(*steps))), ["release"])
            .withColumnsRenamed({"F1_old": "F1_before", "F1_new": "F1_after"}))


def words_behind_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per enabled model, the words that stand most often where it raised a false alarm or missed a bad profile."""
    t = Tables(spark, base)
    pairs = valid_label_pairs(spark, base).selectExpr(
        "profile_id", "Model", "if(y_true = 0, 'false_alarm', 'missed') as error", "int(y_true <> y_pred) as wrong")
    texts = current_profiles(t.profiles.select("profile_id", "updated_at", "about_me"))
    lower = F.translate("about_me", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = texts.select("profile_id", F.array_distinct(F.regexp_extract_all(lower, F.lit("[a-z]+"), F.lit(0))).alias("words"))
    shares = pairs.groupBy("Model", "error").agg(F.avg("wrong").alias("e")).where("e > 0 and e < 1")
    counts = (pairs.join(words, "profile_id").select("Model", "error", "wrong", F.explode("words").alias("word"))
              .groupBy("Model", "error", "word").agg(F.count("*").alias("n_pairs"), F.sum("wrong").alias("n_wrong"))
              .where(F.col("n_pairs") >= MIN_PAIRS))
    scored = counts.join(shares, ["Model", "error"]).withColumn(
        "z", F.expr("(n_wrong - n_pairs * e) / sqrt(n_pairs * e * (1 - e))")).where("z > 0")
    order = Window.partitionBy("Model", "error").orderBy(F.desc("z"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_WORDS)
            .select("Model", "error", "rank", "word", "n_pairs", "n_wrong", "z"))
