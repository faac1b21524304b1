"""Jobs that score each enabled model's logged verdicts against the human labels.

Every job here takes a SparkSession and the folder holding the tables, and
returns a DataFrame. They share one plan prefix: the wide results table
(current profiles plus each enabled model's newest verdict), reshaped into one
scoring row per (profile, model) with a generator, then one grouped aggregate.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.replies import verdict_field_list, verdict_field_text
from verdictflow.functions.text import char_length
from verdictflow.operators.profiles import current_labels
from verdictflow.operators.scoring import (
    METRIC_COLUMNS,
    OVERALL,
    compare,
    confusion_counts,
    binary_metrics,
    empty_metrics,
    format_ratio,
    results_long,
)
from verdictflow.plans.context import Tables
from verdictflow.plans.results import results_table
from verdictflow.session import run_folder, ship_package
from verdictflow.sources import sinks

LENGTH_BANDS = ((0, 199, "0-199"), (200, 999, "200-999"), (1000, 4999, "1000-4999"), (5000, None, "5000+"))


def results(spark: SparkSession, base: str, keep_reply_meta: bool = False) -> DataFrame:
    """The wide results table (current profiles with each enabled model's newest verdict),
    without storing or exporting it."""
    t = Tables(spark, base)
    return results_table(t.profiles, t.replies, t.specs, keep_reply_meta=keep_reply_meta)


def _long(spark: SparkSession, base: str, aliases: bool = False, keep=(), reply_meta: bool = False):
    t = Tables(spark, base)
    res = results_table(t.profiles, t.replies, t.specs, keep_reply_meta=reply_meta,
                        current=current_labels(t.profiles, *keep))
    extra = None
    if reply_meta:
        extra = {"generated_at": lambda i, m: F.col(f"_generated_at{i}")}
    long = results_long(res, t.enabled_names, aliases=t.aliases if aliases else None,
                        keep=list(keep), extra=extra)
    return t, long


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1, accuracy and confusion counts per enabled model, per tag and overall."""
    _, long = _long(spark, base)
    return empty_metrics(spark) if long is None else compare(long)


def confusion_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """TP, FP, FN and TN per enabled model for each tag and for the overall verdict."""
    _, long = _long(spark, base)
    if long is None:
        return spark.createDataFrame([], "Model STRING, Tag STRING, TP BIGINT, FP BIGINT, FN BIGINT, TN BIGINT")
    return confusion_counts(long).select("Model", "Tag", "TP", "FP", "FN", "TN")


def binary_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    """The four ratios per confusion-count row, zero for an empty denominator."""
    _, long = _long(spark, base)
    if long is None:
        return empty_metrics(spark).select("Model", "Tag", "Precision", "Recall", "F1_Score", "Accuracy")
    return binary_metrics(confusion_counts(long)).select(
        "Model", "Tag", "Precision", "Recall", "F1_Score", "Accuracy")


def per_tag_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Each enabled model scored on each issue tag; unanswered profiles predict no tag."""
    return compare_models(spark, base).filter(F.col("Tag") != OVERALL)


def overall_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Each enabled model's good/bad verdict scored against the human verdict."""
    return compare_models(spark, base).filter(F.col("Tag") == OVERALL)


def alias_aware_scoring(spark: SparkSession, base: str) -> DataFrame:
    """As compare_models, with short tag names mapped to their long names first."""
    _, long = _long(spark, base, aliases=True)
    return empty_metrics(spark) if long is None else compare(long)


def valid_label_pairs(spark: SparkSession, base: str) -> DataFrame:
    """(profile, model) pairs whose human and model verdicts both encode to 0 or 1."""
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "profile_id BIGINT, Model STRING, y_true INT, y_pred INT")
    return _valid_pairs(long)


def _valid_pairs(long: DataFrame) -> DataFrame:
    return (
        long.filter(F.col("y_overall").isin(0, 1) & F.col("p_overall").isin(0, 1))
        .select("profile_id", "Model", F.col("y_overall").alias("y_true"), F.col("p_overall").alias("y_pred"))
    )


def tag_predicted(spark: SparkSession, base: str) -> DataFrame:
    """Per current profile, enabled model and tag: 1 if the verdict names the tag exactly."""
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "profile_id BIGINT, Model STRING, Tag STRING, predicted INT")
    tags = [t for t in TAGS if f"p_{t}" in long.columns]
    rows = F.array(*[F.struct(F.lit(t).alias("Tag"), F.col(f"p_{t}").alias("predicted")) for t in tags])
    return long.select("profile_id", "Model", F.inline(rows))


def metrics_by_locale(spark: SparkSession, base: str) -> DataFrame:
    """compare_models computed separately for each locale value (null is its own group)."""
    _, long = _long(spark, base, keep=["locale"])
    if long is None:
        return empty_metrics(spark, [("locale", "STRING")])
    return compare(long, ["locale", "Model"]).select("Model", "Tag", *METRIC_COLUMNS, "locale")


def length_band(text) -> F.Column:
    n = char_length(text)
    c = None
    for lo, hi, label in LENGTH_BANDS:
        cond = (n >= lo) if hi is None else ((n >= lo) & (n <= hi))
        c = F.when(cond, F.lit(label)) if c is None else c.when(cond, F.lit(label))
    return c


def metrics_by_length_band(spark: SparkSession, base: str) -> DataFrame:
    """compare_models computed separately per band of text length in code points."""
    t = Tables(spark, base)
    banded = t.profiles.withColumn("band", length_band(F.col("about_me")))
    res = results_table(t.profiles, t.replies, t.specs, current=current_labels(banded, "band"))
    long = results_long(res, t.enabled_names, keep=["band"])
    if long is None:
        return empty_metrics(spark, [("band", "STRING")])
    return compare(long, ["band", "Model"]).select("Model", "Tag", *METRIC_COLUMNS, "band")


def week_start(ts) -> F.Column:
    """Start of the ISO week (Monday 00:00 UTC) holding ts, independent of the session time zone."""
    secs = F.unix_seconds(ts)
    monday = 4 * 86400  # 1970-01-05, the first Monday after the epoch
    start = F.floor((secs - F.lit(monday)) / F.lit(7 * 86400)) * F.lit(7 * 86400) + F.lit(monday)
    return F.timestamp_seconds(start)


def weekly_overall_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Each model's overall agreement with humans per ISO week of reply generation."""
    _, long = _long(spark, base, reply_meta=True)
    if long is None:
        return empty_metrics(spark, [("week_start", "TIMESTAMP")]).drop("Tag")
    keyed = long.withColumn("week_start", week_start(F.col("generated_at"))).filter(
        F.col("generated_at").isNotNull())
    only_overall = keyed.select("week_start", "Model", "y_overall", "p_overall")
    m = compare(only_overall, ["week_start", "Model"]).filter(F.col("Tag") == OVERALL)
    return m.select("week_start", "Model", *METRIC_COLUMNS)


def model_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Current profiles on which the enabled models' usable verdicts disagree."""
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "profile_id BIGINT, n_bad INT, n_good INT, bad_models ARRAY<STRING>")
    p = F.col("p_overall")
    # Grouped by profile: a group holds at most one row per enabled model.
    agg = long.filter(p.isin(0, 1)).groupBy("profile_id").agg(
        F.count_if(p == 1).cast("int").alias("n_bad"),
        F.count_if(p == 0).cast("int").alias("n_good"),
        F.array_sort(F.collect_list(F.when(p == 1, F.col("Model")))).alias("bad_models"),
    )
    return agg.filter((F.col("n_bad") > 0) & (F.col("n_good") > 0))


def hardest_profiles(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The profiles most enabled models got wrong against the human verdict, top 100."""
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "rank INT, profile_id BIGINT, n_wrong BIGINT, n_scored BIGINT")
    pairs = _valid_pairs(long)
    per = pairs.groupBy("profile_id").agg(
        F.count_if(F.col("y_true") != F.col("y_pred")).alias("n_wrong"),
        F.count(F.lit(1)).alias("n_scored"),
    ).filter(F.col("n_wrong") >= 1)
    # orderBy + limit plans as a per-partition top-k; only `top` rows reach the final ranking.
    best = per.orderBy(F.col("n_wrong").desc(), F.col("profile_id").asc()).limit(top)
    w = Window.orderBy(F.col("n_wrong").desc(), F.col("profile_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "profile_id", "n_wrong", "n_scored")


def overall_kappa(spark: SparkSession, base: str) -> DataFrame:
    """Cohen's kappa of each enabled model's good/bad verdict against the human verdict.

    Accuracy flatters a screen when one class dominates; kappa discounts the
    agreement expected by chance from each side's class rates. Counted over
    the valid pairs (both verdicts encode to 0 or 1); 0 when chance
    agreement is total.
    """
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "Model STRING, n_pairs BIGINT, Accuracy DOUBLE, kappa DOUBLE")
    y, p = F.col("y_true"), F.col("y_pred")
    c = _valid_pairs(long).groupBy("Model").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    n = F.col("n_pairs").cast("double")
    po = (F.col("tp") + F.col("tn")) / n
    pe = ((F.col("tp") + F.col("fp")) * (F.col("tp") + F.col("fn"))
          + (F.col("fn") + F.col("tn")) * (F.col("fp") + F.col("tn"))) / (n * n)
    kappa = F.when(pe < 1.0, (po - pe) / (F.lit(1.0) - pe)).otherwise(F.lit(0.0))
    return c.select("Model", "n_pairs", po.alias("Accuracy"), kappa.alias("kappa"))


def metrics_by_run(spark: SparkSession, base: str) -> DataFrame:
    """compare_models per judging run: each enabled model scored on the profiles it judged in a run.

    Within a run a profile may have several attempts; the newest counts. Only
    current profiles judged in the run are counted, so runs of different
    sizes are comparable; a drop in one run points at that run's prompt,
    weights or settings.
    """
    from verdictflow.functions import sql

    t = Tables(spark, base)
    names = t.enabled_names
    if not names:
        return empty_metrics(spark, [("run_id", "STRING")])
    newest = (
        t.replies.filter(F.col("model_name").isin(names))
        .groupBy("profile_id", "model_name", "run_id")
        .agg(F.max(F.struct("generated_at", "reply_id", "raw_output")).alias("_r"))
        .select("profile_id", "model_name", "run_id", F.col("_r.raw_output").alias("raw_output"))
    )
    harmony = [m for m in t.harmony if m in names]
    cut = F.when(F.col("model_name").isin(harmony), F.expr(sql.final_channel("raw_output"))) \
        if harmony else None
    if cut is not None:
        newest = newest.withColumn("raw_output", cut.otherwise(F.col("raw_output")))
    from verdictflow.functions.replies import with_parsed_verdicts

    parsed = with_parsed_verdicts(newest, [("raw_output", "_v")])
    verdicts = parsed.select("profile_id", "model_name", "run_id",
                             verdict_field_text("_v", "quality").alias("quality"),
                             verdict_field_list("_v", "tags").alias("tags"))
    cur = current_labels(t.profiles)
    joined = verdicts.join(cur, "profile_id", "inner")
    tags = [x for x in TAGS if x in cur.columns]
    long = joined.select(
        "run_id", F.col("model_name").alias("Model"),
        F.expr(sql.encode("Human_flag")).alias("y_overall"), F.expr(sql.encode("quality")).alias("p_overall"),
        *[F.expr(f"CAST(coalesce({sql.ident(x)}, 0) AS INT)").alias(f"y_{x}") for x in tags],
        *[F.expr(sql.predicted("tags", x)).alias(f"p_{x}") for x in tags],
    )
    return compare(long, ["run_id", "Model"]).select("Model", "Tag", *METRIC_COLUMNS, "run_id")


NO_TAG = "(none)"


def tag_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Per enabled model: for profiles a human flagged with a tag, which tag names the model gave.

    One row per (Model, human_tag, predicted_tag) with the number of current
    profiles; predicted_tag is any name the model emitted (long names, short
    aliases, unknown names) or '(none)' when it gave no tag. Exposes name
    mismatches between prompts and the scorer, and which issues a model
    confuses. Pairs come from one row's bounded lists (four human tags times
    the model's tags), never from pairing rows.
    """
    from verdictflow.functions import sql

    t = Tables(spark, base)
    res = results_table(t.profiles, t.replies, t.specs, current=current_labels(t.profiles))
    models = [m for m in t.enabled_names if f"{m}_tags" in res.columns]
    tags = [x for x in TAGS if x in res.columns]
    if not models or not tags:
        return spark.createDataFrame([], "Model STRING, human_tag STRING, predicted_tag STRING, n_profiles BIGINT")
    per_model = F.expr("array(" + ", ".join(
        f"named_struct('Model', {sql.lit(m)}, 'tags', {sql.ident(m + '_tags')})" for m in models) + ")")
    human = F.expr("filter(array(" + ", ".join(
        f"CASE WHEN {sql.ident(x)} = 1 THEN {sql.lit(x)} END" for x in tags) + "), x -> x IS NOT NULL)")
    rows = res.select(human.alias("_human"), F.inline(per_model))
    pairs = rows.select("Model", F.explode("_human").alias("human_tag"),
                        F.explode_outer(F.array_distinct("tags")).alias("predicted_tag"))
    return (
        pairs.withColumn("predicted_tag", F.coalesce("predicted_tag", F.lit(NO_TAG)))
        .groupBy("Model", "human_tag", "predicted_tag").agg(F.count(F.lit(1)).alias("n_profiles"))
    )


def stale_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Per enabled model, current profiles whose newest reply predates the profile's last update.

    Such a verdict judged older text; a results table mixing them with fresh
    verdicts scores models on text they never saw. One row per stale
    (profile, model), with both times, for re-judging.
    """
    t = Tables(spark, base)
    res = results_table(t.profiles, t.replies, t.specs, keep_reply_meta=True, current=current_labels(t.profiles))
    names = t.enabled_names
    if not names:
        return spark.createDataFrame([], "profile_id BIGINT, model_name STRING, updated_at TIMESTAMP, "
                                         "generated_at TIMESTAMP")
    pairs = F.array(*[F.struct(F.lit(m).alias("model_name"), F.col(f"_generated_at{i}").alias("generated_at"))
                      for i, m in enumerate(names)])
    rows = res.select("profile_id", "updated_at", F.inline(pairs))
    return rows.filter(F.col("generated_at") < F.col("updated_at")).select(
        "profile_id", "model_name", "updated_at", "generated_at")


def tag_usage_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per enabled model and ISO week of generation, the share of its parsed replies naming each tag.

    Counts distinct replies (harmony replies cut first); a tag counts when the
    verdict's tags hold its long name exactly. A shift in a model's tag habits
    between weeks shows up here before it shows up in the scores. One
    aggregate per (model, week) carries every tag's count.
    """
    from verdictflow.operators.replies import with_verdict

    t = Tables(spark, base)
    names = t.enabled_names
    if not names:
        return spark.createDataFrame([], "week_start TIMESTAMP, model_name STRING, Tag STRING, "
                                         "n_parsed BIGINT, n_tagged BIGINT, share DOUBLE")
    log = t.replies.filter(F.col("model_name").isin(names))
    # Only the tags of a reply are shuffled to drop repeated rows, never its text.
    rows = with_verdict(log, t.harmony).filter(F.col("_verdict").isNotNull()).select(
        "reply_id", "model_name", week_start(F.col("generated_at")).alias("week_start"),
        verdict_field_list("_verdict", "tags").alias("tags")).distinct()
    counts = rows.groupBy("week_start", "model_name").agg(
        F.count(F.lit(1)).alias("n_parsed"),
        *[F.count_if(F.array_contains("tags", tag)).alias(f"{tag}__n") for tag in TAGS],
    )
    per_tag = F.array(*[F.struct(F.lit(tag).alias("Tag"), F.col(f"{tag}__n").alias("n_tagged")) for tag in TAGS])
    out = counts.select("week_start", "model_name", "n_parsed", F.inline(per_tag))
    return out.select("week_start", "model_name", "Tag", "n_parsed", "n_tagged",
                      (F.col("n_tagged") / F.col("n_parsed")).alias("share"))


def metrics_report(spark: SparkSession, base: str) -> DataFrame:
    """The metrics as a report: Tag first, ratios as two-decimal text, Model last."""
    m = compare_models(spark, base)
    return m.select(
        "Tag", format_ratio(F.col("Precision")).alias("Precision"),
        format_ratio(F.col("Recall")).alias("Recall"), format_ratio(F.col("F1_Score")).alias("F1_Score"),
        "Support", "TP", "FP", "FN", format_ratio(F.col("Accuracy")).alias("Accuracy"), "Model",
    )


def stringify_arrays(spark: SparkSession, base: str) -> DataFrame:
    """The results table with every tags and improvement-points array as JSON text."""
    return sinks.stringify_arrays(results(spark, base))


def build_results_table(spark: SparkSession, base: str, out_dir: str | None = None,
                        run_time: datetime | None = None, template: str = sinks.RESULTS_TEMPLATE) -> DataFrame:
    """Build the wide results table, store it durably as Parquet and export it as CSV.

    The Parquet copy is what later scoring reads, so verdicts are computed
    once per run. The CSV export goes to a timestamped folder with arrays as
    JSON text. Returns the stored table.
    """
    stored = f"{run_folder(spark, 'results')}/results_table"
    results(spark, base).write.parquet(stored)
    table = spark.read.parquet(stored)
    sinks.write_results_csv(table, _export_folder(spark, out_dir, template, run_time))
    return table


def _export_folder(spark: SparkSession, out_dir: str | None, template: str, run_time: datetime | None) -> str:
    """The timestamped folder under `out_dir`, or under a fresh shared folder if none is given."""
    return sinks.timestamped_folder(out_dir or run_folder(spark, "export"), template, run_time)


def score_model_replies(spark: SparkSession, base: str, out_dir: str | None = None,
                        run_time: datetime | None = None, template: str = sinks.METRICS_TEMPLATE) -> DataFrame:
    """Score every enabled model's newest verdicts and export the metrics as one CSV.

    The metrics, a few rows per model, are stored first, so the export and the
    returned rows are the same and nothing is scored twice.
    """
    stored = f"{run_folder(spark, 'scoring')}/metrics"
    compare_models(spark, base).coalesce(1).write.parquet(stored)
    metrics = spark.read.parquet(stored)
    sinks.write_metrics_csv(metrics, _export_folder(spark, out_dir, template, run_time))
    return metrics


def write_metrics(spark: SparkSession, base: str, out_dir: str | None = None,
                  run_time: datetime | None = None, template: str = sinks.METRICS_TEMPLATE) -> DataFrame:
    """Write the metrics to a timestamped folder as one headered CSV and read it back."""
    folder = _export_folder(spark, out_dir, template, run_time)
    sinks.write_metrics_csv(compare_models(spark, base), folder)
    return sinks.read_metrics_csv(spark, folder)


def write_results(spark: SparkSession, base: str, out_dir: str | None = None,
                  run_time: datetime | None = None, template: str = sinks.RESULTS_TEMPLATE) -> DataFrame:
    """Export the wide results as headered CSV (in parallel) and read the folder back."""
    folder = _export_folder(spark, out_dir, template, run_time)
    schema = sinks.write_results_csv(results(spark, base), folder)
    return sinks.read_results_csv(spark, folder, schema)


def review_sample(spark: SparkSession, base: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded random sample of up to k profiles from each (model, encoded verdict) stratum.

    Each pair gets a key from a seeded hash and a stratum's sample is its k
    smallest keys. Spark keeps only k rows per stratum and task before the
    shuffle, so a huge stratum is never ranked in one task.
    """
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "Model STRING, verdict INT, profile_id BIGINT")
    w = Window.partitionBy("Model", "verdict").orderBy(F.xxhash64(F.lit(seed), "Model", "profile_id"), "profile_id")
    rows = long.select("Model", F.col("p_overall").alias("verdict"), "profile_id")
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def _bootstrap_group(key, pdf: pd.DataFrame, resamples: int, seed: int, level: float) -> pd.DataFrame:
    import zlib

    row = pdf.iloc[0]
    cells = np.array([row["tp"], row["fp"], row["fn"], row["tn"], row["none"]], dtype=np.int64)
    n = int(cells.sum())
    tp, fp, fn = (float(row[c]) for c in ("tp", "fp", "fn"))
    f1 = 0.0
    p = tp / (tp + fp) if tp + fp > 0 else 0.0
    r = tp / (tp + fn) if tp + fn > 0 else 0.0
    f1 = 2 * (p * r) / (p + r) if p + r > 0 else 0.0
    rng = np.random.default_rng([seed, zlib.crc32(str(row["Model"]).encode("utf-8"))])
    draws = rng.multinomial(n, cells / n, size=resamples)
    btp, bfp, bfn = draws[:, 0].astype(float), draws[:, 1].astype(float), draws[:, 2].astype(float)
    bp = np.divide(btp, btp + bfp, out=np.zeros_like(btp), where=(btp + bfp) > 0)
    br = np.divide(btp, btp + bfn, out=np.zeros_like(btp), where=(btp + bfn) > 0)
    bf = np.divide(2 * bp * br, bp + br, out=np.zeros_like(btp), where=(bp + br) > 0)
    alpha = (1.0 - level) / 2.0
    lo, hi = np.percentile(bf, [100 * alpha, 100 * (1 - alpha)])
    return pd.DataFrame({"Model": [row["Model"]], "f1": [f1], "f1_low": [float(lo)], "f1_high": [float(hi)]})


def bootstrap_metric_intervals(spark: SparkSession, base: str, resamples: int = 1000,
                               seed: int = 11, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of each enabled model's overall F1.

    Resampling profiles with replacement only changes how many profiles fall
    in each confusion cell (TP, FP, FN, TN, or no valid pair for this model),
    so a resample is one multinomial draw over those five counts. Spark
    reduces the pairs to the counts; the draws then run per model in
    applyInPandas, each group being a single row of counts.
    """
    _, long = _long(spark, base, keep=["profile_id"])
    if long is None:
        return spark.createDataFrame([], "Model STRING, f1 DOUBLE, f1_low DOUBLE, f1_high DOUBLE")
    ship_package(spark)
    pairs = _valid_pairs(long)
    n_profiles = pairs.select(F.count_distinct("profile_id")).scalar()
    y, p = F.col("y_true"), F.col("y_pred")
    counts = pairs.groupBy("Model").agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"),
    ).withColumn("none", n_profiles - (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")))
    return counts.groupBy("Model").applyInPandas(
        lambda key, pdf: _bootstrap_group(key, pdf, resamples, seed, level),
        "Model STRING, f1 DOUBLE, f1_low DOUBLE, f1_high DOUBLE",
    )

