"""Jobs that judge the judges: how reliable the models and the human labels are, and when a model changed."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.functions import sql
from verdictflow.functions.replies import verdict_field_text
from verdictflow.functions.text import encode_label
from verdictflow.operators.profiles import current_labels
from verdictflow.operators.replies import with_verdict
from verdictflow.plans.context import Tables
from verdictflow.plans.results import results_table
from verdictflow.session import run_folder, ship_package

ROUNDS = 50
LOCAL_CELLS = 10_000_000
SHIFT = 1.36  # a series of steady errors exceeds this in one case of twenty


def bad_probability(prior: float, hits: list[float], alarms: list[float]) -> Column:
    """How likely a profile with these `votes` is bad, if the judges err independently.

    `hits` and `alarms` say how often each judge votes bad on bad and on good profiles.
    """
    if prior in (0.0, 1.0):
        return F.lit(prior)
    weights = [math.log(w) for hit, alarm in zip(hits, alarms) for w in ((1 - hit) / (1 - alarm), hit / alarm)]
    known = F.transform("votes", lambda v, i: F.when(v >= 0, F.get(F.lit(weights), 2 * i + v)).otherwise(0.0))
    odds = F.aggregate(known, F.lit(math.log(prior / (1 - prior))), lambda total, w: total + w)
    return 1 / (1 + F.exp(-odds))


def _rates(bad, good, hit, alarm):
    return (1 + hit) / (2 + bad), (1 + alarm) / (2 + good)


def judge_rates(patterns: DataFrame, judges: int, rounds: int = ROUNDS, most_cells: int = LOCAL_CELLS) -> tuple[float, list[float], list[float]]:
    """The share of bad profiles and each judge's hit and alarm rates, by expectation maximisation.

    `patterns` has a row for each combination of `votes` (1 bad, 0 good, -1 none, in the
    order of the judges) with its number of profiles `n`. Profiles with equal votes are
    equally likely to be bad, so the rounds run over the patterns, of which a few judges
    can have few. They are weighed in memory up to `most_cells` votes, by Spark beyond.
    """
    if patterns.isEmpty():
        return 0.5, [0.5] * judges, [0.5] * judges
    if patterns.count() * judges > most_cells:
        return _distributed_rates(patterns, judges, rounds)
    table = patterns.toPandas()
    votes, n = np.array(table["votes"].tolist()), table["n"].to_numpy(float)
    said_bad, said_good = (votes == 1).astype(float), (votes == 0).astype(float)
    p = said_bad.sum(1) / (said_bad + said_good).sum(1)
    for _ in range(rounds):
        bad, good = n * p, n * (1 - p)
        hits, alarms = _rates(bad @ (said_bad + said_good), good @ (said_bad + said_good), bad @ said_bad, good @ said_bad)
        prior = bad.sum() / n.sum()
        with np.errstate(divide="ignore", over="ignore"):
            odds = np.log(prior) - np.log1p(-prior) + said_bad @ np.log(hits / alarms) + said_good @ np.log((1 - hits) / (1 - alarms))
            p = 1 / (1 + np.exp(-odds))
    return float(prior), hits.tolist(), alarms.tolist()


def _distributed_rates(patterns: DataFrame, judges: int, rounds: int) -> tuple[float, list[float], list[float]]:
    """The rounds of `judge_rates` as one aggregate each, over any number of patterns."""
    p = F.expr("size(filter(votes, v -> v = 1)) / size(filter(votes, v -> v >= 0))")
    for _ in range(rounds):
        # A constant vote at the end of the list yields the overall share.
        votes = (patterns.select("n", p.alias("p"), F.posexplode(F.concat("votes", F.array(F.lit(1)))).alias("judge", "vote"))
                 .where("vote >= 0"))
        sums = {r["judge"]: r[1:] for r in votes.groupBy("judge").agg(*[F.sum(F.expr(e)) for e in (
            "n * p", "n * (1 - p)", "n * p * vote", "n * (1 - p) * vote")]).collect()}
        hits, alarms = map(list, zip(*[_rates(*sums.get(j, (0.0,) * 4)) for j in range(judges)]))
        prior = sums[judges][0] / (sums[judges][0] + sums[judges][1])
        p = bad_probability(prior, hits, alarms)
    return prior, hits, alarms


def infer_true_verdicts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """How likely each profile is truly bad, from the votes of the human and all enabled models.

    A human label is suspect if the weighted votes say the opposite. Each judge's rates
    are stored under the run's folder in `judge_rates` (judge, is_human, hit, alarm).
    """
    t = Tables(spark, base)
    out_dir = run_folder(spark, "true-verdicts", out_dir)
    results = results_table(t.profiles, t.replies, t.specs, current=current_labels(t.profiles))
    codes = [F.expr(sql.encode(sql.ident(c))) for c in ("Human_flag", *[f"{m}_quality" for m in t.enabled_names])]
    results.select("profile_id", F.array(*codes).alias("votes")).write.parquet(f"{out_dir}/votes")
    # Filtered only once stored, as the plan would otherwise parse each reply again for the filter.
    votes = spark.read.parquet(f"{out_dir}/votes").where("exists(votes, v -> v >= 0)")
    votes.groupBy("votes").agg(F.count("*").alias("n")).write.parquet(f"{out_dir}/vote_patterns")
    prior, hits, alarms = judge_rates(spark.read.parquet(f"{out_dir}/vote_patterns"), len(codes))
    rates = [(judge, i == 0, hits[i], alarms[i]) for i, judge in enumerate(["human", *t.enabled_names])]
    spark.createDataFrame(rates, "judge STRING, is_human BOOLEAN, hit DOUBLE, alarm DOUBLE").coalesce(1).write.parquet(f"{out_dir}/judge_rates")
    human = F.expr("if(votes[0] >= 0, votes[0], null)")
    return votes.select("profile_id", bad_probability(prior, hits, alarms).alias("p_bad"), human.alias("human")).withColumn(
        "suspect", F.expr("coalesce(human = 0 and p_bad > 0.5 or human = 1 and p_bad < 0.5, false)"))


def steady_parts(replies: np.ndarray, wrong: np.ndarray, threshold: float = SHIFT) -> Iterator[tuple[int, int, float]]:
    """Cut a series of daily counts where its share of wrong replies changed: (first day, last day, greatest shift left)."""
    waiting = [(0, len(replies))]
    while waiting:
        first, end = waiting.pop()
        n, w = np.cumsum(replies[first:end]), np.cumsum(wrong[first:end])
        total, errors = int(n[-1]), int(w[-1])
        # In whole numbers, so that days with equal shifts tie exactly.
        off = [abs(int(b) * total - int(a) * errors) for a, b in zip(n[:-1], w[:-1])]
        spread = math.sqrt(errors * (total - errors) / total)
        shift = max(off, default=0) / total / spread if spread else 0.0
        if shift > threshold:
            cut = first + off.index(max(off)) + 1
            waiting += [(cut, end), (first, cut)]
        else:
            yield first, end - 1, shift


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    days = series.sort_values("day").reset_index(drop=True)
    rows = [(days["Model"][0], days["error"][0], days["day"][a], days["day"][b], int(days["n"][a:b + 1].sum()),
             days["wrong"][a:b + 1].sum() / days["n"][a:b + 1].sum(), shift)
            for a, b, shift in steady_parts(days["n"].to_numpy(), days["wrong"].to_numpy())]
    return pd.DataFrame(rows, columns=["Model", "error", "start_day", "end_day", "n_replies", "wrong_share", "max_shift"])


def find_verdict_shifts(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each enabled model made its false alarms and misses at a steady rate.

    A new period begins on the day after the model's errors began to run above or below their
    average by more than chance explains. All replies count, retries included.
    """
    t = Tables(spark, base)
    ship_package(spark)
    log = t.replies.where(F.col("model_name").isin(t.enabled_names)).select("reply_id", "model_name", "profile_id", "generated_at", "raw_output")
    judged = with_verdict(log, t.harmony).select(
        "reply_id", "profile_id", F.col("model_name").alias("Model"), F.expr("date_from_unix_date(int(floor(unix_seconds(generated_at) / 86400)))").alias("day"),
        encode_label(verdict_field_text("_verdict", "quality")).alias("said")).distinct()
    human = current_labels(t.profiles).select("profile_id", encode_label("Human_flag").alias("human")).where("human >= 0")
    daily = (judged.join(human, "profile_id").groupBy("Model", F.expr("if(human = 0, 'false_alarm', 'missed')").alias("error"), "day")
             .agg(F.count_if(F.expr("said >= 0")).alias("n"), F.count_if(F.expr("said >= 0 and said <> human")).alias("wrong")).where("n > 0"))
    # A group holds one small row for each day.
    return daily.groupBy("Model", "error").applyInPandas(
        _shifts, "Model STRING, error STRING, start_day DATE, end_day DATE, n_replies BIGINT, wrong_share DOUBLE, max_shift DOUBLE")
