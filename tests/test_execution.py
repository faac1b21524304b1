"""Properties of the physical plans and of inference: where Python runs, how often models are called."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from verdictflow.config import ModelSpec
from verdictflow.operators.inference import StandInBackend
from verdictflow.plans import judging, scoring
from verdictflow.plans import profiles as plans_profiles
from verdictflow.plans.context import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_one_scan_per_table(spark, sf):
    plan = _plan(scoring.compare_models(spark, sf))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert plan.count("profiles.parquet") == 1 and plan.count("model_replies.parquet") == 1


def test_reply_scan_prunes_columns_and_pushes_model_filter(spark, sf):
    plan = _plan(scoring.compare_models(spark, sf))
    scan = next(line for line in plan.split("\n") if "model_replies.parquet" in line)
    assert "PushedFilters: [In(model_name" in scan
    assert "logged_at" not in scan and "latency_ms" not in scan


def test_results_independent_of_partition_count(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, scoring.compare_models(spark, sf).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, scoring.compare_models(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


class CountingBackend(StandInBackend):
    """The stand-in model, adding a byte to a file of its worker for every prompt it is asked about."""

    def __init__(self, folder):
        super().__init__(fail_every=0)
        self.folder = folder

    def __call__(self, spec: ModelSpec):
        inner, folder = super().__call__(spec), self.folder

        def generate(prompts, max_new_tokens, attempt=1):
            with open(f"{folder}/{os.getpid()}", "a") as f:
                f.write("." * len(prompts))
            return inner(prompts, max_new_tokens, attempt)

        return generate


def test_one_model_call_per_row_and_model_across_sinks_and_scoring(spark, sf, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    metrics = judging.judge_and_score_profiles(spark, sf, backend=CountingBackend(str(calls)), out_dir=str(tmp_path / "run"))
    metrics.collect()
    metrics.collect()
    t = Tables(spark, sf)
    n_profiles = t.profiles.select("profile_id").distinct().count()
    assert sum(f.stat().st_size for f in calls.iterdir()) == n_profiles * len(t.enabled)


TEXT_FREE = [plans_profiles.tag_truth, plans_profiles.label_quality_audit, scoring.compare_models, scoring.valid_label_pairs,
             scoring.weekly_overall_metrics, scoring.confusion_counts_job, scoring.binary_metrics_job, scoring.alias_aware_scoring,
             scoring.tag_predicted, scoring.metrics_by_locale, scoring.model_disagreements, scoring.hardest_profiles,
             scoring.metrics_report, scoring.metrics_by_run, scoring.tag_confusion, scoring.stale_verdicts, scoring.review_sample]


@pytest.mark.parametrize("job", TEXT_FREE, ids=lambda f: f.__name__)
def test_jobs_without_need_of_profile_text_do_not_read_it(spark, sf, job):
    assert "about_me" not in job(spark, sf)._jdf.queryExecution().executedPlan().toString()


def test_a_table_without_one_tag_column_is_scored_on_the_others(spark, sf, tmp_path):
    for name in ("model_replies", "model_specs"):
        os.symlink(os.path.join(sf, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    table = spark.read.parquet(os.path.join(sf, "profiles.parquet")).drop("poor_grammar").selectExpr("*", "1 as extra")
    table.write.parquet(str(tmp_path / "profiles.parquet"))
    assert plans_profiles.dataset_summary(spark, str(tmp_path)).first()["columns"] == table.columns
    got = {tuple(r) for r in scoring.compare_models(spark, str(tmp_path)).collect()}
    assert got == {tuple(r) for r in scoring.compare_models(spark, sf).filter("Tag <> 'poor_grammar'").collect()}
