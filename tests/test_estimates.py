"""Approximate counts and quantiles, sampling, bootstrap intervals and the trained screener."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from verdictflow.plans import scoring


def test_review_sample_strata(spark, sf):
    a = scoring.review_sample(spark, sf, k=20, seed=3).collect()
    b = scoring.review_sample(spark, sf, k=20, seed=3).collect()
    c = scoring.review_sample(spark, sf, k=20, seed=4).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and sorted(map(tuple, a)) != sorted(map(tuple, c))
    _, long = scoring._long(spark, sf, keep=["profile_id"])
    sizes = {(r.Model, r.p_overall): r.n for r in long.groupBy("Model", "p_overall").agg(F.count("*").alias("n")).collect()}
    got = {}
    for r in a:
        got[(r.Model, r.verdict)] = got.get((r.Model, r.verdict), 0) + 1
    assert got == {k: min(20, n) for k, n in sizes.items()}
    assert len({(r.Model, r.profile_id) for r in a}) == len(a)


def test_bootstrap_intervals(spark, sf):
    f1 = {r.Model: r.F1_Score for r in scoring.overall_metrics(spark, sf).collect()}
    rows = scoring.bootstrap_metric_intervals(spark, sf).collect()
    assert {r.Model for r in rows} == set(f1)
    for r in rows:
        assert r.f1 == pytest.approx(f1[r.Model])
        assert r.f1_low <= r.f1 <= r.f1_high and r.f1_high - r.f1_low < 0.3
