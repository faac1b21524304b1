"""Scores turned into probabilities, and the screener's report for tags that cannot be trained."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from verdictflow.config import TAGS
from verdictflow.operators import calibration


def test_probabilities_follow_how_often_a_score_is_right(spark, tmp_path):
    rng = random.Random(4)
    scored = [("a", s, int(rng.random() < s ** 3)) for s in (rng.random() for _ in range(20_000))]
    rows = spark.createDataFrame(scored, "Tag string, score double, label int")
    curves = calibration.calibration_curves(rows, ["a", "none"])
    calibration.save_curves(spark, curves, str(tmp_path / "m"))
    assert calibration.load_curves(spark, str(tmp_path / "m")) == curves
    at = [i / 200 for i in range(201)]
    probe = spark.createDataFrame([(t, s) for t in ("a", "none") for s in at], "Tag string, score double")
    got = {(r.Tag, r.score): r.p for r in probe.select("*", calibration.calibrated(curves).alias("p")).collect()}
    found = [got["a", s] for s in at]
    assert found == sorted(found) and all(abs(p - s ** 3) < 0.08 for p, s in zip(found, at))
    assert {got["none", s] for s in at} == {0.5}


@pytest.fixture(scope="module")
def one_sided(tmp_path_factory):
    """Profiles made up for the test, of which one tag is never set and one always."""
    folder = tmp_path_factory.mktemp("profiles")
    rows = pd.DataFrame({"profile_id": range(120), "about_me": [["call me at home", "i has skill"][i // 2 % 2] + f" {i}" for i in range(120)],
                         "Human_flag": "bad", "updated_at": pd.Timestamp("2026-02-01"), "submitted_at": pd.Timestamp("2026-02-01"), "locale": "en"})
    for tag, values in zip(TAGS, ([1 - i // 2 % 2 for i in range(120)], 0, 1, [i // 2 % 2 for i in range(120)])):
        rows[tag] = values
    rows.to_parquet(folder / "profiles.parquet", coerce_timestamps="us")
    return str(folder)
