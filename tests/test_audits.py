"""Audits of the reply log and the rule screen's verdicts, value by value against plain Python."""

from __future__ import annotations

import pandas as pd
import pytest

from tests import brute
from verdictflow.operators.screening import TAG_ADVICE, TAG_PHRASES
from verdictflow.plans import screening


@pytest.fixture(scope="module")
def log(sf):
    """Each distinct reply with its verdict object."""
    table = pd.read_parquet(f"{sf}/model_replies.parquet").drop_duplicates("reply_id")
    specs = pd.read_parquet(f"{sf}/model_specs.parquet")
    harmony = {s.name for s in specs.itertuples(index=False) if s.is_harmony is True}
    rows = table.to_dict("records")
    for r in rows:
        r["verdict"] = brute.parse_verdict(brute.final_channel(r["raw_output"]) if r["model_name"] in harmony else r["raw_output"])
        r["quality"], _, r["tags"], _ = brute.verdict_fields(r["verdict"])
    return rows


def test_rubric_verdicts_say_what_the_rules_found(spark, sf):
    screened = {r.profile_id: r for r in screening.rule_screen_profiles(spark, sf).collect()}
    verdicts = screening.rubric_verdict(spark, sf).collect()
    assert len(verdicts) == len(screened) and {r.quality for r in verdicts} == {"good", "bad"}
    for r in verdicts:
        tags = [t for t in brute.TAGS if screened[r.profile_id][t]]
        assert r.tags == tags and r.quality == ("bad" if tags else "good")
        assert r.reasoning == (f"The text shows {', '.join(TAG_PHRASES[t] for t in tags)}." if tags else "")
        assert r.improvement_points == [TAG_ADVICE[t] for t in tags][:3]
