"""Judge reliability and changes over time, against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests import brute
from verdictflow.plans import judges


def estimated(votes: dict, rounds: int = 50) -> tuple[dict, list]:
    """Each profile's probability of being bad, and the judges' rates, profile by profile."""
    p = {i: sum(v == 1 for v in vs) / sum(v >= 0 for v in vs) for i, vs in votes.items()}
    for _ in range(rounds):
        prior, rates = sum(p.values()) / len(p), []
        for j in range(len(next(iter(votes.values())))):
            seen = {i: vs[j] for i, vs in votes.items() if vs[j] >= 0}
            rates.append(((1 + sum(p[i] for i in seen if seen[i])) / (2 + sum(p[i] for i in seen)),
                          (1 + sum(1 - p[i] for i in seen if seen[i])) / (2 + sum(1 - p[i] for i in seen))))
        for i, vs in votes.items():
            bad, good = prior, 1 - prior
            for (hit, alarm), v in zip(rates, vs):
                if v >= 0:
                    bad, good = bad * (hit if v else 1 - hit), good * (alarm if v else 1 - alarm)
            p[i] = bad / (bad + good)
    return p, rates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_true_verdicts_equal_the_estimate_per_profile(spark, sf, tmp_path, folder):
    base = sf.replace("sf0.01", folder)
    profiles, replies, specs = (pd.read_parquet(f"{base}/{n}.parquet") for n in ("profiles", "model_replies", "model_specs"))
    models = [m["name"] for m in brute.enabled(specs)]
    votes = {r["profile_id"]: [brute.encode(r[c]) for c in ("Human_flag", *[f"{m}_quality" for m in models])]
             for _, r in brute.results(profiles, replies, specs).iterrows()}
    votes = {i: vs for i, vs in votes.items() if max(vs) >= 0}
    p, rates = estimated(votes)
    got = {r.profile_id: r for r in judges.infer_true_verdicts(spark, base, str(tmp_path)).collect()}
    assert got.keys() == votes.keys()
    for i, r in got.items():
        human = votes[i][0]
        assert r.p_bad == pytest.approx(p[i], abs=1e-9)
        assert r.human == (human if human >= 0 else None)
        assert r.suspect == (human == 0 and p[i] > 0.5 or human == 1 and p[i] < 0.5)
    assert any(r.suspect for r in got.values())
    stored = spark.read.parquet(f"{next(tmp_path.iterdir())}/judge_rates").toPandas().set_index("judge")
    for name, rate in zip(["human", *models], rates):
        assert (stored.hit[name], stored.alarm[name]) == pytest.approx(rate)


@pytest.mark.parametrize("most_cells", [0, 1000])
def test_rates_in_memory_and_by_spark(spark, most_cells):
    patterns = {(1, 1, 0): 40, (0, 0, 1): 70, (1, 0, -1): 9, (0, 1, 1): 4, (-1, 1, 1): 6}
    table = spark.createDataFrame([(list(v), n) for v, n in patterns.items()], "votes array<int>, n long")
    _, want = estimated(dict(enumerate(v for v, n in patterns.items() for _ in range(n))), rounds=4)
    _, hits, alarms = judges.judge_rates(table, 3, 4, most_cells)
    assert list(zip(hits, alarms)) == [pytest.approx(r) for r in want]
    one_sided = spark.createDataFrame([([1, -1], 5)], "votes array<int>, n long")
    prior, hits, alarms = judges.judge_rates(one_sided, 2, 2, most_cells)
    assert prior == 1.0 and hits[0] > 0.8 and (hits[1], alarms[1]) == (0.5, 0.5)
    assert judges.judge_rates(one_sided.where("n > 9"), 2, 2, most_cells)[0] == 0.5


def parts(days: list, counts: dict) -> list:
    total, wrong = (sum(counts[d][k] for d in days) for k in (0, 1))
    e, best = wrong / total, (0.0, 0)
    for k in range(1, len(days)):
        n, w = (sum(counts[d][i] for d in days[:k]) for i in (0, 1))
        shift = abs(w - n * e) / math.sqrt(total * e * (1 - e)) if 0 < e < 1 else 0.0
        if shift > best[0] + 1e-12:
            best = shift, k
    if best[0] > 1.36:
        return parts(days[:best[1]], counts) + parts(days[best[1]:], counts)
    return [(days[0], days[-1], total, round(e, 9), round(best[0], 9))]


def test_verdict_shifts_equal_brute_force(spark, sf):
    profiles, replies, specs = (pd.read_parquet(f"{sf}/{n}.parquet") for n in ("profiles", "model_replies", "model_specs"))
    human = {r["profile_id"]: brute.encode(r["Human_flag"]) for _, r in brute.current_profiles(profiles).iterrows()}
    harmony = {m["name"]: m["harmony"] for m in brute.enabled(specs)}
    series = defaultdict(lambda: defaultdict(Counter))
    for _, r in replies.drop_duplicates("reply_id").iterrows():
        if r["model_name"] in harmony and human.get(r["profile_id"], -1) >= 0:
            raw = brute.final_channel(r["raw_output"]) if harmony[r["model_name"]] else r["raw_output"]
            said = brute.encode(brute.verdict_fields(brute.parse_verdict(raw))[0])
            if said >= 0:
                y = human[r["profile_id"]]
                series[r["model_name"], "missed" if y else "false_alarm"][r["generated_at"].date()].update([0] + [1] * (said != y))
    want = {(*key, *part) for key, counts in series.items() for part in parts(sorted(counts), counts)}
    got = {(*r[:5], round(r.wrong_share, 9), round(r.max_shift, 9)) for r in judges.find_verdict_shifts(spark, sf).collect()}
    assert got == want


def test_a_planted_change_is_found_on_its_day_and_none_in_steady_errors():
    replies, rng = np.full(60, 40), np.random.default_rng(3)
    steady = rng.binomial(40, 0.2, 60)
    assert len(list(judges.steady_parts(replies, steady))) == 1
    worse = np.concatenate([steady[:35], rng.binomial(40, 0.6, 25)])
    assert [(a, b) for a, b, _ in judges.steady_parts(replies, worse)] == [(0, 34), (35, 59)]
    assert list(judges.steady_parts(np.array([3]), np.array([1]))) == [(0, 0, 0.0)]
