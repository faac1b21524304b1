"""Prompts, batched generation and judging with the deterministic stand-in model."""

from __future__ import annotations

import os
import shutil
import uuid
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from verdictflow.config import ModelSpec, RunSettings
from verdictflow.functions import prompts as P
from verdictflow.operators.inference import StandInBackend, batch_generate
from verdictflow.operators.profiles import current_profiles
from verdictflow.plans import judging
from verdictflow.plans.context import Tables


def test_prompt_shapes(spark):
    df = spark.createDataFrame([("T",), (None,)], "about_me STRING")
    plain = [r[0] for r in df.select(P.plain_prompt(F.col("about_me"), "I")).collect()]
    assert plain == ["I\n\nAbout me:\nT\n\nAnalysis:", "I\n\nAbout me:\n\n\nAnalysis:"]
    msgs = df.select(P.chat_messages(F.col("about_me"), "I")).first()[0]
    assert [(m.role, m.content) for m in msgs] == [("system", "I"), ("user", "About me:\nT")]
    harmony = df.select(P.render_chat(P.chat_messages(F.col("about_me"), "I"), "harmony")).first()[0]
    assert harmony.startswith("<|start|>developer<|message|>I<|end|>") and harmony.endswith("<|start|>assistant")


def test_batch_generate_one_reply_per_row_any_batch_size(spark):
    rows = [(i, f"About me:\ntext {i}{' !!' if i % 3 == 0 else ''}") for i in range(57)]
    df = spark.createDataFrame(rows, "profile_id BIGINT, prompt STRING")
    outs = []
    for bs in (1, 7, 100):
        spec = ModelSpec("m", True, "x", "instruct", bs, 2000)
        out = batch_generate(df, spec, StandInBackend(), partitions=3)
        outs.append(sorted((r.profile_id, r.raw_output) for r in out.collect()))
    assert all(len(o) == 57 for o in outs) and outs[0] == outs[1] == outs[2]


def test_judge_keeps_rows_and_adds_five_columns(spark, sf):
    t = Tables(spark, sf)
    judged = judging.judge_all_models(spark, sf)
    n = current_profiles(t.profiles).count()
    assert judged.count() == n
    for m in t.enabled_names:
        for suffix in ("raw_output", "quality", "reasoning", "tags", "improvement_points"):
            assert f"{m}_{suffix}" in judged.columns
    harmony = [s.name for s in t.enabled if s.is_harmony]
    for m in harmony:
        assert judged.filter(F.col(f"{m}_raw_output").contains("assistantfinal")).count() == 0


def test_pending_pairs_and_retries(spark, sf, tmp_path):
    pending = judging.resume_pending_judgements(spark, sf)
    t = Tables(spark, sf)
    n_pairs = current_profiles(t.profiles).count() * len(t.enabled)
    assert 0 < pending.count() < n_pairs
    assert pending.select("profile_id", "model_name").distinct().count() == pending.count()
    retried = judging.retry_unparsed_replies(spark, sf, max_rounds=3, out_dir=str(tmp_path / "retry"))
    first = retried.filter("round = 1")
    # Only pairs that have a reply to the current text are asked again.
    asked = judging.pending_pairs(t).filter("current_attempts > 0")
    assert 0 < first.count() == asked.count() < pending.count()
    parsed_pairs = retried.filter("parsed").select("profile_id", "model_name")
    assert parsed_pairs.distinct().count() == parsed_pairs.count()
    for rnd in (2, 3):
        later = retried.filter(F.col("round") == rnd).select("profile_id", "model_name")
        earlier_ok = retried.filter((F.col("round") < rnd) & F.col("parsed")).select("profile_id", "model_name")
        assert later.join(earlier_ok, ["profile_id", "model_name"]).count() == 0


def test_resuming_twice_asks_nothing_again(spark, sf, tmp_path):
    store = str(tmp_path / "pending")
    got = judging.judge_pending(spark, sf, store)
    pending = judging.resume_pending_judgements(spark, sf).count()
    assert got.count() == pending
    failed = got.filter("not parsed").count()
    assert judging.judge_pending(spark, sf, store).count() == pending + failed


def test_resuming_asks_for_the_pending_pairs_and_for_texts_that_changed(spark, sf, tmp_path):
    base, store = tmp_path / "tables", str(tmp_path / "store")
    base.mkdir()
    for name in ("profiles", "model_replies", "model_specs"):
        shutil.copy(f"{sf}/{name}.parquet", base)
    pending = judging.resume_pending_judgements(spark, str(base), store, Fixed('{"quality": "good"}')).collect()
    assert spark.read.parquet(store).count() == len(pending)
    changed = pd.read_parquet(f"{sf}/profiles.parquet")
    profile = pending[0]["profile_id"]
    changed.loc[changed.profile_id == profile, "updated_at"] += pd.Timedelta(days=400)
    os.remove(base / "profiles.parquet")
    changed.to_parquet(base / "profiles.parquet", index=False, coerce_timestamps="us")
    judging.resume_pending_judgements(spark, str(base), store, Fixed('{"quality": "bad"}'))
    again = spark.read.parquet(store).where('raw_output like "%bad%"').collect()
    assert {r.profile_id for r in again} == {profile} and len(again) == len(Tables(spark, sf).enabled)


def test_generated_replies_are_stored(spark, sf):
    def never_twice_the_same(spec):
        return lambda prompts, max_new_tokens, attempt: [uuid.uuid4().hex for _ in prompts]

    replies = judging.batch_generate(spark, sf, never_twice_the_same)
    assert sorted(replies.collect()) == sorted(replies.collect())


class Strict:
    """A stand-in model that refuses other batches and caps than it was made for, and calls texts with 'x' rude."""

    def __init__(self, sizes, cap):
        self.sizes, self.cap = sizes, cap

    def __call__(self, spec):
        def generate(prompts, max_new_tokens, attempt):
            assert len(prompts) <= self.sizes[spec.name] and max_new_tokens == self.cap
            return ['{"quality": "%s", "tags": ["rude"]}' % ("bad" if "x" in p.rsplit("About me:")[-1] else "good") for p in prompts]
        return generate


def test_a_run_with_own_columns_sizes_and_paths(spark, tmp_path):
    rows = [(i, "x" if i % 3 else "ok", "bad" if i % 2 else "good", i % 2) for i in range(40)]
    profiles = spark.createDataFrame(rows, "profile_id long, `my text` string, final string, rude int")
    specs = [ModelSpec("a", True, "x", "plain", 10, 2000), ModelSpec("h", True, "x", "harmony", 1, 2000)]
    settings = RunSettings("my text", "final", ("rude", "absent"), 4, 99, str(tmp_path / "wide_{timestamp}.csv"), str(tmp_path / "deep" / "metrics"))
    got = judging.judge_and_score(spark, profiles, specs, Strict({"a": 4, "h": 1}, 99), settings, str(tmp_path / "run"), datetime(2026, 3, 4, 5, 6, 7))
    tp, fp = sum(1 for i in range(40) if i % 3 and i % 2), sum(1 for i in range(40) if i % 3 and not i % 2)
    assert {(r.Model, r.Tag): (r.Support, r.TP, r.FP) for r in got.collect()} == {
        (m, t): v for m in "ah" for t, v in (("rude", (20, 20, 20)), ("overall", (40, tp, fp)))}
    assert spark.read.csv(str(tmp_path / "wide_2026-03-04_050607"), header=True).count() == 40
    assert (tmp_path / "deep" / "metrics").is_dir()
    with pytest.raises(ValueError):
        RunSettings(tags=("overall",))


def test_all_models_share_one_reading_of_the_texts(spark, tmp_path, monkeypatch):
    asked, generate = [], judging.generate

    def watched(prompts, *args, **kwargs):
        asked.append(prompts._jdf.queryExecution().executedPlan().toString())
        return generate(prompts, *args, **kwargs)

    monkeypatch.setattr(judging, "generate", watched)
    kept = len(spark.sparkContext._jsc.getPersistentRDDs())
    rows = [(1, "x"), (1, "x"), (2, None), (3, ""), (None, "x")]
    specs = [ModelSpec("a", True, "x", "plain", 2, 9), ModelSpec("h", True, "x", "harmony", 1, 9)]
    judged = judging.judge(spark, spark.createDataFrame(rows, "profile_id long, about_me string"), specs, Strict({"a": 2, "h": 1}, 9), str(tmp_path))
    assert Counter(map(tuple, judged.select("profile_id", "a_quality", "h_quality").collect())) == {
        (1, "bad", "bad"): 2, (2, "good", "good"): 1, (3, "good", "good"): 1, (None, None, None): 1}
    assert len(asked) == 2 and all("InMemoryTableScan" in plan for plan in asked)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == kept
    # Replies are parsed by a set number of tasks, however small they are when compressed.
    assert "REPARTITION_BY_NUM" in judged._jdf.queryExecution().executedPlan().toString()


def test_one_model_judges_every_profile(spark, sf):
    t = Tables(spark, sf)
    name = t.enabled_names[-1]
    judged = judging.judge_one_model(spark, sf, name, Fixed('Sure: {"quality": "bad", "tags": ["tone"], "improvement_points": "none"}')).toPandas()
    assert len(judged) == current_profiles(t.profiles).count()
    assert set(judged[f"{name}_quality"]) == {"bad"} and judged[f"{name}_reasoning"].isna().all()
    assert {tuple(x) for x in judged[f"{name}_tags"]} == {("tone",)} and {tuple(x) for x in judged[f"{name}_improvement_points"]} == {()}


def test_chat_prompts_hold_the_text_in_each_familys_format(spark, sf):
    texts = {r.profile_id: r.about_me or "" for r in current_profiles(Tables(spark, sf).profiles).collect()}
    rows = judging.chat_prompts(spark, sf).collect()
    families = {s.name: s.family for s in Tables(spark, sf).enabled if s.is_chat}
    assert {(r.profile_id, r.model_name, r.family) for r in rows} == {(p, *m) for p in texts for m in families.items()}
    for r in rows:
        user = f"About me:\n{texts[r.profile_id]}"
        assert r.prompt == {
            "instruct": f"<|im_start|>system\n{P.INSTRUCTIONS}<|im_end|>\n<|im_start|>user\n{user}<|im_end|>\n<|im_start|>assistant\n",
            "harmony": f"<|start|>developer<|message|>{P.INSTRUCTIONS}<|end|><|start|>user<|message|>{user}<|end|><|start|>assistant"}[r.family]


class Fixed:
    """A stand-in model that always gives the answer it was made with."""

    def __init__(self, answer):
        self.answer = answer

    def __call__(self, spec):
        return lambda prompts, max_new_tokens, attempt: [self.answer] * len(prompts)


def test_backends_with_other_settings_are_built_anew(spark, sf):
    for answer in ("one", "two"):
        got = judging.batch_generate(spark, sf, backend=Fixed(answer))
        assert {r.raw_output for r in got.select("raw_output").distinct().collect()} == {answer}


def test_model_specs_resolution(spark, sf):
    rows = {r.name: r for r in judging.resolve_model_specs(spark, sf).collect()}
    orders = sorted(r.run_order for r in rows.values() if r.enabled)
    assert orders == list(range(1, len(orders) + 1))
    assert all(r.run_order is None for r in rows.values() if not r.enabled)
    assert all(r.batch_size > 0 and r.max_new_tokens > 0 for r in rows.values())


def test_duplicate_model_names_rejected(spark):
    from verdictflow.config import load_model_specs

    df = spark.createDataFrame([("A", True), ("a", True)], "name STRING, enabled BOOLEAN")
    with pytest.raises(ValueError):
        load_model_specs(df)
