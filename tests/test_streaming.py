"""Streaming jobs: same answers as batch, and idempotent under re-delivery and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from verdictflow.plans import scoring
from verdictflow.plans.context import Tables
from verdictflow.sources import tables
from verdictflow.streaming import profiles as sp
from verdictflow.streaming import replies as sr


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_stream_score_equals_batch(spark, sf, tmp_path):
    live = sr.stream_score_replies(spark, sf, out_dir=str(tmp_path / "live"))
    assert _rows(live) == _rows(scoring.compare_models(spark, sf))


def test_hourly_counts_equal_batch(spark, sf, tmp_path):
    got = sr.stream_hourly_reply_counts(spark, sf, out_dir=str(tmp_path / "hourly"))
    r = Tables(spark, sf).replies.dropDuplicates(["reply_id"])
    want = r.groupBy(F.window("generated_at", "1 hour").start.alias("window_start"), "model_name").agg(
        F.count(F.lit(1)).alias("n_replies"))
    assert _rows(got) == _rows(want, got.columns)


def test_hourly_counts_with_the_newest_file_first(spark, sf, tmp_path):
    """Old files that are read last, as after a backfill, count in full."""
    log = Tables(spark, sf).replies.toPandas().sort_values("generated_at", ascending=False)
    folder = tmp_path / "tables" / "model_replies.parquet"
    folder.mkdir(parents=True)
    size = len(log) // 3 + 1
    for i in range(3):
        path = folder / f"part-{i}.parquet"
        log[i * size:(i + 1) * size].to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i * 100,) * 2)
    got = sr.stream_hourly_reply_counts(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "out"), max_files=1)
    assert got.agg(F.sum("n_replies")).first()[0] == log["reply_id"].nunique()


def test_a_failed_read_stops_the_merge(spark, sf, tmp_path, monkeypatch):
    t, out = Tables(spark, sf), str(tmp_path / "merge")
    sr.merge_batch(spark, t.replies.filter("reply_id % 2 = 0"), 0, out, t.harmony)
    before = _rows(sr.verdict_table(spark, out))
    with monkeypatch.context() as m:
        m.setattr(tables, "read_if_written", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sr.merge_batch(spark, t.replies.filter("reply_id % 2 = 1"), 1, out, t.harmony)
    assert _rows(sr.verdict_table(spark, out)) == before


def test_merge_is_order_and_redelivery_independent(spark, sf, tmp_path):
    t = Tables(spark, sf)
    replies = t.replies.withColumn("_b", F.abs(F.xxhash64("reply_id")) % 3)
    # Batches arrive out of order; batch 1 is delivered twice (a restart after a stop).
    out = str(tmp_path / "merge")
    for batch_id, part in [(0, 2), (1, 0), (2, 0), (3, 1)]:
        sr.merge_batch(spark, replies.filter(F.col("_b") == part).drop("_b"), batch_id, out, t.harmony)
    merged = sr.verdict_table(spark, out)
    once = str(tmp_path / "once")
    sr.merge_batch(spark, t.replies, 0, once, t.harmony)
    assert _rows(merged) == _rows(sr.verdict_table(spark, once))
    latest = {(r.profile_id, r.model_name): r.reply_id for r in t.replies
              .groupBy("profile_id", "model_name").agg(F.max_by("reply_id", F.struct("generated_at", "reply_id"))
                                                       .alias("reply_id")).collect()}
    assert {(r.profile_id, r.model_name): r.reply_id for r in merged.collect()} == latest
    counts = {(r.profile_id, r.model_name): r.n for r in t.replies.groupBy("profile_id", "model_name")
              .agg(F.count_distinct("reply_id").alias("n")).collect()}
    assert {(r.profile_id, r.model_name): r.n_replies for r in merged.collect()} == counts


def test_merge_restart_of_same_batch_changes_nothing(spark, sf, tmp_path):
    t = Tables(spark, sf)
    out = str(tmp_path / "again")
    sr.merge_batch(spark, t.replies, 0, out, t.harmony)
    first = _rows(sr.verdict_table(spark, out))
    sr.merge_batch(spark, t.replies, 1, out, t.harmony)
    sr.merge_batch(spark, t.replies, 1, out, t.harmony)
    assert _rows(sr.verdict_table(spark, out)) == first


def test_stream_screen_one_row_per_version_and_restart(spark, sf, tmp_path):
    out = str(tmp_path / "screen")
    got = sp.stream_rule_screen_profiles(spark, sf, out_dir=out)
    versions = Tables(spark, sf).profiles.select("profile_id", "updated_at").distinct()
    assert got.count() == versions.count() == got.select("profile_id", "updated_at").distinct().count()
    again = sp.stream_rule_screen_profiles(spark, sf, out_dir=out)
    assert again.count() == got.count()


def _split_log(sf, folder, parts):
    """Copy the small tables and split the reply log, in arrival order, into `parts` files."""
    import os
    import shutil

    import pandas as pd

    os.makedirs(folder, exist_ok=True)
    for name in ("profiles", "model_specs", "tag_aliases", "screen_rules"):
        shutil.copy(os.path.join(sf, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    log = pd.read_parquet(os.path.join(sf, "model_replies.parquet")).sort_values("logged_at")
    os.makedirs(os.path.join(folder, "model_replies.parquet"), exist_ok=True)
    size = -(-len(log) // parts)
    return [log.iloc[i * size:(i + 1) * size] for i in range(parts)]


def _add_files(folder, chunks, start):
    import os

    for i, chunk in enumerate(chunks, start=start):
        chunk.to_parquet(os.path.join(folder, "model_replies.parquet", f"part-{i:03d}.parquet"), index=False)


def test_many_batches_with_a_restart_equal_batch(spark, sf, tmp_path):
    base = str(tmp_path / "tables")
    chunks = _split_log(sf, base, 5)
    out_score, out_hourly, out_merge = (str(tmp_path / n) for n in ("score", "hourly", "merge"))
    _add_files(base, chunks[:2], 0)
    sr.stream_score_replies(spark, base, out_dir=out_score, max_files=1)
    sr.stream_hourly_reply_counts(spark, base, out_dir=out_hourly, max_files=1)
    sr.merge_replies_into_verdicts(spark, base, out_dir=out_merge, max_files=1)
    # The streams stop; more of the log arrives; the same streams start again from their checkpoints.
    _add_files(base, chunks[2:], 2)
    live = sr.stream_score_replies(spark, base, out_dir=out_score, max_files=1)
    hourly = sr.stream_hourly_reply_counts(spark, base, out_dir=out_hourly, max_files=1)
    merged = sr.merge_replies_into_verdicts(spark, base, out_dir=out_merge, max_files=1)
    assert _rows(live) == _rows(scoring.compare_models(spark, sf))
    r = Tables(spark, sf).replies.dropDuplicates(["reply_id"])
    want = r.groupBy(F.window("generated_at", "1 hour").start.alias("window_start"), "model_name").agg(
        F.count(F.lit(1)).alias("n_replies"))
    assert _rows(hourly) == _rows(want, hourly.columns)
    once = str(tmp_path / "once")
    t = Tables(spark, sf)
    sr.merge_batch(spark, t.replies, 0, once, t.harmony)
    assert _rows(merged) == _rows(sr.verdict_table(spark, once))


def test_profile_stream_dedups_across_batches_and_restart(spark, sf, tmp_path):
    import os
    import shutil

    import pandas as pd

    base = str(tmp_path / "tables")
    os.makedirs(os.path.join(base, "profiles.parquet"))
    for name in ("model_specs", "tag_aliases", "screen_rules"):
        shutil.copy(os.path.join(sf, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    p = pd.read_parquet(os.path.join(sf, "profiles.parquet")).sort_values("updated_at")
    # Every file also repeats some rows of the previous one, so copies arrive in later batches.
    chunks = [p.iloc[i:i + 120] for i in range(0, len(p), 100)]

    def add(start, stop):
        for i in range(start, stop):
            chunks[i].to_parquet(os.path.join(base, "profiles.parquet", f"part-{i:03d}.parquet"), index=False)

    out = str(tmp_path / "screen")
    add(0, 2)
    sp.stream_rule_screen_profiles(spark, base, out_dir=out, max_files=1)
    add(2, len(chunks))
    got = sp.stream_rule_screen_profiles(spark, base, out_dir=out, max_files=1)
    versions = p[["profile_id", "updated_at"]].drop_duplicates()
    assert got.count() == len(versions)
    assert got.select("profile_id", "updated_at").distinct().count() == len(versions)
    from verdictflow.operators import screening as S

    rules = S.load_rules(Tables(spark, sf).screen_rules)
    want = S.rule_screen(Tables(spark, sf).profiles.distinct(), rules, keep=["profile_id", "updated_at"])
    assert _rows(got) == _rows(want, got.columns)


def test_stream_judge_one_row_per_version_and_model(spark, sf, tmp_path):
    out = str(tmp_path / "judge")
    got = sp.stream_judge_profiles(spark, sf, out_dir=out)
    t = Tables(spark, sf)
    versions = t.profiles.select("profile_id", "updated_at").distinct().count()
    assert got.count() == versions * len(t.enabled)
    assert got.select("profile_id", "updated_at", "model_name").distinct().count() == got.count()
    assert sp.stream_judge_profiles(spark, sf, out_dir=out).count() == got.count()
    for m in t.harmony:
        assert got.filter((F.col("model_name") == m) & F.col("raw_output").contains("assistantfinal")).count() == 0
