"""Scoring jobs against the plain-Python oracle on the sf0.01 tables."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute
from verdictflow.plans import scoring


def _tables(sf):
    p = pd.read_parquet(f"{sf}/profiles.parquet")
    r = pd.read_parquet(f"{sf}/model_replies.parquet")
    s = pd.read_parquet(f"{sf}/model_specs.parquet")
    a = pd.read_parquet(f"{sf}/tag_aliases.parquet")
    return p, r, s, dict(zip(a.alias, a.tag))


def _key(df):
    return df.sort_values(["Model", "Tag"]).reset_index(drop=True)


@pytest.mark.parametrize("aliases", [False, True])
def test_compare_models_matches_oracle(spark, sf, aliases):
    p, r, s, amap = _tables(sf)
    res = brute.results(p, r, s)
    models = [m["name"] for m in brute.enabled(s)]
    want = _key(brute.compare(res, models, amap if aliases else None))
    job = scoring.alias_aware_scoring if aliases else scoring.compare_models
    got = _key(job(spark, sf).toPandas())
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


# Golden rows: eight profiles, model m1 with the verdicts below, model m2 never parsed.
GOLDEN = [
    (1, "good", 0, 0, 0, 0, "good", []),
    (2, "bad", 1, 0, 0, 0, "bad", ["personal_information"]),
    (3, " BAD ", 0, 1, 0, 0, "good", []),
    (4, "bad", 0, 0, 0, 1, "bad", ["grammar"]),
    (5, "Good", 0, 0, 0, None, "bad", ["poor_grammar"]),
    (6, None, 0, 0, 0, 0, "bad", ["poor_grammar"]),
    (7, "bad", 1, 0, 0, 1, None, []),
    (8, "1", 0, 0, 0, 0, "good", []),
]
GOLDEN_SCHEMA = ("profile_id BIGINT, Human_flag STRING, personal_information INT, sensitive_information INT, "
                 "inappropriate_information INT, poor_grammar INT, m1_quality STRING, m1_tags ARRAY<STRING>, "
                 "m2_quality STRING, m2_tags ARRAY<STRING>")
# (Model, Tag): TP, FP, FN, TN
GOLDEN_COUNTS = {
    ("m1", "personal_information"): (1, 0, 1, 6), ("m1", "sensitive_information"): (0, 0, 1, 7),
    ("m1", "inappropriate_information"): (0, 0, 0, 8), ("m1", "poor_grammar"): (0, 2, 2, 4),
    ("m1", "overall"): (2, 1, 1, 1),
    ("m2", "personal_information"): (0, 0, 2, 6), ("m2", "sensitive_information"): (0, 0, 1, 7),
    ("m2", "inappropriate_information"): (0, 0, 0, 8), ("m2", "poor_grammar"): (0, 0, 2, 6),
}


def _golden(spark):
    return spark.createDataFrame([(*r, None, []) for r in GOLDEN], GOLDEN_SCHEMA)


def test_golden_metrics(spark):
    from verdictflow.operators.scoring import compare, confusion_counts, results_long

    long = results_long(_golden(spark), ["m1", "m2"])
    counts = {(r.Model, r.Tag): (r.TP, r.FP, r.FN, r.TN) for r in confusion_counts(long).collect()}
    assert counts == GOLDEN_COUNTS
    m = {(r.Model, r.Tag): r for r in compare(long).collect()}
    o = m[("m1", "overall")]
    assert (o.Support, o.Precision, o.Recall) == (5, 2 / 3, 2 / 3)
    assert o.F1_Score == pytest.approx(2 / 3) and o.Accuracy == pytest.approx(3 / 5)
    p = m[("m1", "personal_information")]
    assert (p.Support, p.Precision, p.Recall, p.Accuracy) == (2, 1.0, 0.5, 7 / 8)
    assert p.F1_Score == pytest.approx(2 / 3)
    assert m[("m1", "inappropriate_information")].Accuracy == 1.0
    assert m[("m1", "inappropriate_information")].Precision == 0.0


def test_golden_aliases_and_missing_columns(spark):
    from verdictflow.operators.scoring import confusion_counts, results_long

    aliases = {"grammar": "poor_grammar", "personal_info": "personal_information"}
    long = results_long(_golden(spark), ["m1"], aliases=aliases)
    counts = {(r.Model, r.Tag): (r.TP, r.FP, r.FN, r.TN) for r in confusion_counts(long).collect()}
    assert counts[("m1", "poor_grammar")] == (1, 2, 1, 4)
    narrow = _golden(spark).drop("sensitive_information", "m2_tags")
    tags = {(r.Model, r.Tag) for r in confusion_counts(results_long(narrow, ["m1", "m2"])).collect()}
    assert ("m1", "sensitive_information") not in tags and not any(m == "m2" for m, _ in tags)
    two = _golden(spark).withColumn("personal_information", F.when(F.col("profile_id") == 2, 2)
                                    .otherwise(F.col("personal_information")))
    c = {(r.Model, r.Tag): (r.TP, r.FP, r.FN, r.TN) for r in confusion_counts(results_long(two, ["m1"])).collect()}
    assert c[("m1", "personal_information")] == (0, 0, 1, 6)


def test_report_formatting(spark):
    from verdictflow.operators.scoring import format_ratio

    ratios = sorted({a / b for b in range(1, 201) for a in range(0, b + 1)})
    df = spark.createDataFrame([(x,) for x in ratios], "x DOUBLE")
    got = [r[0] for r in df.orderBy("x").select(format_ratio(F.col("x"))).collect()]
    assert got == ["{:.2f}".format(x) for x in ratios]


def _oracle(sf):
    p, r, s, amap = _tables(sf)
    res = brute.results(p, r, s)
    return res, [m["name"] for m in brute.enabled(s)]


def test_pairs_predictions_and_rankings_match_oracle(spark, sf):
    res, models = _oracle(sf)
    pairs, preds, per_profile = set(), set(), {}
    for _, row in res.iterrows():
        for m in models:
            y, p = brute.encode(row["Human_flag"]), brute.encode(row[f"{m}_quality"])
            for t in brute.TAGS:
                preds.add((row.profile_id, m, t, 1 if t in row[f"{m}_tags"] else 0))
            if y != -1 and p != -1:
                pairs.add((row.profile_id, m, y, p))
                w, n = per_profile.get(row.profile_id, (0, 0))
                per_profile[row.profile_id] = (w + (y != p), n + 1)
    got_pairs = {tuple(r) for r in scoring.valid_label_pairs(spark, sf).collect()}
    assert got_pairs == pairs
    got_preds = {tuple(r) for r in scoring.tag_predicted(spark, sf).collect()}
    assert got_preds == preds
    ranked = sorted(((-w, pid, w, n) for pid, (w, n) in per_profile.items() if w >= 1))[:100]
    want = [(i + 1, pid, w, n) for i, (_, pid, w, n) in enumerate(ranked)]
    assert [tuple(r) for r in scoring.hardest_profiles(spark, sf).orderBy("rank").collect()] == want


def test_disagreements_match_oracle(spark, sf):
    res, models = _oracle(sf)
    want = {}
    for _, row in res.iterrows():
        codes = {m: brute.encode(row[f"{m}_quality"]) for m in models}
        bad = sorted(m for m, c in codes.items() if c == 1)
        good = [m for m, c in codes.items() if c == 0]
        if bad and good:
            want[row.profile_id] = (len(bad), len(good), bad)
    got = {r.profile_id: (r.n_bad, r.n_good, list(r.bad_models))
           for r in scoring.model_disagreements(spark, sf).collect()}
    assert got == want


def test_sliced_metrics_match_oracle(spark, sf):
    res, models = _oracle(sf)
    for (col, job) in (("locale", scoring.metrics_by_locale), ("band", scoring.metrics_by_length_band)):
        if col == "band":
            n = res.about_me.fillna("").str.len()
            res["band"] = pd.cut(n, [-1, 199, 999, 4999, 10**9], labels=["0-199", "200-999", "1000-4999", "5000+"]
                                 ).astype(str)
        want = []
        for key, part in res.groupby(res[col].fillna("<null>"), dropna=False):
            w = brute.compare(part.reset_index(drop=True), models)
            w[col] = None if key == "<null>" else key
            want.append(w)
        want = pd.concat(want).sort_values([col, "Model", "Tag"]).reset_index(drop=True)
        got = job(spark, sf).toPandas()
        got[col] = got[col].where(got[col].notna(), None)
        got = got.sort_values([col, "Model", "Tag"]).reset_index(drop=True)
        pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_report_job_and_filters(spark, sf):
    full = {(r.Model, r.Tag): r for r in scoring.compare_models(spark, sf).collect()}
    per_tag = {(r.Model, r.Tag) for r in scoring.per_tag_metrics(spark, sf).collect()}
    overall = {(r.Model, r.Tag) for r in scoring.overall_metrics(spark, sf).collect()}
    assert per_tag | overall == set(full) and not per_tag & overall
    rep = scoring.metrics_report(spark, sf)
    assert rep.columns == ["Tag", "Precision", "Recall", "F1_Score", "Support", "TP", "FP", "FN", "Accuracy", "Model"]
    for r in rep.collect():
        assert r.Precision == "{:.2f}".format(full[(r.Model, r.Tag)].Precision)


def test_overall_kappa_matches_oracle(spark, sf):
    res, models = _oracle(sf)
    want = {}
    for m in models:
        cells = {(1, 1): 0, (0, 1): 0, (1, 0): 0, (0, 0): 0}
        for hf, q in zip(res["Human_flag"], res[f"{m}_quality"]):
            y, p = brute.encode(hf), brute.encode(q)
            if y != -1 and p != -1:
                cells[(y, p)] += 1
        n = sum(cells.values())
        if not n:
            continue
        tp, fp, fn, tn = cells[(1, 1)], cells[(0, 1)], cells[(1, 0)], cells[(0, 0)]
        po = (tp + tn) / n
        pe = ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / (n * n)
        want[m] = (n, po, (po - pe) / (1 - pe) if pe < 1 else 0.0)
    got = {r.Model: (r.n_pairs, r.Accuracy, r.kappa) for r in scoring.overall_kappa(spark, sf).collect()}
    assert set(got) == set(want)
    for m in want:
        assert got[m][0] == want[m][0]
        assert got[m][1] == pytest.approx(want[m][1]) and got[m][2] == pytest.approx(want[m][2])


def test_metrics_by_run_matches_oracle(spark, sf):
    p, r, s, _ = _tables(sf)
    cur = brute.current_profiles(p).set_index("profile_id")
    models = brute.enabled(s)
    r = r.drop_duplicates("reply_id").sort_values(["profile_id", "model_name", "run_id", "generated_at", "reply_id"])
    newest = r.groupby(["profile_id", "model_name", "run_id"], as_index=False).tail(1)
    want = []
    for m in models:
        mine = newest[(newest.model_name == m["name"]) & newest.profile_id.isin(cur.index)]
        for run, part in mine.groupby("run_id"):
            rows = cur.loc[part.profile_id].reset_index()
            qs, ts = [], []
            for raw in part.raw_output:
                raw = None if raw is None or (isinstance(raw, float) and pd.isna(raw)) else raw
                text = brute.final_channel(raw) if m["harmony"] else raw
                q, _, t, _ = brute.verdict_fields(brute.parse_verdict(text))
                qs.append(q)
                ts.append(t)
            rows[f"{m['name']}_quality"], rows[f"{m['name']}_tags"] = qs, ts
            w = brute.compare(rows, [m["name"]])
            w["run_id"] = run
            want.append(w)
    want = pd.concat(want).sort_values(["run_id", "Model", "Tag"]).reset_index(drop=True)
    got = scoring.metrics_by_run(spark, sf).toPandas().sort_values(["run_id", "Model", "Tag"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)


def test_tag_confusion_matches_oracle(spark, sf):
    res, models = _oracle(sf)
    want = {}
    for _, row in res.iterrows():
        human = [t for t in brute.TAGS if row[t] == 1]
        for m in models:
            given = sorted(set("(none)" if x is None else x for x in row[f"{m}_tags"])) or ["(none)"]
            for h in human:
                for g in given:
                    key = (m, h, g)
                    want[key] = want.get(key, 0) + 1
    got = {(r.Model, r.human_tag, r.predicted_tag): r.n_profiles for r in scoring.tag_confusion(spark, sf).collect()}
    assert got == want


def test_results_table_matches_oracle(spark, sf):
    res, models = _oracle(sf)
    want = {row.profile_id: row for _, row in res.iterrows()}
    got = scoring.results(spark, sf).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r.profile_id]
        assert r.about_me == (None if pd.isna(w.about_me) else w.about_me)
        for m in models:
            assert r[f"{m}_raw_output"] == w[f"{m}_raw_output"], (r.profile_id, m)
            assert r[f"{m}_quality"] == w[f"{m}_quality"] and r[f"{m}_reasoning"] == w[f"{m}_reasoning"]
            assert list(r[f"{m}_tags"]) == w[f"{m}_tags"]
            assert list(r[f"{m}_improvement_points"]) == w[f"{m}_improvement_points"]


def test_write_results_round_trip_matches_oracle(spark, sf, tmp_path):
    import json

    res, models = _oracle(sf)
    want = {row.profile_id: row for _, row in res.iterrows()}
    back = scoring.write_results(spark, sf, out_dir=str(tmp_path / "w")).collect()
    assert len(back) == len(want)
    for r in back:
        w = want[r.profile_id]
        assert (r.about_me or "") == (w.about_me if isinstance(w.about_me, str) else "")
        for m in models:
            assert json.loads(r[f"{m}_tags"]) == w[f"{m}_tags"]
            assert json.loads(r[f"{m}_improvement_points"]) == w[f"{m}_improvement_points"]


def test_rule_vs_model_agreement_matches_oracle(spark, sf):
    from tests.compare import duck
    from verdictflow.plans import screening

    res, models = _oracle(sf)
    flags = duck(sf).sql(screening.RULE_SCREEN_PROFILES_SQL).fetchdf().set_index("profile_id")
    swapped = res.copy()
    for t in brute.TAGS:
        swapped[t] = [int(bool(flags.loc[pid, t])) for pid in res.profile_id]
    swapped["Human_flag"] = [flags.loc[pid, "quality"] for pid in res.profile_id]
    want = _key(brute.compare(swapped, models))
    got = _key(screening.rule_vs_model_agreement(spark, sf).toPandas())
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_weekly_overall_metrics_matches_oracle(spark, sf):
    import datetime as dt

    p, r, s, _ = _tables(sf)
    res = brute.results(p, r, s)
    latest = brute.latest_replies(r).set_index(["profile_id", "model_name"])
    cells = {}
    for _, row in res.iterrows():
        for m in (x["name"] for x in brute.enabled(s)):
            if (row.profile_id, m) not in latest.index:
                continue
            y, q = brute.encode(row["Human_flag"]), brute.encode(row[f"{m}_quality"])
            if y == -1 or q == -1:
                continue
            ts = pd.Timestamp(latest.loc[(row.profile_id, m), "generated_at"]).tz_convert("UTC").tz_localize(None)
            day = ts.normalize()
            week = (day - dt.timedelta(days=day.weekday())).to_pydatetime()
            c = cells.setdefault((week, m), [0, 0, 0, 0])
            c[{(1, 1): 0, (0, 1): 1, (1, 0): 2, (0, 0): 3}[(y, q)]] += 1
    want = {}
    for key, (tp, fp, fn, tn) in cells.items():
        pr, rc, f1, acc = brute.metrics(tp, fp, fn, tn)
        want[key] = (pr, rc, f1, tp + fp + fn + tn, tp, fp, fn, acc)
    got = {(r.week_start, r.Model): (r.Precision, r.Recall, r.F1_Score, r.Support, r.TP, r.FP, r.FN, r.Accuracy)
           for r in scoring.weekly_overall_metrics(spark, sf).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][3:7] == want[k][3:7]
        assert got[k][:3] == pytest.approx(want[k][:3]) and got[k][7] == pytest.approx(want[k][7])


def test_stale_verdicts_match_oracle(spark, sf):
    p, r, s, _ = _tables(sf)
    cur = brute.current_profiles(p).set_index("profile_id")
    latest = brute.latest_replies(r)
    names = {m["name"] for m in brute.enabled(s)}
    want = set()
    for _, row in latest.iterrows():
        if row.model_name in names and row.profile_id in cur.index:
            if row.generated_at < cur.loc[row.profile_id, "updated_at"]:
                want.add((row.profile_id, row.model_name))
    got = {(x.profile_id, x.model_name) for x in scoring.stale_verdicts(spark, sf).collect()}
    assert got == want


def test_tag_usage_drift_matches_oracle(spark, sf):
    import datetime as dt

    p, r, s, _ = _tables(sf)
    models = {m["name"]: m["harmony"] for m in brute.enabled(s)}
    cells = {}
    for _, row in r.drop_duplicates("reply_id").iterrows():
        if row.model_name not in models:
            continue
        raw = None if row.raw_output is None or (isinstance(row.raw_output, float) and pd.isna(row.raw_output)) \
            else row.raw_output
        text = brute.final_channel(raw) if models[row.model_name] else raw
        v = brute.parse_verdict(text)
        if v is None:
            continue
        tags = brute.verdict_fields(v)[2]
        day = pd.Timestamp(row.generated_at).tz_convert("UTC").tz_localize(None).normalize()
        week = (day - dt.timedelta(days=day.weekday())).to_pydatetime()
        c = cells.setdefault((week, row.model_name), [0, {t: 0 for t in brute.TAGS}])
        c[0] += 1
        for t in brute.TAGS:
            c[1][t] += t in tags
    want = {(w, m, t): (n, k[t]) for (w, m), (n, k) in cells.items() for t in brute.TAGS}
    got = {(x.week_start, x.model_name, x.Tag): (x.n_parsed, x.n_tagged)
           for x in scoring.tag_usage_drift(spark, sf).collect()}
    assert got == want
