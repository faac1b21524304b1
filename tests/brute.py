"""Plain-Python versions of the job semantics, used as oracles in tests.

Written row by row with the standard library, independently of the Spark
code, so that both can be compared on the same tables.
"""

from __future__ import annotations

import contextlib
import json
import math
import re

import pandas as pd

TAGS = ["personal_information", "sensitive_information", "inappropriate_information", "poor_grammar"]
MARKER = "assistantfinal"


def encode(x) -> int:
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return -1
    return {"bad": 1, "good": 0}.get(str(x).strip().lower(), -1)


def final_channel(text) -> str:
    """What follows the first marker, or everything, without white space around it."""
    reply = text if isinstance(text, str) else ""
    return reply.partition(MARKER)[2 if MARKER in reply else 0].strip()


def _reject(constant):
    raise ValueError(f"{constant} is not JSON")


STRICT = json.JSONDecoder(parse_constant=_reject)


def parse_verdict(text):
    """The object that the reply is or, unless the reply is some other JSON value, the one its outermost braces span."""
    reply = text.strip() if isinstance(text, str) else ""
    span = re.search(r"\{.*\}", reply, re.DOTALL)
    for candidate in (reply, span and span[0]):
        with contextlib.suppress(ValueError):
            value = STRICT.decode(candidate or "")
            return value if type(value) is dict else None
    return None


def scalar_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def verdict_fields(v):
    if v is None:
        return None, None, [], []
    tags = v.get("tags")
    pts = v.get("improvement_points")
    return (
        scalar_text(v.get("quality")),
        scalar_text(v.get("reasoning")),
        [scalar_text(x) for x in tags] if isinstance(tags, list) else [],
        [scalar_text(x) for x in pts] if isinstance(pts, list) else [],
    )


def current_profiles(profiles: pd.DataFrame) -> pd.DataFrame:
    p = profiles.sort_values(["profile_id", "updated_at"])
    return p.groupby("profile_id", as_index=False).tail(1).reset_index(drop=True)


def latest_replies(replies: pd.DataFrame) -> pd.DataFrame:
    r = replies.drop_duplicates("reply_id").sort_values(["profile_id", "model_name", "generated_at", "reply_id"])
    return r.groupby(["profile_id", "model_name"], as_index=False).tail(1).reset_index(drop=True)


def enabled(specs: pd.DataFrame) -> list[dict]:
    out = []
    for _, s in specs.iterrows():
        if pd.notna(s["enabled"]) and not bool(s["enabled"]):
            continue
        out.append({"name": s["name"], "harmony": bool(s["is_harmony"]) if pd.notna(s["is_harmony"]) else False})
    return out


def results(profiles, replies, specs) -> pd.DataFrame:
    cur = current_profiles(profiles)
    lat = latest_replies(replies)
    out = cur.copy()
    for m in enabled(specs):
        lm = lat[lat.model_name == m["name"]].set_index("profile_id")
        raws, qs, rs, ts, ips = [], [], [], [], []
        for pid in cur.profile_id:
            if pid in lm.index:
                raw = lm.loc[pid, "raw_output"]
                raw = None if (raw is None or (isinstance(raw, float) and math.isnan(raw))) else raw
                if m["harmony"]:
                    raw = final_channel(raw)
                q, r, t, ip = verdict_fields(parse_verdict(raw))
            else:
                raw, q, r, t, ip = None, None, None, [], []
            raws.append(raw); qs.append(q); rs.append(r); ts.append(t); ips.append(ip)
        n = m["name"]
        out[f"{n}_raw_output"], out[f"{n}_quality"], out[f"{n}_reasoning"] = raws, qs, rs
        out[f"{n}_tags"], out[f"{n}_improvement_points"] = ts, ips
    return out


def metrics(tp, fp, fn, tn):
    p = tp / (tp + fp) if tp + fp > 0 else 0.0
    r = tp / (tp + fn) if tp + fn > 0 else 0.0
    f1 = 2 * (p * r) / (p + r) if p + r > 0 else 0.0
    n = tp + fp + fn + tn
    return p, r, f1, ((tp + tn) / n if n > 0 else 0.0)


def compare(res: pd.DataFrame, models: list[str], aliases: dict | None = None) -> pd.DataFrame:
    rows = []
    for m in models:
        for t in TAGS:
            tp = fp = fn = tn = 0
            for truth, tags in zip(res[t], res[f"{m}_tags"]):
                y = 0 if truth is None or pd.isna(truth) else int(truth)
                tags = [aliases.get(x, x) for x in tags] if aliases else tags
                pr = 1 if t in tags else 0
                if y not in (0, 1):
                    continue
                tp += y == 1 and pr == 1; fp += y == 0 and pr == 1
                fn += y == 1 and pr == 0; tn += y == 0 and pr == 0
            p, r, f1, acc = metrics(tp, fp, fn, tn)
            rows.append((m, t, p, r, f1, tp + fn, tp, fp, fn, acc))
        tp = fp = fn = tn = 0
        for hf, q in zip(res["Human_flag"], res[f"{m}_quality"]):
            y, pr = encode(hf), encode(q)
            if y == -1 or pr == -1:
                continue
            tp += y == 1 and pr == 1; fp += y == 0 and pr == 1
            fn += y == 1 and pr == 0; tn += y == 0 and pr == 0
        if tp + fp + fn + tn:
            p, r, f1, acc = metrics(tp, fp, fn, tn)
            rows.append((m, "overall", p, r, f1, tp + fp + fn + tn, tp, fp, fn, acc))
    return pd.DataFrame(rows, columns=["Model", "Tag", "Precision", "Recall", "F1_Score", "Support",
                                       "TP", "FP", "FN", "Accuracy"])
