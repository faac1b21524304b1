"""Misspellings, rule proposals and advice themes, against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests import brute
from verdictflow.plans import language


def ascii_words(text) -> list[str]:
    return re.findall("[a-z]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def one_letter_less(word: str) -> set[str]:
    return {word, *(word[:i] + word[i + 1:] for i in range(len(word)))}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misspelt_words(spark, sf, folder):
    base = sf.replace("sf0.01", folder)
    held, flagged = Counter(), Counter()
    for r in brute.current_profiles(pd.read_parquet(f"{base}/profiles.parquet")).to_dict("records"):
        runs = "".join(c if c.isalpha() else " " for c in r["about_me"] or "").split(" ")
        words = {w for w in runs if re.fullmatch("[a-z]{6,}", w)}
        held.update(words)
        flagged.update(words if r["poor_grammar"] == 1 else ())
    near = defaultdict(set)
    for word in held:
        for form in one_letter_less(word):
            near[form].add(word)
    want = {}
    for word, n in held.items():
        others = set().union(*(near[f] for f in one_letter_less(word))) - {word}
        best = min(others, key=lambda c: (-held[c], c), default=None)
        if best and held[best] >= 10 * n:
            want[word] = (best, n, held[best], flagged[word])
    assert want
    assert {r.word: tuple(r[1:]) for r in language.find_misspelt_words(spark, base).collect()} == want


def test_typos_are_found_with_their_correction_and_names_left_alone(spark, tmp_path):
    texts = ["I manage the kitchen."] * 30 + ["I mange teh kitchne.", "I managge a kichen, Kitchem!", "the manager"]
    rows = pd.DataFrame({"profile_id": range(len(texts)), "about_me": texts, "poor_grammar": 1, "updated_at": pd.Timestamp("2026-02-01")})
    rows.to_parquet(tmp_path / "profiles.parquet", coerce_timestamps="us")
    got = {r.word: r.correction for r in language.find_misspelt_words(spark, str(tmp_path)).collect()}
    assert got == {"managge": "manage", "kitchne": "kitchen", "kichen": "kitchen", "manager": "manage"}


def proposed(profiles: list, min_gain: int) -> list:
    """(rank, phrase, n_fixed, n_broken) for (phrases, flagged by a human) of the profiles that the rules leave out."""
    out = []
    while True:
        fixed, broken = Counter(), Counter()
        for phrases, y in profiles:
            (fixed if y else broken).update(phrases)
        best = min(((broken[p] - n, -n, p) for p, n in fixed.items()), default=(0, 0, ""))
        if -best[0] < min_gain:
            return out
        out.append((len(out) + 1, best[2], -best[1], broken[best[2]]))
        profiles = [p for p in profiles if best[2] not in p[0]]


@pytest.mark.parametrize("min_gain", [2, 5])
def test_rule_proposals(spark, sf, min_gain):
    rules = list(pd.read_parquet(f"{sf}/screen_rules.parquet").itertuples())

    def hit(text: str, r) -> bool:
        case = re.ASCII | (re.IGNORECASE if r.ignore_case else 0)
        return bool(re.search(r.pattern, re.sub(r.exempt, " ", text, flags=case) if r.exempt else text, case))

    profiles = defaultdict(list)
    for p in brute.current_profiles(pd.read_parquet(f"{sf}/profiles.parquet")).to_dict("records"):
        text, words = p["about_me"] or "", ascii_words(p["about_me"])
        phrases = {" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)}
        found = {r.tag for r in rules if hit(text, r)}
        for tag in brute.TAGS:
            if tag not in found and (pd.isna(p[tag]) or p[tag] in (0, 1)):
                profiles[tag].append((phrases, p[tag] == 1))
    want = {(tag, *row) for tag in brute.TAGS for row in proposed(profiles[tag], min_gain)}
    assert min_gain > 2 or want
    assert {tuple(r) for r in language.propose_lexicon_rules(spark, sf, min_gain).collect()} == want


def test_proposals_read_profiles_without_texts(spark, tmp_path):
    """What each proposal reads again has the numbers of the phrases that can still be proposed, and no texts."""
    rows = [(1, ["a", "a b", "b", None], 1), (2, ["b", "a"], 1), (3, ["b", "c"], 0), (4, ["c"], 1), (5, ["a"], None)]
    profiles = spark.createDataFrame(rows, "profile_id long, phrases array<string>, poor_grammar int")
    useful, held = language.useful_phrases(profiles, ["poor_grammar"], 2, str(tmp_path / "phrases"))
    ids = {r.phrase: r.id for r in useful.collect()}
    assert set(ids) == {"a", "b"} and "string" not in held._jdf.schema().simpleString()
    assert sorted((sorted(r.ids), r.poor_grammar) for r in held.where("poor_grammar is not null").collect()) == sorted(
        [(sorted(ids.values()), 1), (sorted(ids.values()), 1), ([ids["b"]], 0)])


def grouped(advice: list[tuple[str, set]]) -> dict:
    """The theme of each piece of advice, taken in order."""
    starts, theme = [], {}
    for example, words in advice:
        theme[example] = next((s for s, first in starts if 2 * len(first & words) >= len(first | words)), example)
        if theme[example] == example:
            starts.append((example, words))
    return theme


def test_advice_themes(spark, sf):
    profiles, replies, specs = (pd.read_parquet(f"{sf}/{n}.parquet") for n in ("profiles", "model_replies", "model_specs"))
    verdicts, wordings, given = Counter(), defaultdict(Counter), defaultdict(set)
    for r in brute.results(profiles, replies, specs).to_dict("records"):
        for m in brute.enabled(specs):
            points = {p for p in r[f"{m['name']}_improvement_points"] if p and ascii_words(p)}
            for p in points:
                wordings[frozenset(ascii_words(p))][p] += 1
            for words in {frozenset(ascii_words(p)) for p in points}:
                verdicts[words] += 1
                given[words, m["name"]].add(r["profile_id"])
    example = {words: min(c, key=lambda p: (-c[p], p)) for words, c in wordings.items()}
    theme = grouped([(example[w], w) for w in sorted(verdicts, key=lambda w: (-verdicts[w], example[w]))])
    want = defaultdict(set)
    for (words, model), ids in given.items():
        want[theme[example[words]], model] |= ids
    assert {(r.theme, r.Model): r.n_profiles for r in language.group_advice_themes(spark, sf).collect()} == {k: len(v) for k, v in want.items()}


def test_themes_along_chains_of_similar_advice(spark, tmp_path):
    # Each neighbour in the chain is similar, so that themes depend on the ones before them.
    advice = [(f"{i:02d}", set("abcdefghijklmnopqrstuvwxyz"[i:i + 4])) for i in (5, 7, 6, 0, 1, 2, 3, 4, 12, 11, 10, 9, 8, 20)]
    rows = [((k, e), e, sorted(w)) for k, (e, w) in enumerate(advice)]
    table = spark.createDataFrame(rows, "order struct<less: long, example: string>, example string, words array<string>")
    got = {r.example: r.theme for r in language.advice_themes(table, str(tmp_path / "a")).collect()}
    assert got == grouped(advice) and len(set(got.values())) not in (1, len(got))
    alone = language.advice_themes(table.where("example in ('00', '20')"), str(tmp_path / "b")).collect()
    assert sorted(map(tuple, alone)) == [("00", "00"), ("20", "20")]


def test_profiles_per_theme_are_counted_without_texts(spark):
    """The rows that are sorted and counted, one for each piece of advice given, hold neither words nor themes."""
    said = spark.createDataFrame([(1, "a", ["add", "skills"]), (1, "a", ["add", "more", "skills"]), (2, "a", ["add", "skills"]), (2, "b", ["less", "slang"])],
                                 "profile_id long, Model string, words array<string>")
    themes = spark.createDataFrame([(["add", "skills"], "Add skills"), (["add", "more", "skills"], "Add skills"), (["less", "slang"], "Less slang")],
                                   "words array<string>, theme string").selectExpr("xxhash64(words) as advice", "xxhash64(theme) as theme_id", "theme")
    found = language.profiles_per_theme(said, themes)
    assert {tuple(r) for r in found.collect()} == {("Add skills", "a", 2), ("Less slang", "b", 1)}
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    counts = [line for line in plan if "Aggregate" in line and "profile_id" in line]
    joins = [line for line in plan if "Join" in line]
    assert counts and len(joins) == 2 and not any("words" in line or " theme#" in line for line in counts + joins)
