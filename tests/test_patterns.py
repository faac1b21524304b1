"""The words that rule patterns need, and rules that look for them first."""

from __future__ import annotations

import re

import pytest

from verdictflow.functions.patterns import needed_words
from verdictflow.operators.screening import Rule, with_rule_hits
from verdictflow.plans.screening import score_rule_screen


@pytest.mark.parametrize(("pattern", "words"), [
    (r"\b(cat|dogs?)\b", {"cat", "dog"}),
    (r"[a-z.]+@[a-z]+\.com", {".com"}),
    (r"tax file number|TFN", {"number", "TFN"}),
    (r"((ab|cd)e)+f", {"ab", "cd"}),
    (r"xab+c{2,}", {"xab"}),
    (r"ab{0,2}c?", {"a"}),
    (r"café!!", {"caf"}),
    (r"(cat)?[0-9]{3}", set()),
    (r"cat|[0-9]", set()),
    (r"(cat|)", set()),
    (r"", set()),
    # Syntax that is not read.
    (r"(?i)cat", set()), (r"cat(?!s)", set()), (r"\Qcat\E", set()), (r"\x41cat", set()), (r"[a&&[b]]cat", set()), (r"(c)at\1", set()),
])
def test_needed_words(pattern, words):
    assert needed_words(pattern) == words


RULES = [
    Rule(1, "t", "i", r"\b(cat|dogs?)\b", None, True),
    Rule(2, "t", "i", r"\bCat\b", None, False),
    Rule(3, "t", "i", r"\bson\b", r"grand(father|mother)", True),
    Rule(4, "t", "i", r"big cat", r"-", False),
    Rule(5, "t", "i", r"^$|[0-9]{3}", None, False),
]
TEXTS = [None, "", "a Cat", "DOGS, İ K é", "dogma concat", "grandfatherson", "grandson", "my SON", "big-cat", "big  cat", "123 \U0001f600 cat", "\n", "cat" * 400]


def test_rules_hit_as_their_patterns_do(spark):
    def hits(rule, text):
        flags = (re.I if rule.ignore_case else 0) | re.ASCII
        masked = re.sub(rule.exempt, " ", text or "", flags=flags) if rule.exempt else text or ""
        return bool(re.search(rule.pattern, masked, flags))

    df = with_rule_hits(spark.createDataFrame([*enumerate(TEXTS), (0, None)], "profile_id int, about_me string"), RULES)
    got = [(r.about_me, *[r[f"_hit{x.rule_id}"] for x in RULES]) for r in df.collect()]
    assert got == [(t, *[hits(x, t) for x in RULES]) for t in [*TEXTS, None]]
    assert {x.rule_id for x in RULES if any(hits(x, t) for t in TEXTS)} == {1, 2, 3, 4, 5}


def test_patterns_run_only_on_texts_with_a_word_they_need(spark):
    df = with_rule_hits(spark.createDataFrame([(1, "x")], "profile_id int, about_me string"), RULES)
    plan = df._jdf.queryExecution().analyzed().toString().lower()
    # Two words of the first rule and one each of the next three; the last needs none.
    assert plan.count("contains(") == 2 + 1 + 1 + 1


def test_scoring_the_rule_screen_on_odd_rows(spark, tmp_path):
    rows = [
        (1, "My dog", "bad", 1, 1), (1, "My dog", "bad", 1, 1),
        (2, None, "good", None, 1), (3, "", "bad", 0, 1), (4, "a dogma", None, 1, 1),
        (5, "dog", "bad", 1, 1), (5, "cat", "good", 0, 2), (6, "DOG 555", "bad", 1, 1),
    ]
    spark.createDataFrame(rows, "profile_id long, about_me string, Human_flag string, personal_information int, day int").selectExpr(
        "* except (day)", "timestamp_seconds(day * 86400) as updated_at").write.parquet(str(tmp_path / "profiles.parquet"))
    spark.createDataFrame([(1, "personal_information", "pet", r"\bdogs?\b", None, True)],
                          "rule_id int, tag string, item string, pattern string, exempt string, ignore_case boolean").write.parquet(
        str(tmp_path / "screen_rules.parquet"))
    scored = score_rule_screen(spark, str(tmp_path))
    assert "Contains(lower(" in scored._jdf.queryExecution().optimizedPlan().toString()
    assert {r.Tag: (r.Support, r.TP, r.FP, r.FN) for r in scored.collect()} == {
        "personal_information": (3, 2, 0, 1), "overall": (5, 2, 0, 1)}
