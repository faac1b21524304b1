"""Rule-based screening of free text against the rubric lexicon.

The lexicon (screen_rules) is configuration: tens of rows, each a Java
regular expression with an optional exemption pattern. It is read once on
the driver behind a size check and compiled into one built-in column
expression per rule, so screening a table is a single projection that runs
in generated code on the executors: no join against the rules, no Python.

A rule hits a text (null read as empty) when, after every match of its
exempt pattern is replaced by one space, its pattern still matches;
ignore_case makes both case-insensitive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.config import TAGS, collect_bounded
from verdictflow.functions.patterns import needed_words

MAX_RULES = 10_000
# With more words than this, looking for them saves little over running the pattern.
MAX_WORDS = 50

# Wording of the rule screen's verdicts (the reason names the issues found).
TAG_PHRASES = {
    "personal_information": "personal details",
    "sensitive_information": "sensitive personal information",
    "inappropriate_information": "inappropriate language",
    "poor_grammar": "unclear or error-prone writing",
}
TAG_ADVICE = {
    "personal_information": "Remove personal details such as contact information, age or family circumstances.",
    "sensitive_information": "Leave out sensitive information such as health, beliefs, origin or history with the law.",
    "inappropriate_information": "Keep the tone respectful and remove offensive language.",
    "poor_grammar": "Proofread the text for spelling, grammar and capitalisation.",
}


@dataclass(frozen=True)
class Rule:
    rule_id: int
    tag: str
    item: str
    pattern: str
    exempt: str | None
    ignore_case: bool

    def _flagged(self, regex: str) -> str:
        return f"(?i){regex}" if self.ignore_case else regex

    def masked(self, text: Column) -> Column:
        """The text with every exempt match replaced by one space."""
        if self.exempt is None:
            return text
        return F.regexp_replace(text, self._flagged(self.exempt), " ")

    def hit(self, text: Column) -> Column:
        """Whether the rule hits. The patterns run only on texts with a word that a hit needs, as looking
        for words costs far less. Masking puts in nothing but spaces, so such a word stands in the text itself."""
        found = self.masked(text).rlike(self._flagged(self.pattern))
        words = needed_words(self.pattern)
        if not words or len(words) > MAX_WORDS:
            return found
        if self.ignore_case:
            text, words = F.lower(text), {w.lower() for w in words}
        return reduce(or_, [F.contains(text, F.lit(w)) for w in sorted(words)]) & found

    def excerpt(self, text: Column) -> Column:
        """Leftmost match of the pattern in the masked text, null when the rule does not hit."""
        masked = self.masked(text)
        return F.when(masked.rlike(self._flagged(self.pattern)),
                      F.regexp_extract(masked, self._flagged(self.pattern), 0))


def load_rules(screen_rules: DataFrame) -> list[Rule]:
    """The lexicon in rule_id order, read behind a size check."""
    rows = collect_bounded(screen_rules.orderBy("rule_id"), MAX_RULES, "screen_rules")
    return [
        Rule(r["rule_id"], r["tag"], r["item"], r["pattern"], r["exempt"], bool(r["ignore_case"]))
        for r in rows
    ]


def screen_text(c) -> Column:
    """The text rules look at: null read as the empty string."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def with_rule_hits(df: DataFrame, rules: list[Rule], text_col: str = "about_me") -> DataFrame:
    """Add one boolean column `_hit<rule_id>` per rule."""
    text = screen_text(text_col)
    return df.withColumns({f"_hit{r.rule_id}": r.hit(text) for r in rules})


def hit_columns(rules: list[Rule]) -> list[str]:
    return [f"_hit{r.rule_id}" for r in rules]


def tag_flag(rules: list[Rule], tag: str) -> Column:
    """True if any rule of `tag` hit (needs the `_hit` columns)."""
    cols = [F.col(f"_hit{r.rule_id}") for r in rules if r.tag == tag]
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def tag_items(rules: list[Rule], tag: str) -> Column:
    """Items of the rules of `tag` that hit, in rule_id order (needs the `_hit` columns)."""
    items = [F.when(F.col(f"_hit{r.rule_id}"), F.lit(r.item)) for r in rules if r.tag == tag]
    if not items:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*items))


def rule_screen(df: DataFrame, rules: list[Rule], keep: list[str] = ("profile_id",),
                text_col: str = "about_me") -> DataFrame:
    """Per-tag flags, a good/bad quality and the list of flagged tags for each row."""
    hits = with_rule_hits(df, rules, text_col)
    flags = {t: tag_flag(rules, t) for t in TAGS}
    flagged = hits.select(*keep, *[flags[t].alias(t) for t in TAGS])
    any_tag = F.lit(False)
    for t in TAGS:
        any_tag = any_tag | F.col(t)
    tags = F.array_compact(F.array(*[F.when(F.col(t), F.lit(t)) for t in TAGS]))
    return flagged.withColumn("quality", F.when(any_tag, F.lit("bad")).otherwise(F.lit("good"))) \
        .withColumn("tags", tags)


def flag_tag(df: DataFrame, rules: list[Rule], tag: str, text_col: str = "about_me") -> DataFrame:
    """(profile_id, hit, items) for one tag."""
    mine = [r for r in rules if r.tag == tag]
    hits = with_rule_hits(df.select("profile_id", text_col), mine, text_col)
    return hits.select("profile_id", tag_flag(mine, tag).alias("hit"), tag_items(mine, tag).alias("items"))


def rubric_audit(df: DataFrame, rules: list[Rule], text_col: str = "about_me") -> DataFrame:
    """One row per (row, rule): whether it hits and the leftmost matching excerpt."""
    text = screen_text(text_col)
    structs = [
        F.struct(
            F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.tag).alias("tag"),
            F.lit(r.item).alias("item"), r.excerpt(text).alias("excerpt"),
        )
        for r in rules
    ]
    exploded = df.select("profile_id", F.inline(F.array(*structs)))
    return exploded.select("profile_id", "rule_id", "tag", "item",
                           F.col("excerpt").isNotNull().alias("hit"), "excerpt")


def rubric_verdict(screened: DataFrame) -> DataFrame:
    """A verdict from rule flags: reason and up to three improvement points when bad."""
    phrase = F.create_map(*[F.lit(x) for kv in TAG_PHRASES.items() for x in kv])
    advice = F.create_map(*[F.lit(x) for kv in TAG_ADVICE.items() for x in kv])
    bad = F.col("quality") == "bad"
    reason = F.concat(
        F.lit("The text shows "),
        F.array_join(F.transform("tags", lambda t: F.element_at(phrase, t)), ", "),
        F.lit("."),
    )
    points = F.slice(F.transform("tags", lambda t: F.element_at(advice, t)), 1, 3)
    return screened.select(
        "profile_id", "quality", "tags",
        F.when(bad, reason).otherwise(F.lit("")).alias("reasoning"),
        F.when(bad, points).otherwise(F.array().cast("array<string>")).alias("improvement_points"),
    )


def rule_hit_rates(current: DataFrame, rules: list[Rule], text_col: str = "about_me") -> DataFrame:
    """Per rule: profiles it hits, those whose human flag for its tag is 1, and the hit rate.

    All rules are counted in one aggregate over the profiles (a partial
    count per rule per map task), then unpacked into one row per rule.
    """
    hits = with_rule_hits(current, rules, text_col)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for r in rules:
        h = F.col(f"_hit{r.rule_id}")
        tagged = F.coalesce(F.col(r.tag) == 1, F.lit(False)) if r.tag in current.columns else F.lit(False)
        aggs += [F.count_if(h).alias(f"_n{r.rule_id}"), F.count_if(h & tagged).alias(f"_t{r.rule_id}")]
    counts = hits.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(r.rule_id).cast("int").alias("rule_id"), F.lit(r.tag).alias("tag"),
                 F.lit(r.item).alias("item"), F.col(f"_n{r.rule_id}").alias("n_hits"),
                 F.col(f"_t{r.rule_id}").alias("n_hits_tagged"))
        for r in rules
    ])
    return counts.select("_n", F.inline(rows)).select(
        "rule_id", "tag", "item", "n_hits", "n_hits_tagged",
        F.when(F.col("_n") > 0, F.col("n_hits") / F.col("_n")).otherwise(F.lit(0.0)).alias("hit_rate"),
    )
