"""Jobs that screen current profiles with the rule lexicon and score the screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.sql import DUCKDB_CURRENT, duckdb_encode, duckdb_metrics
from verdictflow.functions.text import encode_label
from verdictflow.operators import screening as ops
from verdictflow.operators.partitioning import spread_for_cpu
from verdictflow.operators.profiles import current_profiles
from verdictflow.operators.scoring import compare, empty_metrics, long_frame, results_long, truth
from verdictflow.plans.context import Tables
from verdictflow.plans.results import results_table
from verdictflow.sources import tables

RULES_MODEL = "rules"


def _current(t: Tables) -> DataFrame:
    return current_profiles(t.profiles)


def _rules(t: Tables) -> list[ops.Rule]:
    return ops.load_rules(t.screen_rules)


def _flag(spark: SparkSession, base: str, tag: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.flag_tag(_current(t), _rules(t), tag)


def flag_personal(spark: SparkSession, base: str) -> DataFrame:
    """Current profiles showing personal details, by the rule lexicon, with the items hit."""
    return _flag(spark, base, "personal_information")


def flag_sensitive(spark: SparkSession, base: str) -> DataFrame:
    """Current profiles showing sensitive details, by the rule lexicon, with the items hit."""
    return _flag(spark, base, "sensitive_information")


def flag_inappropriate(spark: SparkSession, base: str) -> DataFrame:
    """Current profiles showing abusive or offensive language, by the rule lexicon."""
    return _flag(spark, base, "inappropriate_information")


def flag_grammar(spark: SparkSession, base: str) -> DataFrame:
    """Current profiles showing unclear language or writing errors, by the rule lexicon."""
    return _flag(spark, base, "poor_grammar")


def rule_screen_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Every current profile screened by the lexicon: per-tag flags, quality and tags."""
    t = Tables(spark, base)
    return ops.rule_screen(_current(t), _rules(t))


def rubric_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every (current profile, rule): whether it fires and the matching excerpt."""
    t = Tables(spark, base)
    return ops.rubric_audit(_current(t), _rules(t))


def rubric_verdict(spark: SparkSession, base: str) -> DataFrame:
    """The rule screen turned into a verdict with a reason and up to three improvement points."""
    return ops.rubric_verdict(rule_screen_profiles(spark, base))


def rubric_item_hit_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often each rule fires over current profiles and how often the human tag agrees."""
    t = Tables(spark, base)
    return ops.rule_hit_rates(_current(t), _rules(t))


def rubric_prompt_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Each (tag, item) of the lexicon with its number of rules and the tag's short aliases."""
    rules = tables.screen_rules(spark, base)
    aliases = tables.tag_aliases(spark, base).groupBy("tag").agg(
        F.array_sort(F.collect_list("alias")).alias("aliases"))
    items = rules.groupBy("tag", "item").agg(F.count(F.lit(1)).alias("n_rules"))
    return items.join(aliases, "tag", "left").select(
        "tag", "item", "n_rules", F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"))


def _rules_long(screened: DataFrame) -> DataFrame:
    """The rule screen in the scoring layout, as model 'rules'."""
    present = [t for t in TAGS if t in screened.columns and f"rule_{t}" in screened.columns]
    return long_frame(
        screened, F.lit(RULES_MODEL), encode_label(F.col("Human_flag")), encode_label(F.col("rule_quality")),
        {t: truth(F.col(t)) for t in present}, {t: F.col(f"rule_{t}").cast("int") for t in present},
    )


def score_rule_screen(spark: SparkSession, base: str) -> DataFrame:
    """The rule screen scored against the human labels as one more model, 'rules'."""
    t = Tables(spark, base)
    return compare(_rules_long(_rename_rule_flags(_current(t), _rules(t))))


def _rename_rule_flags(cur: DataFrame, rules: list[ops.Rule]) -> DataFrame:
    """Current profiles plus rule_<tag> flags and rule_quality, keeping the human columns."""
    hits = ops.with_rule_hits(cur, rules)
    flags = {t: ops.tag_flag(rules, t) for t in TAGS}
    any_tag = F.lit(False)
    for t in TAGS:
        any_tag = any_tag | F.col(f"rule_{t}")
    out = hits.select(*cur.columns, *[flags[t].alias(f"rule_{t}") for t in TAGS])
    return out.withColumn("rule_quality", F.when(any_tag, F.lit("bad")).otherwise(F.lit("good")))


def rule_vs_model_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Each enabled model's verdicts scored against the rule screen instead of the human labels.

    The rule flags are computed on the results table itself (it holds the
    text), so no join is needed between the screen and the verdicts.
    """
    t = Tables(spark, base)
    res = results_table(t.profiles, t.replies, t.specs)
    rules = _rules(t)
    flagged = _rename_rule_flags(res, rules)
    # Replace the human truth with the rule screen's, then score as usual.
    swapped = flagged.select(
        *[c for c in res.columns if c not in TAGS and c != "Human_flag"],
        *[F.col(f"rule_{x}").cast("int").alias(x) for x in TAGS],
        F.col("rule_quality").alias("Human_flag"),
    )
    long = results_long(swapped, t.enabled_names)
    return empty_metrics(spark) if long is None else compare(long)


# Fixed screen for the shared documents table: the verdict is 'bad' if any
# of these Java regular expressions matches.
DOCUMENT_PATTERNS = {
    "personal_information": r"[A-Za-z0-9._]+@[A-Za-z0-9.]+\.[A-Za-z]{2,}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}",
    "inappropriate_information": r"(?i)\b(trash|pathetic|idiot|disgusting|worthless|stupid|clown|scum|loser|moron)\b",
    "poor_grammar": r"[*$&%#]{3}|!!|[ ]\|[ ]",
}


def score_rule_screen_documents(spark: SparkSession, base: str) -> DataFrame:
    """Screen labelled documents with three fixed patterns and score them as model 'rules'.

    A document is bad if its quality is 0 or it is toxic; toxicity stands for inappropriate
    information and poor quality for poor grammar, and the other tags have no truth here.
    Documents without labels are not scored. Texts are matched where they are read, so that
    only the flags meet the labels.
    """
    docs = spread_for_cpu(tables.read_table(spark, base, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    flags = docs.select("doc_id", *[text.rlike(p).cast("int").alias(f"hit_{t}") for t, p in DOCUMENT_PATTERNS.items()])
    judged = flags.join(tables.read_table(spark, base, "labels").select("doc_id", "quality", "toxic"), "doc_id")
    truths = {"inappropriate_information": truth(F.col("toxic")), "poor_grammar": truth(1 - F.col("quality"))}
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)
    return compare(long_frame(judged, F.lit(RULES_MODEL), bad, F.greatest(*[f"hit_{t}" for t in DOCUMENT_PATTERNS]),
                              truths, {t: F.col(f"hit_{t}") for t in truths}))


# Reference SQL (DuckDB, tables as views) for the jobs above, used by the tests.

_DUCKDB_HITS = f"""
WITH cur AS {DUCKDB_CURRENT},
r AS (SELECT rule_id, tag, item, pattern, exempt, CASE WHEN ignore_case THEN '(?i)' ELSE '' END AS f
      FROM screen_rules),
masked AS (SELECT c.profile_id, r.rule_id, r.tag, r.item, r.f || r.pattern AS rx,
  CASE WHEN r.exempt IS NULL THEN coalesce(c.about_me, '')
       ELSE regexp_replace(coalesce(c.about_me, ''), r.f || r.exempt, ' ', 'g') END AS m
  FROM cur c CROSS JOIN r),
hits AS (SELECT *, regexp_matches(m, rx) AS hit FROM masked)
"""


def _flag_sql(tag: str) -> str:
    return _DUCKDB_HITS + f"""
SELECT profile_id, bool_or(hit) AS hit,
  coalesce(list(item ORDER BY rule_id) FILTER (WHERE hit), []) AS items
FROM hits WHERE tag = '{tag}' GROUP BY profile_id
"""


FLAG_PERSONAL_SQL = _flag_sql("personal_information")
FLAG_SENSITIVE_SQL = _flag_sql("sensitive_information")
FLAG_INAPPROPRIATE_SQL = _flag_sql("inappropriate_information")
FLAG_GRAMMAR_SQL = _flag_sql("poor_grammar")

RUBRIC_AUDIT_SQL = _DUCKDB_HITS + """
SELECT profile_id, rule_id, tag, item, hit, CASE WHEN hit THEN regexp_extract(m, rx, 0) END AS excerpt FROM hits
"""

_DUCKDB_SCREEN = _DUCKDB_HITS + """,
flags AS (SELECT profile_id,
  bool_or(hit) FILTER (WHERE tag = 'personal_information') AS personal_information,
  bool_or(hit) FILTER (WHERE tag = 'sensitive_information') AS sensitive_information,
  bool_or(hit) FILTER (WHERE tag = 'inappropriate_information') AS inappropriate_information,
  bool_or(hit) FILTER (WHERE tag = 'poor_grammar') AS poor_grammar
  FROM hits GROUP BY profile_id),
screen AS (SELECT *,
  CASE WHEN personal_information OR sensitive_information OR inappropriate_information OR poor_grammar
       THEN 'bad' ELSE 'good' END AS quality,
  list_filter([CASE WHEN personal_information THEN 'personal_information' END,
               CASE WHEN sensitive_information THEN 'sensitive_information' END,
               CASE WHEN inappropriate_information THEN 'inappropriate_information' END,
               CASE WHEN poor_grammar THEN 'poor_grammar' END], lambda x: x IS NOT NULL) AS tags
  FROM flags)
"""

RULE_SCREEN_PROFILES_SQL = _DUCKDB_SCREEN + """
SELECT profile_id, personal_information, sensitive_information, inappropriate_information, poor_grammar,
  quality, tags FROM screen
"""

RUBRIC_ITEM_HIT_RATES_SQL = _DUCKDB_HITS + """
SELECT h.rule_id, any_value(h.tag) AS tag, any_value(h.item) AS item,
  count(*) FILTER (WHERE h.hit) AS n_hits,
  count(*) FILTER (WHERE h.hit AND CASE h.tag WHEN 'personal_information' THEN c.personal_information
                                             WHEN 'sensitive_information' THEN c.sensitive_information
                                             WHEN 'inappropriate_information' THEN c.inappropriate_information
                                             WHEN 'poor_grammar' THEN c.poor_grammar END = 1) AS n_hits_tagged,
  (count(*) FILTER (WHERE h.hit)) / (SELECT count(*) FROM cur) AS hit_rate
FROM hits h JOIN cur c USING (profile_id) GROUP BY h.rule_id
"""

RUBRIC_PROMPT_CATALOG_SQL = """
SELECT r.tag, r.item, count(*) AS n_rules,
  coalesce((SELECT list(a.alias ORDER BY a.alias) FROM tag_aliases a WHERE a.tag = r.tag), []) AS aliases
FROM screen_rules r GROUP BY r.tag, r.item
"""

SCORE_RULE_SCREEN_SQL = duckdb_metrics(_DUCKDB_SCREEN.replace("WITH cur AS", "SELECT * FROM (WITH cur AS", 1) + f"""
SELECT 'rules' AS Model, {duckdb_encode("c.Human_flag")} AS y_overall,
  CASE s.quality WHEN 'bad' THEN 1 ELSE 0 END AS p_overall,
  coalesce(c.personal_information, 0) AS y_personal_information,
  CAST(s.personal_information AS INT) AS p_personal_information,
  coalesce(c.sensitive_information, 0) AS y_sensitive_information,
  CAST(s.sensitive_information AS INT) AS p_sensitive_information,
  coalesce(c.inappropriate_information, 0) AS y_inappropriate_information,
  CAST(s.inappropriate_information AS INT) AS p_inappropriate_information,
  coalesce(c.poor_grammar, 0) AS y_poor_grammar, CAST(s.poor_grammar AS INT) AS p_poor_grammar
FROM screen s JOIN cur c USING (profile_id))""", list(TAGS))

SCORE_RULE_SCREEN_DOCUMENTS_SQL = duckdb_metrics(f"""
SELECT 'rules' AS Model,
  CASE WHEN l.quality = 0 OR l.toxic = 1 THEN 1 ELSE 0 END AS y_overall,
  CASE WHEN regexp_matches(coalesce(d.text, ''), '{DOCUMENT_PATTERNS["personal_information"]}')
         OR regexp_matches(coalesce(d.text, ''), '{DOCUMENT_PATTERNS["inappropriate_information"]}')
         OR regexp_matches(coalesce(d.text, ''), '{DOCUMENT_PATTERNS["poor_grammar"]}') THEN 1 ELSE 0 END AS p_overall,
  coalesce(l.toxic, 0) AS y_inappropriate_information,
  CAST(regexp_matches(coalesce(d.text, ''), '{DOCUMENT_PATTERNS["inappropriate_information"]}') AS INT)
    AS p_inappropriate_information,
  coalesce(1 - l.quality, 0) AS y_poor_grammar,
  CAST(regexp_matches(coalesce(d.text, ''), '{DOCUMENT_PATTERNS["poor_grammar"]}') AS INT) AS p_poor_grammar
FROM documents d JOIN labels l USING (doc_id)""", ["inappropriate_information", "poor_grammar"])
