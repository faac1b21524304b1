"""Scoring verdicts against truth: confusion counts and binary metrics.

Input is a long frame with one row per (profile, model) holding the truth and
prediction codes: ``y_overall``/``p_overall`` for the good/bad verdict and
``y_<tag>``/``p_<tag>`` for each issue tag. All counts for all tags come out of
one grouped aggregate keyed by the group columns (Model plus any slicing key),
so each map task ships a few partial rows per model and the shuffle stays
tiny however many profiles there are.

Counting rules:
- a tag counts rows whose truth is 0 or 1 (truth null was already read as
  0); its Support is TP + FN, and the row exists even when nothing counts;
- 'overall' counts rows where both verdicts encode to 0 or 1; its Support is
  that number, and there is no 'overall' row when it is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions import sql

OVERALL = "overall"
METRIC_COLUMNS = ("Precision", "Recall", "F1_Score", "Support", "TP", "FP", "FN", "Accuracy")


def predicted(tags: Column, tag: str, aliases: dict[str, str] | None = None) -> Column:
    """1 if the tag list holds exactly `tag` (after mapping short aliases, if given), else 0."""
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in sorted(aliases.items()) for x in kv])
        tags = F.transform(tags, lambda t: F.coalesce(F.element_at(mapping, t), t))
    return F.coalesce(F.array_contains(tags, F.lit(tag)), F.lit(False)).cast("int")


def truth(c: Column) -> Column:
    """A human tag flag with null read as 0; other values are kept (and later not counted)."""
    return F.coalesce(c, F.lit(0)).cast("int")


def long_frame(df: DataFrame, model: Column, y_overall: Column, p_overall: Column,
               y_tags: dict[str, Column], p_tags: dict[str, Column], keep: list[str] = ()) -> DataFrame:
    """Project a frame into the scoring layout."""
    cols = [model.alias("Model"), y_overall.cast("int").alias("y_overall"),
            p_overall.cast("int").alias("p_overall")]
    for t in y_tags:
        cols += [y_tags[t].cast("int").alias(f"y_{t}"), p_tags[t].cast("int").alias(f"p_{t}")]
    return df.select(*keep, *cols)


def results_long(results: DataFrame, models: list[str], tags: list[str] | None = None,
                 aliases: dict[str, str] | None = None, keep: list[str] = (),
                 extra: dict | None = None, label: str = "Human_flag") -> DataFrame:
    """Reshape a wide results table into one scoring row per (profile, model).

    A model lacking its quality or tags column is skipped, as is a tag whose
    truth column is absent. Uses inline() over an array of per-model structs:
    a generator on the existing rows, no join and no shuffle. `extra` maps an
    output name to a function of (model index, model name) giving a column.
    """
    cols = set(results.columns)
    tags = [t for t in (tags or TAGS) if t in cols]
    indexed = [(i, m) for i, m in enumerate(models) if f"{m}_quality" in cols and f"{m}_tags" in cols]
    if not indexed:
        return None
    y_overall = sql.encode(sql.ident(label))
    structs = []
    for i, m in indexed:
        fields = [f"'Model', {sql.lit(m)}", f"'y_overall', {y_overall}",
                  f"'p_overall', {sql.encode(sql.ident(m + '_quality'))}"]
        for t in tags:
            fields += [f"{sql.lit('y_' + t)}, CAST(coalesce({sql.ident(t)}, 0) AS INT)",
                       f"{sql.lit('p_' + t)}, {sql.predicted(sql.ident(m + '_tags'), t, aliases)}"]
        struct = F.expr(f"named_struct({', '.join(fields)})")
        for name, fn in (extra or {}).items():
            struct = struct.withField(name, fn(i, m))
        structs.append(struct)
    return results.select(*keep, F.inline(F.array(*structs)))


def tags_of(long: DataFrame) -> list[str]:
    """The tags that `long` has columns for, in their order."""
    return [c.removeprefix("y_") for c in long.columns if c.startswith("y_") and c != f"y_{OVERALL}"]


def confusion_counts(long: DataFrame, group_cols: list[str] = ("Model",)) -> DataFrame:
    """TP, FP, FN, TN per group and tag, plus 'overall'; one aggregate for all of them."""
    group_cols = list(group_cols)
    tags = tags_of(long)
    aggs = []
    names = list(tags) + [OVERALL]
    cells = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}
    for t in names:
        y, p = sql.ident(f"y_{t}"), sql.ident(f"p_{t}")
        for k, (yv, pv) in cells.items():
            aggs.append(F.expr(f"count_if({y} = {yv} AND {p} = {pv})").alias(f"{t}__{k}"))
    wide = long.groupBy(*group_cols).agg(*aggs)
    parts = ", ".join(
        "named_struct('Tag', {t}, {cells})".format(
            t=sql.lit(t), cells=", ".join(f"'{k}', {sql.ident(f'{t}__{k}')}" for k in cells))
        for t in names
    )
    rows = F.expr(f"array({parts})")
    out = wide.select(*group_cols, F.inline(rows))
    n = F.col("TP") + F.col("FP") + F.col("FN") + F.col("TN")
    return out.filter((F.col("Tag") != OVERALL) | (n > 0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """The harmonic mean of precision and recall, 0 where they are."""
    p, r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    return F.when(p + r > 0, F.lit(2.0) * (p * r) / (p + r)).otherwise(F.lit(0.0))


def compare_screens(judged: DataFrame, group_cols: list[str], more: dict[str, Column] | None = None) -> DataFrame:
    """Two screens scored on the same profiles, per group and tag.

    `judged` has a row per profile with, besides the group columns, `y_<tag>`,
    `old_<tag>` and `new_<tag>` for each tag and for 'overall'. A profile counts for
    a tag if all three are 0 or 1. `more` holds further aggregates over all profiles.
    """
    names = [c.removeprefix("y_") for c in judged.columns if c.startswith("y_")]
    cells = [F.struct(F.lit(t).alias("Tag"), F.col(f"y_{t}").alias("y"), F.col(f"old_{t}").alias("old"), F.col(f"new_{t}").alias("new"))
             for t in names]
    others = [c for c in judged.columns if not c.startswith(("y_", "old_", "new_"))]
    rows = judged.select(*others, F.inline(F.array(*cells)))
    usable = F.col("y").isin(0, 1) & F.col("old").isin(0, 1) & F.col("new").isin(0, 1)

    def f1(screen: str) -> Column:
        tp, fp, fn = (F.count_if(usable & (F.col("y") == y) & (F.col(screen) == p)) for y, p in ((1, 1), (0, 1), (1, 0)))
        return f1_score(tp, fp, fn)

    was_right, is_right = F.col("old") == F.col("y"), F.col("new") == F.col("y")
    return rows.groupBy(*group_cols, "Tag").agg(
        F.count_if(usable).alias("n_scored"), f1("old").alias("F1_old"), f1("new").alias("F1_new"),
        F.count_if(usable & ~was_right & is_right).alias("n_fixed"), F.count_if(usable & was_right & ~is_right).alias("n_broken"),
        *[c.alias(name) for name, c in (more or {}).items()]).where("n_scored > 0")


def binary_metrics(counts: DataFrame) -> DataFrame:
    """Precision, recall, F1 and accuracy from confusion counts; 0 for an empty denominator.

    Support is TP + FN for a tag and all counted pairs for 'overall'.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("TP", "FP", "FN", "TN"))
    p = _ratio(tp, tp + fp)
    r = _ratio(tp, tp + fn)
    with_pr = counts.withColumn("Precision", p).withColumn("Recall", r)
    pc, rc = F.col("Precision"), F.col("Recall")
    f1 = F.when(pc + rc > 0, F.lit(2.0) * (pc * rc) / (pc + rc)).otherwise(F.lit(0.0))
    support = F.when(F.col("Tag") == OVERALL, tp + fp + fn + tn).otherwise(tp + fn)
    return (
        with_pr.withColumn("F1_Score", f1)
        .withColumn("Support", support.cast("bigint"))
        .withColumn("Accuracy", _ratio(tp + tn, tp + tn + fp + fn))
    )


def compare(long: DataFrame, group_cols: list[str] = ("Model",)) -> DataFrame:
    """Per group and tag (and 'overall'): Precision, Recall, F1_Score, Support, TP, FP, FN, Accuracy."""
    group_cols = list(group_cols)
    m = binary_metrics(confusion_counts(long, group_cols))
    return m.select(*group_cols, "Tag", *METRIC_COLUMNS)


def empty_metrics(spark, extra: list[tuple[str, str]] = ()) -> DataFrame:
    """A metrics frame with no rows but the full schema, for when nothing can be scored."""
    schema = ", ".join(
        [f"{n} {t}" for n, t in extra]
        + ["Model STRING", "Tag STRING", "Precision DOUBLE", "Recall DOUBLE", "F1_Score DOUBLE",
           "Support BIGINT", "TP BIGINT", "FP BIGINT", "FN BIGINT", "Accuracy DOUBLE"]
    )
    return spark.createDataFrame([], schema)


def format_ratio(c: Column) -> Column:
    """Two-decimal text of a ratio in [0, 1], rounded to nearest from the double's exact
    binary value with exact ties to even (0.125 gives '0.12', 2/3 gives '0.67').

    format_number() rounds half-even on the exact value; a ratio never reaches
    the thousands, so no grouping separator appears.
    """
    return F.format_number(c, 2)
