"""Column functions that turn a model reply into a typed verdict.

A reply is free text that should hold one JSON object. Recovery is strict:
the stripped reply counts if it is valid JSON (and then only if it is an
object); otherwise the span from the first '{' to the last '}' is tried the
same way. Spark's JSON parsers are strict about quotes, trailing commas and
NaN but ignore trailing content, so each candidate is wrapped as
``[<candidate>,"<md5 of candidate>"]``: anything after the first JSON value
breaks the wrapper, and the digest cannot be forged by the candidate itself.

Everything here is a built-in expression, so verdict parsing stays inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.config import FINAL_MARKER
from verdictflow.functions.text import _col, strip_ws

PARSE_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def enable_verdict_parsing(spark: SparkSession) -> None:
    """Let the last of two equal keys win, as Python's json module does."""
    for k, v in PARSE_CONF.items():
        spark.conf.set(k, v)


def final_channel(c) -> Column:
    """Text after the first harmony final-channel marker, stripped.

    Without a marker the whole reply is stripped; null becomes ''. split()
    with limit 2 cuts at the first marker and keeps later ones in the text.
    """
    text = F.coalesce(_col(c), F.lit(""))
    return strip_ws(F.element_at(F.split(text, FINAL_MARKER, 2), -1))


def harmony_cut(raw, model_name, harmony_models: list[str]) -> Column:
    """Apply final_channel to replies of harmony models; other replies pass unchanged."""
    raw = _col(raw)
    if not harmony_models:
        return raw
    return F.when(_col(model_name).isin(harmony_models), final_channel(raw)).otherwise(raw)


def _strict_json(s: Column) -> tuple[Column, Column]:
    """(valid, value): whether s is exactly one JSON value, and that value as a variant."""
    digest = F.md5(s)
    wrapped = F.try_parse_json(F.concat(F.lit("["), s, F.lit(',"'), digest, F.lit('"]')))
    valid = F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.lit(False))
    return valid, F.try_variant_get(wrapped, "$[0]", "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def parse_verdict(c) -> Column:
    """The JSON object recovered from a reply, as a variant; null when none is found."""
    text = _col(c)
    whole_valid, whole = _strict_json(strip_ws(text))
    start = F.instr(text, "{")
    end = F.char_length(text) - F.instr(F.reverse(text), "}") + 1
    span = F.when((start > 0) & (end > start), F.substring(text, start, end - start + 1))
    span_valid, span_value = _strict_json(span)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(whole_valid, F.when(_is_object(whole), whole))
        .when(span_valid & _is_object(span_value), span_value)
    )


def with_parsed_verdict(df: DataFrame, raw_col: str, out_col: str) -> DataFrame:
    """Add `out_col`: parse_verdict(raw_col), staged so each candidate is parsed once."""
    return with_parsed_verdicts(df, [(raw_col, out_col)])


def with_parsed_verdicts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Add one parsed-verdict column per (raw column, output column) pair.

    The same logic as parse_verdict(), split over projections that the
    optimizer keeps apart (their outputs are used more than once), so the
    whole reply is parsed once and the brace span only when the whole reply
    is not JSON. All pairs share the same projections.
    """
    from verdictflow.functions import sql

    stages = [sql.parse_stages(raw, out) for raw, out in pairs]
    for k in range(len(stages[0]) if stages else 0):
        df = df.withColumns({name: F.expr(text) for st in stages for name, text in st[k].items()})
    temps = [f"__{out}_{n}" for _, out in pairs for n in sql.PARSE_TEMPS]
    return df.drop(*temps)


def _scalar_text(v: Column) -> Column:
    """A string field as itself, another scalar as its JSON text, objects, arrays and null as null."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(kind == "STRING", v.cast("string"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None).cast("string"))
        .otherwise(F.to_json(v))
    )


def verdict_field_text(verdict, key: str) -> Column:
    """quality or reasoning: the value if a string, the JSON text of another scalar, else null."""
    if isinstance(verdict, str):
        from verdictflow.functions import sql

        return F.expr(sql.field_text(sql.ident(verdict), key))
    return _scalar_text(F.try_variant_get(_col(verdict), f"$.{key}", "variant"))


def verdict_field_list(verdict, key: str) -> Column:
    """tags or improvement_points: the array (elements as text), else an empty array."""
    if isinstance(verdict, str):
        from verdictflow.functions import sql

        return F.expr(sql.field_list(sql.ident(verdict), key))
    arr = F.try_variant_get(_col(verdict), f"$.{key}", "array<variant>")
    as_text = F.transform(arr, _scalar_text)
    return F.coalesce(as_text, F.array().cast("array<string>"))


def verdict_keys(verdict) -> Column:
    """Distinct top-level keys of the verdict object, sorted by code point."""
    v = _col(verdict)
    return F.when(v.isNotNull(), F.array_sort(F.array_distinct(F.json_object_keys(F.to_json(v)))))


def verdict_struct(verdict) -> Column:
    """quality, reasoning, tags and improvement_points of a parsed verdict."""
    return F.struct(
        verdict_field_text(verdict, "quality").alias("quality"),
        verdict_field_text(verdict, "reasoning").alias("reasoning"),
        verdict_field_list(verdict, "tags").alias("tags"),
        verdict_field_list(verdict, "improvement_points").alias("improvement_points"),
    )
