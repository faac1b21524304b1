"""SQL-text builders for the expressions jobs use many times per plan.

Building a large expression through the Column API costs one round trip to
the JVM per operator; the same expression written as SQL text is handed
over in one call and parsed there. The expressions here are the widest
ones in the jobs (verdict parsing and fields, label encoding, scoring
reshapes), written once as text with the same meaning as the Column
versions beside them.
"""

from __future__ import annotations

from verdictflow.config import FINAL_MARKER, WHITESPACE

# Python's str.isspace() characters as a SQL string literal of \\uXXXX escapes.
WS = "'" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "'"


def ident(name: str) -> str:
    """A column name quoted for SQL."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str) -> str:
    """A string literal for SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(x: str) -> str:
    return f"btrim({x}, {WS})"


def encode(x: str) -> str:
    """'bad' -> 1, 'good' -> 0 after stripping and lower-casing; anything else or null -> -1."""
    return f"CAST(CASE lower({strip(f'CAST({x} AS STRING)')}) WHEN 'bad' THEN 1 WHEN 'good' THEN 0 ELSE -1 END AS INT)"


def final_channel(x: str) -> str:
    return strip(f"element_at(split(coalesce({x}, ''), {lit(FINAL_MARKER)}, 2), -1)")


def is_object(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"


def scalar_text(e: str) -> str:
    """A variant as text: strings as themselves, other scalars as JSON, objects/arrays/null as null."""
    return (
        f"CASE WHEN {e} IS NULL OR is_variant_null({e}) THEN CAST(NULL AS STRING) "
        f"WHEN schema_of_variant({e}) = 'STRING' THEN CAST({e} AS STRING) "
        f"WHEN schema_of_variant({e}) LIKE 'OBJECT%' OR schema_of_variant({e}) LIKE 'ARRAY%' "
        f"THEN CAST(NULL AS STRING) ELSE to_json({e}) END"
    )


def field_text(v: str, key: str) -> str:
    return scalar_text(f"try_variant_get({v}, {lit('$.' + key)}, 'variant')")


def field_list(v: str, key: str) -> str:
    arr = f"try_variant_get({v}, {lit('$.' + key)}, 'array<variant>')"
    return f"coalesce(transform({arr}, x -> {scalar_text('x')}), CAST(array() AS ARRAY<STRING>))"


def parse_stages(raw: str, out: str) -> list[dict[str, str]]:
    """Four projections (name -> SQL) that end with `out` = the verdict object of `raw`.

    Stage 1 parses the stripped reply wrapped as [reply, "<md5>"]; stage 2
    keeps it if the wrapper held exactly that reply, else cuts the span from
    the first '{' to the last '}'; stage 3 parses the span the same way;
    stage 4 picks the object. Temporary columns are named __<out>_*.
    """
    def t(name: str) -> str:
        return ident(f"__{out}_{name}")

    r = ident(raw)
    s = strip(r)
    start = f"instr({r}, '{{')"
    end = f"(char_length({r}) - instr(reverse({r}), '}}') + 1)"
    span = f"CASE WHEN {start} > 0 AND {end} > {start} THEN substring({r}, {start}, {end} - {start} + 1) END"
    return [
        {
            f"__{out}_wh": f"md5({s})",
            f"__{out}_wj": f"try_parse_json(concat('[', {s}, ',\"', md5({s}), '\"]'))",
        },
        {
            f"__{out}_wok": f"coalesce(try_variant_get({t('wj')}, '$[1]', 'string') = {t('wh')}, false)",
            f"__{out}_wv": f"try_variant_get({t('wj')}, '$[0]', 'variant')",
            f"__{out}_cand": (
                f"CASE WHEN NOT coalesce(try_variant_get({t('wj')}, '$[1]', 'string') = {t('wh')}, false) "
                f"AND {r} IS NOT NULL THEN {span} END"
            ),
        },
        {
            f"__{out}_sh": f"md5({t('cand')})",
            f"__{out}_sj": f"try_parse_json(concat('[', {t('cand')}, ',\"', md5({t('cand')}), '\"]'))",
        },
        {
            f"__{out}_sok": f"coalesce(try_variant_get({t('sj')}, '$[1]', 'string') = {t('sh')}, false)",
            f"__{out}_sv": f"try_variant_get({t('sj')}, '$[0]', 'variant')",
        },
        {
            out: (
                f"CASE WHEN {r} IS NULL THEN NULL "
                f"WHEN {t('wok')} THEN CASE WHEN {is_object(t('wv'))} THEN {t('wv')} END "
                f"WHEN {t('sok')} AND {is_object(t('sv'))} THEN {t('sv')} END"
            ),
        },
    ]


PARSE_TEMPS = ("wh", "wj", "wok", "wv", "cand", "sh", "sj", "sok", "sv")


def predicted(tags: str, tag: str, aliases: dict[str, str] | None = None) -> str:
    """1 if the tag list holds exactly `tag` (after mapping aliases, if given), else 0."""
    if aliases:
        pairs = ", ".join(f"{lit(k)}, {lit(v)}" for k, v in sorted(aliases.items()))
        tags = f"transform({tags}, x -> coalesce(element_at(map({pairs}), x), x))"
    return f"CAST(coalesce(array_contains({tags}, {lit(tag)}), false) AS INT)"


# Python's str.isspace() characters as a DuckDB string expression, for oracle SQL.
DUCKDB_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def duckdb_encode(x: str) -> str:
    """encode() in DuckDB SQL."""
    return (f"(CASE lower(trim(CAST({x} AS VARCHAR), {DUCKDB_WS})) "
            f"WHEN 'bad' THEN 1 WHEN 'good' THEN 0 ELSE -1 END)")


# Current version of each profile, in DuckDB SQL (ties are identical copies).
DUCKDB_CURRENT = (
    "(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY profile_id ORDER BY updated_at DESC) AS _rn FROM profiles) WHERE _rn = 1)"
)


def duckdb_metrics(long_sql: str, tags: list[str], group: list[str] = ("Model",)) -> str:
    """DuckDB SQL scoring a relation with columns group..., y_overall, p_overall, y_<tag>, p_<tag>.

    Per group and tag: TP/FP/FN/TN over rows with both codes in {0, 1};
    Support is TP + FN for a tag and the counted rows for 'overall', which
    is left out when nothing is counted; ratios are 0 for a zero denominator.
    """
    g = ", ".join(group)
    parts = []
    for t in [*tags, "overall"]:
        y, p = f"y_{t}", f"p_{t}"
        parts.append(
            f"SELECT {g}, '{t}' AS Tag, "
            f"count(*) FILTER (WHERE {y} = 1 AND {p} = 1) AS TP, count(*) FILTER (WHERE {y} = 0 AND {p} = 1) AS FP, "
            f"count(*) FILTER (WHERE {y} = 1 AND {p} = 0) AS FN, count(*) FILTER (WHERE {y} = 0 AND {p} = 0) AS TN "
            f"FROM long GROUP BY {g}"
        )
    counts = " UNION ALL ".join(parts)
    return f"""
WITH long AS ({long_sql}),
counts AS ({counts}),
pr AS (SELECT *,
  CASE WHEN TP + FP > 0 THEN TP / (TP + FP) ELSE 0.0 END AS Precision,
  CASE WHEN TP + FN > 0 THEN TP / (TP + FN) ELSE 0.0 END AS Recall
  FROM counts WHERE Tag <> 'overall' OR TP + FP + FN + TN > 0)
SELECT {g}, Tag, Precision, Recall,
  CASE WHEN Precision + Recall > 0 THEN 2.0 * (Precision * Recall) / (Precision + Recall) ELSE 0.0 END AS F1_Score,
  CASE WHEN Tag = 'overall' THEN TP + FP + FN + TN ELSE TP + FN END AS Support,
  TP, FP, FN,
  CASE WHEN TP + TN + FP + FN > 0 THEN (TP + TN) / (TP + TN + FP + FN) ELSE 0.0 END AS Accuracy
FROM pr
"""
