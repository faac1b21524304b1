"""Order-insensitive comparison of a Spark result with a reference table."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("profiles", "model_replies", "model_specs", "screen_rules", "tag_aliases", "csv_uploads",
          "documents", "labels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(records: list[dict], cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_rel, cols: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets (columns by name, floats within 1e-9)."""
    cols = cols or spark_df.columns
    got = rows_of([r.asDict(recursive=False) for r in spark_df.collect()], cols)
    want_df = duck_rel.fetchdf()
    want = rows_of(want_df.to_dict("records"), cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w), f"row differs:\n spark     {g}\n reference {w}"
