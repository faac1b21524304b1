"""Column functions over free text and human labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdictflow.config import WHITESPACE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True when the text is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (F.length(strip_ws(c)) == 0)


def normalize_text(c) -> Column:
    """The text a prompt embeds: null becomes the empty string, all else unchanged."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def encode_label(c) -> Column:
    """Stripped and lower-cased, 'bad' is 1 and 'good' is 0; anything else or null is -1."""
    norm = F.lower(strip_ws(_col(c).cast("string")))
    return (
        F.when(norm == "bad", F.lit(1))
        .when(norm == "good", F.lit(0))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def char_length(c) -> Column:
    """Length in Unicode code points, null counted as 0."""
    return F.coalesce(F.char_length(_col(c)), F.lit(0))
