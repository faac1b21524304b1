"""Reading profile CSV files that arrive as whole file bodies in the csv_uploads table.

Each body is one RFC 4180 file: a header record, then data records; quoted
fields keep commas, line breaks and doubled quotes; CRLF or LF end records;
a leading byte-order mark is dropped. Bodies are split into records by a
small tokenizer on the executors (mapInPandas over the uploads, one file per
row); mapping by header, typing and quarantine decisions are Spark
expressions on the records it yields.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.config import TAGS
from verdictflow.functions.text import strip_ws
from verdictflow.operators.partitioning import spread_for_cpu
from verdictflow.session import ship_package

PROFILE_FIELDS = ("about_me", "Human_flag", *TAGS)

# A field up to the next comma or line end; a carriage return ends a line only before a line feed.
_PLAIN = re.compile(r"[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*")
_QUOTED = re.compile(r'"((?:[^"]++|"")*+)"')


def split_records(body: str) -> Iterator[tuple[list[str], str | None]]:
    """Records of a CSV body as (fields, problem), one at a time.

    The problem is None, or 'unterminated_quote' for a quoted field still open at
    the end of the body, whose text then runs to the end. Empty lines give no
    record, but a line that holds only an empty quoted field does. A quote inside
    an unquoted field, and text after a closing quote, are kept as text.
    """
    at, end = int(body.startswith("\ufeff")), len(body)
    fields: list[str] = []
    quoted = False
    while at < end or fields:
        value = ""
        if body.startswith('"', at):
            quoted = True
            closed = _QUOTED.match(body, at)
            if closed is None:
                yield [*fields, body[at + 1:].replace('""', '"')], "unterminated_quote"
                return
            value, at = closed[1].replace('""', '"'), closed.end()
        rest = _PLAIN.match(body, at)
        fields.append(value + rest[0])
        at = rest.end()
        if body.startswith(",", at):
            at += 1
            continue
        at += 2 if body.startswith("\r", at) else 1
        if quoted or fields != [""]:
            yield fields, None
        fields, quoted = [], False


RECORD_SCHEMA = (
    "upload_id BIGINT, file_name STRING, row_no INT, "
    + ", ".join(f"{c} STRING" for c in PROFILE_FIELDS)
    + ", n_fields INT, n_header INT, problem STRING, absent ARRAY<STRING>"
)


_CHUNK_ROWS = 10_000  # records handed back to Spark at once


def _file_records(upload_id: int, file_name: str, body: str) -> Iterator[tuple]:
    records = split_records(body)
    header = next(records, ([], None))[0]
    place = {name: k for k, name in reversed(list(enumerate(header)))}
    absent = [c for c in PROFILE_FIELDS if c not in place]
    for row_no, (fields, problem) in enumerate(records, start=1):
        values = [fields[place[c]] if c in place and place[c] < len(fields) else None for c in PROFILE_FIELDS]
        yield (upload_id, file_name, row_no, *values, len(fields), len(header), problem, absent)


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split(" ")[0] for f in RECORD_SCHEMA.split(", ")]
    for pdf in batches:
        rows = (r for file in zip(pdf["upload_id"], pdf["file_name"], pdf["body"]) for r in _file_records(*file))
        while chunk := list(itertools.islice(rows, _CHUNK_ROWS)):
            yield pd.DataFrame(chunk, columns=names)


def upload_records(uploads: DataFrame) -> DataFrame:
    """One row per data record of every upload, fields mapped by the file's own header.

    Files are read where the scan puts them; their bodies are shuffled only if that
    would leave cores idle.
    """
    ship_package(uploads.sparkSession)
    return spread_for_cpu(uploads.select("upload_id", "file_name", "body")).mapInPandas(_records, RECORD_SCHEMA)


def read_profiles(uploads: DataFrame) -> DataFrame:
    """Lenient read: every non-empty record as strings; missing fields null, extra fields dropped."""
    recs = upload_records(uploads)
    return recs.select("upload_id", "row_no", *PROFILE_FIELDS)


_INTEGER = r"^[+-]?[0-9]+$"


def checked_records(uploads: DataFrame) -> DataFrame:
    """Every record with its typed tag values and the reason it is quarantined (null if fit).

    Reasons, first that applies: 'unterminated_quote', 'field_count' (not as many fields as the header), 'bad_tag_value' (a tag
    field that, stripped of white space, is neither empty nor an integer that
    fits the INT column).
    """
    recs = upload_records(uploads)
    bad_tag = F.lit(False)
    typed = {}
    for t in TAGS:
        s = strip_ws(F.col(t))
        value = F.when(s.rlike(_INTEGER), s.try_cast("int"))
        ok = F.col(t).isNull() | (s == "") | value.isNotNull()
        bad_tag = bad_tag | ~ok
        typed[t] = value
    reason = (
        F.when(F.col("problem") == "unterminated_quote", F.lit("unterminated_quote"))
        .when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
        .when(bad_tag, F.lit("bad_tag_value"))
    )
    return recs.select(
        "upload_id", "file_name", "row_no",
        "about_me", "Human_flag",
        *[typed[t].alias(t) for t in TAGS],
        reason.alias("reason"),
    )
