"""The stream of upload reports: values against plain Python, restarts, files delivered twice."""

from __future__ import annotations

import csv
import io
import re
import shutil

import pandas as pd
import pytest

from tests import brute
from verdictflow.operators import screening as S
from verdictflow.plans.context import Tables
from verdictflow.streaming import uploads as U

HEADER = "about_me,Human_flag,poor_grammar\r\n"
# File bodies made up for this test, odd ones included.
BODIES = {
    1: HEADER + 'fine text,good,0\r\n"bad, bad text!!",bad,1\r\nfine text,good,0',
    2: HEADER,
    3: "",
    4: HEADER + "one,two\n\n\nmore,good,x\nok,unsure,\n",
    5: "﻿" + HEADER + 'ok,good,1\n"never closed,bad,1\nand on, and on',
    6: "notes,locale\nno text here,en\n",
    7: HEADER + "fails!!,good,1\n" * 40,
}


def files_of(rows: dict) -> pd.DataFrame:
    table = pd.DataFrame({"upload_id": list(rows), "file_name": [f"f{i}.csv" for i in rows], "body": list(rows.values())})
    return table.assign(received_at=pd.Timestamp("2026-02-01"))


def flagged(text: str, rules: pd.DataFrame) -> bool:
    for r in rules.itertuples():
        case = re.ASCII | (re.IGNORECASE if r.ignore_case else 0)
        if re.search(r.pattern, re.sub(r.exempt, " ", text, flags=case) if r.exempt else text, case):
            return True
    return False


def expected(body: str, rules: pd.DataFrame) -> tuple:
    """(n_records, n_quarantined, n_flagged, Support, Precision, Recall, F1, Accuracy), with Python's own CSV reader."""
    body = body.removeprefix("﻿")
    tail = re.fullmatch(r'((?:[^"]|"(?:[^"]|"")*")*)("(?:[^"]|"")*)', body)
    head = body
    if tail and tail[2].count('"') % 2:  # an unterminated quote reaches from its line to the end
        head = body[:body.rfind("\n", 0, tail.start(2)) + 1]
    lines = [r for r in csv.reader(io.StringIO(head, newline="")) if r]
    header, records = (lines[0], lines[1:]) if lines else ([], [])
    bad, cells, hits = int(head is not body), {}, 0
    for r in records:
        row = dict(zip(header, r))
        tags = [row.get(t, "").strip() for t in brute.TAGS]
        if len(r) != len(header) or any(t and not re.fullmatch(r"[+-]?\d+", t) for t in tags):
            bad += 1
            continue
        rule = flagged(row.get("about_me", ""), rules)
        hits += rule
        cell = brute.encode(row.get("Human_flag")), int(rule)
        cells[cell] = cells.get(cell, 0) + 1
    n = [cells.get(c, 0) for c in ((1, 1), (0, 1), (1, 0), (0, 0))]
    return (len(records) + int(head is not body), bad, hits, sum(n), *brute.metrics(*n))


@pytest.fixture()
def base(sf, tmp_path):
    folder = tmp_path / "tables"
    (folder / "csv_uploads.parquet").mkdir(parents=True)
    shutil.copy(f"{sf}/screen_rules.parquet", folder)
    return folder


def add(base, name: str, table: pd.DataFrame) -> None:
    table.to_parquet(base / "csv_uploads.parquet" / f"{name}.parquet", index=False, coerce_timestamps="us")


def reports(df) -> dict:
    rows = df.collect()
    assert len({r.upload_id for r in rows}) == len(rows)
    return {r.upload_id: tuple(r[1:]) for r in rows}


def test_reports_over_restarts_and_repeated_files(spark, sf, base, tmp_path):
    rules, logged = pd.read_parquet(f"{sf}/screen_rules.parquet"), pd.read_parquet(f"{sf}/csv_uploads.parquet")
    logged["upload_id"] += 100
    out = str(tmp_path / "out")
    add(base, "a", files_of({i: BODIES[i] for i in (1, 2, 3)}))
    add(base, "b", files_of({i: BODIES[i] for i in (4, 5)}))
    first = reports(U.stream_report_uploads(spark, str(base), out, max_files=1))
    assert first.keys() == {1, 2, 3, 4, 5}
    add(base, "c", pd.concat([files_of({i: BODIES[i] for i in (1, 6, 7)}), logged]))  # file 1 comes again
    got = reports(U.stream_report_uploads(spark, str(base), out, max_files=1))
    bodies = {**BODIES, **dict(zip(logged["upload_id"], logged["body"]))}
    assert got.keys() == bodies.keys()
    for i, body in bodies.items():
        assert got[i][1:] == pytest.approx(expected(body, rules)), (i, body[:300])
    screened, held = (U.upload_output(spark, out, o).toPandas() for o in (U.SCREENED, U.QUARANTINE))
    assert len(screened) + len(held) == sum(r[1] for r in got.values())
    assert screened["quality"].eq("bad").sum() == sum(r[3] for r in got.values())
    assert set(held[held.upload_id == 4].itertuples(index=False, name=None)) == {(4, "f4.csv", 1, "field_count"), (4, "f4.csv", 2, "bad_tag_value")}


def test_a_batch_delivered_again_replaces_all_its_outputs(spark, sf, tmp_path):
    out, rules = str(tmp_path / "again"), S.load_rules(Tables(spark, sf).screen_rules)
    batch = spark.createDataFrame([(1, "f1.csv", BODIES[1])], "upload_id long, file_name string, body string")
    for _ in range(2):
        U.report_batch(spark, batch, 0, out, rules)
    assert [U.upload_output(spark, out, o).count() for o in (U.REPORTS, U.SCREENED, U.QUARANTINE)] == [1, 3, 0]
