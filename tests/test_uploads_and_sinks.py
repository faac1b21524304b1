"""CSV uploads: record splitting, header mapping, quarantine; CSV exports: round trips and folder names."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from verdictflow.sources import sinks
from verdictflow.sources.uploads import checked_records, read_profiles, split_records

HEADER = "about_me,Human_flag,personal_information,sensitive_information,inappropriate_information,poor_grammar"


def test_split_records_rfc4180():
    body = 'about_me,Human_flag\n"Hi, I said ""yes""\nline two",good\nplain,bad\n'
    def split(body):
        return list(split_records(body))

    assert split(body) == [(["about_me", "Human_flag"], None),
                                   (['Hi, I said "yes"\nline two', "good"], None), (["plain", "bad"], None)]
    assert split("\ufeffa,b\r\nx,y\r\n\r\nz") == [(["a", "b"], None), (["x", "y"], None), (["z"], None)]
    assert split('a,b\n"open,x') == [(["a", "b"], None), (["open,x"], "unterminated_quote")]
    assert split('a,b\nab"c,d\n')[1] == (['ab"c', "d"], None)
    assert split("a,b\n1,\n") == [(["a", "b"], None), (["1", ""], None)]
    assert split("") == []
    assert split('a\n""\n\nb\rc\r\n"x""y') == [(["a"], None), ([""], None), (["b\rc"], None), (['x"y'], "unterminated_quote")]
    assert split('a,b\n"q" r,') == [(["a", "b"], None), (["q r", ""], None)]


def _uploads(spark, bodies):
    rows = [(i + 1, f"file_{i}.csv", datetime(2026, 1, 5), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "upload_id BIGINT, file_name STRING, received_at TIMESTAMP, body STRING")


def test_load_quarantines_and_types(spark):
    # Made-up upload bodies with awkward records.
    bodies = [
        HEADER + "\r\n"
        '"Text, with comma",good,0,0,0,0\r\n'
        '"  padded  ",Bad , 1,,0,1\r\n'
        "short,good,0\r\n"
        "yes tag,bad,yes,0,0,0\r\n"
        "float tag,bad,1.0,0,0,0\r\n"
        "big,bad,99999999999,0,0,0\r\n"
        "\r\n"
        '"never closed,good,0,0,0,0\n',
        "poor_grammar,Human_flag,about_me,notes\n1,good,reordered,extra\n",
    ]
    got = {(r.upload_id, r.row_no): r for r in checked_records(_uploads(spark, bodies)).collect()}
    assert got[(1, 1)].reason is None and got[(1, 1)].about_me == "Text, with comma"
    assert got[(1, 2)].about_me == "  padded  " and got[(1, 2)].Human_flag == "Bad "
    assert (got[(1, 2)].personal_information, got[(1, 2)].sensitive_information) == (1, None)
    assert got[(1, 3)].reason == "field_count"
    assert got[(1, 4)].reason == "bad_tag_value" and got[(1, 5)].reason == "bad_tag_value"
    assert got[(1, 6)].reason == "bad_tag_value"
    assert got[(1, 7)].reason == "unterminated_quote"
    assert (2, 1) in got and got[(2, 1)].reason is None and got[(2, 1)].about_me == "reordered"
    assert got[(2, 1)].poor_grammar == 1 and got[(2, 1)].personal_information is None
    lenient = {(r.upload_id, r.row_no): r for r in read_profiles(_uploads(spark, bodies)).collect()}
    assert lenient[(1, 3)].about_me == "short" and lenient[(1, 3)].poor_grammar is None
    assert lenient[(1, 7)].about_me == "never closed,good,0,0,0,0\n"


def test_loading_the_same_uploads_again_adds_nothing(spark, sf, tmp_path):
    from verdictflow.plans import uploads

    store = str(tmp_path / "store")
    fit = uploads.load_profile_uploads(spark, sf, store=store)
    first = fit.count()
    assert first > 0 and spark.read.parquet(store).count() == first
    uploads.load_profile_uploads(spark, sf, store=store)
    assert spark.read.parquet(store).count() == first


def test_exports_take_the_given_path_and_replace_nothing(spark, sf, tmp_path):
    from pyspark.errors import AnalysisException

    from verdictflow.plans import scoring

    when = datetime(2026, 2, 3, 4, 5, 6)
    rows = scoring.write_metrics(spark, sf, out_dir=str(tmp_path), run_time=when, template="m/{timestamp}.csv").collect()
    assert os.listdir(tmp_path / "m") == ["2026-02-03_040506"]
    assert sorted(rows) == sorted(scoring.score_model_replies(spark, sf, out_dir=str(tmp_path / "s")).select(*rows[0].asDict()).collect())
    with pytest.raises(AnalysisException):
        scoring.write_metrics(spark, sf, out_dir=str(tmp_path), run_time=when, template="m/{timestamp}.csv")


def test_timestamped_folder():
    t = datetime(2025, 3, 4, 5, 6, 7)
    assert sinks.timestamped_folder("/out", "out_{timestamp}.csv", t) == "/out/out_2025-03-04_050607"


def test_results_csv_round_trip(spark, tmp_path):
    # Made-up profile texts with quotes, commas, line breaks, edge spaces and non-ASCII letters.
    rows = [(1, 'She said "hi", then left\nnew line', " padded ", ["a", 'b"c'], []),
            (2, "Zoë — naïve, café\r\nCRLF", "bad", [], ["fix, this"]),
            (3, "", None, None, ["x"])]
    df = spark.createDataFrame(rows, "profile_id BIGINT, about_me STRING, Human_flag STRING, "
                                     "m_tags ARRAY<STRING>, m_improvement_points ARRAY<STRING>")
    folder = str(tmp_path / "res")
    schema = sinks.write_results_csv(df, folder)
    back = {r.profile_id: r for r in sinks.read_results_csv(spark, folder, schema).collect()}
    import json

    for pid, text, flag, tags, points in rows:
        b = back[pid]
        assert (b.about_me or "") == text and b.Human_flag == flag
        assert json.loads(b.m_tags) == (tags or []) and json.loads(b.m_improvement_points) == points


def test_metrics_csv_one_file_fixed_header(spark, sf, tmp_path):
    from verdictflow.plans import scoring

    folder = str(tmp_path / "m")
    metrics = scoring.compare_models(spark, sf)
    sinks.write_metrics_csv(metrics, folder)
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "Precision,Recall,F1-Score,Support,TP,FP,FN,Accuracy,Tag,Model"
    back = sinks.read_metrics_csv(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, metrics.collect()))
