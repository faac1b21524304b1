"""The whole pipeline on a small invented corpus."""

from __future__ import annotations

import glob
import os

import numpy as np

import corpus_pipeline
from tests.llm.test_duplicates import prose
from tests.llm.test_selection import split_at
from verdictflow.llm import token_shards


def test_every_stage_takes_effect(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_SEQUENCES", 4)
    good = {i: " ".join([f"name{i}", *prose(i, 300)]) for i in range(300)}
    item = " ".join(prose(5_000, 40))
    rows = [(i, t, "en", "large" if i % 3 else "small") for i, t in good.items()]
    rows += [(400 + i, " ".join(prose(400 + i, 60)).upper().replace(" ", "!! "), "en", "large") for i in range(100)]
    rows += [(600, good[1], "en", "large"), (601, good[2] + " " + item, "en", "large"), (602, None, "en", None), (603, "", None, "small")]
    schema = "doc_id long, text string, lang string, source string"
    tables = {"documents": spark.createDataFrame(rows, schema),
              "labels": spark.createDataFrame([(r[0], int(r[0] < 400)) for r in rows if r[0] < 600], "doc_id long, quality int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    index = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    kind, words = token_shards.record_type(), token_shards.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS))
    shards = {r.path: np.fromfile(glob.glob(r.path.removeprefix("file:") + "/part-*")[0], kind) for r in index}
    streams = {}
    for r in sorted(index, key=lambda r: (r.task, r.number)):
        streams.setdefault(r.task, []).extend(shards[r.path][r.offset // kind.itemsize]["tokens"].tolist())
    order = [[words.encoding.decode(part) for part in split_at(tokens, words.end_of_text)] for tokens in streams.values()]
    assert {t for texts in order for t in texts} == set(good.values())

    # The third of the documents with more than its share of slots repeats, evenly spread over the written order.
    small = {t for i, t in good.items() if i % 3 == 0}
    share = sum(t in small for texts in order for t in texts) / sum(map(len, order))
    assert share > 0.35
    for texts in order:
        assert all(abs(sum(t in small for t in texts[:end]) - end * share) < 10 for end in range(len(texts) + 1))
