"""Classifiers, decontamination, mixing, shards, search and language-model scores on small invented rows."""

from __future__ import annotations

import glob
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_duplicates import prose
from verdictflow.llm import decontamination, lm_scoring, mixing, quality, token_shards, toxicity, vector_search

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.RANKS)


def labelled(docs, spark, label, bad):
    """400 documents of which every fourth has the trait `bad` gives it, all labelled."""
    rows = [(i, bad(" ".join(prose(i, 40 + i % 50))) if i % 4 == 0 else " ".join(prose(i, 40 + i % 50))) for i in range(400)]
    return docs(rows + [(900, None), (901, "")]), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], f"doc_id long, {label} int")


def test_toxicity_on_held_out_documents(spark, docs):
    table, labels = labelled(docs, spark, "toxic", lambda t: t + " vermin " + t)  # an invented insult
    machine = toxicity.train(table, labels)
    score = toxicity.score_column(machine)
    got = {r.doc_id: r.s for r in table.select("doc_id", score("text").alias("s")).collect()}
    assert all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(400))
    assert got[900] == got[901] < 0.3


def test_pairs_of_terms_are_learned():
    """Neither term alone marks a text, only both together."""
    texts = [np.array(x, int) for x in ([0], [1], [0, 1], [])] * 200
    y = np.array([0, 0, 1, 0] * 200, float)
    fm = toxicity.fit(np.arange(2), texts, y, epochs=40)
    assert [fm.score(t) >= 0.5 for t in texts[:4]] == [False, False, True, False]


def test_quality_on_shouting_and_without_labels(spark, docs):
    table, labels = labelled(docs, spark, "bad", lambda t: t.upper().replace(" ", "!! "))
    labels = labels.selectExpr("doc_id", "1 - bad as quality")
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} - {900, 901} == {i for i in range(400) if i % 4}
    assert quality.keep_good(table, labels.limit(0)).count() == 402  # one class or none: an even score, nothing is rejected


def test_pair_tables_explain_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((2_000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit(x, y, n_pairs=1).score(x) > 0.5) == y).mean() > 0.95


def test_contamination_equals_brute_force(spark, docs):
    item, short = prose(20, 40), ["rare", "three", "words"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "..."), (5, " ".join(prose(21, 300)))], "item_id long, text string")
    around = prose(22, 5_000)
    texts = {1: " ".join(around[:900] + item + around[900:]), 2: " ".join(item[:20]), 3: "so, RARE three Words!", 4: None, 5: "",
             6: " ".join(item[:20] + ["x"] + item[21:]), 7: " ".join(around), 8: " ".join(prose(21, 300)[:270])}
    got = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs(texts.items()), items).collect()}
    assert got == {(1, 1), (3, 2), (6, 1), (8, 5)}
    assert {r.doc_id for r in decontamination.decontaminate(docs(texts.items()), items).collect()} == {2, 4, 5, 7}
    assert decontamination.contaminated(docs(texts.items()), items.limit(0)).count() == 0


def test_items_in_several_blocks_give_the_same(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(prose(i, 30))) for i in range(6)], "item_id long, text string")
    table = docs([(i, " ".join(prose(99, 50) + prose(i, 30))) for i in range(9)])
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 400)
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(table, items).collect()) == [(i, i) for i in range(6)]
    assert sorted(r.doc_id for r in decontamination.decontaminate(table, items).collect()) == [6, 7, 8]


@pytest.mark.parametrize("quotas", [[1], [3, 1], [500, 300, 150, 50], [7, 5, 3, 1, 1, 1], [500] + [1] * 1_000])
def test_every_source_stays_within_one_block_of_its_share(quotas):
    n, slots = sum(quotas), [[] for _ in quotas]
    for t, s in enumerate(mixing.fair_order(quotas, quotas)):
        slots[s].append(t)
    assert sorted(t for s in slots for t in s) == list(range(n))
    for q, own in zip(quotas, slots):
        assert all(abs(sum(t < end for t in own) - end * q / n) < 1 for end in range(n + 1))


def test_weights_are_read_as_written():
    assert mixing.quotas([0.3, 0.6, 0.1]) == [3, 6, 1]
    assert mixing.quotas([2, 4]) == [1, 2]
    assert mixing.quotas([1e12, 1]) == [1_000_000, 1]
    assert mixing.quotas([]) == []


def test_mixing_keeps_all_documents_and_meets_the_weights(spark, docs):
    rows = [(i, "t", "big" if i < 90 else None if i < 100 else "small") for i in range(130)] + [(5, "t", "big")]
    got = mixing.mix(docs(rows), {"big": 2, None: 1, "small": 1}, block=1)
    assert got.columns == ["doc_id", "text", "source", "position", "epoch", "position_"]
    order = got.orderBy("position_").collect()
    assert [r.position_ for r in order] == list(range(len(order)))
    assert {r.doc_id for r in order} == set(range(130))
    for end in range(1, len(order)):
        seen = Counter(r.source for r in order[:end])
        assert all(abs(seen[s] - end * w) < 1.01 for s, w in (("big", 0.5), (None, 0.25), ("small", 0.25)))
    assert mixing.mix(docs([])).count() == 0
    assert mixing.in_mixed_order(docs(rows)).columns == ["doc_id", "text", "source", "position"]


def test_mixing_meets_very_small_weights(spark, docs):
    rows = [(i, "t", "big" if i else "small") for i in range(9_001)]
    order = mixing.mix(docs(rows), {"big": 4_000, "small": 1}, block=1).orderBy("position_").collect()
    assert [r.position_ for r in order] == list(range(len(order))) and len({r.doc_id for r in order}) == 9_001
    places = [r.position_ for r in order if r.source == "small"]
    assert all(abs(k - p / 4_001) < 1 and abs(k + 1 - (p + 1) / 4_001) < 1 for k, p in enumerate(places))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1_000, 4_097])
def test_slots_are_a_permutation(n):
    slots = token_shards.permute(np.arange(n), n)
    assert sorted(slots.tolist()) == list(range(n))
    assert n < 10 or slots.tolist() != list(range(n))


def test_windows_keep_sequences_near_their_place():
    got = token_shards.slots(np.arange(1_000), 1_000, 64)
    assert sorted(got.tolist()) == list(range(1_000)) and got.tolist() != list(range(1_000))
    assert (got // 64 == np.arange(1_000) // 64).all()


def test_shards_hold_every_token_at_its_slot(spark, docs, tmp_path):
    texts = [" ".join(prose(i, 60)) + " \n\n x" for i in range(50)] + ["a  b", "tail ", "\n \n \n", "日本 語", "", None]
    out = str(tmp_path / "shards")
    index = token_shards.write_shards(docs(list(enumerate(texts))).coalesce(2), out, RANKS, length=64, shard_sequences=16).collect()
    kind = token_shards.record_type(64)
    shards = {k: np.fromfile(glob.glob(f"{path}/part-*")[0], kind) for k, path in {(r.shard, r.path) for r in index}}
    assert sum(map(len, shards.values())) == len(index) and all(len(s) == 16 for k, s in shards.items() if k < max(shards))
    tokens = {}
    for r in sorted(index, key=lambda r: (r.task, r.number)):
        tokens.setdefault(r.task, []).extend(shards[r.shard][r.offset // kind.itemsize]["tokens"].tolist())
    words = token_shards.encoder(RANKS)
    decoded = [words.encoding.decode([t for t in part]) for own in tokens.values() for part in split_at(own, words.end_of_text)]
    assert sorted(decoded) == sorted(t for t in texts if t)
    assert token_shards.write_shards(docs([(1, None)]), str(tmp_path / "none"), RANKS).count() == 0


def split_at(tokens, end):
    part = []
    for t in tokens:
        if t == end:
            if part:
                yield part
            part = []
        else:
            part.append(t)


def test_remembered_words_give_the_tokens_of_the_whole_text():
    words, rng = token_shards.encoder(RANKS), random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["ab", "Cd's", " ", " ", "\n", "\t", "12", "é", "!", "　"], k=30))
        assert np.frombuffer(words.encode(text), "<u2").tolist() == words.encoding.encode_ordinary(text)


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 3)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(600)]
    rows += [(i, [0.5] * 8) for i in range(600, 900)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [1.0]), (904, []), (905, [float("inf")] * 8)]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    ints = {i: [math.floor(1024 * float(np.float32(x))) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in ints if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:10]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    few = spark.createDataFrame(rows[:4], "vec_id long, embedding array<float>")
    assert vector_search.top_k(few, F.col("vec_id") == 0).count() == 3
    assert vector_search.top_k(few.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("last", [33_023, 33_535, 40_000])
def test_top_k_of_dense_scores(spark, last):
    """Consecutive scores, with a few just above the bin that is refined (259 wide for the first number)."""
    rows = spark.range(last + 1).selectExpr("id as vec_id", "array(id / 1024D) as embedding")
    got = vector_search.top_k(rows, F.col("vec_id").isin(1, 2, 3)).collect()
    assert {tuple(r) for r in got} == {(q, k + 1, last - k, q * (last - k)) for q in (1, 2, 3) for k in range(10)}


@pytest.mark.parametrize("bits", [20, 3])
def test_backoff_scores_equal_brute_force(spark, docs, monkeypatch, bits):
    monkeypatch.setattr(lm_scoring, "FREQUENT_BITS", bits)
    texts = [" ".join(prose(i % 7, 30 + i)) for i in range(20)] + ["only once: quixotic", "twice the same text", "twice the same text", "", None]
    words = token_shards.encoder(RANKS)
    seqs = [words.encoding.encode_ordinary(t or "") for t in texts]

    def grams(seq, n):
        """Each token with the n - 1 before it."""
        padded = [words.end_of_text] * 2 + seq
        return [tuple(padded[i - n + 1:i + 1]) for i in range(2, len(padded))]

    got = lm_scoring.backoff_scores(docs([*enumerate(texts)]), RANKS).collect()
    assert len(got) == len(texts)
    for r in got:
        others = [s for i, s in enumerate(seqs) if i != r.doc_id]
        seen = Counter(g for s in others for n in (1, 2, 3) for g in grams(s, n))
        after = Counter(g[:-1] for s in others for n in (2, 3) for g in grams(s, n))
        want = 0.0
        for uvw in grams(seqs[r.doc_id], 3):
            if seen[uvw]:
                want += math.log(seen[uvw] / after[uvw[:2]])
            elif seen[uvw[1:]]:
                want += math.log(0.4 * seen[uvw[1:]] / after[uvw[1:2]])
            else:
                want += math.log(0.16 * (seen[uvw[2:]] + 1) / (sum(map(len, others)) + 65_536))
        assert r.tokens == len(seqs[r.doc_id]) and r.log_score == pytest.approx(want, rel=1e-4, abs=1e-4)
    score = {r.doc_id: r.score for r in got}
    assert score[20] < score[21] == score[22]
    assert lm_scoring.backoff_scores(docs([]), RANKS).count() == 0


def test_blocks_send_each_triple_once_however_many_texts_have_it(spark, docs):
    texts = [" ".join(prose(i % 3, 60)) for i in range(90)]
    blocks = lm_scoring.text_blocks(docs([*enumerate(texts), (None, None)]).coalesce(1), RANKS, 3_000).cache()
    words = token_shards.encoder(RANKS)
    want = {}
    for b in blocks.collect():
        seqs = [[words.end_of_text] * 2 + words.encoding.encode_ordinary(texts[i] if i is not None else "") for i in b.doc_ids]
        assert b.sizes == [len(s) - 2 for s in seqs] and b.size == sum(b.sizes)
        triples = {tuple(s[i - 2:i + 1]) for s in seqs for i in range(2, len(s))}
        want[b.block] = len(triples) + sum(len({g(t) for t in triples}) for g in (lambda t: t[:2], lambda t: t[1:], lambda t: t[1], lambda t: t[2]))
    sent = lm_scoring.gram_totals(blocks, words.end_of_text, 7).groupBy("block").agg(F.sum("size").alias("n")).collect()
    assert len(want) > 2 and {r.block: r.n for r in sent} == want
