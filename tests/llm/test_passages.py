"""Repeated passages inside longer lines, across lines and in odd texts."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.test_duplicates import groups_of, jaccard, prose
from verdictflow.llm import passage_dedup


def in_lines(rng: random.Random, words: list[str]) -> str:
    return "".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in words)


@pytest.mark.parametrize("length, recall", [(52, 0.8), (60, 0.95), (90, 1.0)])
def test_planted_passages_are_found_wherever_they_stand(spark, docs, length, recall):
    rng, texts = random.Random(length), []
    for seed in range(60):
        passage = prose(seed, length)
        for copy in range(2):
            texts.append(in_lines(rng, prose(1_000 + 2 * seed + copy, rng.randrange(200)) + passage + prose(5_000 + 2 * seed + copy, rng.randrange(200))))
    clean = [in_lines(rng, prose(9_000 + i, 300)) for i in range(60)]
    got = passage_dedup.repeated_passages(docs(enumerate(texts + clean))).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in got} <= {(i, i - 1) for i in range(1, len(texts), 2)}
    assert len({r.doc_id for r in got}) >= recall * len(texts) / 2
    for r in got:
        own = texts[r.doc_id].split()[r.start:r.start + r.words]
        kept = texts[r.kept_doc_id].split()[r.kept_start:]
        # Where a border depends on the surroundings, similar paragraphs may begin or end differently.
        assert max(jaccard(" ".join(own), " ".join(kept[:n])) for n in range(5, r.words * 5 // 4 + 5)) >= 0.8


def test_similar_paragraphs_link_as_all_pairs_do(spark, docs):
    """One long paragraph per text, as its first word's hash is the least of all, with small edits at its end."""
    rng, texts = random.Random(2), []
    for seed in range(8):
        words = prose(seed, 60)
        for _ in range(5):
            texts.append(" ".join(words))
            words = [*words[:-1], rng.choice(["one", "two", "three"])]
    cut = {}
    for i, text in enumerate(texts):
        starts, words, ids, _ = passage_dedup.paragraphs(text, 3)
        cut.update({(i, int(a)): " ".join(text.split()[a:a + n]) for a, n in zip(starts, words)})
    linked = [(a, b) for a in cut for b in cut if a < b and jaccard(cut[a], cut[b]) >= 0.8]
    want = {k: v for k, v in groups_of(cut, linked).items() if k != v}
    got = {(r.doc_id, r.start): (r.kept_doc_id, r.kept_start) for r in passage_dedup.repeated_passages(docs(enumerate(texts)), recall=0.999999, min_words=1).collect()}
    assert got == want


def test_odd_texts_and_repeated_rows(spark, docs):
    one = " ".join(prose(1, 80))
    texts = [(1, None), (2, ""), (3, "one two"), (4, "zu " * 9_000), (5, one), (5, one), (None, one), (6, one.upper()), (7, "the same few words again"), (8, "the same few words again")]
    got = defaultdict(int)
    for r in passage_dedup.repeated_passages(docs(texts)).collect():
        got[r.doc_id, r.kept_doc_id] += r.words
    assert set(got) == {(5, 5), (6, 5)} and min(got.values()) > 60
    assert passage_dedup.repeated_passages(docs([(1, "x")]).where("doc_id > 1")).count() == 0


def test_a_paragraph_has_the_same_identity_everywhere():
    a, b = (passage_dedup.word_hashes(w.split()) for w in ("x y z a b c d e", "a b c d e f"))
    ids = [passage_dedup.identities(h, np.array([i]), np.array([i + 5]))[0] for h, i in ((a, 3), (b, 0))]
    assert ids[0] == ids[1]
