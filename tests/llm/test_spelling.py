"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from verdictflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(texts: list) -> dict:
    n = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None)
    return out


@pytest.mark.parametrize("lists", [3, 60, 10_000])
def test_variants_equal_brute_force(spark, docs, lists):
    rng, words = random.Random(lists), ["aaaaa", "aaaaaa", "aaaaaaa", "abcab", "abcabc", "éàüöß", "éàüöñ", "ÿÿÿÿÿ"]
    for _ in range(60):
        words.append("".join(rng.choices("abcdé", k=rng.randrange(4, 9))))
    for word in list(words):
        for _ in range(4):  # chains of small changes
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", "a", "e"]) + word[i + rng.randrange(2):]
            words.append(word)
    texts = [" ".join(rng.choices(words, weights=[2 ** (k % 9) for k in range(len(words))], k=300)) for _ in range(40)]
    texts += [None, "", "ABCAB Abcab-abcab_abcab9", "É É", "aaaaa " * 50_000, texts[0]]
    got = spelling.spelling_variants(docs(list(enumerate(texts))), lists=lists).collect()
    want = expected(texts)
    assert len(got) == len(want) and {r.word: tuple(r[1:]) for r in got} == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_a_near_word_always_shares_a_list():
    rng = random.Random(8)
    for _ in range(3_000):
        word = "".join(rng.choices("abc", k=rng.randrange(5, 9)))
        i, letter = rng.randrange(len(word) + 1), rng.choice("abc")
        other = rng.choice([word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:], word[:i] + word[i + 1:]])
        if len(other) >= 5:
            frequent = {g: rng.randrange(9) for g in ("^a", "ab", "abc", "ca", "a$", "bb", "bbb", "cab", "^b", "aa", "aaa", "aaaa") if rng.random() < 0.6}
            assert set(spelling.lists_of(word, frequent)) & set(spelling.lists_of(other, frequent)), (word, other, frequent)


def test_no_documents(spark, docs):
    assert spelling.spelling_variants(docs([(1, "some words")])).collect() == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs([(1, "some words")]), min_letters=3)
