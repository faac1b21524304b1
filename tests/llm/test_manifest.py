"""The dataset's Merkle tree and its versions against a tree built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from verdictflow.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int"


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_of(nodes: list, place: int) -> tuple[str, list]:
    """The root above `nodes` and what stands beside the way up from `place`."""
    siblings = []
    while len(nodes) > 1:
        if place ^ 1 < len(nodes):
            siblings.append(nodes[place ^ 1])
        nodes, place = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], place // 2
    return nodes[0], siblings


def expected(rows: list) -> list:
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = [sorted((r for r in rows if r[2] == v), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for v in langs]
    subroots, out = [root_of([leaf(r) for r in tree], 0)[0] for tree in trees], []
    for k, tree in enumerate(trees):
        for i, r in enumerate(tree):
            beside = root_of([leaf(x) for x in tree], i)[1]
            root, over = root_of(subroots, k)
            changed = [leaf((*x[:4], "changed")) if j == i and changes(x) else leaf(x) for j, x in enumerate(tree)]
            new = root_of([root_of(changed, 0)[0] if j == k else s for j, s in enumerate(subroots)], 0)[0]
            out.append((r[0], leaf(r), subroots[k], root, h("".join(beside + over)), new, new == root))
    return sorted(out, key=str)


def changes(row) -> bool:
    return (row[0] or 0) % 3 == 0


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_versions_equal_trees_built_anew(spark, levels):
    rng = random.Random(levels)
    rows = [(i, f"s{i % 3}", rng.choice(["en", "de", "Ü", "zh"]), i * 7, f"text é {i}", "x", 1) for i in range(60)]
    rows += [(100, None, None, None, None, None, None), (101, "", "", 0, "", "", 0), (102, "s", "one", 1, "long " * 30_000, "x", 1),
             (None, "s", "en", 1, "no id", "x", 1), (7, "s", "en", 1, "same id", "x", 1), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr(
        "*", "if(coalesce(doc_id, 0) % 3 = 0, named_struct('doc_id', doc_id, 'source', source, 'lang', lang, 'n_chars', n_chars, 'text', 'changed'), null) as new")
    got = manifest.versions(docs, "new", levels).collect()
    assert sorted((tuple(r[:7]) for r in got), key=str) == expected(rows)
    for r in got:
        assert (r.copied is not None) == changes(r) and (r.copied is None or r.copied[-1] == r.folded_root)


def test_without_rows_or_revisions(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "abc", "x", 1)], SCHEMA)
    assert manifest.versions(docs.where("doc_id > 1")).collect() == []
    only = manifest.versions(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(docs.first()) and only.proof_sha256 == h("") and only.verified
