"""SimHash groups, paragraph and line removal against brute force on small invented texts."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from verdictflow.llm import paragraph_dedup, simhash
from verdictflow.llm.common import components

WORDS = [f"{a}{b}{c}" for a in "bdfklm" for b in "aeiou" for c in ("ra", "lin", "sto")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def groups_of(nodes, linked) -> dict:
    """The smallest reachable node of each node, by repeated merging."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}}


@pytest.mark.parametrize("radius", [1, 2])
def test_masks_hide_every_set_of_differing_bits(radius):
    masks = simhash.covering_masks(radius)
    for bits in itertools.combinations(range(64), radius):
        assert any(not any(m >> b & 1 for b in bits) for m in masks)


@pytest.mark.parametrize("radius", [1, 2])
def test_close_fingerprints_link_as_all_pairs_do(spark, radius):
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        x = rng.getrandbits(64)
        for _ in range(8):
            prints.add(x)
            x ^= 1 << rng.randrange(64)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    links = simhash.close_pairs(spark.createDataFrame([(x,) for x in signed], "fp long"), radius).collect()
    want = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
    assert groups_of(signed, [(r.a, r.b) for r in links]) == groups_of(signed, want)


def test_near_duplicates_equal_brute_force(spark, docs):
    base = prose(1, 400)
    edited = base[:200] + ["changed"] + base[201:]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper()), (4, None), (5, ""), (6, " \t\n"),
            (7, "one"), (8, "one two"), (9, " ".join(prose(2, 30_000))), (10, "É é"), (3, " ".join(base))]
    got = simhash.near_duplicates(docs(rows)).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    assert sorted((r.doc_id, r.fp & (1 << 64) - 1) for r in got) == sorted((i, p) for (i, _), p in zip(rows, prints))
    close = [(rows[i][0], rows[j][0]) for i, j in itertools.combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert {r.doc_id: r.component_id for r in got} == groups_of([i for i, _ in rows], close)
    kept = simhash.drop_near_duplicates(docs(rows + [(None, "no id")]))
    assert kept.columns == ["doc_id", "text", "source", "position"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0] + sorted({r.component_id for r in got})
    assert simhash.near_duplicates(docs(rows[:0])).count() == 0


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (a.lower().split(), b.lower().split()))
    return len(x & y) / len(x | y)


def test_repeated_paragraphs_equal_brute_force(spark, docs):
    shared, other = prose(3, 80), prose(4, 60)
    variants = [" ".join(shared[:i] + ["new"] + shared[i + 1:]) for i in (0, 20, 79)]
    texts = {1: " ".join(shared) + "\n" + " ".join(prose(5, 50)), 2: "short line\n" + variants[0], 3: variants[1] + "\n" + variants[2],
             4: " ".join(other), 5: " ".join(other).upper() + "\n" + " ".join(other), 6: "short line", 7: None, 8: ""}
    got = {(r.doc_id, r.paragraph): (r.kept_doc_id, r.kept_paragraph) for r in paragraph_dedup.repeated_paragraphs(docs(texts.items())).collect()}
    lines = {(d, n): line for d, t in texts.items() for n, line in enumerate((t or "").split("\n")) if len(line.split()) >= 25}
    linked = [(a, b) for a, b in itertools.combinations(lines, 2) if jaccard(lines[a], lines[b]) >= 0.8]
    assert got == {k: v for k, v in groups_of(lines, linked).items() if k != v}
    clean = {r.doc_id: r.text for r in paragraph_dedup.remove_repeated_paragraphs(docs(texts.items())).collect()}
    assert clean == {**texts, 2: "short line", 3: "", 5: ""}
    assert paragraph_dedup.repeated_paragraphs(docs([(7, None)])).count() == 0


def test_paragraph_chains_link_as_all_pairs_do(spark, docs):
    rng, lines = random.Random(8), []
    for seed in range(4):
        words = prose(20 + seed, 90)
        for _ in range(12):  # each a small edit of one before it, so that ends of a chain are far apart
            lines.append(" ".join(words))
            words = list(words)
            words[rng.randrange(90)] = "edited"
    rng.shuffle(lines)
    got = {r.doc_id: r.kept_doc_id for r in paragraph_dedup.repeated_paragraphs(docs(enumerate(lines)), recall=0.999999).collect()}
    linked = [(a, b) for a, b in itertools.combinations(range(len(lines)), 2) if jaccard(lines[a], lines[b]) >= 0.8]
    assert got == {k: v for k, v in groups_of(range(len(lines)), linked).items() if k != v}


def test_more_bands_for_more_recall():
    assert paragraph_dedup.bands_for(0.8, 0.99) == 9
    assert 1 - (1 - 0.8 ** 4) ** 9 >= 0.99 > 1 - (1 - 0.8 ** 4) ** 8
