"""Even shards: whole groups, the smallest possible capacity, slots without gaps."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import md5
from zlib import crc32

import pytest

from verdictflow.llm import sharding


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """By trying every possible capacity, over groups in a fixed order."""
    sums = [0]
    for s in sizes:
        sums.append(sums[-1] + s)
    for capacity in sorted({b - a for a in sums for b in sums if b > a}):
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
            if room < 0:
                used = shards + 1
                break
        if used <= shards:
            return capacity
    return 0


def check(rows: list, got: list, shards: int) -> dict:
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == sorted(
        ((i, len((t or "").encode()) + 1, None if t is None else crc32(t.encode())) for i, t in rows), key=str)
    slots, held = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append((r.slot, r.doc_id is not None, r.doc_id or 0))
        held[r.shard] += r.size
    for placed in slots.values():
        placed.sort()
        assert [p[0] for p in placed] == list(range(len(placed))) and [p[1:] for p in placed] == sorted(p[1:] for p in placed)
    assert set(slots) <= set(range(shards))
    return held


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_as_even_as_possible(spark, docs, shards):
    rng = random.Random(shards)
    rows = [(i, "é" * rng.randrange(60) + f"{i % 90}") for i in range(200)]
    got = sharding.sharded(docs(rows), shards).collect()
    held, groups, shard_of = check(rows, got, shards), defaultdict(int), {r.doc_id: r.shard for r in got}
    for i, text in rows:
        groups[md5(text.encode()).hexdigest()] += len(text.encode()) + 1
    assert max(held.values()) == smallest_capacity([groups[k] for k in sorted(groups)], shards)
    assert all(shard_of[i] == shard_of[j] for i, t in rows for j, u in rows if t == u)


def test_large_groups_stand_alone_and_odd_rows_count(spark, docs):
    rows = [(i, "the same text " * 40) for i in range(50)] + [(i, "x" * 30_000) for i in (60, 61)] + [(i, f"short {i}") for i in range(70, 400)]
    rows += [(500, None), (501, None), (502, ""), (None, "no id"), (None, "no id"), (70, "short 70")]
    held = check(rows, sharding.sharded(docs(rows), 4).collect(), 4)
    assert sorted(held.values())[-2:] == [50 * 561, 2 * 30_001] and max(sorted(held.values())[:2]) - min(held.values()) < 40


def test_few_or_no_documents(spark, docs):
    assert sharding.sharded(docs([(1, "a")]).where("doc_id > 1")).collect() == []
    for rows in ([(1, "a")], [(1, "a"), (2, "b"), (3, None)]):
        check(rows, sharding.sharded(docs(rows)).collect(), 8)
