"""Finding the known text most similar to a new one."""

from __future__ import annotations

import random

from verdictflow.operators import copies


def test_candidates_are_compared_without_their_words(spark):
    """Only bands and short signatures meet in the join that finds candidates, however long the texts are."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    known = {i: rng.sample(vocabulary, 60) for i in range(80)}  # word lists made up for the test
    known[90], known[91] = known[7], [*known[8], "more"]
    new = {i: words[i % 3:] for i, words in known.items()} | {200: [], 201: vocabulary[:50]}
    new_texts, known_texts = (spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "id long, text string") for texts in (new, known))

    def share(a, b):
        return len(set(a) & set(b)) / len(set(a) | set(b))

    want = {}
    for i, words in new.items():
        near, source = max(((share(words, other), -j) for j, other in known.items()), default=(0, 0))
        if near >= 0.9:
            want[i] = (-source, near)
    found = copies.most_similar(new_texts, known_texts, 0.9, 0.999999)
    assert {r.id: (r.source_id, r.similarity) for r in found.collect()} == want and len(want) == 82
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    exploded = [line for line in plan.splitlines() if "Generate posexplode" in line]
    assert len(exploded) == 2 and not any("words" in line for line in exploded)
