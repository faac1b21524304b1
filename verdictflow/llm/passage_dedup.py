"""Finding passages that repeat across and within documents, wherever they stand in a text.

A text is read as one row of words, across line breaks, and cut into paragraphs where the
words themselves say so: before each word whose hash is the least within a few words on
either side. A repeated passage is thus cut in the same places, whatever surrounds it.

Paragraphs get MinHash values over their word shingles, in as many bands as the recall asked
for needs. Those that agree in a band are compared by the exact Jaccard similarity
of their shingles, and of each group of linked ones the first stays. As the paragraphs are
short, repeated ones only count where enough of them follow one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.llm.common import components, matches, stored
from verdictflow.llm.paragraph_dedup import SHINGLE, SIMILARITY, bands_for, crowded, rarest, shingles
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

REACH = 6  # words on either side that a border depends on; paragraphs have about twice as many
ROWS = 2  # MinHash values in a band
RECALL = 0.95
MIN_WORDS = 16  # in a row of repeated paragraphs
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_PARTS = "doc_id long, start int, words int, id long, keys array<long>"


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number from 0 to n, and their inverses."""
    return tuple(np.concatenate([[np.uint64(1)], np.full(n, f, np.uint64)]).cumprod(dtype=np.uint64) for f in (_STEP, pow(_STEP, -1, 1 << 64)))


@lru_cache(4)
def _permutations(n: int) -> np.ndarray:
    return np.random.default_rng(23).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def borders(hashes: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where paragraphs begin and end, from 0 to the number of words."""
    rank = hashes * np.uint64(_STEP)
    rank[1:] ^= hashes[:-1] >> np.uint64(7)  # with the word before, as single words may be very common
    padded = np.concatenate([np.full(reach, _MASK, np.uint64), rank, np.full(reach, _MASK, np.uint64)])
    near = np.lib.stride_tricks.sliding_window_view(padded, reach).min(1)
    least = (rank < near[:len(rank)]) & (rank <= near[reach + 1:])
    return np.unique(np.concatenate([[0], np.flatnonzero(least), [len(rank)]]))


def identities(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the words of each paragraph, wherever it stands."""
    powers, inverse = _powers(1 << max(12, len(hashes).bit_length()))
    sums = np.concatenate([[np.uint64(0)], (hashes * powers[:len(hashes)]).cumsum(dtype=np.uint64)])
    out = (sums[ends] - sums[starts]) * inverse[starts]
    return ((out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def paragraphs(text: str | None, bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first word, number of words, identity and band keys of each paragraph with a whole shingle."""
    hashes = word_hashes((text or "").lower().split())
    cuts = borders(hashes)
    long = np.diff(cuts) >= SHINGLE
    starts, ends = cuts[:-1][long], cuts[1:][long]
    if not len(starts):
        return starts, starts, starts, np.empty((0, bands), np.int64)
    runs = np.zeros(len(hashes) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        runs = runs * np.uint64(_STEP) + hashes[k:k + len(runs)]
    runs ^= runs >> np.uint64(31)
    spans = np.stack([starts, ends - SHINGLE + 1], 1).ravel()  # every second span is one between paragraphs
    spans = spans[:-1] if spans[-1] == len(runs) else spans
    keys = np.repeat(np.arange(bands, dtype=np.uint64)[None], len(starts), 0)
    for i, factor in enumerate(_permutations(bands * ROWS)):
        least = np.minimum.reduceat((runs * factor) ^ (runs >> np.uint64(29)), spans)[::2]
        keys[:, i // ROWS] = (keys[:, i // ROWS] ^ least) * np.uint64(0x94D049BB133111EB)
    return starts, ends - starts, identities(hashes, starts, ends), (keys ^ (keys >> np.uint64(31))).view(np.int64)


def _found(documents: DataFrame, bands: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                each = [paragraphs(t.as_py(), bands) for t in part.column(1)]
                starts, words, ids, keys = (np.concatenate(c) for c in zip(*each))
                docs = np.repeat(np.asarray(part.column(0)), [len(e[0]) for e in each])
                lists = pa.ListArray.from_arrays(pa.array(range(0, len(ids) * bands + 1, bands), pa.int32()), pa.array(keys.ravel(), pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(words, pa.int32()), pa.array(ids, pa.int64()), lists],
                                                 ["doc_id", "start", "words", "id", "keys"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PARTS)


def _shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets (id, shingles) of the paragraphs `wanted` (id, doc_id, start, words)."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = [], []
            for text, chosen in zip(batch.column(0), batch.column(1)):
                words = text.as_py().lower().split()
                for p in chosen.as_py():
                    own = words[p["start"]:p["start"] + p["words"]]
                    # Where rows repeat a doc_id, only one of them may have the paragraph.
                    if len(own) == p["words"] and identities(word_hashes(own), np.array([0]), np.array([len(own)]))[0] == p["id"]:
                        ids.append(p["id"])
                        sets.append(shingles(own).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    chosen = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "words", "id")).alias("wanted"))  # at most a document's own paragraphs
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("text is not null").join(chosen, "doc_id")
    return texts.select("text", "wanted").mapInArrow(take, "id long, shingles array<long>").dropDuplicates(["id"])


def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, min_words: int = MIN_WORDS) -> DataFrame:
    """Paragraphs that repeat an earlier one: rows (doc_id, start, words, kept_doc_id, kept_start, component_id).

    `start` counts a text's words (runs without white space) from 0. Of each group of equal
    or similar paragraphs the one first by (doc_id, start) stays and the others are returned,
    if they are part of at least `min_words` repeated words in a row. Case and white
    space do not count. Of passages of 60 words about 98 % are found, of 72 words nearly all.
    Null and empty texts have no paragraphs, and rows with a null doc_id, which nothing could
    name, take no part. Where rows repeat a doc_id, the paragraphs of all but one are returned.
    """
    ship_package(documents.sparkSession)
    named = documents.where("doc_id is not null")
    found = stored(_found(named, bands_for(similarity, recall, ROWS)), "paragraphs")
    place = F.struct("doc_id", "start")
    distinct = stored(found.groupBy("id").agg(F.min(F.struct("doc_id", "start", "words")).alias("first"), F.count("*").alias("n")), "distinct-paragraphs")
    # The few keys that differing paragraphs share come first, so that the paragraphs need not be shuffled to meet them.
    keyed = found.select("id", F.explode("keys").alias("grp"))
    shared = stored(keyed.groupBy("grp").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("grp"), "shared-keys")
    colliding = stored(keyed.join(shared, "grp").distinct().join(distinct.select("id", "n"), "id"), "colliding-paragraphs")
    sets = stored(_shingle_sets(named, distinct.join(colliding.select("id").distinct(), "id").select("id", "first.*")), "shingle-sets")
    groups = stored(crowded(colliding.join(rarest(sets, similarity), "id").select("id", "n", "sig", F.xxhash64("grp", "shingle").alias("grp")), "sig.early"), "candidate-groups")
    near = f"least(x.left, y.left) >= {similarity / (1 + similarity)} * (x.size + y.size) - 1e-9"

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("id").alias(end), F.col("shingles").alias(f"s{end}")) for end in "ab")
        both = F.size(F.array_intersect("sa", "sb"))
        return (pairs.join(left, "a").join(right, "b").where(both >= similarity * (F.size("sa") + F.size("sb") - both)).select("a", "b"))

    linked = components(matches(groups, near, verify))
    grouped = (distinct.join(linked, F.col("id") == F.col("node"), "left").where("n > 1 or node is not null")
               .select("id", F.struct("first.doc_id", "first.start").alias("first"), F.coalesce("component", "id").alias("component")))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    labels = stored(grouped.join(kept, "component").select("id", "component", "kept"), "paragraph-groups")
    again = (found.select("doc_id", "start", "words", "id").join(labels, "id").groupBy("doc_id", "start", "words", "component", "kept").agg(F.count("*").alias("copies"))
             .where((F.col("copies") > 1) | (place != F.col("kept"))))
    text = Window.partitionBy("doc_id").orderBy("start")
    broken = F.coalesce((F.lag(F.col("start") + F.col("words")).over(text) != F.col("start")).cast("int"), F.lit(0))
    rows = again.withColumn("broken", broken).withColumn("row", F.sum("broken").over(text))
    return (rows.withColumn("together", F.sum("words").over(Window.partitionBy("doc_id", "row"))).where(F.col("together") >= min_words)
            .select("doc_id", "start", "words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.start").alias("kept_start"), F.col("component").alias("component_id")))


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All passages that repeat an earlier one, paragraph by paragraph, with the ones that stay."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
