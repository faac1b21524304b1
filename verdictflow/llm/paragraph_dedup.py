"""Removing paragraphs that repeat across and within documents, exactly or nearly.

Every paragraph gets MinHash values over its word shingles, cut into bands. The
number of bands follows from the recall asked for at the similarity threshold.
Paragraphs that agree in a band, and in one of the rare shingles that similar sets
must share, are compared by the exact Jaccard similarity of their shingle sets. Of
each group of linked paragraphs the first one stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.common import components, matches, stored
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.99
ROWS = 4  # MinHash values in a band
MIN_WORDS = 25  # shorter paragraphs, such as headings and licence lines, are left alone


def bands_for(similarity: float, recall: float, rows: int = ROWS) -> int:
    """The fewest bands that let a pair of this similarity collide with at least this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def shingles(words: list[str], size: int = SHINGLE) -> np.ndarray:
    """The distinct hashed word shingles of a paragraph (its whole word sequence if that is shorter)."""
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    return np.unique(out ^ (out >> np.uint64(31)))


@lru_cache
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return rng.integers(1, 1 << 63, n, np.uint64) | np.uint64(1), rng.integers(0, 1 << 63, n, np.uint64)


def band_keys(hashes: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One number per band from the MinHash values of a shingle set."""
    factor, shift = _permutations(bands * rows)
    least = np.full(bands * rows, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 4_096):
        least = np.minimum(least, (hashes[at:at + 4_096, None] * factor + shift).min(0))
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = (keys ^ (column >> np.uint64(7))) * np.uint64(0x94D049BB133111EB)
        keys ^= keys >> np.uint64(29)
    return keys.astype(np.int64)


def paragraphs_of(documents: DataFrame, min_words: int, bands: int) -> DataFrame:
    """Paragraphs of enough words: rows (doc_id, paragraph, words, id, keys).

    Paragraphs are the lines of a text, numbered from 0. `id` is a hash of the
    lower-case words, so exact copies share it; `keys` holds the bands.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number, line in enumerate((text or "").lower().split("\n")):
                    words = line.split()
                    if len(words) >= min_words:
                        key = xxhash.xxh3_64_intdigest(" ".join(words))
                        rows.append((doc, number, len(words), key - (1 << 63), band_keys(shingles(words), bands)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
                                             ["doc_id", "paragraph", "words", "id", "keys"])
    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, paragraph int, words int, id long, keys array<long>"))


def repeated_paragraphs(documents: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Paragraphs to remove: rows (doc_id, paragraph, words, kept_doc_id, kept_paragraph, component_id).

    Of each group of equal or similar paragraphs the one first by (doc_id,
    paragraph) stays and the others are returned with it. Case and the amount of
    white space do not count. Null and empty texts have no paragraphs, and rows
    with a null doc_id, which nothing could name, take no part. Where rows repeat a
    doc_id, the paragraphs of all but one are returned.
    """
    ship_package(documents.sparkSession)
    named = documents.where("doc_id is not null")
    bands = bands_for(similarity, recall)
    found = stored(paragraphs_of(named, min_words, bands), "paragraphs")
    place = F.struct("doc_id", "paragraph")
    distinct = stored(found.groupBy("id").agg(F.min(place).alias("first"), F.first("keys").alias("keys"), F.count("*").alias("n")), "distinct-paragraphs")

    colliding = stored(crowded(distinct.select("id", "n", F.explode("keys").alias("grp"))), "colliding-paragraphs")
    sets = stored(_shingle_sets(named, distinct.join(colliding.select("id").distinct(), "id").select("id", "first.*")), "shingle-sets")
    rare = rarest(sets, similarity)
    groups = stored(crowded(colliding.join(rare, "id").select("id", "n", "sig", F.xxhash64("grp", "shingle").alias("grp")), "sig.early"),
                    "candidate-groups")
    # All that two sets share comes at or after the first shingle they share.
    near = f"least(x.left, y.left) >= {similarity / (1 + similarity)} * (x.size + y.size) - 1e-9"

    def verify(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
        both = F.size(F.array_intersect("sa", "sb"))
        return (pairs.join(left, "a").join(right, "b")
                .where(both >= similarity * (F.size("sa") + F.size("sb") - both)).select("a", "b"))

    linked = components(matches(groups, near, verify))
    grouped = distinct.select("id", "first").join(linked, F.col("id") == F.col("node"), "left").select("id", "first", F.coalesce("component", "id").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    labels = stored(grouped.join(kept, "component").select("id", "component", "kept"), "paragraph-groups")
    twice = found.groupBy("doc_id", "paragraph", "words", "id").agg(F.count("*").alias("copies"))
    return (twice.join(labels, "id").where((F.col("copies") > 1) | (place != F.col("kept")))
            .select("doc_id", "paragraph", "words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"),
                    F.col("component").alias("component_id")))


def crowded(members: DataFrame, needed: str = "true") -> DataFrame:
    """The rows of `members` (id, grp, ...) whose group has more than one id, and a row for which `needed` holds."""
    shared = (members.groupBy("grp").agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.max(F.expr(needed)).alias("ok"))
              .where("lo < hi and ok").select("grp"))
    return members.join(shared, "grp")


def rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """Rows (id, shingle, sig): of each set its rarest shingles, enough that any two similar sets share one of them.

    In a common order, rare first, the first shingle that two similar sets share
    has at least similarity * n shingles of either set (of n) from it on. In the
    smaller set these are even 2 * similarity / (1 + similarity) * n, which `early`
    marks; `left` counts them. Variants of one text that changed in different
    places begin with shingles of their own and part here, before any two are
    compared.
    """
    each = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("often"))
    ordered = each.join(often, "shingle").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("often", "shingle"))).alias("order"))
    return (ordered.select("id", "size", F.posexplode("order").alias("place", "s")).withColumn("left", F.expr("size - place"))
            .where(f"left >= {similarity} * size - 1e-9")
            .select("id", "s.shingle", F.struct("size", "left", F.expr(f"left >= {2 * similarity / (1 + similarity)} * size - 1e-9").alias("early")).alias("sig")))


def _shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of chosen paragraphs: rows (id, shingles) for the rows (id, doc_id, paragraph) of `wanted`."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [line.lower().split() for line in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([shingles(w).astype(np.int64) for w in words], pa.list_(pa.int64()))], ["id", "shingles"])
    chosen = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("paragraph", "id")).alias("wanted"))  # at most a document's own paragraphs
    lines = (documents.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id")
             .select(F.split("text", "\n").alias("lines"), F.inline("wanted")).select("id", F.get("lines", "paragraph").alias("line")))
    return lines.where("line is not null").mapInArrow(take, "id long, shingles array<long>").dropDuplicates(["id"])


def remove_repeated_paragraphs(documents: DataFrame, **options) -> DataFrame:
    """`documents` with the paragraphs that `repeated_paragraphs` returns cut out of their texts.

    Rows stay, if need be with an empty text. Copies of a row (the same doc_id)
    lose the same paragraphs, so documents should be unique by then.
    """
    gone = repeated_paragraphs(documents, **options).groupBy("doc_id").agg(F.collect_set("paragraph").alias("gone")).select(F.struct("*").alias("cut"))
    text = F.concat_ws("\n", F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("cut.gone", i)))
    kept = documents.join(gone, F.col("doc_id") == F.col("cut.doc_id"), "left")
    return kept.withColumn("text", F.when(F.col("cut").isNull(), F.col("text")).otherwise(text)).select(*documents.columns)


def paragraph_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All paragraphs of 25 words or more that repeat an earlier one, with the one that stays."""
    return repeated_paragraphs(read_table(spark, tables_dir, "documents"))
