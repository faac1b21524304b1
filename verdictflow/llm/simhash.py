"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint bit is set where more than half of the shingle hashes have it.
Copies with small edits differ in few bits. To find all pairs within a radius
r, every bit position gets a non-zero code of r + 1 bits, and mask t keeps the
positions whose code has odd parity with t. The codes of any r differing
positions leave some t that is orthogonal to them all, so the pair agrees under
that mask: no pair within the radius is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from verdictflow.llm.common import components, stored
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

BITS = 64
SEED = 42
_CHUNK = 1 << 16  # shingles unpacked into bits at once


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; zero for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, n).astype(">u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        counts += np.unpackbits(hashes[at:at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def fingerprint_column(shingle: int):
    """A column function from text to fingerprint."""
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())
    return simhash


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as unsigned numbers, of which at least one hides any `radius` differing positions."""
    codes = [i % ((2 << radius) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & t).bit_count() % 2) for t in range(1, 2 << radius)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def close_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `fp` within `radius` (1 or 2) bits, by way of others or at once.

    Fingerprints that collide under a mask are compared without making pairs:
    each gives itself and its neighbours at half the radius (flips of one bit
    that the mask hides), and two fingerprints are close exactly if they share
    one. Such a meeting point has at most one fingerprint per hidden bit, so
    even a crowded mask value takes work in proportion to its members.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2 bits")
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for t, m in enumerate(covering_masks(radius))])
    keyed = prints.select("fp", F.inline(tables))
    crowded = (keyed.groupBy(F.struct("t", "key").alias("k")).agg(F.min("fp").alias("lo"), F.max("fp").alias("hi"))
               .where("lo < hi").select("k.t", "k.key"))
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1])
                      for m in covering_masks(radius)])
    met = (keyed.join(crowded, ["t", "key"]).select("fp", F.explode(flips[F.col("t")]).alias("flip"))
           .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point"), (F.col("flip") != 0).alias("off")))
    # With radius 1 one end of a link must be the meeting point itself.
    group = met.groupBy("point").agg(F.collect_set("fp").alias("fps"), F.min("off").alias("off")).where("size(fps) > 1")
    if radius == 1:
        return group.where("not off").select(F.col("point").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return group.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Each document's fingerprint and group: rows (doc_id, fp, component_id).

    Fingerprints of at most `radius` differing bits link their documents, and
    component_id is the smallest doc_id reachable by links. A null text counts as
    empty; texts without words share fingerprint zero and so form one group.
    Every input row gives one row, repeated and null ids included; a group whose
    ids are all null has a null component_id. Other columns are not used.
    """
    ship_package(documents.sparkSession)
    prints = stored(documents.select("doc_id", fingerprint_column(shingle)("text").alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    grouped = (distinct.join(components(close_pairs(distinct, radius)), distinct.fp == F.col("node"), "left")
               .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = stored(grouped.join(first, "component").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """`documents` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows that repeat the kept doc_id are copies of it, and one of them stays.
    Rows with a null doc_id stay as they are, for nothing can name them.
    """
    kept = (near_duplicates(documents, shingle, radius).where("doc_id = component_id").select("doc_id").distinct())
    named = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*documents.columns).union(documents.where("doc_id is null"))


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (3-word shingles) and near-duplicate group (2 bits or fewer apart)."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
