"""Finding the known text most similar to a new one, by MinHash bands and exact comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from verdictflow.config import WHITESPACE
from verdictflow.session import run_folder, ship_package

ROWS = 8  # MinHash values in a band
RECALL = 0.999


def words_of(text: str | Column) -> Column:
    """The distinct words of a text (runs without white space), case kept."""
    return F.array_distinct(F.filter(F.split(text, f"[{WHITESPACE}]+"), lambda w: w != ""))


def hashed_words(text: str) -> Column:
    """The distinct words of a text as hashes, in ascending order."""
    return F.array_sort(F.transform(words_of(text), lambda w: F.xxhash64(w)))


def bands_for(similarity: float, recall: float = RECALL, rows: int = ROWS) -> int:
    """The fewest bands in which two sets of this similarity meet with at least this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def band_keys(hashes: np.ndarray, bands: int, rows: int = ROWS) -> np.ndarray:
    """One key per band for a set of hashed words; equal keys mean that the band's least hashes agree."""
    rng = np.random.default_rng(17)
    factors = rng.integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    least = (hashes.view(np.uint64)[:, None] * factors).min(0).reshape(bands, rows) >> np.uint64(1)
    return (least * factors[:rows]).sum(1, dtype=np.uint64).view(np.int64)


def word_sets(texts: DataFrame, bands: int) -> DataFrame:
    """The distinct word sets of `texts` (id, text): rows (set, id, words, sig, keys), `id` being the least with that set.

    Texts of the same words are compared once, however many copies there are. The rows are
    stored, as candidates are found by `keys` and `sig` alone and `words` are looked up for these
    only. `sig` has the number of words and, for each of 128 bits, whether an odd number of words
    falls on it, so a word that only one of two sets has changes one bit.
    """
    @arrow_udf("array<bigint>")
    def keys(sets: pa.Array) -> pa.Array:
        return pa.array([band_keys(np.asarray(s.values), bands) for s in sets], pa.list_(pa.int64()))

    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "word-sets")
    sets = texts.select("id", hashed_words("text").alias("words")).where("size(words) > 0").groupBy("words").agg(F.min("id").alias("id"))
    bits = [f"aggregate(words, 0L, (b, w) -> if(w & 64 = {half}, b ^ shiftleft(1L, int(w & 63)), b))" for half in (0, 64)]
    sig = F.expr(f"struct(size(words) as size, {bits[0]} as low, {bits[1]} as high)")
    sets.select(F.xxhash64("words").alias("set"), "id", "words", sig.alias("sig"), keys("words").alias("keys")).write.parquet(folder)
    return spark.read.parquet(folder)


def most_similar(texts: DataFrame, known: DataFrame, similarity: float, recall: float = RECALL) -> DataFrame:
    """For each of `texts` (id, text) the most similar of `known` (id, text): rows (id, source_id, similarity).

    Similarity is the share of the distinct words of both that both have. Ties go to the
    smallest id. Texts without a known one at `similarity` or more give no row. A pair at
    that similarity is missed with a probability of at most 1 - `recall`; closer ones less.
    """
    ship_package(texts.sparkSession)
    bands = bands_for(similarity, recall)
    new, old = word_sets(texts, bands), word_sets(known, bands)
    left, right = (sets.select(F.col("set").alias(name), F.col("sig").alias(f"{name}_sig"), F.posexplode("keys").alias("band", "key"))
                   for sets, name in ((new, "x"), (old, "y")))
    # Sets this similar differ by no more words than `apart`, so no such pair is lost here.
    apart = f"(x_sig.size + y_sig.size) * {(1 - similarity) / (1 + similarity)} + 1e-9"
    near = (f"least(x_sig.size, y_sig.size) >= {similarity} * greatest(x_sig.size, y_sig.size) and "
            f"bit_count(x_sig.low ^ y_sig.low) + bit_count(x_sig.high ^ y_sig.high) <= {apart}")
    pairs = left.join(right, ["band", "key"]).where(near).select("x", "y").distinct()
    common = F.size(F.array_intersect("x_words", "y_words"))
    share = common / (F.size("x_words") + F.size("y_words") - common)
    compared = (pairs.join(new.select(F.col("set").alias("x"), F.col("words").alias("x_words")), "x")
                .join(old.select(F.col("set").alias("y"), F.col("words").alias("y_words"), F.col("id").alias("source_id")), "y")
                .select("x", "source_id", share.alias("similarity")).where(F.col("similarity") >= similarity))
    best = compared.groupBy("x").agg(F.max(F.struct("similarity", (-F.col("source_id")).alias("less"))).alias("best"))
    own = texts.select("id", hashed_words("text").alias("words")).where("size(words) > 0").select("id", F.xxhash64("words").alias("x"))
    return own.join(best, "x").select("id", (-F.col("best.less")).alias("source_id"), "best.similarity")
