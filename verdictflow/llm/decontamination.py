"""Finding benchmark items inside training documents.

A short test item in a long document has a tiny Jaccard similarity, so the search
is by containment: how many of the item's shingles the document holds. Items are
partitioned by size. Each keeps a MinHash sketch, its k smallest shingle hashes,
with k set by its partition; a document that holds a share c of an item holds
each sketch value with probability c. Documents that hold enough of a sketch are
verified against the item's shingles themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from verdictflow.llm.common import free_name, stored
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

SHINGLE = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 4 << 20  # item text that one pass over the documents searches for
# Partitions of items by number of shingles: (up to, sketch size, sketch values a document must hold).
# Up to 16 shingles the sketch is the whole item; beyond, a document that holds 0.8 of an item
# is missed with a probability of under 1e-6.
SIZES = ((16, 16, 1), (256, 24, 6), (1 << 62, 48, 16))
_WORD = re.compile(r"\w+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` words, from the words' hashes."""
    n = len(words) - size + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(size if n > 0 else 0):
        out *= _FACTOR
        out += words[k:k + n]
    return out ^ (out >> np.uint64(29))


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class ItemIndex:
    """Sketches of a block of items, grouped by shingle length (items of fewer words use their own)."""

    def __init__(self, items: list[tuple], shingle: int, containment: float):
        self.containment = containment
        self.items = []
        sketches = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            size = min(shingle, len(words))
            shingles = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
            hashes = np.unique(shingle_hashes(word_hashes(words), size))
            keep, need = next((k, need) for top, k, need in SIZES if len(shingles) <= top)
            for h in hashes[:keep].tolist():
                sketches[size][h].append(len(self.items))
            self.items.append((item_id, shingles, hashes, need))
        self.sizes = []
        for size, postings in sketches.items():
            keys = np.array(sorted(postings), np.uint64)
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[keys & np.uint64(len(seen) - 1)] = True
            self.sizes.append((size, keys, [postings[k] for k in keys.tolist()], seen))

    def search(self, text: str | None) -> list[tuple]:
        """The items that the text contains, as (item_id, containment)."""
        words = words_of(text)
        hashed, found = word_hashes(words), []
        for size, keys, postings, seen in self.sizes:
            runs = shingle_hashes(hashed, size)
            near = np.unique(runs[seen[runs & np.uint64(len(seen) - 1)]])
            at = np.minimum(np.searchsorted(keys, near), len(keys) - 1)
            held = defaultdict(int)
            for k in at[keys[at] == near].tolist():
                for i in postings[k]:
                    held[i] += 1
            for i, n in held.items():
                item_id, shingles, hashes, need = self.items[i]
                if n >= need:
                    own = {tuple(words[p:p + size]) for p in np.flatnonzero(np.isin(runs, hashes)).tolist()}
                    share = len(own & shingles) / len(shingles)
                    if share >= self.containment:
                        found.append((item_id, share))
        return found


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The items in blocks of about BLOCK_BYTES of text, each small enough to send to every task."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // BLOCK_BYTES)
    for k in range(n):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).select("item_id", "text").collect()]


def _search_column(items: DataFrame, block: list[tuple], shingle: int, containment: float):
    """A column function from text to the items of the block that it contains."""
    kind = ArrayType(StructType([StructField("item_id", items.schema["item_id"].dataType), StructField("containment", DoubleType())]))

    @arrow_udf(kind)
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(block, shingle, containment)
        for batch in texts:
            yield pa.array([index.search(t) for t in batch.to_pylist()], to_arrow_type(kind))
    return search.asNondeterministic()


def contaminated(documents: DataFrame, items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """Documents that hold `containment` or more of a benchmark item: rows (doc_id, item_id, containment).

    Letter case and punctuation do not count. An item of fewer words than a
    shingle matches where all its words stand in a row; one without words, or
    with a null text, matches nothing, and neither does an empty document.
    Repeated rows of either table give repeated results. The items are searched
    in blocks, with one scan of the documents each, however many there are.
    """
    ship_package(documents.sparkSession)
    found = None
    for block in _blocks(items):
        hits = (documents.select("doc_id", _search_column(items, block, shingle, containment)("text").alias("hits"))
                .select("doc_id", F.inline("hits")))
        found = hits if found is None else found.union(hits)
    if found is None:
        found = documents.limit(0).select(
            "doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0.0).alias("containment"))
    return found


def decontaminate(documents: DataFrame, items: DataFrame, shingle: int = SHINGLE, containment: float = CONTAINMENT) -> DataFrame:
    """`documents` without those that `contaminated` would report; rows and columns stay as they are."""
    ship_package(documents.sparkSession)
    name, first = free_name(documents, "hits"), True
    for block in _blocks(items):
        documents = documents if first else stored(documents, "decontaminated")  # one block at a time in a task's memory
        documents = (documents.withColumn(name, _search_column(items, block, shingle, containment)("text"))
                     .where(F.size(name) == 0).drop(name))
        first = False
    return documents


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, benchmark item) where the document holds at least 0.8 of the item's 5-word shingles."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
