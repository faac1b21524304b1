"""Token sequences in a shuffled training order, in binary shards with a fixed stride.

Documents are tokenised and packed into sequences of equal length. A keyed
Feistel network permutes the sequence numbers: it maps a power of four onto
itself, and numbers that fall beyond the last sequence are mapped again until
they do not (cycle walking), which leaves a permutation of exactly the sequences.
No table of the order is stored, and any slot can be computed from its number.
Documents that come in a wanted order, such as a mix of sources, are permuted within
windows of slots instead, so that every window keeps the mix.

Shard k holds the slots from k * shard_sequences on, in order. Each record is the
sequence's little-endian tokens and one end byte, so slot s starts at byte
(s % shard_sequences) * stride of its shard, and a reader can stop and go on anywhere.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from verdictflow.llm.common import stored
from verdictflow.session import job_dir, ship_package
from verdictflow.sources.tables import read_table

SEQUENCE = 2_048  # tokens in a sequence
SHARD_SEQUENCES = 8_192  # sequences in a shard: 32 MB
KEY = 0x5DEECE66D
ROUNDS = 6
END = "\n"  # closes a record
RANKS = "byte_bpe_multi_50k.tiktoken"  # for text in several languages
# How the vocabulary's text splits into pieces before its merges apply.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Large pages and a higher level: tokens take a sixth less room on the way to the shards.
_DENSE = {"parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(8 << 20)}
_CACHE = 400_000  # words whose tokens a worker remembers
_SPACES = re.compile(r"\s (?:\s|$)")


def record_type(length: int = SEQUENCE) -> np.dtype:
    """The layout of a record, for numpy's fromfile and memmap."""
    return np.dtype([("tokens", "<u2", (length,)), ("end", "u1")])


class WordEncoder:
    """Byte-pair tokens of texts as little-endian 16-bit numbers, remembering the tokens of words.

    Pieces never reach across the start of a word that follows one space, so a
    text's tokens are its words' tokens in a row. Texts with other spacing are
    encoded whole.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = len(ranks)
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def _word(self, word: str) -> bytes:
        tokens = self._encode(word)
        if len(self.known) < _CACHE:
            self.known[word] = tokens
        return tokens

    def encode(self, text: str) -> bytes:
        if _SPACES.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        known, word = self.known.get, self._word
        return self._encode(first) + b"".join([known(w) or word(w) for w in map(" ".__add__, rest)])


@lru_cache(1)
def encoder(ranks_file: str) -> WordEncoder:
    return WordEncoder(ranks_file)


def packed(documents: DataFrame, ranks_file: str, length: int) -> DataFrame:
    """Sequences of `length` tokens: rows (task, number, tokens), numbered within each task.

    Documents follow one another with an end-of-text token after each, and a
    task's last sequence is filled up with that token. Null and empty texts add nothing.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task, number, stride = encoder(ranks_file), TaskContext.get().partitionId(), 0, 2 * length
        end, left = array("H", [words.end_of_text]).tobytes(), bytearray()

        def cut():
            nonlocal number
            whole = len(left) // stride
            rows = pa.RecordBatch.from_arrays([pa.array([task] * whole, pa.int32()), pa.array(range(number, number + whole), pa.int64()),
                                               pa.array([bytes(left[i * stride:(i + 1) * stride]) for i in range(whole)], pa.binary())],
                                              ["task", "number", "tokens"])
            number += whole
            del left[:whole * stride]
            return rows

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid and (text := text.as_py()):
                    left += words.encode(text) + end
                    if len(left) > 4 << 20:
                        yield cut()
        if left:
            left += end * (-len(left) % stride // 2)
            yield cut()

    return documents.select("text").mapInArrow(pack, "task int, number long, tokens binary")


def permute(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """The slot of each sequence number below `n`: a keyed permutation of range(n)."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def network(x):
        left, right = x >> half, x & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key + r * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        return left << half | right

    out = network(numbers.astype(np.uint64))
    while len(beyond := np.flatnonzero(out >= n)):
        out[beyond] = network(out[beyond])
    return out.astype(np.int64)


def slots(numbers: np.ndarray, total: int, window: int, key: int = KEY) -> np.ndarray:
    """The slots of sequence numbers below `total`, permuted within each `window` of them by a key of its own."""
    out = np.empty(len(numbers), np.int64)
    for w in np.unique(numbers // window).tolist():
        own, start = numbers // window == w, w * window
        out[own] = start + permute(numbers[own] - start, min(window, total - start), key + w)
    return out


def write_shards(documents: DataFrame, out_dir: str, ranks_file: str, length: int = SEQUENCE,
                 shard_sequences: int = SHARD_SEQUENCES, key: int = KEY, window: int | None = None) -> DataFrame:
    """Write the shards to the new folder `out_dir` (shard=0, shard=1, ...), one file each, and return their index.

    The index has a row for each sequence: (slot, shard, path, offset, task, number), where
    `path` is the shard's folder and `offset` the byte in its file at which the record
    starts. With a `window`, sequences stay within that many slots of their place in
    the order of `documents`; otherwise they are permuted as a whole. Spark commits a
    shard's file whole, so a lost executor leaves no torn shard. A table without
    words gives an empty index and no shard.
    """
    ship_package(documents.sparkSession)
    sequences = stored(packed(documents, ranks_file, length), "sequences", **_DENSE)
    counts = sequences.groupBy("task").agg(F.count("*").alias("n"))
    before = counts.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))  # a row for each input split
    total = sequences.count()

    @arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(slots(numbers.to_numpy(zero_copy_only=False), total, window or max(1, total), key))

    placed = (sequences.join(F.broadcast(before), "task").withColumn("slot", slot(F.col("before") + F.col("number")))
              .withColumn("shard", F.expr(f"int(slot div {shard_sequences})")))
    shards = max(1, -(-total // shard_sequences))
    (placed.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
     .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")
     .select("shard", "value").write.partitionBy("shard").option("lineSep", END).text(out_dir))
    return placed.select("slot", "shard", F.concat(F.lit(f"{out_dir}/shard="), "shard").alias("path"), F.expr(f"slot % {shard_sequences} * {record_type(length).itemsize}").alias("offset"), "task", "number")


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenise all documents into shards under the shared folder and return the index of sequences."""
    return shard_documents(spark, read_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, documents: DataFrame, window: int | None = None) -> DataFrame:
    """`write_shards` to a fresh shared folder, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return write_shards(documents, job_dir(spark, "token-shards"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS), window=window)
