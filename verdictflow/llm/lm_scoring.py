"""Language-model scores of documents by stupid backoff over the corpus's own n-grams.

A token w after u v scores c(uvw) / c(uv) if that triple occurs, else BACKOFF * c(vw) / c(v)
if the pair does, else BACKOFF^2 * (c(w) + 1) / (N + VOCABULARY). All counts leave out
the scored document itself. Otherwise every triple of a document would be known, and
text that nothing else resembles would score best.

Tokens come from a public byte-pair vocabulary of 16-bit numbers, so a triple is one
48-bit number. Counts cover all documents, from 1 on. Texts are gathered in blocks. Each
block counts its own n-grams and sends every different one once, dealt out by hash, to be
added up with those of the other blocks. The sums return in the order in which the n-grams
were sent, so only numbers travel back. No n-gram has more rows than there are blocks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdictflow.llm.common import stored
from verdictflow.llm.token_shards import RANKS, encoder
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

BACKOFF = 0.4
FREQUENT_BITS = 20  # a block has 3 * 2**20 tokens, so that it holds n-grams more frequent than 2**-20 several times but sends them once
VOCABULARY = 1 << 16
_BUCKET = 1 << 21  # tokens for each bucket of n-grams that are added up together
_CHUNK = 1 << 18  # tokens handled at once, so that arrays stay small and their memory is used again
_TEXT_BITS = 15  # a block has 2**15 texts at most, so that their number fits beside a triple


def _pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size * np.dtype(kind).itemsize, "zstd"), kind)


def text_blocks(documents: DataFrame, ranks_file: str, size: int) -> DataFrame:
    """The tokens of all texts in blocks of about `size`: rows (block, doc_ids, sizes, size, tokens).

    `sizes` has each text's number of tokens and `size` their sum. A text is never split.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = encoder(ranks_file), TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0

        def row():
            sizes = [len(t) // 2 for t in texts]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([held]),
                 pa.array([_pack(np.frombuffer(b"".join(texts), "<u2"))])], ["block", "doc_ids", "sizes", "size", "tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                texts.append(words.encode(text.as_py() or ""))
                held += len(texts[-1]) // 2
                if held >= size or len(ids) == 1 << _TEXT_BITS:
                    yield row()
                    ids, texts, held, block = [], [], 0, block + 1
        if ids:
            yield row()
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        gather, "block long, doc_ids array<long>, sizes array<long>, size long, tokens binary")


def token_triples(tokens: np.ndarray, sizes: np.ndarray, start: int) -> np.ndarray:
    """Each token of texts of these `sizes` with the two before it, as 48-bit numbers.

    A text's first token follows the token `start` twice.
    """
    tokens = tokens.astype(np.int64)
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    before = np.roll(tokens, 1)
    before[first] = start
    earlier = np.roll(before, 1)
    earlier[first] = start
    return earlier << 32 | before << 16 | tokens


def _grams(triples: np.ndarray) -> list[np.ndarray]:
    """The n-grams whose counts the score of w after u v needs: u v w, u v before a token, v w, v before a token, and w."""
    return [triples, triples >> 16, triples & (1 << 32) - 1, triples >> 16 & 65535, triples & 65535]


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Whether each number differs from the one before it."""
    changes = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=changes[1:])
    return changes


def _dealt(grams: list[np.ndarray], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All kinds of n-grams as numbers, the order that sorts them by bucket, and where each bucket starts in it."""
    keys = np.concatenate([g | kind << 48 for kind, g in enumerate(grams)])
    bucket = (keys * -7046029254386353131 >> 40) % buckets
    bucket = bucket.astype(np.min_scalar_type(buckets))  # short numbers are sorted much faster
    order = np.argsort(bucket, kind="stable")
    return keys, order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _chunks(tokens: np.ndarray, sizes: np.ndarray, start: int) -> Iterator[tuple[slice, np.ndarray]]:
    """A block's texts in runs of about _CHUNK tokens, with their triples."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(_CHUNK, ends[-1], _CHUNK)), len(sizes)])
    for a, b in pairwise(cuts):
        yield slice(a, b), token_triples(tokens[ends[a]:ends[b]], sizes[a:b], start)


def _counted(tokens: np.ndarray, sizes: np.ndarray, start: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The different n-grams of a block, in order for each kind, and how often each occurs."""
    parts = [[np.unique(g, return_counts=True) for g in _grams(triples)] for _, triples in _chunks(tokens, sizes, start)]
    grams, times = [], []
    for kind in zip(*parts):
        found, n = (np.concatenate(x) for x in zip(*kind))
        order = np.argsort(found, kind="stable")  # quick, for the parts are in order
        found = found[order]
        starts = np.flatnonzero(_changes(found))
        grams.append(found[starts])
        times.append(np.add.reduceat(n[order], starts))
    return grams, times


def _left(grams: np.ndarray, texts: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each different n-gram of each text, in order: both as one number, how often it has it, and how often all others do."""
    ordered = np.sort(grams << _TEXT_BITS | texts)
    starts = np.flatnonzero(_changes(ordered))
    keys, times = ordered[starts], np.diff(starts, append=len(ordered))
    found = keys >> _TEXT_BITS
    new = _changes(found)
    return keys, times, known[1][np.searchsorted(known[0], found[new])][np.cumsum(new) - 1] - times


def text_scores(triples: np.ndarray, sizes: np.ndarray, known: list[tuple[np.ndarray, np.ndarray]], total: int) -> np.ndarray:
    """The log scores of texts of these `sizes`. `known` has each kind's n-grams with their counts, of `total` tokens."""
    texts = np.repeat(np.arange(len(sizes)), sizes)
    number = (1 << _TEXT_BITS) - 1
    contexts, times, context = _left(triples >> 16, texts, known[1])
    context = np.log(np.maximum(context, 1))
    # All tokens are divided by their context's count first; those that back off get it back.
    scores = -np.bincount(contexts & number, context * times, len(sizes))
    keys, times, n = _left(triples, texts, known[0])
    scores += np.bincount(keys & number, np.log(np.maximum(n, 1)) * times, len(sizes))
    keys, times = keys[n == 0], times[n == 0]
    text = keys & number
    value = context[np.searchsorted(contexts, keys >> _TEXT_BITS + 16 << _TEXT_BITS | text)]

    def others(kind: int, which: np.ndarray) -> np.ndarray:
        own = np.sort(_grams(triples)[kind] << _TEXT_BITS | texts)
        gram = _grams(keys[which] >> _TEXT_BITS)[kind]
        key = gram << _TEXT_BITS | text[which]
        return known[kind][1][np.searchsorted(known[kind][0], gram)] - np.searchsorted(own, key, "right") + np.searchsorted(own, key)

    pair = others(2, np.arange(len(keys)))
    seen, unseen = np.flatnonzero(pair), np.flatnonzero(pair == 0)
    value[seen] += np.log(BACKOFF * pair[seen] / others(3, seen))
    value[unseen] += np.log(BACKOFF ** 2 * (others(4, unseen) + 1) / (total - sizes[text[unseen]] + VOCABULARY))
    return scores + np.bincount(text, value * times, len(sizes))


def gram_totals(blocks: DataFrame, start: int, buckets: int) -> DataFrame:
    """How often the n-grams of each block occur in all blocks: rows (block, bucket, size, totals), in the order of `_dealt`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, size, tokens in zip(*batch.columns):
                grams, times = _counted(_unpack(tokens.as_py(), size.as_py(), "<u2"), sizes.values.to_numpy(), start)
                keys, order, ends = _dealt(grams, buckets)
                keys, times = keys[order], np.concatenate(times)[order]
                used = np.flatnonzero(np.diff(ends))
                parts = [slice(ends[b], ends[b + 1]) for b in used]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), block.as_py())), pa.array(used), pa.array(np.diff(ends)[used]),
                     pa.array([_pack(np.diff(keys[p], prepend=0)) for p in parts], pa.binary()), pa.array([_pack(times[p]) for p in parts], pa.binary())],
                    ["block", "bucket", "size", "keys", "times"])

    def add(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        keys = np.concatenate([np.cumsum(_unpack(k, n, "<i8")) for k, n in zip(table["keys"].to_pylist(), sizes)])
        times = np.concatenate([_unpack(t, n, "<i8") for t, n in zip(table["times"].to_pylist(), sizes)])
        _, place = np.unique(keys, return_inverse=True)
        totals = np.split(np.bincount(place, times).astype(np.int64)[place], np.cumsum(sizes)[:-1])
        return table.select(["block", "bucket", "size"]).append_column("totals", pa.array([_pack(t) for t in totals], pa.binary()))

    return (blocks.where("size > 0").select("block", "sizes", "size", "tokens")
            .mapInArrow(count, "block long, bucket long, size long, keys binary, times binary")
            .groupBy("bucket").applyInArrow(add, "block long, bucket long, size long, totals binary"))


def backoff_scores(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Each document's score: rows (doc_id, tokens, log_score, score), with natural logarithms.

    `log_score` sums over the tokens and `score` is the mean per token; null and
    empty texts have no tokens and zero scores. Repeated rows and null ids give a
    row each, and a repeated row counts as another document, so its copy knows all
    of its triples. Other columns are not used.
    """
    spark = documents.sparkSession
    ship_package(spark)
    start = encoder(ranks_file).end_of_text
    blocks = stored(text_blocks(documents, ranks_file, 3 << FREQUENT_BITS), "token-blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _BUCKET)

    def score(texts: pa.Table, sums: pa.Table) -> pa.Table:
        sizes = texts["sizes"][0].values.to_numpy()
        log_scores = np.zeros(len(sizes))
        if sums.num_rows:
            tokens = _unpack(texts["tokens"][0].as_py(), sizes.sum(), "<u2")
            grams, _ = _counted(tokens, sizes, start)
            keys, order, _ = _dealt(grams, buckets)
            sums = sums.sort_by("bucket")
            totals = np.empty(len(keys), np.int64)
            totals[order] = np.concatenate([_unpack(t, n, "<i8") for t, n in zip(sums["totals"].to_pylist(), sums["size"].to_pylist())])
            known = list(zip(grams, np.split(totals, np.cumsum([len(g) for g in grams])[:-1])))
            for part, triples in _chunks(tokens, sizes, start):
                log_scores[part] = text_scores(triples, sizes[part], known, total)
        return pa.table({"doc_id": texts["doc_ids"][0].values, "tokens": sizes, "log_score": log_scores, "score": log_scores / np.maximum(sizes, 1)})

    return (blocks.groupBy("block").cogroup(gram_totals(blocks, start, buckets).groupBy("block"))
            .applyInArrow(score, "doc_id long, tokens long, log_score double, score double"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document against the n-grams of all documents."""
    return backoff_scores(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
