"""Exact top-k search by inner product, with thresholds found in score histograms.

No score is ever stored. Each pass scores all candidates against a block of
queries and only counts scores per bin; the bin that holds a query's k-th best
score becomes its next, finer range. When few enough scores lie above a range's
lower edge, or the edge is the k-th score itself, a last pass keeps the scores from
there on and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdictflow.llm.common import stored
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

SCALE = 1_024
QUERIES = 1_024  # queries searched for at once: their vectors and histograms must fit a task
BINS = 256
_EXACT = float(1 << 53)


def scaled(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors and their components floor(SCALE * x), padded with zeros to `width`."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    usable = np.flatnonzero(np.asarray(vectors.is_valid()))
    vectors = vectors.take(pa.array(usable, pa.int64()))
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    col = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    good = np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) == 0
    out = np.zeros((len(sizes), width if width is not None else int(sizes.max(initial=0))))
    inside = (col < out.shape[1]) & good[row]
    out[row[inside], col[inside]] = np.floor(SCALE * values[inside])
    return usable[good], out[good]


def _scores(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Integer inner products: in floating point while that is exact, else in 64-bit integers."""
    most = np.abs(candidates).max(initial=0) * np.abs(queries).max(initial=0) * max(1, queries.shape[1])
    if most < _EXACT:
        return (candidates @ queries.T).astype(np.int64)
    return candidates.astype(np.int64) @ queries.astype(np.int64).T


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Per slice of candidates: their ids, their scores by query, and which are not the query's own row."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2_048):
            part = batch.slice(at, 2_048)
            rows, vectors = scaled(part.column(1), queries.shape[1])
            own = np.asarray(part.column(0))[rows]
            yield own, _scores(vectors, queries), own[:, None] != ids[None, :]


def _histogram(vectors: DataFrame, ids, queries, low, high, width) -> DataFrame:
    """Scores counted by query and bin; scores outside a query's range, from `low` to below `high`, are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids) * BINS, np.int64)
        for _, scores, other in _scored(batches, ids, queries):
            bins = (scores - low) // width
            kept = other & (scores >= low) & (scores < high)
            total += np.bincount((bins + np.arange(len(ids)) * BINS)[kept], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at // BINS, pa.int32()), pa.array(at % BINS, pa.int32()), pa.array(total[at])], ["q", "bin", "n"])
    return vectors.mapInArrow(count, "q int, bin int, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, largest: float, k: int) -> DataFrame:
    reach = np.abs(queries).sum(1).astype(np.int64) * int(largest) + 1
    low, high, width = -reach, reach.copy(), np.maximum(1, -(-2 * reach // BINS))
    above, open_ = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
    down = Window.partitionBy("q").orderBy(F.desc("bin"))
    while open_.any():
        q = np.flatnonzero(open_)
        left = F.element_at(F.array(*[F.lit(int(k - a)) for a in above[q]]), F.col("q") + 1)
        edge = (_histogram(vectors, ids[q], queries[q], low[q], high[q], width[q]).withColumn("upto", F.sum("n").over(down))
                .where((F.col("upto") >= left) & (F.col("upto") - F.col("n") < left)).select("q", "bin", "n", "upto").toPandas())
        open_[:] = False  # a query with fewer than k candidates keeps them all
        at = q[edge["q"].to_numpy(np.int64)]
        low[at] += edge["bin"].to_numpy(np.int64) * width[at]
        high[at] = np.minimum(high[at], low[at] + width[at])  # finer bins may reach further, to scores that `above` has
        above[at] += (edge["upto"] - edge["n"]).to_numpy(np.int64)
        open_[at] = (width[at] > 1) & (above[at] + edge["n"].to_numpy(np.int64) > 4 * k)
        width[at] = np.where(open_[at], np.maximum(1, -(-width[at] // BINS)), width[at])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 3), np.int64)  # query, minus score, id: a task never holds more than k of a query between slices
        for own, scores, other in _scored(batches, ids, queries):
            row, q = np.nonzero(other & (scores >= low))
            best = np.concatenate([best, np.stack([q, -scores[row, q], own[row]], 1)])
            best = best[np.lexsort((best[:, 2], best[:, 1], best[:, 0]))]
            first = np.searchsorted(best[:, 0], best[:, 0])
            best = best[np.arange(len(best)) - first < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[:, 0]]), pa.array(best[:, 2]), pa.array(-best[:, 1])], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(keep, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k best candidates of every query row: rows (query_id, rank, vec_id, score).

    Components count as floor(1024 * x) and a score is their inner product, which
    must fit a long; ties go to the smaller vec_id. Every row but the query's own
    is a candidate. Vectors that are null or hold a null or non-finite component
    take no part. Vectors of unequal length are compared as if filled up with
    zeros. Rows that repeat a vec_id count each, but never for their own id.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
    asked = vectors.where(is_query)
    largest = vectors.select(F.array_max(F.expr("transform(filter(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')), x -> abs(x))")).alias("x")).agg(F.max("x")).first()[0]
    blocks, found = -(-asked.count() // QUERIES), None
    for b in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).dropDuplicates(["vec_id"]).toArrow()
        rows, queries = scaled(block.column("embedding"))
        if len(rows):
            ids = np.asarray(block.column("vec_id"))[rows]
            hits = _search(vectors, ids, queries, np.ceil(SCALE * float(largest or 0)) + 1, k)
            hits = stored(hits, "neighbours") if blocks > 1 else hits
            found = hits if found is None else found.union(hits)
    return found if found is not None else vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")


def exact_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best neighbours of every hundredth vector among all vectors."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
