"""Toxic text by a factorization machine over hashed terms.

A linear model adds up what single terms say; a factorization machine also
gives every pair of terms a weight (the inner product of their vectors), so an
insult next to a group's name can count for more than the two alone.

Terms are lower-case words and their first five letters, which gather inflected
forms. Of all hashed terms in the training texts, those most tied to the label
enter the machine; a text is the set of the terms it holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from verdictflow.llm.common import held_out, labelled_sample, stored
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

THRESHOLD = 0.3
TRAIN_ROWS = 20_000  # most labelled documents that one fit uses
TERMS = 4_096  # terms in the machine
FOLDS, TEST_FOLD = 4, 2
_HASH_BITS = 22
_STEM = 5
_WORD = re.compile(r"[^\W\d_]+")


def text_terms(text: str | None) -> list[int]:
    """The distinct hashed terms of a whole text."""
    words = set(_WORD.findall((text or "").lower()))
    terms = words | {w[:_STEM] + "*" for w in words if len(w) >= _STEM}
    shift = 64 - _HASH_BITS
    return sorted({xxhash.xxh3_64_intdigest(t) >> shift for t in terms})


@arrow_udf(ArrayType(IntegerType()))
def terms_of(texts: pa.Array) -> pa.Array:
    return pa.array([text_terms(t) for t in texts.to_pylist()], pa.list_(pa.int32()))


@dataclass
class FactorizationMachine:
    """Weights and vectors of the sorted `terms`; `bias` stands for a text without any of them."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, present: np.ndarray) -> float:
        """Probability of label 1 for the positions of the terms that a text holds."""
        v = self.vectors[present]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum() + pairs, -50, 50))))

    def positions(self, terms: list[int]) -> np.ndarray:
        """Where a text's hashed terms stand among the machine's."""
        if not len(self.terms):
            return np.zeros(0, np.int64)
        t = np.asarray(terms, np.int64)
        at = np.minimum(np.searchsorted(self.terms, t), len(self.terms) - 1)
        return at[self.terms[at] == t]


def fit(terms: np.ndarray, texts: list[np.ndarray], y: np.ndarray, factors: int = 4, epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-3, seed: int = 7) -> FactorizationMachine:
    """Fit by stochastic gradient steps with a per-weight rate; the vectors start small and random.

    `texts` holds each text's term positions. Without both classes the machine
    gives the (smoothed) share of label 1.
    """
    rng = np.random.default_rng(seed)
    share = (y.sum() + 1) / (len(y) + 2)
    fm = FactorizationMachine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)),
                              rng.normal(0, 0.01, (len(terms), factors)))
    if len(np.unique(y)) < 2:
        fm.vectors[:] = 0
        return fm
    seen_w, seen_v, seen_b = np.full(len(terms), 1e-6), np.full((len(terms), factors), 1e-6), 1e-6
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            x = texts[i]
            error = fm.score(x) - y[i]
            seen_b += error * error
            fm.bias -= rate * error / np.sqrt(seen_b)
            if len(x):
                v = fm.vectors[x]
                grad_w = error + decay * fm.weights[x]
                grad_v = error * (v.sum(0) - v) + decay * v
                seen_w[x] += grad_w ** 2
                seen_v[x] += grad_v ** 2
                fm.weights[x] -= rate * grad_w / np.sqrt(seen_w[x])
                fm.vectors[x] -= rate * grad_v / np.sqrt(seen_v[x])
    return fm


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, n_terms: int = TERMS) -> FactorizationMachine:
    """Fit on at most `rows` documents with a `toxic` label of 0 or 1 outside the test fold."""
    ship_package(documents.sparkSession)
    sample = stored(labelled_sample(documents, labels, "toxic", ~held_out(F.col("doc_id"), FOLDS, TEST_FOLD), rows)
                    .select(terms_of("text").alias("terms"), "y"), "labelled-terms")
    size = sample.agg(F.count("*").alias("n"), F.coalesce(F.sum("y"), F.lit(0)).alias("p")).first()
    rate = size.p / max(1, size.n)
    # How far a term's share of label 1 lies from the overall share, in standard errors.
    tie = F.abs(F.col("p") - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    chosen = (sample.select(F.explode("terms").alias("term"), "y").groupBy("term").agg(F.count("*").alias("n"), F.sum("y").alias("p"))
              .where("n >= 3").orderBy(tie.desc(), "term").limit(n_terms).select("term").toPandas()["term"].to_numpy(np.int64))
    fm = FactorizationMachine(np.sort(chosen), 0.0, np.zeros(0), np.zeros((0, 0)))
    held = sample.select(_known(fm.terms)("terms").alias("at"), "y").toPandas()
    return fit(fm.terms, [np.asarray(x, np.int64) for x in held["at"]], held["y"].to_numpy(np.float64))


def _known(terms: np.ndarray):
    """A column function from hashed terms to their positions in `terms`."""
    machine = FactorizationMachine(terms, 0.0, np.zeros(0), np.zeros((0, 0)))

    @arrow_udf(ArrayType(IntegerType()))
    def known(texts: pa.Array) -> pa.Array:
        return pa.array([machine.positions(t) for t in texts.to_pylist()], pa.list_(pa.int32()))
    return known


def score_column(machine: FactorizationMachine):
    """A column function from text to the probability that it is toxic."""
    @arrow_udf("double")
    def toxicity(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([machine.score(machine.positions(text_terms(t))) for t in batch.to_pylist()], pa.float64())
    return toxicity


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's whole text for toxicity; `held_out` marks documents never learned from.

    Null and empty texts hold no term and get the machine's bias as their score.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    machine = train(documents, read_table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id"), FOLDS, TEST_FOLD).alias("held_out"),
                             score_column(machine)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
