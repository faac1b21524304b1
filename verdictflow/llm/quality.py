"""Text quality by a generalised additive model with pairwise interactions.

The score is a sum of lookup tables, one per feature and one per chosen pair of
features, so every decision can be read off the tables. Training boosts small
trees in turn: each step fits one shallow tree on one feature's bins (or a pair's
grid) to the current residuals and adds it to that table. Scoring bins the
features and adds table entries.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from verdictflow.llm.common import free_name, held_out, labelled_sample
from verdictflow.session import ship_package
from verdictflow.sources.tables import read_table

THRESHOLD = 0.3
TRAIN_ROWS = 20_000  # most labelled documents that one fit uses
FOLDS, TEST_FOLD = 5, 0

FEATURES = (
    "log words", "mean word length", "share of distinct words", "share of distinct word pairs", "share of repeated neighbours",
    "share of symbols", "share of capitals", "share of digits", "log lines", "share of distinct lines",
    "share of words with odd endings",
)
_ODD_END = re.compile(r"[^\w\s.,;:?)\]\"'»”’…-](?=\s|$)|!(?=!)")


def text_features(text: str | None) -> list[float]:
    """Whole-text statistics in the order of FEATURES; all zero for a text without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    n, chars = len(words), sum(map(len, words))
    lines = [x for x in text.split("\n") if x]
    upper = sum(map(str.isupper, words))
    ascii_bytes = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(ascii_bytes, np.uint8), minlength=256)
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    return [
        float(np.log1p(n)), chars / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / max(1, n - 1),
        sum(map(str.__eq__, words, words[1:])) / n, symbols / chars, upper / n, counts[48:58].sum() / chars,
        float(np.log1p(len(lines))), len(set(lines)) / max(1, len(lines)), len(_ODD_END.findall(text)) / n,
    ]


@arrow_udf(ArrayType(FloatType()))
def features_of(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float32()))


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature, one grid per pair, and the starting value."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    grids: list[np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of features."""
        b = self.bins(x)
        total = np.full(len(x), self.start)
        for j, t in enumerate(self.tables):
            total += t[b[:, j]]
        for (i, j), g in zip(self.pairs, self.grids):
            total += g[b[:, i] >> 2, b[:, j] >> 2]
        return 1 / (1 + np.exp(-total))


def _leaf(grad: np.ndarray, hess: np.ndarray) -> float:
    return float(grad.sum() / (hess.sum() + 1.0))


def _gain(grad, hess):
    return grad * grad / (hess + 1.0)


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """A regression tree over ordered bins: one value per bin, given the sums of each bin."""
    if depth and len(grad) > 1:
        g, h = np.cumsum(grad), np.cumsum(hess)
        gains = _gain(g[:-1], h[:-1]) + _gain(g[-1] - g[:-1], h[-1] - h[:-1])
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g[-1], h[-1]) + 1e-9:
            return np.concatenate([_tree(grad[:cut], hess[:cut], depth - 1), _tree(grad[cut:], hess[cut:], depth - 1)])
    return np.full(len(grad), _leaf(grad, hess))


def _cross(grad: np.ndarray, hess: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that splits a grid once each way, and how much it gains."""
    g, h = grad.cumsum(0).cumsum(1), hess.cumsum(0).cumsum(1)

    def quarters(t):
        a = t[:-1, :-1]
        return a, t[:-1, -1:] - a, t[-1:, :-1] - a, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + a

    gains = sum(_gain(a, b) for a, b in zip(quarters(g), quarters(h)))
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    out = np.empty_like(grad)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for cols in (slice(0, j + 1), slice(j + 1, None)):
            out[rows, cols] = _leaf(grad[rows, cols], hess[rows, cols])
    return float(gains[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.2, bins: int = 64, n_pairs: int = 6) -> AdditiveModel:
    """Boost the tables cyclically; `n_pairs` pairs are chosen by what they still explain after the single features.

    Without labels, or with one class only, the model gives the (smoothed) share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], [], [])
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(y), model.start)

    def residuals():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            grad, hess = residuals()
            step = rate * _tree(np.bincount(b[:, j], grad, len(table)), np.bincount(b[:, j], hess, len(table)), 2)
            table += step
            total += step[b[:, j]]
    coarse, width = b >> 2, (bins >> 2) + 1

    def grid(i, j, values):
        return np.bincount(coarse[:, i] * width + coarse[:, j], values, width * width).reshape(width, width)

    grad, hess = residuals()
    ranked = sorted(itertools.combinations(range(x.shape[1]), 2), key=lambda p: -_cross(grid(*p, grad), grid(*p, hess))[0])
    model.pairs = ranked[:n_pairs]
    model.grids = [np.zeros((width, width)) for _ in model.pairs]
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.grids):
            grad, hess = residuals()
            step = rate * _cross(grid(i, j, grad), grid(i, j, hess))[1]
            table += step
            total += step[coarse[:, i], coarse[:, j]]
    return model


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> AdditiveModel:
    """Fit on at most `rows` documents with a `quality` label of 0 or 1 outside the test fold."""
    ship_package(documents.sparkSession)
    sample = labelled_sample(documents, labels, "quality", ~held_out(F.col("doc_id"), FOLDS, TEST_FOLD), rows)
    data = sample.select(features_of("text").alias("x"), "y").toPandas()
    x = np.array(data["x"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return fit(x, data["y"].to_numpy(np.float64))


def score_column(model: AdditiveModel):
    """A column function from text to the probability of good quality."""
    @arrow_udf("double")
    def quality(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            x = np.array([text_features(t) for t in batch.to_pylist()], np.float32).reshape(-1, len(FEATURES))
            yield pa.array(model.score(x.astype(np.float64)), pa.float64())
    return quality.asNondeterministic()


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`documents` without those whose quality score is under `threshold`.

    Null and empty texts have the features of an empty text and are scored like any other.
    Rows, columns and their order in a row stay as they are.
    """
    name = free_name(documents, "quality_score")
    scored = documents.withColumn(name, score_column(train(documents, labels))("text"))
    return scored.where(F.col(name) >= threshold).drop(name)


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's whole text for quality; `held_out` marks documents never learned from."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id"), FOLDS, TEST_FOLD).alias("held_out"),
                             score_column(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
