"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a few transformed statistics (length, symbols, capitals,
repeated words and the like).  Each class of labelled documents gives a mean and
a covariance, shrunk towards the common one and a multiple of the identity.  A
document's score is the difference of the two log densities, whose Mahalanobis
terms come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.storage import saved
from playstats.llm.words import steps

STATISTICS = ("length", "symbols", "capitals", "wordless", "repeats", "variety", "word_length", "stops", "exclamations",
              "digits", "lines")
#: Share of the common covariance in each class's, and share of the identity in the result.
COMMON_SHARE, IDENTITY_SHARE = 0.3, 0.01

_ORDINARY = {ord(c) for c in " \n\t.,;:!?'\"()-|"}
_SYMBOLS = np.array([33 <= i < 127 and not chr(i).isalnum() and i not in _ORDINARY for i in range(256)])
_CAPITALS = np.array([65 <= i <= 90 for i in range(256)])
_DIGITS = np.array([48 <= i <= 57 for i in range(256)])


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; an empty or null text has only zeros."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size, n = int(raw.sum()), len(words)
    distinct = set(words)
    wordless = sum(1 for w in words if not (w[0].isalnum() or w[-1].isalnum()))
    shares = (raw[_SYMBOLS].sum() / size, raw[_CAPITALS].sum() / size, wordless / n,
              sum(map(eq, words, words[1:])) / n)
    return [np.log1p(n), *np.sqrt(shares), np.log(len(distinct)) / np.log(n + 1), np.log(size / n),
            np.sqrt((raw[46] + raw[44]) / n), np.sqrt(raw[33] / n), np.sqrt(raw[_DIGITS].sum() / size),
            np.sqrt(raw[10] / n)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            found = pa.array([statistics(t) for t in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-density constants of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not len(self.means):
            return np.full(len(values), 0.5)
        density = [c - 0.5 * (((values - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(examples: DataFrame) -> Discriminant:
    """Fit on rows of ``statistics`` and ``quality`` (0 or 1); other labels are left out.

    Spark sums counts, values and products over all examples, so one row for
    each class reaches the driver.  Unless both classes have examples, every
    document later scores 0.5.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    rows = (examples.where(F.col("quality").isin(0, 1)).groupBy("quality")
            .agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"),
                 F.array(*(F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1))).alias("products"))
            .orderBy("quality").collect())
    if len(rows) < 2:
        return Discriminant(np.empty((0, d)), np.empty((0, d, d)), np.empty(0))
    n = np.array([r["n"] for r in rows], dtype=float)
    means = np.array([r["sums"] for r in rows]) / n[:, None]
    covariances = np.zeros((2, d, d))
    for k, r in enumerate(rows):
        lower = np.zeros((d, d))
        lower[np.tril_indices(d)] = r["products"]
        covariances[k] = (lower + np.tril(lower, -1).T) / n[k] - np.outer(means[k], means[k])
    common = np.tensordot(n / n.sum(), covariances, axes=1)
    factors, constants = [], []
    for k in range(2):
        mixed = (1 - COMMON_SHARE) * covariances[k] + COMMON_SHARE * common
        level = max(np.trace(common) / d, 1e-6)
        factor = np.linalg.cholesky((1 - IDENTITY_SHARE) * mixed + IDENTITY_SHARE * level * np.eye(d))
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def learn_quality(statistics_of_docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality``) marks; null marks and ids don't count."""
    return fit_discriminant(statistics_of_docs.join(labels.select(F.col("doc_id").cast("long"), "quality"), "doc_id"))


def quality_of_statistics(model: Discriminant) -> Column:
    """Score column for a table that has ``statistics``."""
    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.vstack(values.to_numpy())) if len(values) else [], dtype=float)

    return score("statistics")


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id`` and ``score`` of every row: the probability that its quality is 1.

    Only labels of rows where ``learn_from`` (a condition on ``doc_id``) holds
    are used.  Repeated rows are scored each; empty and null texts are scored by
    their all-zero statistics; an empty table gives no rows.
    """
    measured = saved(with_statistics(docs), "text-statistics")
    model = learn_quality(measured.where(learn_from), labels)
    return measured.select("doc_id", quality_of_statistics(model).alias("score"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns."""
    model = learn_quality(saved(with_statistics(docs), "text-statistics"), labels)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

    return docs.where(score("text") >= threshold)
