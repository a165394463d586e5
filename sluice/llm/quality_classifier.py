"""Document quality by regularised quadratic discriminant analysis.

Each class is a Gaussian over transformed statistics of the text. Class
covariances are shrunk towards the pooled one and towards its diagonal, so
they stay invertible with few samples; their Cholesky factors are computed
once and give every score two triangular products.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.rows import map_texts
from sluice.llm.sampling import bounded_sample

# Labelled documents used for fitting, at most.
FIT_DOCUMENTS = 20_000
# Weight of the pooled covariance, and of its diagonal, in each class covariance.
POOLED, DIAGONAL = 0.5, 0.1

SYMBOLS = re.compile(r"[#*$%&|<>{}\[\]\\~^=_@]")
DIGITS = re.compile(r"[0-9]")
ENDS = re.compile(r"[.!?]")
UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
FEATURES = 13


def statistics(text: str) -> list[float]:
    """Transformed statistics of a whole text: logarithms of sizes and log-odds of shares."""
    words = text.split()
    n, chars = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line and not line.isspace()]
    pairs = Counter(zip(words, words[1:]))
    same = sum(a == b for a, b in zip(words, words[1:]))

    def odds(part: float, whole: float) -> float:
        return float(np.log((part + 0.5) / (whole - part + 0.5)))

    letters = sum(map(len, words))
    return [
        float(np.log1p(n)),
        float(np.log((letters + 1) / (n + 1))),
        odds(len(SYMBOLS.findall(text)), chars),
        odds(len(DIGITS.findall(text)), chars),
        odds(len(ENDS.findall(text)), max(n, 1) + chars),
        odds(len(UPPER.findall(text)), chars),
        odds(n - len(counts), n),
        odds(max(counts.values(), default=0), n),
        odds(max(n - 1, 0) - len(pairs), max(n - 1, 0)),
        odds(same, max(n - 1, 0)),
        odds(len(lines) - len(set(lines)), len(lines)),
        float(np.log1p(n / max(len(lines), 1))),
        odds(sum(w.isalpha() or w[:-1].isalpha() for w in words), n),
    ]


class Discriminant(NamedTuple):
    """For each class: mean, inverse Cholesky factor, log-density constant with the log prior."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1, rising with the log-density difference."""
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * self.evidence(features) + self.shift, -700, 700)))

    def evidence(self, features: np.ndarray) -> np.ndarray:
        """Difference of the two Mahalanobis log-densities on an inverse hyperbolic sine scale, which tames far outliers."""
        densities = []
        for mean, whitener, constant in zip(self.means, self.whiteners, self.constants):
            distance = ((features - mean) @ whitener.T) ** 2
            densities.append(constant - 0.5 * distance.sum(axis=1))
        return np.arcsinh(densities[1] - densities[0])


def fit(features: np.ndarray, labels: np.ndarray, pooled: float = POOLED, diagonal: float = DIAGONAL) -> Discriminant:
    """Fit both class densities. A class without samples takes the pooled density, so it scores by its prior alone."""
    size = features.shape[1] if features.ndim == 2 else FEATURES
    groups = [features[labels == c] if len(labels) else np.empty((0, size)) for c in (0, 1)]
    overall = features.mean(axis=0) if len(labels) else np.zeros(size)
    means = np.array([g.mean(axis=0) if len(g) else overall for g in groups])
    scatter = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    common = sum(scatter) / max(len(labels), 1) + 1e-6 * np.eye(size)
    whiteners, constants = [], []
    for group, s in zip(groups, scatter):
        own = s / len(group) if len(group) else common
        covariance = (1 - pooled) * own + pooled * common
        covariance = (1 - diagonal) * covariance + diagonal * np.diag(np.diag(covariance)) + 1e-6 * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        whiteners.append(np.linalg.inv(factor))
        prior = (len(group) + 1) / (len(labels) + 2)
        constants.append(np.log(prior) - np.log(np.diag(factor)).sum())
    model = Discriminant(means, np.array(whiteners), np.array(constants))
    return _calibrated(model, features, labels) if len(groups[0]) and len(groups[1]) else model


def _calibrated(model: Discriminant, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> Discriminant:
    """Gaussian tails are too sure of themselves: fit a logistic curve to the evidence, by Newton's method."""
    x = np.column_stack([model.evidence(features), np.ones(len(labels))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -30, 30)))
        slopes = x.T @ (p - labels) / len(labels) + ridge * (w - [1.0, 0.0])
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(labels) + ridge * np.eye(2)
        w = w - np.linalg.solve(curve, slopes)
    return model._replace(slope=max(float(w[0]), 1e-3), shift=float(w[1]))


def held_out(key: int | None) -> bool:
    """Whether a key belongs to the fifth of all keys that is never learned from."""
    return key is not None and zlib.crc32(str(key).encode()) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", documents: int = FIT_DOCUMENTS) -> Discriminant:
    """Fit on at most ``documents`` labelled rows, none of them held out.

    Null keys and labels are left out; of a key that is labelled twice, both
    labels count. Only numbers per sampled document reach the driver.
    """
    kept = labels.select(key, F.col(label).cast("int").alias("_label")).where(F.col(key).isNotNull() & F.col("_label").isin(0, 1))
    kept = kept.where(F.crc32(F.col(key).cast("string")) % 5 != 0)
    chosen = bounded_sample(kept, key, documents).distinct()
    rows = docs.select(key, text).join(F.broadcast(chosen), key)

    def worker() -> Callable:
        return lambda texts: (None, [list(c) for c in zip(*map(statistics, texts))])

    table = map_texts(rows, ["_label"], text, [(f"f{i}", "double") for i in range(FEATURES)], worker).toPandas().to_numpy(float)
    table = table[np.lexsort(table.T)]  # sums do not depend on the order of arrival
    return fit(table[:, 1:], table[:, 0])


def classify(docs: DataFrame, model: Discriminant, keep: list[str], text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    One row per input row; null texts count as empty and are scored too.
    """

    def worker() -> Callable:
        def scored(texts: list[str]) -> tuple[None, list[list]]:
            scores = model.scores(np.array([statistics(t) for t in texts]))
            return None, [scores.tolist(), (scores >= threshold).astype(int).tolist()]

        return scored

    return map_texts(docs, keep, text, [("score", "double"), ("predicted", "int")], worker)
