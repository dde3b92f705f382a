"""Text quality scores: ridge regression on random Fourier features, calibrated by isotonic regression.

A text is described by some statistics: its length, shares of character kinds, word
length and how much of it repeats.  Random cosine features of these approximate a
Gaussian kernel; the normal equations of ridge regression are summed over partitions and
solved once.  Isotonic regression on other labelled texts then turns the regression's
value into the probability of label 1.

Every text has a score from 0 to 1, null ones as if empty.  Unlabelled rows and null
labels teach nothing; where no label can be learned from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgate.llm.common import partition_sums
from labelgate.session import materialize

BINS = 1000  # of the regression's value, for calibration
STOPS = b".,;:!?'\"-()"


def _kinds() -> np.ndarray:
    """Which bytes are upper case, lower case, digits, white space, punctuation, other symbols, not ASCII."""
    table = np.zeros((256, 7))
    for b in range(256):
        c = bytes([b])
        kind = [c.isupper(), c.islower(), c.isdigit(), c.isspace(), c in STOPS, b < 128, True]
        table[b, kind.index(True)] = 1
    return table


KINDS = _kinds()


def statistics(text: bytes | None) -> np.ndarray:
    """Thirteen numbers of about the same range that describe a text."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, "uint8"), minlength=256)
    share = counts[counts > 0] / max(1, len(text))
    words, lines, sentences = text.split(), text.splitlines(), text.split(b".")
    distinct = [len(set(x)) / max(1, len(x)) for x in (words, lines, sentences)]
    length = len(text) / max(1, len(words))
    return np.array([np.log1p(len(text)) / 10, *(counts @ KINDS / max(1, len(text))), -(share * np.log2(share)).sum() / 8, min(length, 40) / 10, *distinct])


@dataclass
class Model:
    """Standardisation, random features, their weights, and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.hstack([waves, np.ones((len(x), 1))])

    def value(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.value(x), *self.curve)


def isotonic(at: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve of least squares through ``positive / total``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for x, p, n in zip(at, positive, total, strict=True):
        pools.append([x * n, p, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    x, p, n = np.array(pools).T
    return x / n, p / n


def train(docs: DataFrame, labels: DataFrame, folds: Column, width: float = 3.0, features: int = 200, ridge: float = 1e-3) -> Model:
    """Learn from all labelled texts whose ``folds`` value is 'fit' or 'calibrate'.

    ``labels`` holds doc_id and quality (0 or 1).
    """

    @F.pandas_udf("array<double>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype="object")

    described = docs.select("doc_id", "text", folds.alias("fold")).where("fold is not null")
    described = described.select("doc_id", "fold", describe(F.col("text").cast("binary")).alias("x"))
    marks = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = materialize(described.join(marks, "doc_id").select("fold", "quality", "x"), "labelled-statistics")
    fit, calibrate = rows.where("fold = 'fit'"), rows.where("fold = 'calibrate'")
    size = len(statistics(b""))

    def total(batches: Iterator[pd.DataFrame], of) -> np.ndarray:
        return sum((of(np.stack(b["x"]), b["quality"].to_numpy()) for b in batches if len(b)), np.zeros(1))

    moments = partition_sums(fit, lambda b: total(b, lambda x, _: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])), 2 * size + 1)
    n, mean, square = moments[0], moments[1 : size + 1], moments[size + 1 :]
    rng = np.random.default_rng(5)
    waves, phase = rng.normal(0, 1 / width, (size, features)), rng.uniform(0, 2 * np.pi, features)
    if not n:
        return Model(np.zeros(size), np.ones(size), waves, phase, np.zeros(features + 1), (np.zeros(1), np.full(1, 0.5)))
    mean, square = mean / n, square / n
    model = Model(mean, np.sqrt(np.maximum(square - mean**2, 1e-6)), waves, phase, np.zeros(features + 1), (np.zeros(1), np.full(1, 0.5)))

    def normal(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.hstack([z.T @ z, (z.T @ y)[:, None]]).ravel()

    d = features + 1
    sums = partition_sums(fit, lambda b: total(b, normal), d * (d + 1)).reshape(d, d + 1)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * n * np.eye(d) / d, sums[:, -1])

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.value(x) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.concatenate([np.bincount(at, w, BINS) for w in (y, np.ones(len(y)))])

    positive, count = partition_sums(calibrate, lambda b: total(b, binned), 2 * BINS).reshape(2, BINS)
    at = (np.arange(BINS) + 0.5) / BINS * 2 - 0.5
    used = count > 0
    model.curve = isotonic(at[used], positive[used], count[used]) if used.any() else (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def quality(text: str | Column, model: Model) -> Column:
    """The score of a text column."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.stack([statistics(t) for t in texts])) if len(texts) else [], dtype="float64")

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))
