"""Exact k-means over integer vectors, with a search that skips most centroids.

Centroids are sorted by the mean of their components.  For each vector the search begins
at its own mean and goes outward on both sides.  For vectors of n components with means
a, b and standard deviations s, t, the squared distance is at least n * ((a - b)^2 + (s - t)^2).
So it ends once the means alone are too far apart, skips centroids whose deviations are,
and computes the exact integer distance of the others.  Ties go to the smaller number.

New centroids are sums over partitions, divided exactly and rounded down; only these sums
reach the driver.  An empty cluster keeps its centroid.  Repeated rows count repeatedly.
Squared distances must fit a signed 64-bit integer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgate.session import materialize


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid and its squared distance."""
    width = vectors.shape[1]

    def features(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums of components (means times width), and deviations times width."""
        total = x.sum(1)
        return total.astype("float64"), np.sqrt((width * (x * x).sum(1) - total * total).astype("float64"))

    order = np.argsort(centroids.sum(1), kind="stable")
    ranked = centroids[order]
    (means, spreads), (own_means, own_spreads) = features(ranked), features(vectors)
    rim = np.concatenate([[-np.inf], means, [np.inf]])  # position p of ``means`` is p + 1 here
    above = np.searchsorted(means, own_means)
    below = above - 1
    cluster, distance = np.zeros(len(vectors), "int64"), np.full(len(vectors), np.iinfo("int64").max)
    active = np.arange(len(vectors))
    while len(active):
        up, down = rim[above[active] + 1] - own_means[active], own_means[active] - rim[below[active] + 1]
        gap, upward = np.minimum(up, down), up <= down
        room = (distance[active] + 1.0) * (1 + 1e-9) * width  # leaves room for rounding: nothing near is skipped
        going = np.isfinite(gap) & (gap * gap <= room)
        active, gap, upward, room = active[going], gap[going], upward[going], room[going]
        at = np.where(upward, above[active], below[active])
        above[active] += upward
        below[active] -= ~upward
        close = gap * gap + (own_spreads[active] - spreads[at]) ** 2 <= room
        some, at = active[close], at[close]
        exact, number = ((vectors[some] - ranked[at]) ** 2).sum(1), order[at]
        better = (exact < distance[some]) | ((exact == distance[some]) & (number < cluster[some]))
        cluster[some[better]], distance[some[better]] = number[better], exact[better]
    return cluster, distance


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("int64")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of the vectors nearest to it, rounded down."""
    k, width = centroids.shape

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, width + 1), "int64")
        for batch in batches:
            some = _matrix(batch["vector"])
            np.add.at(total, nearest(some, centroids)[0], np.hstack([some, np.ones((len(some), 1), "int64")]))
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("vector").mapInPandas(add, "cell int, value long")
    total = [0] * (k * (width + 1))
    for cell, value in sums.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():  # k * (width + 1) rows
        total[cell] = int(value)
    rows = [total[at : at + width + 1] for at in range(0, len(total), width + 1)]
    return np.array([[x // row[-1] for x in row[:-1]] if row[-1] else old for row, old in zip(rows, centroids.tolist(), strict=True)], "int64")


def k_means(vectors: DataFrame, k: int, rounds: int, first: Column) -> tuple[DataFrame, np.ndarray]:
    """Cluster rows of (vec_id, vector) from the k vectors that come first in the order ``first``.

    Returns vec_id, cluster and distance (squared) after the last round, and the centroids.
    Fewer than k vectors make fewer clusters; an empty table gives none.
    """
    stored = materialize(vectors.select("vec_id", "vector"), "vectors")
    start = stored.orderBy(first, "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in start], "int64")
    for _ in range(rounds if start else 0):
        centroids = moved(stored, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch["vector"]), centroids)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    return materialize(stored.mapInPandas(assign, "vec_id long, cluster int, distance long"), "clusters"), centroids
