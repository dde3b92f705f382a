"""Helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; null for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % folds


def held_out(key: str | Column, folds: int, which: int) -> Column:
    """Whether a row is kept out of training. Rows without a key always are."""
    return F.coalesce(fold(key, folds) == which, F.lit(True))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_field(df: DataFrame, name: str, column: Column) -> tuple[DataFrame, str]:
    """``df`` with one more column, under a name that clashes with none of its own."""
    name = free_name(df, name)
    return df.select("*", column.alias(name)), name


def words(text: bytes | None) -> list[bytes]:
    """Lower-case A-Z and split at space, tab, newline, vertical tab, form feed and return."""
    return text.lower().split() if text else []


def run_hashes(found: list[bytes], size: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``size`` words, repeats included."""
    line, n = b" ".join(found), len(found) - size + 1
    ends = np.cumsum(np.fromiter(map(len, found), "int64", len(found)) + 1)
    starts, stops = [0, *ends[: n - 1].tolist()], (ends[size - 1 :] - 1).tolist()
    return np.fromiter((xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, stops, strict=True)), "uint64", n)


def runs(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive items into ranges (first, end) whose sizes add up to ``limit`` or little more."""
    first, total, end = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield first, end
            first, total = end, 0
    if first < end:
        yield first, end


def partition_sums(df: DataFrame, add: Callable[[Iterator[pd.DataFrame]], np.ndarray], cells: int) -> np.ndarray:
    """Sum one array of ``cells`` numbers over all partitions.

    ``add`` turns the batches of a partition into its array.  Only non-zero cells
    are shuffled, and at most ``cells`` sums reach the driver, whatever the input.
    """

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = add(batches)
        at = np.flatnonzero(part)
        for lo in range(0, len(at), 1 << 16):
            some = at[lo : lo + (1 << 16)]
            yield pd.DataFrame({"cell": some, "value": part[some].astype("float64")})

    sums = df.mapInPandas(task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(cells)
    total[sums["cell"].to_numpy(dtype="int64")] = sums["value"].to_numpy(dtype="float64")
    return total
