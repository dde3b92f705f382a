"""Find all close fingerprints exactly, without comparing all with all.

Fingerprints are hex strings of equal length.  Two that differ in at most ``radius``
bits agree on at least one of ``radius + 1`` blocks of digits, so one table per block
brings them together.  What shares a block is cut into tiles of bounded size, large
groups by their count of one-bits; tile pairs are compared with exclusive-or and bit
counts, and skipped where the counts of one-bits already differ beyond the radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIP = 1 << 19  # pairs compared at once


def one_bits(fingerprint: str, digits: int) -> Column:
    """Number of one-bits of a hex string."""
    parts = [F.conv(F.substring(fingerprint, 1 + at, min(16, digits - at)), 16, -10).cast("long") for at in range(0, digits, 16)]
    return sum((F.bit_count(p) for p in parts[1:]), F.bit_count(parts[0]))


def tile_pairs(fingerprints: DataFrame, digits: int, radius: int, tile: int = 2048) -> DataFrame:
    """Pairs of tiles (table, left and right: arrays of fingerprints) that hold every close pair.

    ``fingerprints`` has distinct values in its column ``fingerprint``.  A tile is also paired
    with itself.  Blocks that only one fingerprint has make no tile.  A block of more than
    ``tile`` fingerprints makes tiles of up to about four times as many.
    """
    cuts = np.linspace(0, digits, radius + 2).round().astype(int).tolist()
    blocks = [F.struct(F.lit(t).alias("table"), F.substring("fingerprint", a + 1, b - a).alias("block")) for t, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    rows = fingerprints.select("fingerprint", one_bits("fingerprint", digits).alias("ones"), F.inline(F.array(*blocks)))
    key = ["table", "block"]
    shared = rows.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    large = F.col("n") > tile
    tiles = (
        rows.join(shared, key)
        .withColumn("level", F.when(large, F.col("ones")).otherwise(0))
        .withColumn("salt", F.when(large, F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / (4 * tile)))).otherwise(0))
        .groupBy(*key, "level", "salt")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("tile"))
    )
    a, b = tiles.alias("a"), tiles.alias("b")
    ordered = F.struct("a.level", "a.salt") <= F.struct("b.level", "b.salt")
    near = F.col("b.level") - F.col("a.level") <= radius
    pairs = a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.block") == F.col("b.block")) & ordered & near)
    place = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("level", "salt")]
    chosen = pairs.select("a.table", "a.block", *place, F.col("a.tile").alias("left"), F.col("b.tile").alias("right"))
    # The comparisons take time, not room: a fixed number keeps them from being merged into few tasks.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chosen.repartition(tasks, "table", "block", *(c for c in chosen.columns if c[1] == "_")).select("table", "left", "right")


def as_words(fingerprints: list[str]) -> np.ndarray:
    """Hex strings as rows of bytes, for exclusive-or."""
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), "uint8").reshape(len(fingerprints), -1)


def close_strips(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of two tiles that differ in at most ``radius`` bits, a strip of the first tile at a time."""
    wide = (lambda x: np.ascontiguousarray(x).view("uint64")) if left.shape[1] % 8 == 0 else lambda x: x
    left, right = wide(left), wide(right)
    rows = max(1, STRIP // max(1, len(right)))
    for lo in range(0, len(left), rows):
        some = left[lo : lo + rows]
        far = sum(np.bitwise_count(some[:, None, w] ^ right[None, :, w]).astype("uint16") for w in range(left.shape[1]))
        a, b = np.nonzero(far <= radius)
        yield a + lo, b


def compare_tiles(pairs: DataFrame, compare: Callable[[int, list[str], list[str]], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``compare(table, left, right)`` to every pair of tiles."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [compare(t, list(a), list(b)) for t, a, b in batch.itertuples(index=False)]
            if found:
                yield pd.concat(found)

    return pairs.mapInPandas(task, schema)
