"""Near-copies among texts: SimHash over word shingles, exact comparison in tiles, and linked groups.

A text's fingerprint has 64 bits; a bit is 1 if more than half of the shingles' XXH64
values have it.  Fingerprints within the radius are linked, and a group holds all that
links connect.  Copies collapse to one fingerprint before anything is compared.

Words are lower-cased (A-Z) runs without white space.  A text of fewer words than a
shingle has is one shingle; null and empty texts have fingerprint zero, which links like
any other.  Rows without an id take part, but never name a group.  Repeated rows give
repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgate.llm.common import run_hashes, words
from labelgate.llm.hamming import as_words, close_strips, compare_tiles, tile_pairs
from labelgate.session import materialize


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``size`` words, repeats included."""
    found = words(text)
    return run_hashes(found, min(size, len(found))) if found else np.empty(0, "uint64")


def majority_bits(text: bytes | None, size: int) -> str:
    """The fingerprint of one text as 16 hex digits."""
    hashes = shingle_hashes(text, size).astype(">u8")
    votes = np.zeros(64, "int64")
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo : lo + (1 << 16)]
        votes += np.unpackbits(part.view("uint8").reshape(-1, 8), axis=1).sum(0, dtype="int64")
    return np.packbits(2 * votes > len(hashes)).tobytes().hex()


def fingerprint(text: str | Column, size: int = 3) -> Column:
    """The SimHash of a text column as 16 hex digits."""

    @F.pandas_udf("string")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([majority_bits(t, size) for t in texts], dtype="object")

    return simhash((F.col(text) if isinstance(text, str) else text).cast("binary"))


def linked(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The roots of all items once each item of ``a`` is also linked to that of ``b``."""
    a, b = root[a], root[b]
    low = np.arange(len(root))
    while True:
        lower = low.copy()
        np.minimum.at(lower, a, low[b])
        np.minimum.at(lower, b, low[a])
        lower = lower[lower]
        if (lower == low).all():
            return low[root]
        low = lower


def spanning_links(left: list[str], right: list[str], radius: int) -> pd.DataFrame:
    """Links that connect the same fingerprints of two tiles as all their close pairs do, one per fingerprint at most."""
    root = np.arange(len(left) + len(right))
    for a, b in close_strips(as_words(left), as_words(right), radius):
        root = linked(root, a, b + len(left))
    names = np.array([*left, *right], dtype=object)
    moved = np.flatnonzero(names != names[root])
    return pd.DataFrame({"a": names[moved], "b": names[root[moved]]})


def groups(links: DataFrame) -> DataFrame:
    """Map every linked value (a or b) to one ``root`` that its whole component shares.

    In each round every node joins its neighbour, or itself, of lowest hash under a new
    seed, and links move to the joined nodes, so the number of nodes left falls by a constant factor
    on average, whatever the component's shape.
    """
    edges, joined, seed = materialize(links.select("a", "b").distinct(), "links"), [], 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c, s=seed: F.struct(F.xxhash64(F.lit(s), c).alias("h"), F.col(c).alias("to"))
        lowest = both.groupBy("a").agg(F.min(rank("b")).alias("near"))
        step = materialize(lowest.select(F.col("a").alias("node"), F.least(rank("a"), "near")["to"].alias("to")), "joined")
        joined.append(step)
        moved = edges.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b")
        edges = materialize(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct(), "links")
        seed += 1
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    root = joined[-1].toDF("node", "root")
    for step in reversed(joined[:-1]):
        nodes = step.alias("s").join(root.alias("r"), F.col("s.to") == F.col("r.node"), "left")
        root = nodes.select("s.node", F.coalesce("r.root", "s.to").alias("root"))
    return root


def near_copies(docs: DataFrame, size: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest doc_id that links reach from the row."""
    prints = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text", size).alias("fingerprint")), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    pairs = tile_pairs(distinct, 16, radius)
    root = groups(compare_tiles(pairs, lambda _, a, b: spanning_links(a, b, radius), "a string, b string"))
    named = distinct.join(root.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    found = materialize(named.join(least, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
