"""Document fingerprints that tell how alike two texts are, and a search for all close ones.

SimHash with 256 bits: a text's terms are its pairs of neighbouring words, weighted by
1 + log2 of how often they occur; each term's hash votes with its weight for or against
every bit.  The share of differing bits estimates the angle between the texts' term
vectors, and ``likeness`` gives its cosine, or 0 for an angle beyond 90 degrees.

Words are lower-cased (A-Z) runs without white space; a text of one word has that word
as its term, and null or empty texts have fingerprint zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.llm.common import words
from labelgate.session import materialize

BITS = 256
RADIUS = 31  # texts that share four in five of their runs of five words differ in 9 to 29 bits, hardly ever in more
STRIP = 1 << 17  # pairs compared at once
NEXT_SCHEMA = (
    "part int, edge string, doc_id long, text string, n_chars long, "
    "edited string, fingerprint string, edited_fingerprint string, next_fingerprint string"
)


def weighted_terms(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct terms as 64-bit hashes, and their weights."""
    found = words(text)
    one = np.fromiter(map(zlib.crc32, found), "uint64", len(found))
    terms, times = np.unique(one[:-1] << np.uint64(32) | one[1:] if len(one) > 1 else one, return_counts=True)
    return terms, (1 + np.log2(times)).astype("float32")


def simhash(text: bytes | None) -> str:
    """The fingerprint of a text as 64 hex digits."""
    terms, weights = weighted_terms(text)
    votes = np.zeros(BITS, "float64")
    for lo in range(0, len(terms), 1 << 14):
        x = terms[lo : lo + (1 << 14), None] + np.arange(1, 5, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        bits = np.unpackbits((x ^ x >> np.uint64(31)).view("uint8"), axis=1)
        votes += weights[lo : lo + (1 << 14)] @ bits.astype("float32")
    return np.packbits(2 * votes > weights.sum(dtype="float64")).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated cosine of two fingerprinted texts, from 0 to 1."""
    return max(0.0, float(np.cos(np.pi * (int(a, 16) ^ int(b, 16)).bit_count() / BITS)))


def edit(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``, or by all of it."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the next one by descending doc_id, and the text edited with it.

    Returns doc_id, n_chars, edited, and the three fingerprints.  The last row's next is the
    first.  Rows without an id come last; rows of equal id are ordered by text.
    """
    print_of = lambda t: simhash(t.encode())

    def compare(part: int, doc: tuple, after: tuple) -> tuple:
        edited = edit(doc[1], after[1])
        return part, None, doc[0], None, len(doc[1]), edited, doc[2], doc[2] if edited == doc[1] else print_of(edited), after[2]

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"].fillna(""), strict=True):
                doc = (None if pd.isna(doc_id) else int(doc_id), text, print_of(text))
                rows.append((part, "first", *doc[:2], None, None, doc[2], None, None) if last is None else compare(part, last, doc))
                last = doc
            yield frame(rows)
        if last:
            yield frame([(part, "last", *last[:2], None, None, last[2], None, None)])

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in NEXT_SCHEMA.split(", ")])
        return out.astype({"doc_id": "Int64", "n_chars": "Int64"})

    order = F.desc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.repartitionByRange(order).sortWithinPartitions(order, "text").mapInPandas(follow, NEXT_SCHEMA)


def close_edges(found: DataFrame) -> DataFrame:
    """Compare each task's last text with the first one of the next task, of a stored result."""
    edges = found.where("edge is not null")
    parts = edges.select("part").distinct()  # one row per task
    around = Window.orderBy("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(around), F.min("part").over(Window.partitionBy())).alias("next"))
    last, first = edges.where("edge = 'last'").alias("a"), edges.where("edge = 'first'").alias("b")
    pairs = last.join(following.alias("f"), F.col("a.part") == F.col("f.part")).join(first, F.col("f.next") == F.col("b.part"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            edited = [edit(x, y) for x, y in zip(b["text"], b["other"], strict=True)]
            prints = [simhash(e.encode()) for e in edited]
            b = b.assign(n_chars=b["text"].map(len).astype("int64"), edited=edited, edited_fingerprint=prints)
            yield b.drop(columns=["text", "other"])

    columns = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    sides = pairs.select("a.doc_id", "a.text", "a.fingerprint", F.col("b.text").alias("other"), F.col("b.fingerprint").alias("next_fingerprint"))
    return sides.mapInPandas(compare, columns)


def neighbours(fingerprints: DataFrame, radius: int = RADIUS, rows: int = 1 << 18) -> DataFrame:
    """How many other distinct fingerprints lie within ``radius`` bits of each (rows: those with any).

    Two that differ in at most ``radius`` bits agree on one of ``radius + 1`` blocks of bytes.
    One table per block brings them together; a pair counts in the first table where it agrees.
    Each table is cut by the first digit of its block, and beyond ``rows`` fingerprints into
    parts of which every two meet.  A small radius makes long blocks and few comparisons: with 31
    bits an eighth of all pairs are compared, with 15 bits one in 4,000.
    """
    if not 0 <= radius < BITS // 8:
        raise ValueError(f"the radius must be below {BITS // 8} bits")
    cuts = np.linspace(0, BITS // 8, radius + 2).round().astype(int).tolist()

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        table, _, low, high = key
        bits = np.frombuffer(b"".join(group["bits"]), "uint8").reshape(-1, BITS // 8)
        part = group["part"].to_numpy()
        near = np.zeros(len(bits), "int64")
        blocks = np.ascontiguousarray(bits[:, cuts[table] : cuts[table + 1]])
        order = np.argsort(blocks.view(f"V{blocks.shape[1]}").ravel(), kind="stable")
        changes = np.flatnonzero((blocks[order[1:]] != blocks[order[:-1]]).any(1)) + 1
        for same in np.split(order, changes):
            left = same[part[same] == low]
            right = left if low == high else same[part[same] == high]
            for a, b in close_pairs(bits[left], bits[right], radius):
                agree = np.logical_and.reduceat(bits[left[a]] == bits[right[b]], cuts[:-1], axis=1)
                keep = ~agree[:, :table].any(1) & ((a < b) | (low != high))
                near += np.bincount(left[a[keep]], minlength=len(near)) + np.bincount(right[b[keep]], minlength=len(near))
        found = np.flatnonzero(near)
        return pd.DataFrame({"bits": group["bits"].to_numpy()[found], "n": near[found]})

    distinct = materialize(fingerprints.select("fingerprint").distinct(), "distinct-fingerprints")
    places = [F.struct(F.lit(t).alias("table"), F.substring("fingerprint", 2 * at + 1, 1).alias("digit")) for t, at in enumerate(cuts[:-1])]
    placed = distinct.select(F.unhex("fingerprint").alias("bits"), F.inline(F.array(*places)))
    parts = placed.groupBy("table", "digit").agg(F.ceil(F.count("*") / rows).alias("parts"))  # at most 16 rows per table
    split = placed.join(F.broadcast(parts), ["table", "digit"]).withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))
    met = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = met.select("table", "digit", "bits", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    found = pairs.groupBy("table", "digit", "low", "high").applyInPandas(count, "bits binary, n long")
    return found.groupBy(F.lower(F.hex("bits")).alias("fingerprint")).agg(F.sum("n").alias("n_near"))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of all pairs of two sets of fingerprints within ``radius`` bits, some at a time.

    Half of the bits rule out nearly all pairs, so the rest are counted for few.
    """
    left, right = left.view("uint64"), right.view("uint64")
    step = max(1, STRIP // max(1, len(right)))
    for lo in range(0, len(left), step):
        some = left[lo : lo + step]
        far = np.bitwise_count(some[:, None, 0] ^ right[:, 0]) + np.bitwise_count(some[:, None, 1] ^ right[:, 1])
        a, b = np.nonzero(far <= radius)
        keep = np.bitwise_count(some[a] ^ right[b]).sum(1) <= radius
        yield a[keep] + lo, b[keep]
