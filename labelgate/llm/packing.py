"""Pack token sequences of many lengths into training sequences with little padding.

Shortest-pack-first over the histogram of lengths: from the longest length to the
shortest, each group of equally long pieces goes to the packs that are filled least.
When none has room, it opens new ones and puts as many pieces into each as fit.  Only the histogram is needed for that, so the plan is computed once,
whatever the number of documents.  Packs of one pattern hold consecutive numbers, and a
piece finds its place by its rank among the pieces of its length.

A document of more tokens than a sequence holds is cut into full sequences and a rest.
A null text counts as empty and has its end token alone.  Repeated rows are packed each
on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labelgate.llm.common import runs
from labelgate.session import materialize

#: What byte-level BPE splits a text into before merging: endings, words, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, part long, nth long"


@cache
def byte_level_ids(path: str) -> Callable[[str], bytes]:
    """The ids of a text under a byte-level BPE file, as little-endian 32-bit integers.

    tiktoken merges by the file's own vocabulary and gives the same ids as the tokenizers
    library in a fifth of its time.  It gives up on runs of about a million white space
    characters; such a text goes to the tokenizers library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_file(path)
    special = {token.content: i for i, token in library.get_added_tokens_decoder().items()}
    # The file writes a byte as the character of that number, or from 256 on where that is blank.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    blank = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(blank)}
    ranks = {bytes(map(byte_of.get, token)): i for token, i in library.get_vocab(with_added_tokens=False).items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(text: str) -> bytes:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return ids


def token_pieces(docs: DataFrame, path: str, end_id: int, size: int) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut it into pieces of at most ``size`` tokens.

    ``part`` and ``nth`` number the pieces of one length within a task; store the result
    before using them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen, end = TaskContext.get().partitionId(), [0] * (size + 1), array("I", [end_id]).tobytes()
        ids_of = byte_level_ids(path)
        for batch in batches:
            texts = batch["text"].fillna("")
            for lo, hi in runs(map(len, texts), 4 << 20):
                rows = []
                for doc_id, text in zip(batch["doc_id"][lo:hi], texts[lo:hi], strict=True):
                    ids = ids_of(text) + end
                    for at in range(0, len(ids), 4 * size):
                        piece = ids[at : at + 4 * size]
                        length = len(piece) // 4
                        rows.append((doc_id, at // 4, length, piece, len(ids) // 4, part, seen[length]))
                        seen[length] += 1
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])
                yield frame.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInPandas(cut, PIECE_SCHEMA)


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place all pieces of a length histogram.

    Each row (length, first, packs, each, pack, offset) places the pieces of ``length``
    from rank ``first`` on: ``each`` of them in turn in every one of ``packs`` packs that
    begin at number ``pack``, from ``offset`` on.
    """
    plan, open_packs, numbers, order = [], [], 0, count()
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                filled, _, pack, packs = heapq.heappop(open_packs)
                if packs > left:
                    heapq.heappush(open_packs, (filled, next(order), pack + left, packs - left))
                    packs = left
                shortest = open_packs[0][0] if open_packs else filled
                each = max(1, min((shortest - filled) // length, (size - filled) // length, left // packs))
            else:
                each = min(left, size // length)
                filled, pack, packs = 0, numbers, left // each
                numbers += packs
            plan.append((length, rank, packs, each, pack, filled))
            filled += each * length
            if filled < size:
                heapq.heappush(open_packs, (filled, next(order), pack, packs))
            rank, left = rank + packs * each, left - packs * each
    return plan


def pack(pieces: DataFrame, size: int) -> DataFrame:
    """Add sequence_id and offset to stored pieces, given their length, part and nth."""
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    plan = np.array(plan_packs(histogram, size), "int64").reshape(-1, 6)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = (plan[:, 0] << 44) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy("int64"), rank.to_numpy("int64")
        _, first, _, each, pack, offset = plan[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
        nth, inside = np.divmod(rank - first, each)
        return pd.DataFrame({"sequence_id": pack + nth, "offset": offset + inside * length})

    ranks = pieces.join(counts.select("length", "part", "before"), ["length", "part"])
    placed = ranks.withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(*(c for c in pieces.columns if c not in ("part", "nth")), "at.sequence_id", "at.offset")
