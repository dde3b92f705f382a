"""Find licence names and notices in texts by diagonal voting.

Every run of words of a text is hashed and joined to the places where it stands in the
templates.  A match votes for a diagonal: the text position at which the template would
begin.  Insertions and deletions shift later votes to neighbouring diagonals, so these are
merged into the one with most votes.  Its span is then verified against the text itself: a
template of up to ``EXACT`` words must stand there word for word, and of a longer one at
least ``LEAST_SHARE`` of the words, in order.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  Null
and empty texts have no words.  Repeated rows give repeated results, and rows without an id
are scanned like others.  Other columns than ``doc_id`` and ``text`` are not carried.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.llm.common import run_hashes, runs
from labelgate.llm.license_texts import NAMES, NOTICES
from labelgate.session import materialize

EXACT = 10
LEAST_SHARE = 0.8
EXACT_RUN, LONG_RUN = 2, 5  # words hashed together, for templates matched exactly and for longer ones
PIECE = 1 << 20  # bytes of text hashed at once
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
SPANS = "array<struct<template: string, label: string, first: bigint, n_words: bigint, share: double>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text."""
    return text.translate(WORD_BYTES).split() if text else []


def slack(n_words: int) -> int:
    """By how many words the parts of a template may be shifted against each other."""
    return n_words // 8 if n_words > EXACT else 0


def hashed_runs(text: bytes | None, sizes: list[int], piece: int = PIECE) -> Iterator[tuple[int, np.ndarray]]:
    """The hashes of a text's runs of words, piece by piece, with the first run's position."""
    line = text.translate(WORD_BYTES) if text else b""
    at, position, before = 0, 0, []
    while at < len(line):
        end = line.find(b" ", at + piece)
        end = len(line) if end < 0 else end
        found = before + line[at:end].split()
        for size in sizes:
            fresh = max(0, len(before) - size + 1)  # earlier runs were hashed with the piece before
            if len(found) - fresh >= size:
                yield position + fresh, run_hashes(found[fresh:], size)
        kept = min(len(found), max(sizes) - 1)
        position, before, at = position + len(found) - kept, found[len(found) - kept :], end


def best_match(words: list[bytes], template: list[bytes], first: int) -> tuple[int, int, float]:
    """Where a template that seems to begin at ``first`` stands: start, number of words and share of its words found."""
    room = slack(len(template))
    low = max(0, first - room)
    some = words[low : first + len(template) + room]
    if not room:
        return first, len(template), float(some == template)
    blocks = SequenceMatcher(None, some, template, autojunk=False).get_matching_blocks()[:-1]
    if not blocks:
        return first, 0, 0.0
    return low + blocks[0].a, blocks[-1].a + blocks[-1].size - blocks[0].a, sum(b.size for b in blocks) / len(template)


def candidates(texts: DataFrame, templates: list[list[bytes]]) -> DataFrame:
    """The places that votes point to: row_key and an array of (template, first)."""
    size = [LONG_RUN if len(t) > EXACT else EXACT_RUN for t in templates]
    known = [(int(h), n, at) for n, t in enumerate(templates) for at, h in enumerate(run_hashes(t, size[n]).view("int64"))]
    places = texts.sparkSession.createDataFrame(known, "run long, template int, place int")  # as many as the templates have words
    sizes = sorted(set(size))

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo, hi in runs([len(t or b"") for t in batch["text"]], PIECE):
                rows = [(key, at, h.view("int64")) for key, t in batch[["row_key", "text"]][lo:hi].itertuples(index=False) for at, h in hashed_runs(t, sizes)]
                yield pd.DataFrame(rows, columns=["row_key", "first", "runs"])

    found = texts.mapInPandas(task, "row_key long, first long, runs array<long>")
    each = found.select("row_key", "first", F.posexplode("runs").alias("at", "run"))
    matched = each.join(F.broadcast(places), "run").withColumn("at", F.col("first") + F.col("at"))
    votes = matched.groupBy("row_key", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.count_distinct("at").alias("votes"))
    votes = materialize(votes, "license-votes")  # few, and read once for each width below
    of_template = lambda numbers: F.element_at(F.array(*map(F.lit, numbers)), F.col("template") + 1)
    reach = of_template([slack(len(t)) for t in templates])
    votes = votes.where(F.col("votes") >= of_template([len(t) - n + 1 if len(t) <= EXACT else 1 for t, n in zip(templates, size, strict=True)]))
    # One window per width of neighbourhood: the borders of a window are fixed numbers.
    merged = None
    for width in sorted({slack(len(t)) for t in templates}):
        near = Window.partitionBy("row_key", "template").orderBy("diagonal").rangeBetween(-width, width)
        top = F.max(F.struct("votes", (-F.col("diagonal")).alias("d"))).over(near)
        some = votes.where(reach == width).withColumn("top", top).where(F.col("top")["d"] == -F.col("diagonal"))
        merged = some if merged is None else merged.unionByName(some)
    return merged.groupBy("row_key").agg(F.collect_list(F.struct("template", F.col("diagonal").alias("first"))).alias("places"))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str, str]] = NAMES + NOTICES) -> DataFrame:
    """doc_id, n_words, and the verified spans: template, label, first word, number of words, share of the template found."""
    phrases = [words_of(text.encode()) for _, _, text in templates]
    # Should two rows share a key, both are verified at the places of both.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    places = materialize(candidates(texts.select("row_key", "text"), phrases), "license-places")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, spans = [], []
            for text, asked in zip(batch["text"], batch["places"], strict=True):
                words, best = words_of(text), defaultdict(dict)
                for place in asked if asked is not None else []:
                    n = place["template"]
                    first, length, share = best_match(words, phrases[n], place["first"])
                    if share >= LEAST_SHARE:
                        best[first, n] = {"template": templates[n][0], "label": templates[n][1], "first": first, "n_words": length, "share": share}
                counts.append(len(words))
                spans.append([best[key] for key in sorted(best)])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": counts, "spans": spans})

    return texts.join(places, "row_key", "left").drop("row_key").mapInPandas(verify, f"doc_id long, n_words long, spans {SPANS}")
