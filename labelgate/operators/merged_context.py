"""Contexts without repeated passages.

Neighbouring chunks of a document share words, and some texts are filed twice, so a request's
hits often repeat each other.  Here a hit that stands in another one is dropped, and hits of
which one ends as the other begins are joined, longest match first, until nothing repeats.
A request has few hits, so each is handled as one small row.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgate.functions.text import BARE_WORD_PATTERN
from labelgate.operators.prompts import PASSAGE_TEMPLATE, render_template

WORD = re.compile(BARE_WORD_PATTERN)
LEAST_SHARED = 20  # words; shorter matches are chance


def match_lengths(pattern: list[str], words: list[str]) -> list[int]:
    """For each place in ``words``, how many words of the start of ``pattern`` end there (Knuth, Morris and Pratt)."""
    back, found = [0], []
    for source, out in ((pattern[1:], back), (words, found)):
        n = 0
        for word in source:
            while n and (n == len(pattern) or pattern[n] != word):
                n = back[n - 1]
            n += pattern[n] == word
            out.append(n)
    return found


def merge_passages(passages: list[tuple[int, str]], least: int = LEAST_SHARED) -> list[tuple[int, str]]:
    """Passages (rank, text) without those that stand in others, and with overlapping ones joined under the lower rank."""
    rows = [(rank, text, WORD.findall(text)) for rank, text in sorted(passages)]
    rows = [row for row in rows if row[2]]
    while True:
        for a in sorted(rows, key=lambda row: (len(row[2]), -row[0])):  # of equal ones the later goes
            if any(b is not a and len(b[2]) >= len(a[2]) and len(a[2]) in match_lengths(a[2], b[2]) for b in rows):
                rows.remove(a)
        pairs = [(-match_lengths(b[2], a[2])[-1], a[0], b[0], a, b) for a in rows for b in rows if a is not b]
        shared, _, _, a, b = min(pairs, key=lambda p: p[:3], default=(0, 0, 0, None, None))
        if -shared < least:
            return [(rank, text) for rank, text, _ in rows]
        ends = [m.end() for m in WORD.finditer(b[1])]
        text = a[1][: [m.end() for m in WORD.finditer(a[1])][-1]] + b[1][ends[-shared - 1] :]
        rows = sorted([row for row in rows if row is not a and row is not b] + [(min(a[0], b[0]), text, WORD.findall(text))], key=lambda row: row[0])


def merged(hits: Column) -> Column:
    """The merged texts, in rank order, of an array of (rank, chunked_text), and how many words that saves."""

    @F.pandas_udf("texts array<string>, words_saved int")
    def merge(rows: pd.Series) -> pd.DataFrame:
        out = []
        for row in rows:
            passages = [(hit["rank"], hit["chunked_text"] or "") for hit in row]
            texts = [text for _, text in merge_passages(passages)]
            count = lambda some: sum(len(WORD.findall(t)) for t in some)
            out.append((texts, count(t for _, t in passages) - count(texts)))
        return pd.DataFrame(out, columns=["texts", "words_saved"])

    return merge(hits)


def merge_overlapping_hits(requests: DataFrame, hits: DataFrame, template: str = PASSAGE_TEMPLATE) -> DataFrame:
    """request_id, context, n_passages and words_saved for every request.

    hits: request_id, rank, chunked_text; at most k for each request.
    """
    listed = hits.groupBy("request_id").agg(F.collect_list(F.struct("rank", "chunked_text")).alias("hits"))
    found = listed.select("request_id", merged(F.col("hits")).alias("m")).select("request_id", "m.*")
    texts = F.coalesce("texts", F.array().cast("array<string>"))
    passages = F.transform(texts, lambda text: render_template(template, {"chunk_text": text}))
    return requests.select("request_id").join(found, "request_id", "left").select(
        "request_id",
        F.array_join(passages, "").alias("context"),
        F.size(texts).alias("n_passages"),
        F.coalesce("words_saved", F.lit(0)).alias("words_saved"),
    )
