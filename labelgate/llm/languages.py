"""Language identification: multinomial naive Bayes over hashed character n-grams.

Two- and three-letter runs of a text, letters in lower case and everything else as
space, are hashed into buckets.  Bucket counts per language, over all training texts,
give a matrix of log probabilities; a text's score is the sum of its n-grams' columns.

How unlike its language a text is, its ``strangeness``, compares the mean log probability of
its n-grams with what the language's own n-grams have, in standard deviations of such a
mean.  The posterior cannot tell that: it only compares the known languages.

A text that is null or has no letter is ``und`` with score 0, as is every text when there
was nothing to learn from.  Repeated training rows count repeatedly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgate.llm.common import partition_sums, runs

BUCKETS = 1 << 16
UNKNOWN = "und"
MOST_GRAMS = 200  # longer texts do not get stricter limits: their topics differ, too
CELLS = 1 << 19  # numbers looked up at once: characters times languages


@cache
def letters() -> np.ndarray:
    """Each code point's lower-case letter, or a space."""
    points = map(chr, range(0x110000))
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in points), "uint32", 0x110000)


def grams(texts: list[str | None], room: int = CELLS // 4) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams of some texts: text numbers, where each text's n-grams begin, and their buckets.

    At most about ``room`` characters are taken at once, so long texts come in several slices.
    Bucket 0 takes n-grams that begin with a space.
    """
    parts = [(i, t[at : at + room + 2], min(room, len(t) - at)) for i, t in enumerate(texts) if t for at in range(0, len(t), room)]
    for lo, hi in runs([p[2] for p in parts], room):
        some = parts[lo:hi]
        line = "".join(t + " " * (own + 2 - len(t)) for _, t, own in some)
        c = letters()[np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4")]
        pair = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA6B)
        both = np.stack([pair, pair + c[2:] * np.uint32(0xC2B2AE35)], 1)
        both ^= both >> np.uint32(15)
        both *= np.uint32(0x2C1B3C6D)
        both >>= np.uint32(16)
        both[c[:-2] == 32] = 0
        lengths = np.array([p[2] + 2 for p in some])
        ends = np.cumsum(lengths)[:-1]
        both[np.concatenate([ends - 2, ends - 1])] = 0  # these would reach into the next text
        yield np.array([p[0] for p in some]), np.cumsum(lengths) - lengths, both


def train(docs: DataFrame, learn: Column) -> tuple[list[str], np.ndarray]:
    """Languages and log p(bucket | language) with the languages' shares, from the texts that ``learn`` selects."""
    rows = docs.where(learn & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    names = sorted(r["lang"] for r in rows.select("lang").distinct().collect())  # languages, not documents
    number = {name: i for i, name in enumerate(names)}

    def add(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        total = np.zeros((len(names), BUCKETS + 1))
        for batch in batches:
            langs = batch["lang"].map(number).to_numpy()
            for lang in np.unique(langs):
                texts = batch["text"][langs == lang].tolist()
                total[lang, -1] += len(texts)
                for _, _, buckets in grams(texts):
                    total[lang, :-1] += np.bincount(buckets.ravel(), minlength=BUCKETS)
        return total.ravel()

    if not names:
        return [], np.zeros((0, BUCKETS + 1))
    total = partition_sums(rows, add, len(names) * (BUCKETS + 1)).reshape(len(names), -1)
    texts, counts = total[:, -1:], total[:, :-1] + 0.5
    counts[:, 0] = 0
    logs = np.log(np.where(counts > 0, counts / counts.sum(1, keepdims=True), 1))
    return names, np.hstack([logs, np.log(texts / texts.sum())])


def language(text: str | Column, names: list[str], logs: np.ndarray, docs: DataFrame) -> Column:
    """A struct of ``lang_pred``, ``score`` (the posterior probability) and ``strangeness`` for a text column of ``docs``."""
    share = np.exp(logs[:, 1:-1])
    usual = (share * logs[:, 1:-1]).sum(1)
    spread = np.sqrt((share * (logs[:, 1:-1] - usual[:, None]) ** 2).sum(1)) + 1e-9
    sent = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs.T, "float32"))  # languages x buckets

    @F.pandas_udf("lang_pred string, score double, strangeness double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matrix = sent.value
        for texts in batches:
            if not names:
                yield pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "strangeness": 0.0}, index=range(len(texts)))
                continue
            known = [t if t is not None and any(map(str.isalpha, t)) else None for t in texts]
            sums, sizes = np.tile(matrix[-1].astype("float64"), (len(known), 1)), np.zeros(len(known))
            for text, begin, buckets in grams(known, CELLS // max(4, len(names))):
                np.add.at(sums, text, np.add.reduceat(matrix[buckets].sum(1), begin, axis=0, dtype="float64"))
                np.add.at(sizes, text, np.add.reduceat((buckets > 0).sum(1), begin))
            best = sums.argmax(1)
            score = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
            mean = (sums[np.arange(len(best)), best] - matrix[-1][best]) / np.maximum(sizes, 1)
            strange = (usual[best] - mean) / spread[best] * np.sqrt(np.minimum(sizes, MOST_GRAMS))
            found = np.array([t is not None for t in known], bool)
            lang = np.where(found, np.array(names, object)[best], UNKNOWN)
            yield pd.DataFrame({"lang_pred": lang, "score": np.where(found, score, 0.0), "strangeness": np.where(found, strange, 0.0)})

    return predict(F.col(text) if isinstance(text, str) else text)
