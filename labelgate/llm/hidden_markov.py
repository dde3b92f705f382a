"""A hidden Markov language model trained on a whole corpus, and exact text likelihoods under it.

Latent states emit word classes; a word then follows from its class alone:

    p(text) = sum over state paths of prod p(state | previous) p(class | state) p(word | class)

A class gathers words with the same first and last three bytes, so its share of a
state also says something about rare and unseen words.  The split keeps the model
that tasks need at a fixed size (states x classes), while the counts behind
p(word | class) grow with the vocabulary and stay in Spark: each block of documents
sends its distinct words to be counted and gets their corpus counts back.

Tokens are lower-cased (A-Z) runs without white space, then one end token per text.
A null text counts as empty and has the end token alone.  Repeated rows are scored
each on their own, and rows without an id are scored but never learned from.  An
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelgate.llm.common import partition_sums, words
from labelgate.session import materialize

END = b"\n"  # no word holds white space
PSEUDO = 0.1  # added to every word count
BLOCK_SCHEMA = (
    "block long, word binary, place int, class int, trained long, "
    "ids array<long>, held array<boolean>, sizes array<int>, places binary, classes binary"
)
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass
class Model:
    """Start probabilities at a text's start and inside it, transitions, and p(class | state) by class."""

    start: np.ndarray
    inside: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def word_class(word: bytes, classes: int) -> int:
    """Class 0 is the end token's own."""
    return 0 if word == END else 1 + zlib.crc32(word[:3] + word[-3:]) % (classes - 1)


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def word_blocks(docs: DataFrame, held: Column, classes: int, block_bytes: int) -> DataFrame:
    """Cut the documents into blocks of about ``block_bytes`` of text.

    Each block has one row with its texts, as places in the block's own word list,
    and one row per distinct word with the word's count in training texts.
    """

    columns = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        place, rows, size = defaultdict(), [], 0
        place.default_factory = place.__len__

        def flush() -> Iterator[pd.DataFrame]:
            every = np.concatenate([r[2] for r in rows])
            learned = [r[2] for r in rows if not r[1]] or [every[:0]]
            trained = np.bincount(np.concatenate(learned), minlength=len(place))
            kinds = np.fromiter((word_class(w, classes) for w in place), "int32", len(place))
            texts = {"ids": [r[0] for r in rows], "held": [r[1] for r in rows], "sizes": [len(r[2]) for r in rows]}
            texts |= {"places": _pack(every), "classes": _pack(kinds)}
            yield pd.DataFrame([{"block": block} | texts], columns=columns)
            listed = list(place)
            for lo in range(0, len(listed), 100_000):
                part = slice(lo, lo + 100_000)
                frame = pd.DataFrame({"word": listed[part], "class": kinds[part], "trained": trained[part]})
                frame = frame.assign(block=block, place=np.arange(lo, lo + len(frame)))
                yield frame.assign(**dict.fromkeys(texts))[columns]

        for batch in batches:
            for doc_id, is_held, text in zip(batch["doc_id"], batch["held"], batch["text"], strict=True):
                tokens = words(text)
                tokens.append(END)
                places = np.fromiter(map(place.__getitem__, tokens), "int32", len(tokens))
                rows.append((None if pd.isna(doc_id) else int(doc_id), bool(is_held), places))
                size += len(text or b"")
                if size >= block_bytes:
                    yield from flush()
                    block, rows, size = block + 1, [], 0
                    place.clear()
        if rows:
            yield from flush()

    texts = docs.select(F.col("doc_id").cast("long"), held.alias("held"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(cut, BLOCK_SCHEMA)


def expected_counts(model: Model, symbols: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """Baum-Welch counts of some texts: emissions (class, state), moves, starts at the text's start and inside it.

    Texts are cut into windows of ``window`` tokens, which run side by side.
    """
    k, classes = len(model.start), len(model.emit)
    emit, move = model.emit.astype("float32"), model.move.astype("float32")
    emitted, moved, begun = np.zeros((k, classes)), np.zeros((k, k)), np.zeros((2, k))
    parts = -(-sizes // window)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(np.cumsum(sizes) - sizes, parts) + nth * window
    lengths = np.minimum(window, np.repeat(sizes, parts) - nth * window)
    order = np.argsort(-lengths, kind="stable")
    for lo in range(0, len(order), 4096):
        some = order[lo : lo + 4096]
        at, size, first = starts[some], lengths[some], nth[some] == 0
        live = np.searchsorted(-size, -np.arange(size[0]), "left")  # windows longer than t
        seen = [symbols[at[:n] + t] for t, n in enumerate(live)]
        belief: list[np.ndarray] = []
        for t, n in enumerate(live):
            ahead = np.where(first[:, None], model.start, model.inside).astype("float32") if t == 0 else belief[-1][:n] @ move
            now = ahead * emit[seen[t]]
            belief.append(now / now.sum(1, keepdims=True))
        for t in range(len(live) - 2, -1, -1):
            n = live[t + 1]
            ratio = belief[t + 1] / np.maximum(belief[t][:n] @ move, 1e-30)
            moved += (belief[t][:n].T @ ratio) * move
            belief[t][:n] *= ratio @ move.T
        begun[0] += belief[0][first].sum(0)
        begun[1] += belief[0][~first].sum(0)
        flat, every = np.concatenate(belief), np.concatenate(seen)
        for state in range(k):
            emitted[state] += np.bincount(every, flat[:, state], classes)
    return np.concatenate([emitted.T.ravel(), moved.ravel(), begun.ravel()])


def log_likelihoods(model: Model, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Exact log10 p(classes) of whole texts by the scaled forward recursion, all texts side by side."""
    order = np.argsort(-sizes, kind="stable")
    at, size, out = (np.cumsum(sizes) - sizes)[order], sizes[order], np.zeros(len(sizes))
    live = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")
    belief = np.tile(model.start, (len(size), 1))
    for t, n in enumerate(live):
        belief = (belief[:n] @ model.move if t else belief) * model.emit[symbols[at[:n] + t]]
        scale = belief.sum(1)
        belief /= scale[:, None]
        out[:n] += np.log10(scale)
    result = np.empty(len(sizes))
    result[order] = out
    return result


def train(blocks: DataFrame, share: np.ndarray, states: int, rounds: int, window: int, prior: float = 10.0) -> Model:
    """Baum-Welch over the training texts of all blocks; counts are summed across partitions in every round.

    ``share`` holds p(class) over the corpus, which smooths every state's emissions.
    """
    classes, rng = len(share), np.random.default_rng(7)
    emit = share[:, None] * rng.lognormal(0, 1, (classes, states))
    even = np.full(states, 1 / states)
    model = Model(even, even, np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(0))
    texts = blocks.where("places is not null").select("held", "sizes", "places", "classes")
    for _ in range(rounds):

        def add(batches: Iterator[pd.DataFrame], model: Model = model) -> np.ndarray:
            total = np.zeros(classes * states + states * states + 2 * states)
            for batch in batches:
                for held, sizes, places, kinds in batch.itertuples(index=False):
                    sizes, used = np.asarray(sizes, "int64"), ~np.asarray(held, bool)
                    symbols = _unpack(kinds, "int32")[_unpack(places, "int32")][np.repeat(used, sizes)]
                    if used.any():
                        total += expected_counts(model, symbols, sizes[used], window)
            return total

        total = partition_sums(texts, add, classes * states + states * states + 2 * states)
        emitted, moved, begun = np.split(total, [classes * states, classes * states + states * states])
        emit = emitted.reshape(classes, states) + prior * share[:, None]
        move = moved.reshape(states, states) + 0.1
        begun = begun.reshape(2, states) + 0.1
        start, inside = begun / begun.sum(1, keepdims=True)
        model = Model(start, inside, move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(
    docs: DataFrame, held: Column, states: int = 8, classes: int = 16_384, rounds: int = 6, window: int = 128, block_bytes: int = 24 << 20
) -> DataFrame:
    """Score every text by a model learned from those that ``held`` leaves in.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by word counts alone) and score
    (log10 probability by the hidden Markov model).
    """
    blocks = materialize(word_blocks(docs, held, classes, block_bytes), "word-blocks")
    same = Window.partitionBy("word").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = materialize(
        blocks.where("word is not null").select(
            "block", "place", "class", "trained",
            F.sum("trained").over(same).alias("count"), (F.first("block").over(same) == F.col("block")).alias("first"),
        ).drop("trained"),
        "word-counts",
    )
    new = F.col("first") & (F.col("count") > 0)
    by_class = counted.groupBy("class").agg(F.sum(F.when(new, F.col("count"))).alias("tokens"), F.count(F.when(new, 1)).alias("words")).toPandas()
    tokens, distinct = np.zeros(classes), np.zeros(classes)
    tokens[by_class["class"]], distinct[by_class["class"]] = by_class["tokens"].fillna(0), by_class["words"]
    seen, vocabulary = tokens.sum(), distinct.sum()
    mass = tokens + PSEUDO * (distinct + 1)  # one unseen word in every class
    model = train(blocks, mass / mass.sum(), states, rounds, window)

    def score(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        sizes = np.asarray(block["sizes"][0], "int64")
        places, kinds = _unpack(block["places"][0], "int32"), _unpack(block["classes"][0], "int32")
        count = np.zeros(len(kinds))
        count[found["place"]] = found["count"]
        bounds = np.cumsum(sizes) - sizes

        def total(by_word: np.ndarray) -> np.ndarray:
            return np.add.reduceat(by_word[places], bounds)

        inner = np.log10((count + PSEUDO) / mass[kinds])
        return pd.DataFrame({
            "doc_id": pd.array(list(block["ids"][0]), dtype="Int64"),
            "held_out": np.asarray(block["held"][0], bool),
            "n_tokens": sizes,
            "n_known": total((count > 0).astype("int64")),
            "base_score": total(np.log10((count + PSEUDO) / (seen + PSEUDO * (vocabulary + 1)))),
            "score": log_likelihoods(model, kinds[places], sizes) + total(inner),
        })

    texts = blocks.where("places is not null").select("block", "ids", "held", "sizes", "places", "classes")
    scored = texts.groupBy("block").cogroup(counted.select("block", "place", "count").groupBy("block")).applyInPandas(score, SCORE_SCHEMA)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(seen)).cast("long").alias("train_tokens"), "base_score", "score")
