"""Fill-in-the-middle training texts, made from seekable compressed frames.

A text is stored as independent Zstandard frames of at most ``UNITS`` characters, with the
number of characters up to the end of each.  So a part of it is read by decompressing the
frames that hold its borders; all others are passed on as they are, and a digest reads one
frame after another.  Stored once, texts can be cut anew for every pass over the corpus.

A text is cut at two random places into prefix, middle and suffix.  These are written as
``<P>`` prefix ``<S>`` suffix ``<M>`` middle (form ``psm``), or suffix first (``spm``).  A
share of the texts stays ``plain``, and so do empty texts (null counts as empty), texts
that hold one of the marks, and rows without an id, which draw no places.  Rows that repeat
an id draw the same numbers.  Other columns than ``doc_id`` and ``text`` are not carried.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelgate.llm.common import runs
from labelgate.session import materialize

UNITS = 1 << 16
ORDER = {"psm": ("<P>", "<S>", "<M>"), "spm": ("<S>", "<P>", "<M>")}
MARK = re.compile("<[PSM]>")
BATCH = 8 << 20  # characters of the texts handed on at once

_compressor, _decompressor = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def pack(text: str) -> bytes:
    """A text as one frame."""
    return _compressor.compress(text.encode())


def unpack(frame: bytes) -> bytes:
    """The UTF-8 text of a frame."""
    return _decompressor.decompress(frame)


def frames_of(text: str, units: int = UNITS) -> tuple[list[int], list[bytes]]:
    """A text's frames, each with the number of characters up to its end."""
    starts = range(0, len(text), units)
    return [min(at + units, len(text)) for at in starts], [pack(text[at : at + units]) for at in starts]


def part(ends: list[int], frames: list[bytes], first: int, last: int) -> list[bytes]:
    """The frames of the characters from ``first`` up to ``last``; only frames cut by these are decompressed."""
    found, at = [], bisect_right(ends, first)
    while first < last:
        begin, stop = ends[at - 1] if at else 0, min(last, ends[at])
        whole = first == begin and stop == ends[at]
        found.append(frames[at] if whole else pack(unpack(frames[at]).decode()[first - begin : stop - begin]))
        first, at = stop, at + 1
    return found


def infilled(ends: list[int], frames: list[bytes], form: str, first: int, last: int) -> list[bytes]:
    """The frames of a text in its new order, with a frame for each mark."""
    if form not in ORDER:
        return list(frames)
    total = ends[-1] if len(ends) else 0
    spans = {"<P>": (0, first), "<M>": (first, last), "<S>": (last, total)}
    return [f for mark in ORDER[form] for f in (pack(mark), *part(ends, frames, *spans[mark]))]


def original(frames: list[bytes], form: str) -> list[bytes]:
    """The frames of the text that a rearranged one was made from, found by its marks."""
    if form not in ORDER:
        return list(frames)
    marks, ends, tail, total = {}, [], "", 0
    for frame in frames:
        line = tail + unpack(frame).decode()
        marks |= {m.group(): total - len(tail) + m.start() for m in MARK.finditer(line)}
        total += len(line) - len(tail)
        ends.append(total)
        tail = line[-2:]  # a mark may lie across two frames
    stops = dict(zip(ORDER[form], [*(marks[m] for m in ORDER[form][1:]), total], strict=True))
    return [f for mark in ("<P>", "<M>", "<S>") for f in part(ends, frames, marks[mark] + 3, stops[mark])]


def store(docs: DataFrame, units: int = UNITS) -> DataFrame:
    """Store texts as frames: doc_id, n (characters), marked (whether a mark occurs in the text), ends, frames."""

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("")
            for lo, hi in runs(map(len, texts), BATCH):
                some = texts[lo:hi]
                ends, frames = zip(*(frames_of(t, units) for t in some), strict=True)
                marked = [MARK.search(t) is not None for t in some]
                yield pd.DataFrame({"doc_id": batch["doc_id"][lo:hi].astype("Int64"), "n": list(map(len, some)), "marked": marked, "ends": ends, "frames": frames})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return materialize(rows.mapInPandas(task, "doc_id long, n long, marked boolean, ends array<long>, frames array<binary>"), "frames")


def fill_in_middle(stored: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``percent`` of 100 stored texts, ``suffix_first`` of 100 of these with the suffix first.

    Returns doc_id, n, form, prefix_chars and middle_chars (null where plain), and the new text's frames.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draw = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    places = [h % (F.col("n") + 1) for h in draw[:2]]
    plain = F.col("doc_id").isNull() | F.col("marked") | (F.col("n") == 0) | (draw[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = stored.withColumn("form", form)
    cut = lambda place: F.when(F.col("form") != "plain", place)
    drawn = drawn.withColumn("prefix_chars", cut(F.least(*places))).withColumn("middle_chars", cut(F.abs(places[0] - places[1])))

    @F.pandas_udf("array<binary>")
    def rearranged(ends: pd.Series, frames: pd.Series, forms: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([infilled(*row) for row in zip(ends, frames, forms, first, last, strict=True)], dtype="object")

    first = F.coalesce("prefix_chars", F.lit(0))
    output = rearranged("ends", "frames", "form", first, first + F.coalesce("middle_chars", F.lit(0)))
    return drawn.select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("frames"))


def text_of(frames: str | Column) -> Column:
    """The text that a column of frames holds."""

    @F.pandas_udf("string")
    def joined(rows: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(unpack, frames)).decode() for frames in rows], dtype="object")

    return joined(frames)


def restored(frames: str | Column, form: str | Column) -> Column:
    """The frames of the original texts, from rearranged frames and their form alone."""

    @F.pandas_udf("array<binary>")
    def undone(rows: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([original(*row) for row in zip(rows, forms, strict=True)], dtype="object")

    return undone(frames, form)


def digest_of(frames: str | Column) -> Column:
    """The SHA-256 of the text that frames hold, read one frame at a time."""

    def digest(frames: list[bytes]) -> str:
        state = hashlib.sha256()
        for frame in frames:
            state.update(unpack(frame))
        return state.hexdigest()

    @F.pandas_udf("string")
    def digests(rows: pd.Series) -> pd.Series:
        return pd.Series(list(map(digest, rows)), dtype="object")

    return digests(frames)
