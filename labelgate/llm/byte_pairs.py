"""Byte-pair encoding with word ends, and decoding, from a tokenizer's vocabulary file.

A word starts as a doubly linked list of its bytes' symbols.  A priority queue holds
every neighbouring pair that has a merge, by merge rank and then place; the best is taken
until none is left, and entries whose symbols have changed since are skipped.  Decoding
joins the vocabulary's strings.

The file describes a BPE model whose text is put into normal form C, lower-cased and
split into words by a pattern, as word-level vocabularies with a word-end mark do.
Special tokens are found in the text as they are written.  A null text counts as empty.
Which characters are letters depends on the Unicode version: those that joined lately may be
split differently from a library with older tables.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgate.llm.common import runs
from labelgate.llm.memo import Memo

#: Control characters at which str.split() cuts although they are no white space in Unicode.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class BytePairs:
    """Encoder and decoder of one vocabulary file; remembers the words it met last."""

    def __init__(self, path: str, memo_size: int = 300_000):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in self.ids.items()} | {i: s for s, i in self.special.items()}
        found = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.word = regex.compile(found[0].replace(r"\s", r"\p{White_Space}"))
        longest_first = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.specials = regex.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.bytes = byte_symbols()
        self.words, self.segments = Memo(self.encode_word, memo_size), Memo(self._segment, memo_size)

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word of the split pattern, already normalized."""
        symbols = [self.bytes[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.end
        merges, last = self.merges, len(symbols) - 1
        left, right = list(range(-1, last)), list(range(1, last + 2))
        queue = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:], strict=False)) if (rank := merges.get((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = right[i]
            if symbols[i] != a or j > last or symbols[j] != b:
                continue  # one of the two was merged since
            symbols[i], symbols[j] = a + b, ""
            right[i] = after = right[j]
            if after <= last:
                left[after] = i
                if (rank := merges.get((a + b, symbols[after]))) is not None:
                    heapq.heappush(queue, (rank, i, a + b, symbols[after]))
            before = left[i]
            if before >= 0 and (rank := merges.get((symbols[before], a + b))) is not None:
                heapq.heappush(queue, (rank, before, symbols[before], a + b))
        return [self.ids[s] for s in symbols if s]

    def _segment(self, segment: str) -> tuple[bytes, str]:
        """Ids and decoded text of a run without white space."""
        if not segment.isascii():
            segment = unicodedata.normalize("NFC", segment).replace("Σ", "σ")  # letters are lowered one by one
        found = self.word.findall(segment.lower())
        ids = [i for w in found for i in self.words[w]]
        return array("I", ids).tobytes(), self.decode(ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """A whole text's ids, as little-endian 32-bit integers, and the text they decode to."""
        ids, decoded = [], []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
                decoded.append(part)
                continue
            segments = regex.split(r"\p{White_Space}+", part) if SEPARATORS.search(part) else part.split()
            for some_ids, some_text in map(self.segments.__getitem__, filter(None, segments)):
                ids.append(some_ids)
                decoded.append(some_text)
        return b"".join(ids), " ".join(decoded)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary's strings, with a space between tokens."""
        return " ".join([self.strings[i] for i in ids])


_coders: dict[str, BytePairs] = {}


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, ids (binary, little-endian 32-bit integers) and the decoded text of every text."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coders.get(path) or _coders.setdefault(path, BytePairs(path))
        for batch in batches:
            texts = batch["text"].fillna("")
            for lo, hi in runs(map(len, texts), 4 << 20):
                both = [coder.encode(t) for t in texts[lo:hi]]
                yield pd.DataFrame({"doc_id": batch["doc_id"][lo:hi].astype("Int64"), "ids": [b[0] for b in both], "decoded": [b[1] for b in both]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(encode, "doc_id long, ids binary, decoded string")
