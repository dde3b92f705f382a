"""Find secrets in text: fixed patterns, and a character network for what they miss.

Three patterns find assigned passwords and tokens, access key ids, and long hexadecimal
strings.  Other candidates are runs of at least eight key characters that hold a digit or
mixed case, or that follow an assignment sign or a word like "passphrase".  A convolutional
network reads each candidate with the characters around it and decides whether it is a
secret.  It learns from labelled findings: candidates that the patterns cover are secrets;
numbers (of cards and phones, dates, network addresses), mail addresses, host names and
ordinary words are not.  Any other candidate may be a secret of a format that no pattern
knows, so nothing is learned from it.  Findings with a digit are shown again without their
surroundings, and secrets among them with those of harmless ones, so that the network also
knows them by shape.  Of long findings it learns both ends, but it reads long candidates in full.  A validation part calibrates its probabilities and sets the highest threshold that
keeps the wanted recall.

Spans are in code points, end exclusive.  Null and empty texts have none.  Without
findings of both kinds there is no network, and only the patterns find secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_KEYS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
TELLING = re.compile(r"[0-9]|[a-z][^a-z]*[A-Z]|=[^=]")  # a digit, mixed case or an assignment
KEY_WORD = r"(?ai:pass|pwd|secret|token|key|credential|auth|login|\bpin\b)"
AFTER_KEY_WORD = re.compile(KEY_WORD + r"""[a-z]*["']?(?:\s+is)?[\s:="'(]*$""")
AFTER_SIGN = re.compile(r"""[:=]\s*["'(]?$""")
NUMBERS = re.compile(r"[+]?[0-9]+(?:[-./][0-9]+)*(?:T[0-9]+)?[-/=]*")
HOST = re.compile(r"(?:[a-z][a-z-]{0,20}[0-9]{0,3}\.)+[a-z]{2,6}")
WORDS = re.compile(r"(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+(?![A-Za-z0-9]))[-/_.]*+)+")

KINDS = ("assign", "access", "hex", "model")
BEFORE, INSIDE, AFTER = 20, 44, 12  # characters that the network reads
OWN = 96  # what the codes of a candidate's own characters are higher by than those around it
SYMBOLS = 2 * OWN + 1  # printable ASCII and anything else, each inside and around; nothing
WIDTH, FILTERS = 5, 24
ROWS = 256  # windows read at once
SPAN_TYPE = "array<struct<kind:string,start:long,end:long>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the patterns find, by start and then kind."""
    found = []
    lower = text.lower()
    if any(k in lower for k in ASSIGN_KEYS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of key characters that may be secrets, without full stops at their ends."""
    found = []
    for m in CANDIDATE.finditer(text):
        run, start = m[0].rstrip("."), m.start()
        if len(run) >= 8 and (TELLING.search(run) or announced(text, start)):
            found.append((start, start + len(run)))
    return found


def announced(text: str, start: int) -> bool:
    """Whether an assignment sign or a key-like word stands before a place."""
    before = text[max(0, start - BEFORE) : start]
    return bool(AFTER_SIGN.search(before) or AFTER_KEY_WORD.search(before))


def harmless(text: str, start: int, end: int) -> bool:
    """Whether a candidate is of a kind that is known not to be secret."""
    run = text[start:end]
    if AFTER_KEY_WORD.search(text[max(0, start - BEFORE) : start]) or re.search(KEY_WORD, run):
        return False
    mail = text[end : end + 1] == "@" or text[max(0, start - 1) : start] == "@"
    return mail or any(kind.fullmatch(run) for kind in (NUMBERS, HOST, WORDS))


def surroundings(text: str, start: int, end: int) -> bytes:
    """The characters before a candidate, its own and those after it, as the network's symbols."""
    own = text[start:end]
    before, after = text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[end : end + AFTER].ljust(AFTER, "\0")
    codes = lambda line: (0 if c == "\0" else ord(c) - 30 if " " <= c <= "~" else 1 for c in line)
    return bytes([*codes(before), *(c and c + OWN for c in codes(own.ljust(INSIDE, "\0"))), *codes(after)])


def both_ends(seen: bytes) -> bytes:
    """A candidate's symbols, without the middle of a long one."""
    return seen[: BEFORE + INSIDE // 2] + seen[-AFTER - INSIDE // 2 :]


def windows(seen: bytes) -> list[bytes]:
    """Symbols cut to the width of the network's input, so that each run of ``WIDTH`` lies in one."""
    size = BEFORE + INSIDE + AFTER
    last = len(seen) - size
    return [seen[at : at + size] for at in [*range(0, last, size - WIDTH + 1), last]]


@dataclass
class Network:
    """One convolution over characters, the greatest response of each filter, and a logistic layer."""

    kernel: np.ndarray  # width x symbols x filters
    bias: np.ndarray
    out: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def respond(self, x: np.ndarray) -> np.ndarray:
        n = x.shape[1] - WIDTH + 1
        return sum(self.kernel[j][x[:, j : j + n]] for j in range(WIDTH)) + self.bias

    def highest(self, x: np.ndarray) -> np.ndarray:
        """The greatest response of each filter."""
        return np.concatenate([self.respond(x[lo : lo + ROWS]).max(1) for lo in range(0, len(x), ROWS)] or [np.empty((0, FILTERS))])

    def logits(self, highest: np.ndarray) -> np.ndarray:
        return np.maximum(highest, 0) @ self.out[:-1] + self.out[-1]

    def certainty(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(highest) + self.shift, -30, 30)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return self.certainty(self.highest(x))

    def read(self, seen: list[bytes]) -> np.ndarray:
        """The probability that each candidate is a secret; long ones are read in full, in several windows."""
        cut = [windows(s) for s in seen]
        x = np.frombuffer(b"".join(w for ws in cut for w in ws), "uint8").reshape(-1, BEFORE + INSIDE + AFTER)
        first = np.cumsum([0, *map(len, cut[:-1])])
        return self.certainty(np.maximum.reduceat(self.highest(x), first))


def fit_network(x: np.ndarray, y: np.ndarray, recall: float = 0.98, epochs: int = 12, batch: int = 128, least_steps: int = 1000) -> Network | None:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest."""
    if min(y.sum(), (1 - y).sum()) < 10:
        return None
    rng = np.random.default_rng(3)
    order = rng.permutation(len(y))
    check, learn = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS + 1))
    parts = [net.kernel, net.bias, net.out]
    means, squares, step = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for _ in range(max(epochs, least_steps * batch // len(learn))):  # few findings are shown more often
        learn = rng.permutation(learn)
        for lo in range(0, len(learn), batch):
            some = learn[lo : lo + batch]
            a = net.respond(x[some])
            top = a.argmax(1)
            high = np.maximum(a.max(1), 0)
            error = (1 / (1 + np.exp(-np.clip(high @ net.out[:-1] + net.out[-1], -30, 30))) - y[some]) / len(some)
            back = error[:, None] * net.out[:-1] * (high > 0)
            kernel = np.zeros_like(net.kernel)
            for j in range(WIDTH):
                np.add.at(kernel[j], (x[some[:, None], top + j], np.arange(FILTERS)), back)
            slopes, step = [kernel, back.sum(0), np.append(high.T @ error, error.sum())], step + 1
            for p, g, m, s in zip(parts, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    highest, truth = net.highest(x[check]), y[check]
    logits = net.logits(highest)
    smooth = np.where(truth == 1, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    for _ in range(500):  # Platt's calibration
        error = 1 / (1 + np.exp(-np.clip(net.slope * logits + net.shift, -30, 30))) - smooth
        net.slope, net.shift = net.slope - 0.05 * float((error * logits).mean()), net.shift - 0.05 * float(error.mean())
    found = np.sort(net.certainty(highest[truth == 1]))
    net.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 0.5
    return net


def train(docs: DataFrame, findings: int = 6000) -> Network | None:
    """Learn from at most ``findings`` labelled findings of each kind, chosen by hash from all texts."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = candidates(text)
                base = base_spans(text) if spans else []
                for a, b in spans:
                    secret = any(s < b and a < e for s, _, e in base)
                    if secret or harmless(text, a, b):
                        rows.append((both_ends(surroundings(text, a, b)), secret))
            yield pd.DataFrame(rows, columns=["seen", "secret"])

    found = docs.where("text is not null").select("text").mapInPandas(label, "seen binary, secret boolean")
    ranked = found.distinct().withColumn("draw", F.xxhash64("seen"))
    kinds = [ranked.where(F.col("secret") == s).orderBy("draw").limit(findings) for s in (True, False)]
    rows = kinds[0].unionByName(kinds[1]).toPandas()
    if rows.empty:
        return None
    x = np.frombuffer(b"".join(rows["seen"]), "uint8").reshape(len(rows), -1).astype("int64")
    y = rows["secret"].to_numpy("float64")
    own = x[:, BEFORE:-AFTER] - OWN
    digits = ((own >= ord("0") - 30) & (own <= ord("9") - 30)).any(1)  # letters alone are told by their surroundings
    bare, moved, other = x[digits], x[digits & (y == 1)], x[y == 0]
    bare[:, :BEFORE], bare[:, -AFTER:] = 0, 0
    if len(other):
        around = other[np.arange(len(moved)) % len(other)]
        moved[:, :BEFORE], moved[:, -AFTER:] = around[:, :BEFORE], around[:, -AFTER:]
    return fit_network(np.vstack([x, bare, moved]), np.concatenate([y, y[digits], np.ones(len(moved))]))


def all_spans(texts: list[str | None], net: Network | None) -> list[list[tuple[int, int, int]]]:
    """Pattern findings of some texts, and candidates beside them that the network takes for secrets."""
    out = [base_spans(t) if t else [] for t in texts]
    if net is None:
        return out
    rest = [(i, a, b) for i, t in enumerate(texts) if t for a, b in candidates(t) if not any(s < b and a < e for s, _, e in out[i])]
    for lo in range(0, len(rest), 2048):
        some = rest[lo : lo + 2048]
        for (i, a, b), p in zip(some, net.read([surroundings(texts[i], a, b) for i, a, b in some]), strict=True):
            if p >= net.threshold:
                out[i].append((a, 3, b))
    return [sorted(spans) for spans in out]


def secrets(text: str | Column, net: Network | None) -> Column:
    """The secrets of a text column: an array of (kind, start, end)."""

    @F.pandas_udf(SPAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = all_spans([None if pd.isna(t) else t for t in texts], net)
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found], dtype="object")

    return scan(F.col(text) if isinstance(text, str) else text)


def redacted(text: str | Column, net: Network | None, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping ones are replaced together."""

    def cut(text: str, spans: list[tuple[int, int, int]]) -> str:
        out, at = [], 0
        for start, _, end in spans:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    @F.pandas_udf("string")
    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            whole = [None if pd.isna(t) else t for t in texts]
            yield pd.Series([t and cut(t, s) for t, s in zip(whole, all_spans(whole, net), strict=True)], dtype="object")

    return redact(F.col(text) if isinstance(text, str) else text)
