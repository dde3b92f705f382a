"""Chunks cut at borders that the content chooses, against a plain version on small made-up documents."""

from __future__ import annotations

import datetime
import hashlib
import re

import numpy as np

from labelgate.operators.content_chunks import chunk_by_content

SCHEMA = "doc_id long, modified_at timestamp_ntz, path string, departments string, body string"
DAYS = [datetime.datetime(2024, 1, d) for d in (1, 2, 3)]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def plain_chunks(body):
    words = re.findall(r"[^ \t\n\v\f\r]+[ \t\n\v\f\r]*", body or "")
    ends, line = [], []
    for at, word in enumerate(words, 1):
        line.append(word.strip(" \t\n\v\f\r"))
        if "\n" in word:
            ends.append((at, md5(" ".join(line))))
            line = []
    cuts = [at for at, v in ends if all(v < w for b, w in ends if b != at and abs(b - at) <= 200)]
    edges = sorted({0, *cuts, len(words)})
    starts = [s for a, b in zip(edges, edges[1:]) for s in (range(a, b, 460) if b - a > 600 else [a])]
    return ["".join(words[max(0, a - 140) : b]) for a, b in zip(starts, [*starts[1:], len(words)])]


def document(seed, n_words, line=12):
    rng = np.random.default_rng(seed)
    spaces = rng.choice([" ", "  ", "\t", " \r\n", "\n", "\n\n"], n_words, p=[1 - 3 / line, 1 / line, 0.5 / line, 0.3 / line, 1 / line, 0.2 / line])
    return "".join(f"w{w}{s}" for w, s in zip(rng.integers(0, 500, n_words), spaces))


def test_chunks_equal_those_of_a_plain_version(spark):
    bodies = [None, "", " \n ", "one", "one\n", "\n\n one line\nsame\nsame\nsame\n", "x " * 601, "x " * 600 + "\n", "x " * 1500, "a line\n" * 400]
    bodies += [document(i, n) for i, n in enumerate([50, 700, 3000, 8000])] + [document(9, 4000, line=900)]
    rows = [(i, DAYS[0], f"p{i}", None, b) for i, b in enumerate(bodies)]
    edited = "An added sentence.\n" + bodies[12]
    rows += [(12, DAYS[2], "p12", "HR", edited), (12, DAYS[1], "p12", None, bodies[11]), rows[3], rows[3]]
    found = {}
    for r in chunk_by_content(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(r["doc_id"], []).append((r["chunk_seq"], r["chunked_text"], r["n_words"], r["chunk_id"], r["is_new"], r["departments"]))
    for i, body in enumerate(bodies):
        now, old = (edited, {*plain_chunks(bodies[11]), *plain_chunks(body)}) if i == 12 else (body, set())
        wanted = [(n, t, len(t.split()), md5(t), t not in old, "HR" if i == 12 else None) for n, t in enumerate(plain_chunks(now))]
        assert sorted(found.get(i, [])) == wanted, i
    assert sum(is_new for *_, is_new, _ in found[12]) <= 2 < len(found[12])
