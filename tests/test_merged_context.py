"""Merged contexts against a plain version of the rules, on small made-up passages."""

from __future__ import annotations

import random
import re

from labelgate.operators import retrieval
from labelgate.operators.merged_context import merge_overlapping_hits, merge_passages
from labelgate.plans import common
from labelgate.session import materialize


def runs(words, n):
    return [words[i : i + n] for i in range(len(words) - n + 1)]


def plain(passages, least):
    rows = [(rank, text) for rank, text in passages if text.split()]
    while True:
        gone = next(
            ((r, t) for r, t in rows for q, u in rows if r != q and t.split() in runs(u.split(), len(t.split())) and (t.split() != u.split() or r > q)), None
        )
        if gone:
            rows.remove(gone)
            continue
        found = []
        for r, t in rows:
            for q, u in rows:
                a, b = t.split(), u.split()
                found += [(-n, r, q, t, u) for n in range(least, min(len(a), len(b))) if r != q and a[-n:] == b[:n]]
        if not found:
            return sorted(rows)
        n, r, q, t, u = min(found)
        rest = re.match(r"\s*" + r"\S+\s+" * (-n - 1) + r"\S+", u).end()
        rows = [row for row in rows if row[0] not in (r, q)] + [(min(r, q), t.rstrip() + u[rest:])]


def test_passages_merge_as_the_rules_say():
    rng = random.Random(5)
    joined = 0
    for _ in range(1500):
        source = [rng.choice("abc") + rng.choice([" ", "  ", "\n"]) for _ in range(14)]
        passages = []
        for rank in range(1, 6):
            at = rng.randrange(12)
            passages.append((rank, rng.choice(["", " "]) + "".join(source[at : at + rng.randrange(7)])))
        wanted = plain(passages, 2)
        assert merge_passages(passages, 2) == wanted, passages
        joined += len(wanted) < 3
    assert joined > 50


def test_no_word_of_a_hit_is_lost(spark, data_root):
    data = f"{data_root}/sf0.01"
    searches, index = common.searches(spark, data), common.index(spark, data)
    hits = materialize(retrieval.project_hits(retrieval.retrieve(searches, index), index), "hits")
    found = {r["request_id"]: r for r in merge_overlapping_hits(searches, hits).collect()}
    assert len(found) == searches.count()
    total = dict.fromkeys(found, 0)
    for hit in hits.collect():
        words = hit["chunked_text"].split()
        total[hit["request_id"]] += len(words)
        assert " ".join(words) in " ".join(found[hit["request_id"]]["context"].split())
    for request, r in found.items():
        assert len(r["context"].split()) == total[request] - r["words_saved"] + r["n_passages"]  # one "Passage:" each
    assert sum(r["words_saved"] for r in found.values()) > 0
